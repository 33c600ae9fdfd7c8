"""Principal components of one-hot encoded phenotype traits.

The covariance of indicator columns is computed from co-occurrence counts: each used
specimen emits the pairs of its active indicators (features squared, e.g. 9 pairs for 3
features), and a grouped count with map-side partial aggregation sums them. A small matrix of
these counts is decomposed on the driver; with very many levels it stays on the cluster (see
``mixed_pca``) and only the loadings come back. Scores are then a pure projection: each
specimen adds up the loadings of its active indicators.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfields import is_json_string, json_string, parse_fields
from . import mixed_pca

DEFAULT_FEATURES = ("cap_color", "cap_shape", "gill_color")


@dataclass
class TraitPCA:
    features: list[str]
    columns: list[str]          # indicator names, "feature=value", in column order
    mean: np.ndarray            # share of used rows holding each indicator
    components: np.ndarray      # k x d, unit rows, sign-fixed
    explained: np.ndarray       # k ratios
    used_rows: int


def trait_rows(specimens: DataFrame, features=DEFAULT_FEATURES) -> DataFrame:
    """``id`` plus one string column per feature, for specimens where all are JSON strings."""
    parsed = parse_fields(F.col("phenotype_data"), list(features))
    fields = [parsed.getField(f) for f in features]
    ok = F.lit(True)
    for fld in fields:
        ok = ok & is_json_string(fld)
    return specimens.where(ok).select("id", *[json_string(fld).alias(f) for f, fld in zip(features, fields)])


def _indicator(features) -> F.Column:
    return F.array(*[F.concat(F.lit(f + "="), F.col(f)) for f in features])


def _fix_sign(v: np.ndarray) -> np.ndarray:
    a = np.abs(v)
    first = int(np.argmax(a >= a.max() - 1e-12))
    return -v if v[first] < 0 else v


def fit(rows: DataFrame, features=DEFAULT_FEATURES, k: int = 2) -> TraitPCA:
    """Fit the components from the used rows (see ``trait_rows``)."""
    features = list(features)
    ind = rows.select(_indicator(features).alias("ind"))
    pairs = (ind.select(F.explode(F.col("ind")).alias("a"), F.col("ind"))
             .select("a", F.explode("ind").alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).limit(mixed_pca.DENSE_PAIRS + 1).collect())
    if len(pairs) > mixed_pca.DENSE_PAIRS:
        return _fit_many_levels(rows, ind, features, k)
    # Every level that occurs is paired with itself, so one pass gives levels and counts.
    levels = {r["a"].partition("=")[::2] for r in pairs}
    columns = [f"{f}={v}" for f, v in sorted(levels, key=lambda fv: (features.index(fv[0]), fv[1].encode("utf-8")))]
    index = {c: i for i, c in enumerate(columns)}
    d = len(columns)
    co = np.zeros((d, d))
    for r in pairs:
        co[index[r["a"]], index[r["b"]]] = r["n"]
    n = float(np.trace(co) / max(len(features), 1)) if d else 0.0
    if n < 2:
        # Fewer than two used rows: no variance to decompose, so all loadings are zero.
        size = min(k, d)
        return TraitPCA(features, columns, np.diag(co), np.zeros((size, d)), np.zeros(size), int(n))
    mean = np.diag(co) / n
    cov = (co - n * np.outer(mean, mean)) / max(n - 1.0, 1.0)
    vals, vecs = np.linalg.eigh(cov)
    top = np.argsort(vals)[::-1][:k]
    comps = np.array([_fix_sign(vecs[:, j]) for j in top])
    total = float(np.clip(vals, 0, None).sum())
    explained = np.array([max(float(vals[j]), 0.0) / total if total > 0 else 0.0 for j in top])
    return TraitPCA(features, columns, mean, comps, explained, int(n))


def _fit_many_levels(rows: DataFrame, ind: DataFrame, features: list[str], k: int) -> TraitPCA:
    """The same model from the distributed solver; the driver holds a few numbers per level."""
    used = rows.count()
    share = {r["c"]: r["n"] / used for r in ind.select(F.explode("ind").alias("c")).groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    columns = sorted(share, key=lambda c: (features.index(c.partition("=")[0]), c.encode("utf-8")))
    index = {c: i for i, c in enumerate(columns)}
    components, ratios = np.zeros((k, len(columns))), np.zeros(k)
    for r in mixed_pca.principal_components(rows.select(*features), features, k).toLocalIterator():
        components[r["component"] - 1, index[r["feature"]]] = r["loading"]
        ratios[r["component"] - 1] = r["explained_ratio"]
    return TraitPCA(features, columns, np.array([share[c] for c in columns]), components, ratios, used)


def loadings(spark, model: TraitPCA) -> DataFrame:
    rows = [(j + 1, c, float(model.components[j, i]))
            for j in range(len(model.components)) for i, c in enumerate(model.columns)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def explained(spark, model: TraitPCA) -> DataFrame:
    rows = [(j + 1, float(r)) for j, r in enumerate(model.explained)]
    return spark.createDataFrame(rows, "component int, explained_ratio double")


def scores(rows: DataFrame, model: TraitPCA) -> DataFrame:
    """``id, component, score`` per used specimen and component (a projection, no shuffle)."""
    if len(model.components) == 0:
        return rows.sparkSession.createDataFrame([], "id string, component int, score double")
    ind = _indicator(model.features)
    cols = []
    for j, comp in enumerate(model.components):
        lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(zip(model.columns, map(float, comp)))])
        offset = float(np.dot(model.mean, comp))
        total = F.aggregate(F.transform(ind, lambda c: F.element_at(lookup, c)), F.lit(0.0), lambda acc, x: acc + x)
        cols.append(F.struct(F.lit(j + 1).alias("component"), (total - F.lit(offset)).alias("score")))
    return rows.select("id", F.explode(F.array(*cols)).alias("s")).select("id", "s.component", "s.score")
