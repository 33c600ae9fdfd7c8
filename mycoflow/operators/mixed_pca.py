"""Principal components over plain columns, text traits and numeric traits together.

Every used row becomes a sparse vector: one entry of 1 for each text feature's level, and the
value itself, less its mean, for a number. Spark sums the products of all pairs of entries,
which gives the covariance matrix as a table of the pairs that occur. A small matrix is
decomposed on the driver. A larger one never leaves the cluster: a block Krylov method
multiplies the table with a few vectors at a time, and only matrices as small as the number of
these vectors reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsonfields import json_string, json_type, parse_fields
from ..session import cut_lineage

#: Pairs of matrix columns that the driver takes at most.
DENSE_PAIRS = 250_000
#: Vectors multiplied at a time beyond the wanted components, and multiplications before a restart.
EXTRA, STEPS = 4, 7
#: A component is accepted once its residual is this small against the largest eigenvalue.
TOLERANCE = 1e-10
RESULT = "component int, feature string, loading double, explained_ratio double"


def feature_rows(specimens: DataFrame, features: list[str], numbers: tuple[str, ...] = (),
                 document: str = "phenotype_data") -> DataFrame:
    """One column per feature (string or double), for the rows that have all of them.

    A feature is a column of the table, or else a top-level key of the JSON ``document``. A key
    counts only where it holds a JSON string, or a JSON number if it is among ``numbers``.
    """
    keys = [f for f in features if f not in specimens.columns]
    parsed = parse_fields(F.col(document), keys) if keys else None

    def value(name: str) -> Column:
        if name in keys:
            field = parsed.getField(name)
            if name in numbers:
                return F.when(json_type(field) == "number", F.variant_get(field, "$", "double"))
            return json_string(field)
        kind = specimens.schema[name].dataType
        column = F.col(f"`{name}`")
        return F.nanvl(column.cast("double"), F.lit(None)) if isinstance(kind, T.NumericType) else column.cast("string")

    return specimens.select(*(value(f).alias(f) for f in features)).dropna()


def _entries(rows: DataFrame, features: list[str]) -> DataFrame:
    """Each row as ``e``, its entries (rank of the feature, column name, value); the first is a constant 1."""
    numeric = [f for f in features if isinstance(rows.schema[f].dataType, T.DoubleType)]
    mean = rows.agg(*(F.avg(f"`{f}`") for f in numeric)).first() if numeric else []
    shift = {f: m or 0.0 for f, m in zip(numeric, mean)}

    def entry(rank: int, name: str) -> Column:
        column = F.col(f"`{name}`")
        level = F.lit(name) if name in shift else F.concat(F.lit(name + "="), column)
        value = column - shift[name] if name in shift else F.lit(1.0)
        return F.struct(F.lit(rank).alias("f"), level.alias("c"), value.alias("v"))

    constant = F.struct(F.lit(-1).alias("f"), F.lit("").alias("c"), F.lit(1.0).alias("v"))
    return rows.select(F.array(constant, *(entry(i, f) for i, f in enumerate(features))).alias("e"))


def cross_products(rows: DataFrame, features: list[str]) -> DataFrame:
    """(fa, a, fb, b, s): the sum of products of each pair of matrix columns that occur together."""
    pairs = _entries(rows, features).select(F.explode("e").alias("x"), "e").select("x", F.explode("e").alias("y"))
    return (pairs.groupBy(F.col("x.f").alias("fa"), F.col("x.c").alias("a"), F.col("y.f").alias("fb"), F.col("y.c").alias("b"))
            .agg(F.sum(F.col("x.v") * F.col("y.v")).alias("s")))


def _signed(vector: np.ndarray) -> np.ndarray:
    size = np.abs(vector)
    return -vector if vector[int(np.argmax(size >= size.max() - 1e-12))] < 0 else vector


def _dense(pairs: list, k: int) -> list[tuple]:
    """Result rows from all pairs of a small matrix."""
    columns = sorted({(p["fa"], p["a"]) for p in pairs}, key=lambda c: (c[0], c[1].encode("utf-8", "surrogatepass")))
    place = {c: i for i, c in enumerate(columns)}
    s = np.zeros((len(columns), len(columns)))
    for p in pairs:
        s[place[p["fa"], p["a"]], place[p["fb"], p["b"]]] = p["s"]
    n = s[0, 0] if len(s) else 0
    if n < 2:
        return []
    covariance = (s[1:, 1:] - np.outer(s[0, 1:], s[0, 1:]) / n) / (n - 1)
    values, vectors = np.linalg.eigh(covariance)
    total = np.trace(covariance)
    return [(j + 1, name, float(x), float(max(values[-1 - j], 0) / total) if total > 0 else 0.0)
            for j in range(min(k, len(values)))
            for (_, name), x in zip(columns[1:], _signed(vectors[:, -1 - j]))]


def _matrix(lists) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def _gram(table: DataFrame, last: int) -> np.ndarray:
    """Products of all vectors in ``v`` with the ``last`` of them, summed over the cluster."""
    def run(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("v"))
                total = total + x.T @ x[:, -last:]
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(total.size), pa.int32()), "s": pa.array(total.ravel())})

    sums = table.select("v").mapInArrow(run, "i int, s double").groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").collect()
    return np.array([r["s"] for r in sums]).reshape(-1, last)


def _times(table: DataFrame, change: np.ndarray) -> DataFrame:
    """``table`` with its vectors combined by the matrix ``change``."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.ascontiguousarray(_matrix(batch.column("v")) @ change)
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
                lists = pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("f", "c", "mean")), lists], names=["f", "c", "mean", "v"])

    return table.select("f", "c", "mean", "v").mapInArrow(run, "f int, c string, mean double, v array<double>")


def _inverse_root(gram: np.ndarray, scale: float) -> np.ndarray:
    """Makes vectors of this Gram matrix orthonormal; directions that vanish against ``scale`` become zero."""
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    kept = values > scale * 1e-24
    return vectors * np.where(kept, 1 / np.sqrt(np.where(kept, values, 1)), 0)


def _distributed(products: DataFrame, n: float, k: int) -> DataFrame:
    """Leading components of a matrix that stays a table."""
    width = k + EXTRA
    bias = F.col("fb") == -1
    levels = products.where((F.col("fa") >= 0) & bias).select(F.col("fa").alias("f"), F.col("a").alias("c"), (F.col("s") / n).alias("mean"))
    diagonal = products.where((F.col("fa") >= 0) & (F.col("fa") == F.col("fb")) & (F.col("a") == F.col("b")))
    trace = (diagonal.agg(F.sum("s")).first()[0] - n * levels.agg(F.sum(F.col("mean") ** 2)).first()[0]) / (n - 1)
    start = F.array(*(F.xxhash64("f", "c", F.lit(i)) / F.lit(2.0 ** 63) for i in range(width)))
    state = cut_lineage(levels.withColumn("v", start))
    inner = products.where((F.col("fa") >= 0) & (F.col("fb") >= 0))

    def product(vectors: DataFrame) -> DataFrame:
        """The covariance matrix times the last vectors of the table, joined to it."""
        v = vectors.select(F.col("f").alias("fb"), F.col("c").alias("b"), "mean", F.slice("v", -width, width).alias("w"))
        centre = v.agg(*(F.sum(F.col("mean") * F.col("w")[i]) for i in range(width))).first()
        sums = (inner.join(v, ["fb", "b"]).groupBy(F.col("fa").alias("f"), F.col("a").alias("c"))
                .agg(F.array(*(F.sum(F.col("s") * F.col("w")[i]) for i in range(width))).alias("w")))
        new = F.array(*((F.col("w")[i] - n * F.col("mean") * centre[i]) / (n - 1) for i in range(width)))
        return cut_lineage(vectors.join(sums, ["f", "c"]).select("f", "c", "mean", F.concat("v", new).alias("v")))

    while True:
        for _ in range(2):
            gram = _gram(state, width)
            state = _times(state, _inverse_root(gram, np.trace(gram)))
        state = cut_lineage(state)
        reduced = np.zeros((STEPS * width, STEPS * width))
        for step in range(STEPS):
            state = product(state)
            size = (step + 1) * width
            gram = _gram(state, width)
            reduced[:size, size - width:size] = gram[:size]
            scale = np.trace(gram[size:])
            for _ in range(2):  # the second pass removes what rounding left of the first
                change = np.eye(size + width)
                change[:size, size:] = -gram[:size]
                state = _times(state, change)
                gram = _gram(state, width)
            rest = gram[size:]
            change = np.eye(size + width)
            change[size:, size:] = _inverse_root(rest, scale)
            state = _times(state, change)
        upper = np.triu(reduced)
        values, vectors = np.linalg.eigh(upper + np.triu(upper, 1).T)
        best = vectors[:, ::-1][:, :width]
        tail = best[-width:, :k]
        residual = np.sqrt(np.maximum(np.einsum("ij,ik,kj->j", tail, rest, tail), 0))
        state = cut_lineage(_times(state, np.vstack([best, np.zeros((width, width))])))
        if (residual <= TOLERANCE * max(values[-1], 1e-300)).all():
            break
    ratio = F.element_at(F.array(*(F.lit(float(max(x, 0) / trace)) for x in values[::-1][:k])), F.col("component"))
    long = state.select("f", "c", F.posexplode(F.slice("v", 1, k)).alias("j", "loading")).withColumn("component", F.col("j") + 1)
    first = F.min(F.struct(-F.round(F.abs("loading"), 10), "f", "c", F.signum("loading").alias("sign")))["sign"]
    sign = long.groupBy("component").agg(first.alias("sign"))
    return (long.join(sign, "component")
            .select("component", F.col("c").alias("feature"), (F.col("loading") * F.col("sign")).alias("loading"), ratio.alias("explained_ratio")))


def principal_components(rows: DataFrame, features: list[str], k: int = 2) -> DataFrame:
    """(component, feature, loading, explained_ratio) of the ``k`` leading components of ``rows``.

    ``rows`` has one column per feature (see ``feature_rows``): text is one-hot encoded with every
    level kept, numbers enter as they are. Columns are centred, not scaled. The largest loading of a
    component (the first on a tie) is positive. Fewer than two rows give no components.
    """
    products = cut_lineage(cross_products(rows, features))
    pairs = products.limit(DENSE_PAIRS + 1).collect()
    if len(pairs) <= DENSE_PAIRS:
        return rows.sparkSession.createDataFrame(_dense(pairs, k), RESULT)
    return _distributed(products, products.where("fa = -1 and fb = -1").first()["s"], k)
