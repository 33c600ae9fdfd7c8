"""Edibility classifier over the raw coded catalogue (MLlib pipeline).

Each raw trait column is indexed (NULL and unseen codes get their own level) and one-hot
encoded, and a multinomial naive Bayes model learns ``P(poisonous)``. Fitting takes two
passes over the training rows, both distributed aggregations: one indexes the levels of
all columns at once, one counts levels per class. Scoring is a projection. (An
iterative model such as logistic regression needs a pass per iteration and scored the
same on held-out rows.)
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("cap_shape", "cap_surface", "cap_color", "bruises", "season", "gill_color", "odor", "habitat")
_MISSING = "\u0000missing"


def labelled(raw: DataFrame) -> DataFrame:
    """Rows whose raw class is exactly ``e`` or ``p``, with ``label`` 1.0 for poisonous."""
    return (raw.where(F.col("class").isin("e", "p"))
            .withColumn("label", (F.col("class") == "p").cast("double")))


def is_held_out(id_col: F.Column) -> F.Column:
    """Held-out rows: ids ending in the hexadecimal digit 0, 1, 2 or 3 (about a quarter)."""
    return F.coalesce(F.substring(id_col, -1, 1).isin("0", "1", "2", "3"), F.lit(False))


def _prepare(df: DataFrame, features) -> DataFrame:
    # Levels are prefixed so that an empty code is a named level too.
    return df.withColumns({f"{f}_raw": F.coalesce(F.concat(F.lit("v:"), F.col(f).cast("string")), F.lit(_MISSING))
                           for f in features})


def fit(train: DataFrame, features=FEATURES, smoothing: float = 1.0) -> PipelineModel:
    stages = [StringIndexer(inputCols=[f"{f}_raw" for f in features], outputCols=[f"{f}_idx" for f in features],
                            handleInvalid="keep", stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=[f"{f}_idx" for f in features],
                            outputCols=[f"{f}_vec" for f in features], handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{f}_vec" for f in features], outputCol="features"),
              NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing)]
    return Pipeline(stages=stages).fit(_prepare(train, features))


def score(model: PipelineModel, rows: DataFrame, features=FEATURES) -> DataFrame:
    """``id, predicted, p_poisonous`` per row."""
    scored = model.transform(_prepare(rows, features))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("id", F.when(p >= 0.5, "poisonous").otherwise("edible").alias("predicted"),
                         p.alias("p_poisonous"))


def train_and_score(raw: DataFrame, features=FEATURES) -> DataFrame:
    """Fit on labelled rows that are not held out; score the labelled held-out rows."""
    lab = labelled(raw)
    train = lab.where(~is_held_out(F.col("id")))
    labels = [r["label"] for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        # One class is all there is to predict; without any, both are equally likely.
        p = F.lit(labels[0] if labels else 0.5)
        return lab.where(is_held_out(F.col("id"))).select(
            "id", F.when(p >= 0.5, "poisonous").otherwise("edible").alias("predicted"), p.alias("p_poisonous"))
    model = fit(train, features)
    return score(model, lab.where(is_held_out(F.col("id"))), features)
