"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` for text keys (or packed ones) that are often missing in ``left``.

    A NULL key matches nothing, yet an outer join would send all rows without one to the same
    task. Each gets a key of its own here, which no real key equals, so that they spread.
    """
    own = F.concat(F.lit("\u0000" * 17), F.monotonically_increasing_id().cast("string")).cast(left.schema[key].dataType)
    return (left.withColumn("_key", F.coalesce(F.col(key), own))
            .join(right.withColumnRenamed(key, "_key"), "_key", "left").drop("_key"))
