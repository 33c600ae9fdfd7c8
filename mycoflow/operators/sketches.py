"""Distinct callers per day from mergeable sketches, and the most frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..session import cut_lineage


def daily_distinct(df: DataFrame, ts: str, key: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``key`` values per UTC day.

    Each task keeps a fixed-size sketch per day and the sketches merge, so a day with
    billions of calls costs the same memory as a quiet one. Retried rows repeat a value
    and do not change the estimate.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(utc_date(F.col(ts)).alias("day"))
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias(name)))


def heavy_hitters(df: DataFrame, key: str, name: str, threshold: float = 0.0075) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with their share.

    A grouped count with partial aggregation: a very frequent key costs one row per task.
    """
    counts = cut_lineage(df.groupBy(key).agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1
    return (counts.where(F.col(key).isNotNull()).select(key, (F.col("n") / F.lit(float(total))).alias(name))
            .where(F.col(name) >= threshold))
