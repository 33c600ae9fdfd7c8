"""Groups of two tables that meet in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mycoflow.session import cut_lineage

PIECES = ["place", "left_piece", "right_piece"]


def paired_pieces(left: DataFrame, right: DataFrame, key: str, limit: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``left_piece`` and ``right_piece``, to be cogrouped by PIECES.

    Rows of one ``place`` meet. Most places are one piece. A place with more than ``limit`` rows on a side
    is cut there by ``key``, and each piece of one side meets each of the other.
    """
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("place").agg(F.ceil(F.count("*") / limit).alias(name)).where(f"{name} > 1")

    many = cut_lineage(count(left, "left_pieces").join(count(right, "right_pieces"), "place", "full"))

    def cut(df: DataFrame, own: str, other: str) -> DataFrame:
        every = F.sequence(F.lit(0), F.coalesce(F.col(f"{other}_pieces"), F.lit(1)).cast("int") - 1)
        return (df.join(many, "place", "left")
                .withColumn(f"{own}_piece", F.pmod(F.xxhash64(key), F.coalesce(F.col(f"{own}_pieces"), F.lit(1))).cast("int"))
                .withColumn(f"{other}_piece", F.explode(every)).drop("left_pieces", "right_pieces"))

    cut_right = cut(right, "right", "left")
    # Columns of their own, in case both tables come from one.
    return cut(left, "left", "right"), cut_right.select(*(F.col(c).alias(c) for c in cut_right.columns))
