"""Offset/limit paging in ascending key order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts at most for a page, besides the page itself.
RANGE_ROWS = 100_000


def page(df: DataFrame, key: str = "id", limit: int = 10, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` ordered by lower-case ``key``.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its best
    ``offset + limit`` rows, so no full sort or shuffle of the table happens. For a deep offset,
    rows are first counted by the beginnings of their keys, one character more each time, until
    the range of keys that holds the page is small; only that range is sorted.
    """
    if limit is None or offset is None or int(limit) < 0 or int(offset) < 0:
        raise ValueError("limit and offset must be non-negative whole numbers")
    limit, offset = int(limit), int(offset)
    folded = F.lower(F.col(key).cast("string"))
    if offset > RANGE_ROWS and limit:
        start, before = _locate(df, folded, offset)
        end, _ = _locate(df, folded, offset + limit - 1)
        if start is not None:
            df = df.where(F.substr(folded, F.lit(1), F.lit(len(start))) >= start)
        if end is not None:
            inside = F.substr(folded, F.lit(1), F.lit(len(end))) <= end
            df = df.where(inside if start is not None else inside | folded.isNull())
        offset -= before
    return df.orderBy(folded, F.col(key)).offset(offset).limit(limit)


def _locate(df: DataFrame, key: Column, position: int) -> tuple[str | None, int]:
    """The beginning of the key at ``position``, and how many rows sort before all keys with it.

    None stands for the start of the table (missing keys sort first) or for its end. Keys that
    begin alike are counted further only while they are more than RANGE_ROWS.
    """
    start, before = "", 0
    while True:
        head = F.substr(key, F.lit(1), F.lit(len(start) + 1))
        inside = df.where(key.startswith(start)) if start else df
        counts = inside.groupBy(head.alias("head")).agg(F.count("*").alias("n")).orderBy("head").collect()
        for row in counts:
            if position < before + row["n"]:
                break
            before += row["n"]
        else:
            return None, 0
        if row["head"] is None:
            return None, 0
        if row["n"] <= RANGE_ROWS or row["head"] == start:
            return row["head"], before
        start = row["head"]
