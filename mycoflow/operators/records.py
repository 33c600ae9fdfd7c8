"""Public JSON shapes of catalogue, user, recommendation and history rows.

``to_json`` is told to keep NULL fields, so every key is present (as ``null`` when the
value is NULL). These are projections: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.statuses import status_tag

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _doc(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    doc = F.to_json(F.struct(*[F.col(src).cast("string").alias(key) for key, src in fields]), _KEEP_NULLS)
    return df.select(F.col("id"), doc.alias("doc"))


def mushroom_docs(mushroom: DataFrame) -> DataFrame:
    """``{id, class, capShape, capSurface, capColor, season}`` with raw values."""
    return _doc(mushroom, [("id", "id"), ("class", "class"), ("capShape", "cap_shape"),
                           ("capSurface", "cap_surface"), ("capColor", "cap_color"), ("season", "season")])


def user_docs(users: DataFrame) -> DataFrame:
    """``{id, username, email}``; the password hash never leaves."""
    return _doc(users, [("id", "id"), ("username", "user_name"), ("email", "email")])


def recommendation_docs(recs: DataFrame) -> DataFrame:
    """``{id, fromUserId, toUserId, mushroomId, status, note}`` as stored."""
    return _doc(recs, [("id", "id"), ("fromUserId", "from_user_id"), ("toUserId", "to_user_id"),
                       ("mushroomId", "mushroom_id"), ("status", "status"), ("note", "note")])


def history_docs(history: DataFrame) -> DataFrame:
    """``{id, recommendationId, status}``."""
    return _doc(history, [("id", "id"), ("recommendationId", "recommendation_id"), ("status", "status")])


def recommendation_responses(recs: DataFrame) -> DataFrame:
    """The response shape: keyed ``recommendationId``, status as ``{"tag", "contents"}``."""
    doc = F.to_json(F.struct(
        F.col("id").alias("recommendationId"), F.col("from_user_id").alias("fromUserId"),
        F.col("to_user_id").alias("toUserId"), F.col("mushroom_id").alias("mushroomId"),
        status_tag(F.col("status")).alias("status"), F.col("note").alias("note")), _KEEP_NULLS)
    return recs.select("id", doc.alias("doc"))


# Public JSON shapes by name.
SHAPES = {"mushroom": mushroom_docs, "user": user_docs, "recommendation": recommendation_docs,
          "history": history_docs, "recommendation_response": recommendation_responses}


def to_json_records(df: DataFrame, shape: str) -> DataFrame:
    """``id, doc`` with each row rendered in the named public JSON shape."""
    if shape not in SHAPES:
        raise ValueError(f"unknown shape {shape!r}; one of {sorted(SHAPES)}")
    return SHAPES[shape](df)
