"""Constraint audit: rows of the operational tables that break a declared rule.

The rules that concern one row are all checked in one pass over its table; each key takes a
grouped count and each reference an anti-join. Their results are unioned. Foreign keys are checked with ``left_anti`` equi-joins (NULL passes), never row by row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class TableRules:
    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    primary_key: str | None = "id"
    unique: list[str] = field(default_factory=list)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)  # column -> (table, column)
    different: list[tuple[str, str]] = field(default_factory=list)          # CHECK (a <> b)


# Declared constraints of the service's tables.
DEFAULT_RULES = {
    "users": TableRules(not_null=["id", "user_name", "email", "password"], max_length={"password": 255},
                        unique=["email"]),
    "recommendations": TableRules(
        not_null=["id", "from_user_id", "mushroom_id", "status", "created_at", "updated_at"],
        max_length={"status": 20},
        foreign_keys={"from_user_id": ("users", "id"), "to_user_id": ("users", "id")},
        different=[("from_user_id", "to_user_id")]),
    "events_recommendation": TableRules(
        not_null=["id", "recommendation_id", "status", "created_at"], max_length={"status": 20},
        foreign_keys={"recommendation_id": ("recommendations", "id")}),
}


def _hit(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _row_rules(df: DataFrame, table: str, r: TableRules) -> DataFrame:
    """Violations that show in a single row, found in one scan."""
    broken = [(F.col(c).isNull(), "not_null", c) for c in r.not_null]
    broken += [(F.char_length(F.col(c)) > n, "length", c) for c, n in r.max_length.items()]
    broken += [(F.col(a) == F.col(b), "check", a) for a, b in r.different]
    found = F.array_compact(F.array(*(F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
                                      for bad, rule, c in broken)))
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
                     F.explode(found).alias("v")).select("table_name", "row_id", "v.rule", "v.column_name")


def audit(tables: dict[str, DataFrame], rules: dict[str, TableRules] | None = None) -> DataFrame:
    """``table_name, row_id, rule, column_name`` for every violation, each listed once."""
    rules = rules or DEFAULT_RULES
    parts = []
    for name, r in rules.items():
        df = tables[name]
        if r.not_null or r.max_length or r.different:
            parts.append(_row_rules(df, name, r))
        if r.primary_key:
            k = r.primary_key
            dup = df.groupBy(k).count().where(F.col("count") >= 2).select(k)
            parts.append(_hit(df.join(dup, k, "left_semi"), name, "primary_key", k))
        for c in r.unique:
            dup = df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") >= 2).select(c)
            parts.append(_hit(df.join(dup, c, "left_semi"), name, "unique", c))
        for c, (parent, pc) in r.foreign_keys.items():
            keys = tables[parent].select(F.col(pc).alias(c)).where(F.col(c).isNotNull()).distinct()
            orphans = df.where(F.col(c).isNotNull()).join(keys, c, "left_anti")
            parts.append(_hit(orphans, name, "foreign_key", c))
    return reduce(DataFrame.unionByName, parts).distinct()
