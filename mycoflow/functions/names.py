"""Column-name cleaning for the silver layer."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_OUTSIDE = re.compile(r"[^a-z0-9]+")
_SINGLE = re.compile(r"[A-Za-z_]")


def sanitize_name(name: str) -> str:
    """Trim, lower-case, turn each run outside ``[a-z0-9]`` into ``_``.

    Only a result that is a single letter or a single ``_`` gets a ``_`` prefix;
    leading digits stay (``"1st"`` stays ``"1st"``, ``"X"`` becomes ``"_x"``).
    """
    cleaned = _OUTSIDE.sub("_", name.strip().lower())
    if _SINGLE.fullmatch(cleaned):
        cleaned = "_" + cleaned
    return cleaned


def sanitized_names(columns: list[str]) -> list[str]:
    """Clean names for ``columns``; raises when two of them coincide."""
    names = [sanitize_name(c) for c in columns]
    seen: dict[str, str] = {}
    for src, dst in zip(columns, names):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both clean to {dst!r}")
        seen[dst] = src
    return names


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its clean name in one projection."""
    return df.toDF(*sanitized_names(df.columns))
