"""Identifier helpers: UUID text checks and stable generated ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical UUID text: 32 hex digits grouped 8-4-4-4-12, either letter case.
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"


def is_uuid(col: Column) -> Column:
    """True when ``col`` is UUID text; false for anything else, NULL included."""
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def stable_uuid(kind: str, *cols: Column) -> Column:
    """A lower-case UUID-shaped id derived from ``kind`` and key columns.

    The same request always gets the same id, so rerunning a job reproduces the ids
    and the history rows stay attached to their recommendation.
    """
    h = F.md5(F.concat_ws("\u0001", F.lit(kind), *[c.cast("string") for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


#: Lower-case UUID text, the form that ids are generated in.
_PLAIN_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def packed_id(text: Column) -> Column:
    """An id in 16 bytes when it is a lower-case UUID, else in its text's bytes after 17 others.

    Different ids stay different, so packed ids join and group like the texts, in half the space.
    """
    return F.when(text.rlike(_PLAIN_UUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(
        F.concat(F.lit("\u0001" * 17).cast("binary"), text.cast("binary")))


def unpacked_id(packed: Column) -> Column:
    """The text of a packed id."""
    digits = F.lower(F.hex(packed))
    parts = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(F.length(packed) == 16, F.concat_ws("-", *parts)).otherwise(
        F.substring(packed, 18, 2 ** 31 - 1).cast("string"))
