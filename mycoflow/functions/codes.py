"""Letter-code dictionaries of the catalogue and their decoders."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code -> name dictionaries the silver layer decodes with (exact, case-sensitive match).
CLASS_CODES = {"e": "edible", "p": "poisonous"}
CAP_SHAPE_CODES = {"b": "bell", "c": "conical", "x": "convex", "f": "flat", "k": "knobbed", "s": "sunken"}
CAP_SURFACE_CODES = {"f": "fibrous", "g": "grooves", "y": "scaly", "s": "smooth"}
CAP_COLOR_CODES = {"n": "brown", "b": "buff", "c": "cinnamon", "g": "gray", "r": "green", "p": "pink",
                   "u": "purple", "e": "red", "w": "white", "y": "yellow", "o": "orange", "k": "black",
                   "l": "light_brown"}

# Value a miss (unknown code, empty text or NULL) decodes to in the silver layer.
SILVER_DEFAULTS = {"class": "unknown", "cap_shape": "bell", "cap_surface": "grooves", "cap_color": "unknown"}

# Raw spellings that mean "bruises"; every other value means it does not.
TRUE_WORDS = ("t", "true", "yes", "1", "y")
# Raw spellings that mean "does not bruise" (used to report values that are neither).
FALSE_WORDS = ("f", "false", "no", "0", "n")

DICTIONARIES = {"class": CLASS_CODES, "cap_shape": CAP_SHAPE_CODES,
                "cap_surface": CAP_SURFACE_CODES, "cap_color": CAP_COLOR_CODES}


def map_values(col: Column | str, mapping: dict[str, str], default: str | None) -> Column:
    """Decode ``col`` through ``mapping``; a miss or NULL gives ``default``."""
    col = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, col.cast("string")), F.lit(default))


def decode(column: str, col: Column | None = None, default: str | None = None,
           defaults: dict[str, str] | None = None) -> Column:
    """Decoder of one catalogue column by name, with the silver default unless overridden."""
    defaults = defaults or SILVER_DEFAULTS
    d = default if default is not None else defaults[column]
    return map_values(col if col is not None else F.col(column), DICTIONARIES[column], d)


def parse_boolean(col: Column | str, normalize: bool = False) -> Column:
    """True exactly for ``t true yes 1 y``; anything else, NULL included, is false.

    With ``normalize`` the value is trimmed and lower-cased first, so ``" T"`` is true.
    """
    col = F.col(col) if isinstance(col, str) else col
    text = col.cast("string")
    if normalize:
        text = F.lower(F.trim(text))
    return F.coalesce(text.isin(*TRUE_WORDS), F.lit(False))


def decode_columns(df, columns: list[str], defaults: dict[str, str] | None = None):
    """Apply each named column's decoder in one projection; names without one are skipped."""
    todo = {c: decode(c, defaults=defaults) for c in columns if c in DICTIONARIES and c in df.columns}
    return df.withColumns(todo) if todo else df


def map_column(df, column: str, mapping: dict[str, str], default: str | None):
    """Decode ``column`` of ``df`` in place through ``mapping`` (miss or NULL -> ``default``)."""
    return df.withColumn(column, map_values(F.col(column), mapping, default))


def decode_class(df, default: str = SILVER_DEFAULTS["class"]):
    """``class``: e edible, p poisonous, otherwise ``default``."""
    return map_column(df, "class", CLASS_CODES, default)


def decode_cap_shape(df, default: str = SILVER_DEFAULTS["cap_shape"]):
    """``cap_shape`` decoded; unknown codes become ``default`` (bell, as the silver layer does)."""
    return map_column(df, "cap_shape", CAP_SHAPE_CODES, default)


def decode_cap_surface(df, default: str = SILVER_DEFAULTS["cap_surface"]):
    """``cap_surface`` decoded; unknown codes become ``default`` (grooves, as the silver layer does)."""
    return map_column(df, "cap_surface", CAP_SURFACE_CODES, default)


def decode_cap_color(df, default: str = SILVER_DEFAULTS["cap_color"]):
    """``cap_color`` decoded; unknown codes become ``default``."""
    return map_column(df, "cap_color", CAP_COLOR_CODES, default)
