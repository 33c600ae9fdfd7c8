"""JSON field access with JSON types kept.

Bodies and documents are parsed with ``from_json`` into a struct whose fields are
``variant``: the parse is strict (a truncated or malformed text yields no fields and sets
a malformed marker), a repeated key counts by its last occurrence, and each value keeps
its JSON type, so ``1`` and ``"1"`` stay apart. Field names come from the caller as data
(a ``StructField`` name), never as a path expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MALFORMED_FIELD = "__malformed_text"

# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON string that holds a plain decimal number, such as "3.57" or "-2" or "1e3".
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_fields(text: Column, keys: list[str]) -> Column:
    """Struct with one variant field per top-level key, plus ``MALFORMED_FIELD``.

    A missing key gives a NULL field; a JSON ``null`` gives a variant null.
    The whole struct is NULL for NULL or empty text.
    """
    schema = T.StructType([T.StructField(k, T.VariantType()) for k in keys]
                          + [T.StructField(MALFORMED_FIELD, T.StringType())])
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": MALFORMED_FIELD, "mode": "PERMISSIVE", **STRICT})


def parsed_ok(parsed: Column, text: Column) -> Column:
    """True when ``text``, parsed by ``parse_fields``, is one JSON object and nothing else.

    The parser stops after the first complete value. What follows it shows once the text stands
    inside a list and inside an object: only a single value fits both.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_:string>>", STRICT)
    inside = F.from_json(F.concat(F.lit('{"b":'), text, F.lit("}")), "struct<b:struct<_:string>>", STRICT)
    return (parsed.isNotNull() & parsed.getField(MALFORMED_FIELD).isNull()
            & (F.size(alone) == 1) & F.get(alone, 0).isNotNull() & inside["b"].isNotNull())


def json_type(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, array or object (NULL if absent)."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(t == "STRING", "string")
            .when(t == "VOID", "null")
            .when(t == "BOOLEAN", "boolean")
            .when(t.startswith("ARRAY"), "array")
            .when(t.startswith("OBJECT"), "object")
            .otherwise("number"))


def is_json_string(v: Column) -> Column:
    """True when the variant holds a JSON string (false when absent)."""
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def json_string(v: Column) -> Column:
    """The string value of a variant holding a JSON string, else NULL."""
    return F.when(is_json_string(v), F.variant_get(v, "$", "string"))


def json_number(v: Column, what: str = "value") -> Column:
    """A JSON number, or a string holding a decimal number, as a double.

    JSON null or a missing key gives NULL. Any other value (other text, a boolean, an
    array or an object) raises an error, so a job fails instead of returning wrong rows.
    """
    t = json_type(v)
    s = F.variant_get(v, "$", "string")
    bad = F.raise_error(F.concat(F.lit(f"{what} is not a number: "), F.to_json(v)))
    return (F.when(v.isNull() | (t == "null"), F.lit(None).cast("double"))
            .when(t == "number", F.variant_get(v, "$", "double"))
            .when((t == "string") & s.rlike(DECIMAL_TEXT), s.cast("double"))
            .otherwise(bad.cast("double")))


def last_entries(text: Column) -> Column:
    """Array of (key, value) structs for the top-level keys of a JSON object text.

    Each key appears once, holding its last occurrence; NULL when the text is not an
    object.
    """
    m = F.from_json(text, T.MapType(T.StringType(), T.VariantType()))
    entries = F.map_entries(m)
    return F.transform(
        F.array_distinct(F.map_keys(m)),
        lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1))


def json_number_field(text: Column, key: str) -> Column:
    """Top-level ``key`` of a JSON object text as a double (see ``json_number``).

    NULL text gives NULL; text that is not one JSON object raises an error.
    """
    parsed = parse_fields(text, [key])
    bad = F.raise_error(F.concat(F.lit("not a JSON object: "), text)).cast("double")
    return (F.when(text.isNull(), F.lit(None).cast("double"))
            .when(F.coalesce(parsed_ok(parsed, text), F.lit(False)), json_number(parsed.getField(key), key)).otherwise(bad))


def json_string_field(text: Column, key: str) -> Column:
    """Top-level ``key`` of a JSON object text when it holds a JSON string, else NULL."""
    return json_string(parse_fields(text, [key]).getField(key))
