"""Catalogue layers: raw (bronze) landing, cleaned (silver) rows and catalogue reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import (CLASS_CODES, DICTIONARIES, FALSE_WORDS, TRUE_WORDS, decode,
                               decode_columns, map_values, parse_boolean)
from ..functions.jsonfields import json_string, parse_fields, parsed_ok
from ..functions.names import sanitize_columns

SILVER_COLUMNS = ["id", "class", "cap_shape", "cap_surface", "cap_color", "bruises", "ingestion_date"]


def _date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def stamp_ingestion_date(df: DataFrame, as_of=None) -> DataFrame:
    """Add or replace ``ingestion_date`` with the run date (today when not given)."""
    return df.withColumn("ingestion_date", _date(as_of))


def project_silver(df: DataFrame) -> DataFrame:
    """Keep the silver columns, parsing ``bruises`` into a boolean."""
    return df.select("id", "class", "cap_shape", "cap_surface", "cap_color",
                     parse_boolean(F.col("bruises")).alias("bruises"))


def clean_catalogue(bronze: DataFrame, as_of=None) -> DataFrame:
    """Silver rows from bronze rows: clean names, decode codes, parse bruising, restamp.

    One row per input row; nothing is filtered or deduplicated. Pure projections,
    so the whole job is a single scan-and-write stage.
    """
    df = sanitize_columns(bronze)
    df = decode_columns(df, list(DICTIONARIES))
    return stamp_ingestion_date(project_silver(df), as_of).select(*SILVER_COLUMNS)


def decode_strict(df: DataFrame, default: str = "unknown") -> DataFrame:
    """Decode with one visible default for every miss and forgiving bruise parsing."""
    defaults = {c: default for c in DICTIONARIES}
    return df.select("id", *[decode(c, defaults=defaults).alias(c) for c in DICTIONARIES],
                     parse_boolean(F.col("bruises"), normalize=True).alias("bruises"))


def class_bruise_counts(silver: DataFrame) -> DataFrame:
    """Specimens per decoded class, and how many of them bruise."""
    return (silver.groupBy("class")
            .agg(F.count(F.lit(1)).alias("specimens"),
                 F.count(F.when(F.col("bruises"), 1)).alias("bruising")))


# Raw values each coded column accepts; anything else is reported as unknown.
KNOWN_VALUES = {**{c: list(d) for c, d in DICTIONARIES.items()}, "bruises": list(TRUE_WORDS + FALSE_WORDS)}


def unknown_codes(raw: DataFrame, known: dict[str, list[str]] | None = None) -> DataFrame:
    """Raw values outside each column's dictionary, with their row counts.

    The columns are unpivoted into (column_name, raw_value) pairs in one pass; the
    aggregation is partial per task before the shuffle, so hot values cost nothing extra.
    """
    known = known or KNOWN_VALUES
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"),
                 F.coalesce(F.col(c).cast("string").isin(*vals), F.lit(False)).alias("known"))
        for c, vals in known.items()]))
    return (raw.select(pairs.alias("p")).select("p.*")
            .where(~F.col("known"))
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")))


def edibility_by_trait(silver: DataFrame) -> DataFrame:
    """Per decoded trait value: specimens, edible, poisonous and the poisonous share."""
    traits = ["cap_shape", "cap_surface", "cap_color", "bruises"]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("value")) for t in traits]))
    out = (silver.select("class", pairs.alias("p")).select("class", "p.*")
           .groupBy("trait", "value")
           .agg(F.count(F.lit(1)).alias("specimens"),
                F.count(F.when(F.col("class") == CLASS_CODES["e"], 1)).alias("edible"),
                F.count(F.when(F.col("class") == CLASS_CODES["p"], 1)).alias("poisonous")))
    total = F.col("edible") + F.col("poisonous")
    return out.withColumn("poisonous_share",
                          F.when(total > 0, F.col("poisonous") / total).cast("double"))


def column_names(raw: DataFrame) -> list[tuple[int, str, str]]:
    """(position, source name, clean name) for each column; raises on a collision."""
    from ..functions.names import sanitized_names
    return list(zip(range(1, len(raw.columns) + 1), raw.columns, sanitized_names(raw.columns)))


def fill_gaps(mushrooms: DataFrame, identified: DataFrame, specimens: DataFrame) -> DataFrame:
    """Decoded cap shape and colour of every mushroom, with gaps filled from its specimens, and their sources.

    A gap is a value that is no known code. It takes the word that most of the mushroom's specimens
    have (on a tie the alphabetically first), else ``unknown``. A known code is never overridden.
    ``identified`` has (specimen_id, mushroom_id).
    """
    traits = {"cap_shape": "shape_source", "cap_color": "color_source"}
    fields = parse_fields(F.col("phenotype_data"), list(traits))
    said = (specimens.select(F.col("id").alias("specimen_id"), fields.alias("fields"), "phenotype_data")
            .where(parsed_ok(F.col("fields"), F.col("phenotype_data")))
            .select("specimen_id", *(F.lower(F.trim(json_string(F.col("fields")[t]))).alias(t) for t in traits)))
    words = said.join(identified.select("specimen_id", "mushroom_id"), "specimen_id").select(
        "mushroom_id", F.inline(F.array(*(F.struct(F.lit(t).alias("trait"), F.when(F.col(t).isin(*DICTIONARIES[t].values()), F.col(t)).alias("word"))
                                          for t in traits))))
    counts = words.where("word is not null").groupBy("mushroom_id", "trait", "word").agg((-F.count("*")).alias("fewer"))
    best = counts.groupBy(F.col("mushroom_id").alias("id")).agg(
        *(F.min(F.when(F.col("trait") == t, F.struct("fewer", "word")))["word"].alias(f"{t}_seen") for t in traits))
    known = {t: map_values(t, DICTIONARIES[t], None) for t in traits}
    return mushrooms.select("id", *traits).join(best, "id", "left").select(
        "id", *(F.coalesce(known[t], F.col(f"{t}_seen"), F.lit("unknown")).alias(t) for t in traits),
        *(F.when(known[t].isNotNull(), "catalogue").when(F.col(f"{t}_seen").isNotNull(), "specimens").otherwise("none").alias(source)
          for t, source in traits.items()))
