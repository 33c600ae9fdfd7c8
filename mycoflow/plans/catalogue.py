"""Catalogue jobs: bronze landing, silver publishing, previews and catalogue reports."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import catalogue as cat
from ..operators.paging import page
from ..operators.records import mushroom_docs
from ..session import fresh_path, input_key, job_path
from ..sources import (plan_key_ranges, preview_table, publish_table, read_jdbc, read_snapshot, read_table, write_snapshot,
                       write_text_records)

SILVER_TABLE = "silver.mushrooms"
FILLED_TABLE = "silver.mushroom_caps"


def run_date(as_of=None) -> _dt.date:
    """The run date: the given one, else today's UTC date (fixed once per job)."""
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    return _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def silver_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Silver rows computed straight from the catalogue (no tables written)."""
    return cat.clean_catalogue(read_table(spark, data_dir, "mushroom"), run_date(as_of))


def bronze_schema(source: DataFrame) -> T.StructType:
    """Schema of the bronze folder: the source's columns plus ``ingestion_date``."""
    return T.StructType(list(source.schema.fields) + [T.StructField("ingestion_date", T.DateType())])


def load_bronze(source: DataFrame, path: str, as_of=None) -> DataFrame:
    """Land ``source`` unchanged plus ``ingestion_date``; replace the folder; read it back."""
    write_snapshot(cat.stamp_ingestion_date(source, run_date(as_of)), path, "ingestion_date")
    return read_snapshot(source.sparkSession, path, bronze_schema(source)).select(*source.columns, "ingestion_date")


def load_silver(spark: SparkSession, bronze_path: str, table: str = SILVER_TABLE, as_of=None,
                location: str | None = None, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Clean the bronze folder and replace the partitioned catalog table with the result.

    Pass the bronze ``schema`` when the folder may be empty (nothing to infer it from).
    """
    bronze = read_snapshot(spark, bronze_path, schema)
    silver = cat.clean_catalogue(bronze, run_date(as_of))
    return publish_table(silver, table, "ingestion_date", fmt=fmt, location=location) \
        .select(*cat.SILVER_COLUMNS)


def run_pipeline(spark: SparkSession, source: DataFrame, bronze_path: str, table: str = SILVER_TABLE,
                 as_of=None, location: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Full refresh: bronze, then silver from exactly that folder, with one run date."""
    d = run_date(as_of)
    load_bronze(source, bronze_path, d)
    return load_silver(spark, bronze_path, table, d, location, fmt, bronze_schema(source))


@dataclass
class PipelineConfig:
    """Where a catalogue refresh reads from and writes to.

    The source is a JDBC table (``jdbc_url``, ``source_table``, ``jdbc_properties`` with
    the caller's credentials) or a Parquet path (``source_path``). A JDBC table is read over
    ``jdbc_connections`` connections, by ranges of ``jdbc_key`` (SQL of the database) that are
    planned from the table; ``jdbc_predicates`` gives the ranges by hand.
    """
    bronze_path: str
    silver_table: str = SILVER_TABLE
    warehouse: str | None = None
    source_path: str | None = None
    jdbc_url: str | None = None
    source_table: str = "mushroom"
    jdbc_properties: dict = field(default_factory=dict)
    jdbc_predicates: list | None = None
    jdbc_key: str | None = '"id"'
    jdbc_connections: int = 8
    table_format: str = "parquet"
    as_of: object = None


def refresh_from_config(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Full refresh driven by a config: read the source, land bronze, publish silver."""
    if config.jdbc_url:
        ranges = config.jdbc_predicates or config.jdbc_key and plan_key_ranges(
            spark, config.jdbc_url, config.source_table, config.jdbc_key, config.jdbc_connections, config.jdbc_properties)
        source = read_jdbc(spark, config.jdbc_url, config.source_table, config.jdbc_properties, predicates=ranges)
    elif config.source_path:
        source = spark.read.parquet(config.source_path)
    else:
        raise ValueError("the config names no source")
    return run_pipeline(spark, source, config.bronze_path, config.silver_table, config.as_of,
                        location=config.warehouse, fmt=config.table_format)


def bronze_ingest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Land the whole raw catalogue as a date-partitioned Parquet folder."""
    return load_bronze(read_table(spark, data_dir, "mushroom", declared=False),
                       job_path(spark, "catalogue", "bronze", input_key(data_dir)), as_of)


def catalogue_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Bronze then silver, one run date, one bronze location; safe to rerun."""
    return run_pipeline(spark, read_table(spark, data_dir, "mushroom", declared=False),
                        job_path(spark, "catalogue", "bronze", input_key(data_dir)), SILVER_TABLE, as_of,
                        location=job_path(spark, "warehouse"))


def silver_publish(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Publish the silver catalog table from the bronze folder (landing it first)."""
    return catalogue_refresh(spark, data_dir, as_of)


def silver_preview(spark: SparkSession, data_dir: str, n: int = 100, as_of=None) -> DataFrame:
    """Up to ``n`` arbitrary rows of the published silver table."""
    catalogue_refresh(spark, data_dir, as_of)
    return preview_table(spark, SILVER_TABLE, n).select(*cat.SILVER_COLUMNS)


def catalogue_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cap shapes and colours with the catalogue's gaps filled from identified specimens."""
    filled = cat.fill_gaps(*(read_table(spark, data_dir, t) for t in ("mushroom", "specimen_identifications", "specimens")))
    return publish_table(filled, FILLED_TABLE, location=job_path(spark, "warehouse"))


def column_name_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw catalogue column with its clean silver name (fails on a collision)."""
    rows = cat.column_names(read_table(spark, data_dir, "mushroom", declared=False))
    return spark.createDataFrame(rows, "position int, source_name string, clean_name string")


def class_bruise_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Specimens per decoded class and how many of them bruise."""
    return cat.class_bruise_counts(silver_rows(spark, data_dir, as_of))


def trait_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode with ``unknown`` for every miss and forgiving bruise parsing."""
    return cat.decode_strict(read_table(spark, data_dir, "mushroom"))


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw codes the decoders do not recognise, with their frequency."""
    return cat.unknown_codes(read_table(spark, data_dir, "mushroom"))


def edibility_by_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoded trait value: specimens and the poisonous share among classified ones."""
    return cat.edibility_by_trait(silver_rows(spark, data_dir))


def mushroom_page(spark: SparkSession, data_dir: str, limit: int = 10, offset: int = 0) -> DataFrame:
    """One page of the raw catalogue by ascending id."""
    raw = read_table(spark, data_dir, "mushroom").select(
        "id", "class", "cap_shape", "cap_surface", "cap_color", "season")
    return page(raw, "id", limit, offset)


def mushroom_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row in its public JSON shape, written as text records."""
    docs = mushroom_docs(read_table(spark, data_dir, "mushroom"))
    back = write_text_records(docs, "doc", fresh_path(spark, "exports", "mushroom_json"))
    return back.select(F.get_json_object("doc", "$.id").alias("id"), "doc")


def edibility_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn edible vs poisonous from raw traits; score the held-out quarter of the catalogue."""
    from ..operators.classifier import train_and_score
    return train_and_score(read_table(spark, data_dir, "mushroom"))


# Expected-result SQL (DuckDB dialect) over the raw tables; the tests compare the jobs above with it.

CLASS_BRUISE_COUNTS_SQL = """
SELECT CASE class WHEN 'e' THEN 'edible' WHEN 'p' THEN 'poisonous' ELSE 'unknown' END AS class,
       count(*) AS specimens,
       count(*) FILTER (WHERE bruises IN ('t', 'true', 'yes', '1', 'y')) AS bruising
FROM mushroom
GROUP BY 1
"""

TRAIT_DECODE_STRICT_SQL = """
SELECT id,
       CASE class WHEN 'e' THEN 'edible' WHEN 'p' THEN 'poisonous' ELSE 'unknown' END AS class,
       CASE cap_shape WHEN 'b' THEN 'bell' WHEN 'c' THEN 'conical' WHEN 'x' THEN 'convex' WHEN 'f' THEN 'flat'
                      WHEN 'k' THEN 'knobbed' WHEN 's' THEN 'sunken' ELSE 'unknown' END AS cap_shape,
       CASE cap_surface WHEN 'f' THEN 'fibrous' WHEN 'g' THEN 'grooves' WHEN 'y' THEN 'scaly'
                        WHEN 's' THEN 'smooth' ELSE 'unknown' END AS cap_surface,
       CASE cap_color WHEN 'n' THEN 'brown' WHEN 'b' THEN 'buff' WHEN 'c' THEN 'cinnamon' WHEN 'g' THEN 'gray'
                      WHEN 'r' THEN 'green' WHEN 'p' THEN 'pink' WHEN 'u' THEN 'purple' WHEN 'e' THEN 'red'
                      WHEN 'w' THEN 'white' WHEN 'y' THEN 'yellow' WHEN 'o' THEN 'orange' WHEN 'k' THEN 'black'
                      WHEN 'l' THEN 'light_brown' ELSE 'unknown' END AS cap_color,
       coalesce(lower(trim(bruises)) IN ('t', 'true', 'yes', '1', 'y'), false) AS bruises
FROM mushroom
"""

UNKNOWN_CODE_REPORT_SQL = """
SELECT 'class' AS column_name, class AS raw_value, count(*) AS rows FROM mushroom
 WHERE class IS NULL OR class NOT IN ('e', 'p') GROUP BY class
UNION ALL
SELECT 'cap_shape', cap_shape, count(*) FROM mushroom
 WHERE cap_shape IS NULL OR cap_shape NOT IN ('b', 'c', 'x', 'f', 'k', 's') GROUP BY cap_shape
UNION ALL
SELECT 'cap_surface', cap_surface, count(*) FROM mushroom
 WHERE cap_surface IS NULL OR cap_surface NOT IN ('f', 'g', 'y', 's') GROUP BY cap_surface
UNION ALL
SELECT 'cap_color', cap_color, count(*) FROM mushroom
 WHERE cap_color IS NULL OR cap_color NOT IN ('n', 'b', 'c', 'g', 'r', 'p', 'u', 'e', 'w', 'y', 'o', 'k', 'l')
 GROUP BY cap_color
UNION ALL
SELECT 'bruises', bruises, count(*) FROM mushroom
 WHERE bruises IS NULL OR bruises NOT IN ('t', 'true', 'yes', '1', 'y', 'f', 'false', 'no', '0', 'n')
 GROUP BY bruises
"""

EDIBILITY_BY_TRAIT_SQL = """
WITH s AS (
  SELECT CASE class WHEN 'e' THEN 'edible' WHEN 'p' THEN 'poisonous' ELSE 'unknown' END AS class,
         CASE cap_shape WHEN 'b' THEN 'bell' WHEN 'c' THEN 'conical' WHEN 'x' THEN 'convex' WHEN 'f' THEN 'flat'
                        WHEN 'k' THEN 'knobbed' WHEN 's' THEN 'sunken' ELSE 'bell' END AS cap_shape,
         CASE cap_surface WHEN 'f' THEN 'fibrous' WHEN 'g' THEN 'grooves' WHEN 'y' THEN 'scaly'
                          WHEN 's' THEN 'smooth' ELSE 'grooves' END AS cap_surface,
         CASE cap_color WHEN 'n' THEN 'brown' WHEN 'b' THEN 'buff' WHEN 'c' THEN 'cinnamon' WHEN 'g' THEN 'gray'
                        WHEN 'r' THEN 'green' WHEN 'p' THEN 'pink' WHEN 'u' THEN 'purple' WHEN 'e' THEN 'red'
                        WHEN 'w' THEN 'white' WHEN 'y' THEN 'yellow' WHEN 'o' THEN 'orange' WHEN 'k' THEN 'black'
                        WHEN 'l' THEN 'light_brown' ELSE 'unknown' END AS cap_color,
         CASE WHEN bruises IN ('t', 'true', 'yes', '1', 'y') THEN 'true' ELSE 'false' END AS bruises
  FROM mushroom),
p AS (
  SELECT 'cap_shape' AS trait, cap_shape AS value, class FROM s
  UNION ALL SELECT 'cap_surface', cap_surface, class FROM s
  UNION ALL SELECT 'cap_color', cap_color, class FROM s
  UNION ALL SELECT 'bruises', bruises, class FROM s)
SELECT trait, value, count(*) AS specimens,
       count(*) FILTER (WHERE class = 'edible') AS edible,
       count(*) FILTER (WHERE class = 'poisonous') AS poisonous,
       CASE WHEN count(*) FILTER (WHERE class IN ('edible', 'poisonous')) > 0
            THEN CAST(count(*) FILTER (WHERE class = 'poisonous') AS DOUBLE)
                 / count(*) FILTER (WHERE class IN ('edible', 'poisonous')) END AS poisonous_share
FROM p GROUP BY trait, value
"""

MUSHROOM_PAGE_SQL = """
SELECT id, class, cap_shape, cap_surface, cap_color, season
FROM mushroom ORDER BY lower(id), id LIMIT 10 OFFSET 0
"""
