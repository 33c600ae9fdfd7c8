"""Report jobs across the catalogue, specimens, recommendations and client logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import decode
from ..operators import reports as rp
from ..operators import requests as rq
from ..sources import read_table
from .specimens import TOXICITY_VALUES_SQL


def _toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.mushroom_toxicity(read_table(spark, data_dir, "specimens"), read_table(spark, data_dir, "specimen_identifications"))


def command_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and command: attempts, retries, repeated clicks and the busiest minute."""
    return rp.retry_report(read_table(spark, data_dir, "command_attempts"),
                           rq.decode_commands(read_table(spark, data_dir, "commands")))


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations in each status at the end of every UTC day, rebuilt from the history."""
    return rp.status_backlog(read_table(spark, data_dir, "events_recommendation"))


def toxicity_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of recommendations by the measured toxicity of the recommended mushroom."""
    return rp.acceptance_by_toxicity(read_table(spark, data_dir, "recommendations"), _toxicity(spark, data_dir))


def recommendation_age_at_acceptance_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median age of recommendations when accepted, by class of the mushroom."""
    classes = read_table(spark, data_dir, "mushroom").select(
        F.col("id").alias("mushroom_id"), decode("class", default="unknown").alias("class"))
    return rp.acceptance_age(read_table(spark, data_dir, "recommendations"),
                             read_table(spark, data_dir, "events_recommendation"), classes)


def open_recommendation_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, measured toxicity and poisonous look-alikes of the mushroom in every open recommendation."""
    return rp.open_risks(read_table(spark, data_dir, "recommendations"), read_table(spark, data_dir, "mushroom"),
                         _toxicity(spark, data_dir))


# Expected-result SQL (DuckDB dialect) over the raw tables; the tests compare the jobs above with it.

DAILY_STATUS_BACKLOG_SQL = """
WITH known(status, rank) AS (VALUES ('pending', 1), ('viewed', 2), ('rejected', 3), ('accepted', 4), ('expired', 5)),
h AS (SELECT e.*, rank, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM events_recommendation e JOIN known USING (status)),
days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM h), (SELECT max(day) FROM h), INTERVAL 1 DAY)) AS DATE) AS day),
stood AS (SELECT d.day, recommendation_id, arg_max(status, (created_at, rank)) AS status
          FROM days d JOIN h ON h.day <= d.day GROUP BY 1, 2)
SELECT d.day, k.status, count(s.recommendation_id) AS recommendations
FROM days d CROSS JOIN known k LEFT JOIN stood s ON s.day = d.day AND s.status = k.status GROUP BY 1, 2
"""

_MUSHROOM_TOXICITY = """
t AS (""" + TOXICITY_VALUES_SQL + """),
m AS (SELECT mushroom_id, max(toxicity) AS max_toxicity FROM specimen_identifications i JOIN t ON t.id = i.specimen_id
      WHERE toxicity IS NOT NULL GROUP BY 1)
"""

TOXICITY_ACCEPTANCE_SQL = "WITH " + _MUSHROOM_TOXICITY + """
SELECT CAST(floor(max_toxicity) AS BIGINT) AS toxicity_band, count(*) AS recommendations,
       count(*) FILTER (status = 'accepted') AS accepted, count(*) FILTER (status = 'expired') AS expired,
       count(*) FILTER (status = 'accepted') / nullif(count(*) FILTER (status IN ('accepted', 'expired')), 0) AS acceptance_rate
FROM recommendations LEFT JOIN m USING (mushroom_id) GROUP BY 1
"""

RECOMMENDATION_AGE_AT_ACCEPTANCE_BY_CLASS_SQL = """
WITH a AS (SELECT recommendation_id AS id, min(created_at) AS at FROM events_recommendation WHERE status = 'accepted' GROUP BY 1),
g AS (SELECT CASE WHEN m.id IS NULL THEN 'missing' WHEN class = 'e' THEN 'edible' WHEN class = 'p' THEN 'poisonous' ELSE 'unknown' END AS class,
             (epoch_us(a.at) - epoch_us(r.created_at)) / 1e6 AS seconds
      FROM recommendations r JOIN a USING (id) LEFT JOIN mushroom m ON m.id = r.mushroom_id)
SELECT class, count(*) AS accepted, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds FROM g GROUP BY 1
"""
