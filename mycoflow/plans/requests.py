"""Request-log jobs: decoding with quarantine, retry reports and raw landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import requests as rq
from ..session import cut_lineage, fresh_path
from ..sources import read_table, write_snapshot


def _read_logs(spark: SparkSession, data_dir: str, names=rq.LOGS) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def _decode_with_quarantine(spark, data_dir, name) -> DataFrame:
    # Decode once (keeping the stored text), set the malformed rows aside, return the rest.
    decoded = cut_lineage(rq.DECODERS[name](read_table(spark, data_dir, name), keep_raw=True))
    write_snapshot(rq.quarantined(name, decoded), fresh_path(spark, "quarantine", name))
    return decoded.drop("raw")


def signup_requests_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sign-up requests; malformed ones are also written to the quarantine folder."""
    return _decode_with_quarantine(spark, data_dir, "signups")


def proposal_requests_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed proposal requests; malformed ones are also written to the quarantine folder."""
    return _decode_with_quarantine(spark, data_dir, "proposals")


def command_requests_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed workflow-command requests; malformed ones are also quarantined."""
    return _decode_with_quarantine(spark, data_dir, "commands")


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed request across all four logs, written to its own folder."""
    path = fresh_path(spark, "quarantine", "all")
    rows = rq.quarantine(_read_logs(spark, data_dir))
    write_snapshot(rows, path, "log_name")
    return spark.read.schema(rows.schema).parquet(path).select("log_name", "request_id", "ts", "raw")


def duplicate_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids that arrive more than once in each log, with the number of copies."""
    return rq.duplicate_requests(_read_logs(spark, data_dir))


def command_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw command log, one copy per request, partitioned by UTC day."""
    path = fresh_path(spark, "landing", "commands")
    landed = rq.land_log(read_table(spark, data_dir, "commands"))
    write_snapshot(landed, path, "ts_date")
    return spark.read.schema(landed.schema).parquet(path).select("request_id", "ts", "actor_id", "body", "ts_date")


# Expected-result SQL (DuckDB dialect) over the raw tables; the tests compare the jobs above with it.

DUPLICATE_REQUEST_REPORT_SQL = """
SELECT 'signups' AS log_name, request_id, count(*) AS copies,
       count(DISTINCT (request_id, ts, body)) = 1 AS identical
FROM signups GROUP BY request_id HAVING count(*) >= 2
UNION ALL
SELECT 'deletions', request_id, count(*), count(DISTINCT (request_id, ts, user_id)) = 1
FROM deletions GROUP BY request_id HAVING count(*) >= 2
UNION ALL
SELECT 'proposals', request_id, count(*), count(DISTINCT (request_id, ts, actor_id, body)) = 1
FROM proposals GROUP BY request_id HAVING count(*) >= 2
UNION ALL
SELECT 'commands', request_id, count(*), count(DISTINCT (request_id, ts, actor_id, body)) = 1
FROM commands GROUP BY request_id HAVING count(*) >= 2
"""

COMMAND_LOG_LANDING_SQL = """
SELECT DISTINCT request_id, ts, actor_id, body, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS ts_date FROM commands
"""
