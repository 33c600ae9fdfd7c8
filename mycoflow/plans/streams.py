"""Streaming jobs over the request logs in ``data_dir``, run until the logs are drained.

Each job keeps its checkpoint and outputs under ``root``, by default a new folder of the work
directory. Naming the ``root`` of an earlier run resumes it where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.replay import OUTCOME_COLUMNS
from ..session import fresh_path, path_exists
from ..sources import read_table
from ..streaming import workflow as sw
from ..streaming.common import read_epochs, read_log_stream

REQUEST_OUTCOME = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("outcome", T.StringType())])


def command_stream_replay(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                          root: str | None = None) -> DataFrame:
    """Apply workflow commands as they arrive, state carried between micro-batches."""
    root = root or fresh_path(spark, "streams", "command_replay")
    sw.apply_command_stream(read_log_stream(spark, data_dir, "commands", max_files_per_trigger),
                            read_table(spark, data_dir, "recommendations"), read_table(spark, data_dir, "users"),
                            root)
    return read_epochs(spark, f"{root}/outcomes", sw.OUTCOME_SCHEMA).select(*OUTCOME_COLUMNS)


def command_stream_hourly_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming count of commands per UTC hour and event, late arrivals included."""
    root = root or fresh_path(spark, "streams", "hourly_counts")
    sw.hourly_command_counts(read_log_stream(spark, data_dir, "commands"), root)
    counts = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("event", T.StringType()),
                           T.StructField("commands", T.LongType())])
    if not path_exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], counts)
    return spark.read.schema(counts).parquet(f"{root}/counts")


def signup_stream_apply(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply sign-ups as they arrive; accounts are appended per micro-batch."""
    root = root or fresh_path(spark, "streams", "signups")
    sw.apply_signup_stream(read_log_stream(spark, data_dir, "signups"), read_table(spark, data_dir, "users"), root)
    return read_epochs(spark, f"{root}/outcomes", REQUEST_OUTCOME).select("request_id", "outcome")


def proposal_stream_apply(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create recommendations from proposals as they arrive, with their first history rows."""
    root = root or fresh_path(spark, "streams", "proposals")
    sw.apply_proposal_stream(read_log_stream(spark, data_dir, "proposals"), read_table(spark, data_dir, "users"),
                             root)
    return read_epochs(spark, f"{root}/outcomes", REQUEST_OUTCOME).select("request_id", "outcome")
