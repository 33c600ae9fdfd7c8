"""Workflow-command jobs: replay, its snapshot and history, and dashboards over outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import seconds_between, utc_date
from ..functions.ids import packed_id, unpacked_id
from ..operators import replay as rp
from ..operators import requests as rq
from ..operators import sketches
from ..operators.workflow import HISTORY_COLUMNS, REC_COLUMNS
from ..session import cut_lineage, fresh_path, lineage_scope
from ..sources import extend_table, read_table, write_new_snapshot, write_snapshot


def _replay_commands(spark: SparkSession, data_dir: str):
    """``(outcomes, hits, passes, recommendations)`` of replaying the whole command log."""
    recs = read_table(spark, data_dir, "recommendations")
    users = read_table(spark, data_dir, "users")
    decoded = rq.decode_commands(read_table(spark, data_dir, "commands"))
    out, hits, passes = rp.replay(decoded, recs, users)
    return out, hits, passes, recs


def command_replay_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workflow command's outcome after an ordered replay against the state machine."""
    return _replay_commands(spark, data_dir)[0].select(*rp.OUTCOME_COLUMNS)


def replay_outcome_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay's outcome table, materialised once with packed ids; snapshot and history derive from it."""
    ids = ("actor_id", "recommendation_id")
    out = _replay_commands(spark, data_dir)[0].drop("event")
    stored = cut_lineage(out.withColumns({k: packed_id(F.col(k)) for k in ids}))
    return stored.withColumns({k: unpacked_id(F.col(k)) for k in ids})


def command_replay_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations after the replay, written to a new location."""
    with lineage_scope(spark):
        recs = read_table(spark, data_dir, "recommendations")
        snap = rp.snapshot_from_outcomes(recs, replay_outcome_table(spark, data_dir))
        return write_new_snapshot(snap, fresh_path(spark, "recommendations")).select(*REC_COLUMNS)


def command_replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History plus one row per applied command, written to a new location; ids are stable,
    so a rerun on the result adds no second copy."""
    with lineage_scope(spark):
        new = rp.applied_history(replay_outcome_table(spark, data_dir))
        history = read_table(spark, data_dir, "events_recommendation").select(*HISTORY_COLUMNS)
        return extend_table(history, new, fresh_path(spark, "history"))


def daily_command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands per UTC day and outcome."""
    out = _replay_commands(spark, data_dir)[0]
    return (out.groupBy(utc_date(F.col("ts")).alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("commands")))


def actor_outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calling user: commands sent, applied, refused, and distinct recommendations targeted."""
    out = _replay_commands(spark, data_dir)[0].where(F.col("actor_id").isNotNull())
    return (out.groupBy("actor_id")
            .agg(F.count(F.lit(1)).alias("commands"),
                 F.count(F.when(F.col("outcome") == "applied", 1)).alias("applied"),
                 F.countDistinct("recommendation_id").alias("recommendations"))
            .select("actor_id", "commands", "applied", (F.col("commands") - F.col("applied")).alias("refused"),
                    "recommendations"))


def busiest_recommendations(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` recommendations receiving the most commands, with how many applied."""
    out = _replay_commands(spark, data_dir)[0].where(F.col("recommendation_id").isNotNull())
    counts = (out.groupBy("recommendation_id")
              .agg(F.count(F.lit(1)).alias("commands"),
                   F.count(F.when(F.col("outcome") == "applied", 1)).alias("applied")))
    top = counts.orderBy(F.desc("commands"), F.asc("recommendation_id")).limit(n)
    w = Window.orderBy(F.desc("commands"), F.asc("recommendation_id"))
    return top.select(F.row_number().over(w).alias("rank"), "recommendation_id", "commands", "applied")


def approx_heavy_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations drawing an outsized share of valid commands."""
    decoded = rq.decode_commands(read_table(spark, data_dir, "commands")).where(F.col("valid"))
    return sketches.heavy_hitters(decoded, "recommendation_id", "estimated_share")


def approx_daily_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct callers per UTC day over commands and proposals."""
    calls = (read_table(spark, data_dir, "commands").select("ts", "actor_id")
             .unionByName(read_table(spark, data_dir, "proposals").select("ts", "actor_id")))
    return sketches.daily_distinct(calls, "ts", "actor_id", "active_actors")


def full_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request of all four logs replayed in one arrival order, with its outcome.

    The final users, recommendations and history are written to new locations; ids are
    derived from request ids, so a rerun writes the same tables.
    """
    from ..operators.service import replay_service
    logs = {n: read_table(spark, data_dir, n) for n in rq.LOGS}
    root = fresh_path(spark, "service")
    with lineage_scope(spark):
        outcomes, users, recs, history = replay_service(
            logs, read_table(spark, data_dir, "users"), read_table(spark, data_dir, "recommendations"),
            read_table(spark, data_dir, "events_recommendation"))
        write_snapshot(users, f"{root}/users")
        write_snapshot(recs, f"{root}/recommendations")
        write_snapshot(history, f"{root}/history")
        write_snapshot(outcomes, f"{root}/outcomes")
        schema = outcomes.schema
    return spark.read.schema(schema).parquet(f"{root}/outcomes")


def command_latency_by_outcome(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per replay outcome: commands on existing recommendations, and approximate median,
    90th and 99th percentile of seconds from the recommendation's creation to the command.

    One grouped aggregation of mergeable quantile sketches (no sort of the commands).
    """
    out = _replay_commands(spark, data_dir)[0].where(F.col("recommendation_id").isNotNull())
    recs = read_table(spark, data_dir, "recommendations").select(
        F.col("id").alias("recommendation_id"), "created_at")
    lat = out.join(recs, "recommendation_id").select(
        "outcome", seconds_between(F.col("created_at"), F.col("ts")).alias("seconds"))
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy("outcome").agg(F.count(F.lit(1)).alias("commands"), q.alias("q"))
            .select("outcome", "commands", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"),
                    F.col("q")[2].alias("p99_seconds")))
