"""Streaming application of the request logs: commands, sign-ups and proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import accounts as ac
from ..operators import replay as rp
from ..operators import requests as rq
from ..operators import workflow as wf
from ..session import cut_lineage
from .common import KeyedTable, read_epochs, read_latest, run_stream, write_epoch

OUTCOME_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("actor_id", T.StringType()), T.StructField("recommendation_id", T.StringType()),
    T.StructField("event", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("status_after", T.StringType())])
APPLIED_SCHEMA = T.StructType([
    T.StructField("recommendation_id", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("to_user_id", T.StringType()), T.StructField("slot", T.IntegerType())])
HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("recommendation_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("created_at", T.TimestampType())])


def current_recommendations(recs: DataFrame, applied: DataFrame) -> DataFrame:
    """The snapshot with each recommendation's latest applied state (one row each) laid over it."""
    last = applied.select(F.col("recommendation_id").alias("id"), F.struct("status", "to_user_id").alias("last"))
    now = {c: F.when(F.col("last").isNotNull(), F.col(f"last.{c}")).otherwise(F.col(c)).alias(c) for c in ("status", "to_user_id")}
    return recs.join(last, "id", "left").select(*(now.get(c, F.col(c)) for c in recs.columns))


def apply_command_stream(commands: DataFrame, recs: DataFrame, users: DataFrame, root: str,
                         trigger: dict | None = None):
    """Apply a stream of raw commands; outputs land under ``root``.

    ``root/outcomes``: one row per request; ``root/applied``: state carried between
    micro-batches; ``root/history``: history rows appended for applied commands. What the replay needs of
    both snapshots is copied under ``root`` when the stream first starts. They and the state are laid out by key, so a
    micro-batch reads what its own keys need.
    """
    spark = commands.sparkSession
    recs = KeyedTable(recs.select("id", "from_user_id", "to_user_id", "status"), "id", f"{root}/start/recommendations")
    users = KeyedTable(users.select("id"), "id", f"{root}/start/users")

    def handle(batch: DataFrame, epoch: int) -> None:
        decoded = cut_lineage(batch)
        # Only the recommendations this micro-batch names are read into the replay; their
        # current state is materialised once, so the replay joins against a small table.
        touched = decoded.where(F.col("recommendation_id").isNotNull()).select(
            F.col("recommendation_id").alias("id")).distinct()
        # A later micro-batch wins over an earlier one; within one, (ts, request_id) decides.
        slots = recs.touched(touched)
        applied = read_latest(spark, f"{root}/applied", APPLIED_SCHEMA, "recommendation_id", ["ts", "request_id"], epoch, slots).join(
            touched.withColumnRenamed("id", "recommendation_id"), "recommendation_id", "left_semi")
        state = cut_lineage(current_recommendations(recs.read(touched, slots), applied))
        actors = decoded.where(F.col("actor_id").isNotNull()).select(F.col("actor_id").alias("id")).distinct()
        out, _, _ = rp.replay(decoded, state, users.read(actors, users.touched(actors)))
        write_epoch(out, f"{root}/outcomes", epoch)
        done = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{root}/outcomes/epoch={epoch}")
        hits = done.where(F.col("outcome") == "applied")
        write_epoch(hits.select("recommendation_id", "ts", "request_id", F.col("status_after").alias("status"),
                                F.col("actor_id").alias("to_user_id"), recs.slot("recommendation_id").alias("slot")),
                    f"{root}/applied", epoch, by="slot")
        write_epoch(rp.applied_history(done), f"{root}/history", epoch)

    return run_stream(rq.decode_commands(commands), handle, f"{root}/checkpoint", trigger=trigger)


def apply_signup_stream(signups: DataFrame, users: DataFrame, root: str, trigger: dict | None = None):
    """Apply a stream of sign-ups; emails inserted by earlier micro-batches count as taken.

    ``root/outcomes`` holds ``request_id, outcome``; ``root/users`` the appended accounts.
    """
    spark = signups.sparkSession
    user_schema = users.schema

    def handle(batch: DataFrame, epoch: int) -> None:
        decoded = cut_lineage(rq.decode_signups(batch))
        # Only accounts holding an email this micro-batch asks for can make it taken.
        asked = decoded.where(F.col("email").isNotNull()).select("email").distinct()
        added = read_epochs(spark, f"{root}/users", user_schema, before=epoch).drop("epoch")
        holders = users.unionByName(added).join(asked, "email", "left_semi")
        out = ac.signup_outcomes(decoded, holders)
        write_epoch(out, f"{root}/outcomes", epoch)
        done = spark.read.parquet(f"{root}/outcomes/epoch={epoch}")
        write_epoch(ac.inserted_users(done), f"{root}/users", epoch)

    return run_stream(signups.dropDuplicates(["request_id"]), handle, f"{root}/checkpoint", trigger=trigger)


def apply_proposal_stream(proposals: DataFrame, users: DataFrame, root: str, trigger: dict | None = None):
    """Apply a stream of proposals; each is decided on its own.

    ``root/outcomes``, ``root/recommendations`` (created rows) and ``root/history``
    (their first pending rows).
    """
    spark = proposals.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        decoded = cut_lineage(rq.decode_proposals(batch))
        actors = decoded.where(F.col("actor_id").isNotNull()).select(F.col("actor_id").alias("id")).distinct()
        out = wf.proposal_outcomes(decoded, users.join(actors, "id", "left_semi"))
        write_epoch(out, f"{root}/outcomes", epoch)
        done = spark.read.parquet(f"{root}/outcomes/epoch={epoch}")
        created = wf.created_recommendations(done)
        write_epoch(created, f"{root}/recommendations", epoch)
        write_epoch(wf.creation_history(created), f"{root}/history", epoch)

    return run_stream(proposals.dropDuplicates(["request_id"]), handle, f"{root}/checkpoint", trigger=trigger)


def hourly_command_counts(commands: DataFrame, root: str, trigger: dict | None = None):
    """Distinct commands per UTC hour and decoded event, late rows included.

    No watermark: a late row still lands in its own hour. The running table (hours x
    events, small) is kept in complete mode and rewritten per micro-batch.
    """
    decoded = rq.decode_commands(commands)
    counts = (decoded.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "event")
              .agg(F.count(F.lit(1)).alias("commands")))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/counts")

    return run_stream(counts, handle, f"{root}/checkpoint", output_mode="complete", trigger=trigger)
