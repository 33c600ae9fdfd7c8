"""Recommendation workflow: proposals, snapshots, history and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import seconds_between, utc_date
from ..functions.ids import stable_uuid
from ..functions.statuses import status_kind
from ..session import cut_lineage
from .joins import left_join

REC_COLUMNS = ["id", "from_user_id", "to_user_id", "mushroom_id", "status", "note", "created_at", "updated_at"]
HISTORY_COLUMNS = ["id", "recommendation_id", "status", "created_at"]


def known_actor(users: DataFrame) -> DataFrame:
    """``actor_id, known`` for joining requests to the users they name (ids are unique)."""
    return users.select(F.col("id").alias("actor_id"), F.lit(True).alias("known"))


def proposal_outcomes(decoded: DataFrame, users: DataFrame) -> DataFrame:
    """Decoded proposals plus ``outcome``: unauthenticated, bad_request, unknown_actor or created."""
    j = left_join(decoded, known_actor(users), "actor_id")
    outcome = (F.when(F.col("actor_id").isNull(), "unauthenticated")
               .when(~F.col("valid"), "bad_request")
               .when(F.col("known").isNull(), "unknown_actor")
               .otherwise("created"))
    return j.withColumn("outcome", outcome).drop("known")


def created_recommendations(outcomes: DataFrame) -> DataFrame:
    """One pending recommendation per created proposal, with a stable generated id."""
    asked = outcomes.where(F.col("outcome") == "created").select(
        "request_id", F.col("actor_id").alias("from_user_id"), "mushroom_id", "note", "ts")
    return fill_defaults(asked, {
        "id": "generated_id", "to_user_id": F.lit(None).cast("string"), "status": "pending",
        "created_at": F.col("ts"), "updated_at": F.col("ts")}, kind="recommendation").select(*REC_COLUMNS)


def creation_history(created: DataFrame) -> DataFrame:
    """The first pending history row of each created recommendation."""
    return created.select(stable_uuid("history:proposal", F.col("id")).alias("id"),
                          F.col("id").alias("recommendation_id"), F.lit("pending").alias("status"),
                          "created_at")


def status_counts(recs: DataFrame) -> DataFrame:
    return (recs.groupBy("status").agg(F.count(F.lit(1)).alias("recommendations"))
            .select("status", status_kind(F.col("status")).alias("kind"), "recommendations"))


def latest_status(history: DataFrame) -> DataFrame:
    """Per recommendation: entries, last time, whether the last moment is ambiguous, last status.

    One grouped aggregation: ``max((t, status))`` and ``min((-t, status))`` give the largest
    and smallest status among rows at the latest time; they differ exactly when the last
    moment holds two statuses.
    """
    t = F.unix_micros("created_at")
    agg = history.groupBy("recommendation_id").agg(
        F.count(F.lit(1)).alias("entries"), F.max("created_at").alias("last_at"),
        F.max(F.struct(t.alias("t"), F.col("status").alias("s"))).alias("hi"),
        F.min(F.struct((-t).alias("t"), F.col("status").alias("s"))).alias("lo"))
    tied = ~F.col("hi.s").eqNullSafe(F.col("lo.s"))
    return agg.select("recommendation_id", "entries", "last_at", tied.alias("tied"),
                      F.when(~tied, F.col("hi.s")).alias("last_status"))


def snapshot_history_mismatch(recs: DataFrame, latest: DataFrame) -> DataFrame:
    j = recs.select("id", "status").join(
        latest.withColumnRenamed("recommendation_id", "id").select("id", "tied", "last_status"), "id", "left")
    differs = ~F.coalesce(F.col("status") == F.col("last_status"), F.lit(False))
    return j.where(differs).select("id", F.col("status").alias("snapshot_status"),
                                   F.col("last_status").alias("history_status"),
                                   F.coalesce(F.col("tied"), F.lit(False)).alias("tied"))


def time_to_terminal(history: DataFrame) -> DataFrame:
    """Seconds from the first pending row to the first terminal row, per recommendation."""
    agg = history.groupBy("recommendation_id").agg(
        F.min(F.when(F.col("status") == "pending", F.col("created_at"))).alias("p"),
        F.min(F.when(F.col("status") == "accepted", F.col("created_at"))).alias("a"),
        F.min(F.when(F.col("status") == "expired", F.col("created_at"))).alias("e"))
    term = F.least("a", "e")
    status = (F.when(F.col("a") == F.col("e"), F.lit(None).cast("string"))
              .when(F.col("e").isNull() | (F.col("a") < F.col("e")), "accepted").otherwise("expired"))
    return (agg.where(F.col("p").isNotNull() & term.isNotNull())
            .select("recommendation_id", status.alias("terminal_status"),
                    seconds_between(F.col("p"), term).alias("seconds")))


def accept_time_quantiles(ttt: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of seconds-to-acceptance (one merged sketch, no sort)."""
    acc = ttt.where(F.col("terminal_status") == "accepted")
    q = acc.agg(F.percentile_approx("seconds", list(qs), accuracy).alias("v"))
    return (q.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"),
                                           F.col("v").alias("seconds"))).alias("r"))
            .select(F.col("r.q").alias("q"), F.col("r.seconds").cast("double").alias("seconds"))
            .where(F.col("seconds").isNotNull()))


def daily_history_counts(history: DataFrame) -> DataFrame:
    return (history.groupBy(utc_date(F.col("created_at")).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("entries")))


def without_history(recs: DataFrame, history: DataFrame) -> DataFrame:
    return (recs.join(history.select(F.col("recommendation_id").alias("id")), "id", "left_anti")
            .select("id", "status", "created_at"))


def dangling_mushroom_refs(recs: DataFrame, mushroom: DataFrame) -> DataFrame:
    return (recs.join(mushroom.select(F.col("id").alias("mushroom_id")), "mushroom_id", "left_anti")
            .select("id", "mushroom_id", "status"))


def user_activity(users: DataFrame, recs: DataFrame) -> DataFrame:
    """Per user: sent, received and accepted-as-recipient counts (pre-aggregated, then joined)."""
    sent = recs.groupBy(F.col("from_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("sent"))
    recv = recs.where(F.col("to_user_id").isNotNull()).groupBy(F.col("to_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted_received"))
    out = users.select(F.col("id").alias("user_id")).join(sent, "user_id", "left").join(recv, "user_id", "left")
    return out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("sent", "received", "accepted_received")])


def fill_defaults(df: DataFrame, defaults: dict, kind: str = "row", key: str = "request_id") -> DataFrame:
    """Supply columns a request omitted, as the tables' column defaults would.

    ``defaults`` maps a column to a value or Column; the special value ``"generated_id"``
    makes a stable UUID from ``kind`` and ``key`` (the same request always gets the same
    id). Columns the request already has are kept, explicit NULLs included.
    """
    todo = {}
    for c, v in defaults.items():
        if c in df.columns:
            continue
        if isinstance(v, str) and v == "generated_id":
            todo[c] = stable_uuid(kind, F.col(key))
        else:
            todo[c] = v if isinstance(v, F.Column) else F.lit(v)
    return df.withColumns(todo) if todo else df


def lookup_recommendations(recs: DataFrame, requests: DataFrame, key: str = "recommendation_id") -> DataFrame:
    """Each request with its recommendation's columns (``rec_*``) and ``found``.

    One batched equi-join instead of one lookup per request.
    """
    r = recs.select(*[F.col(c).alias(f"rec_{c}") for c in recs.columns], F.lit(True).alias("found"))
    j = requests.join(r, requests[key] == r["rec_id"], "left")
    return j.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def compare_and_set(recs: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``updates`` (``id, expected_status, status, to_user_id``) where the id and the
    expected status both match; return ``(new_snapshot, update_results)``.

    One update per id is taken: the first by ``(ts, request_id)`` as far as present, then by its
    other values. ``update_results`` has ``applied`` or ``stale`` per update row; of rows equal in
    all these values one is applied.
    """
    order = [c for c in ("ts", "request_id") if c in updates.columns]
    key = F.struct(*order, "expected_status", "status", "to_user_id")
    numbered = updates.withColumn("_row", F.monotonically_increasing_id()).withColumn("_key", key)
    numbered = cut_lineage(numbered)  # the row numbers must stay the same for both results
    first = numbered.groupBy("id").agg(F.min(F.struct("_key", "_row")).alias("_u"))
    taken = (first.join(recs.select("id", F.col("status").alias("_now")), "id")
             .where(F.col("_now") == F.col("_u._key.expected_status")).select("id", "_u"))
    taken = cut_lineage(taken)
    hit = F.col("_u").isNotNull()
    changed = {c: F.when(hit, F.col(f"_u._key.{c}")).otherwise(F.col(c)) for c in ("status", "to_user_id")}
    snap = recs.join(taken, "id", "left").select(*(changed[c].alias(c) if c in changed else F.col(c) for c in recs.columns))
    results = (numbered.join(taken.select(F.col("_u._row").alias("_row"), F.lit("applied").alias("result")), "_row", "left")
               .withColumn("result", F.coalesce("result", F.lit("stale"))).select(*updates.columns, "result"))
    return snap, results


def expiry_updates(recs: DataFrame, history: DataFrame, days: int) -> DataFrame:
    """Guarded updates that expire what has been pending without activity for ``days`` days.

    ``ts`` is the latest time in the history, from which idle time is measured. The recipient
    stays, since no user acts. An empty history gives no update.
    """
    now = history.agg(F.max("created_at")).first()[0]
    if now is None:
        now_idle = recs.where(F.lit(False)).select("id")
    else:
        now_idle = stale_pending(recs, history, days, now).select("id")
    return (recs.join(now_idle, "id", "left_semi")
            .select("id", F.lit("pending").alias("expected_status"), F.lit("expired").alias("status"), "to_user_id",
                    F.lit(now).cast("timestamp").alias("ts")))


def stale_pending(recs: DataFrame, history: DataFrame, days: int, now) -> DataFrame:
    """Pending recommendations whose last history entry (or creation, without history) is
    at least ``days`` days before ``now``: candidates for a bulk ``expire``."""
    last = history.groupBy(F.col("recommendation_id").alias("id")).agg(F.max("created_at").alias("last_activity"))
    j = recs.where(F.col("status") == "pending").join(last, "id", "left")
    act = F.coalesce(F.col("last_activity"), F.col("created_at"))
    idle = seconds_between(act, F.lit(now).cast("timestamp")) / F.lit(86400.0)
    return (j.select("id", "from_user_id", "mushroom_id", act.alias("last_activity"), idle.alias("idle_days"))
            .where(F.col("idle_days") >= days))


def weekly_funnel(recs: DataFrame, history: DataFrame) -> DataFrame:
    """Per UTC creation week (weeks start on Monday): recommendations created, and how many
    of them the history shows reaching viewed, rejected, accepted and expired."""
    reached = history.groupBy(F.col("recommendation_id").alias("id")).agg(
        *[F.max((F.col("status") == s).cast("int")).alias(s) for s in ("viewed", "rejected", "accepted", "expired")])
    week = F.date_sub(utc_date(F.col("created_at")), (F.dayofweek(utc_date(F.col("created_at"))) + 5) % 7)
    j = recs.select("id", week.alias("week_start")).join(reached, "id", "left")
    return j.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("created"),
        *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in ("viewed", "rejected", "accepted", "expired")])


def sender_profile(recs: DataFrame) -> DataFrame:
    """Per sender: recommendations sent, accepted, expired and the acceptance rate among
    decided ones (NULL when none is decided). One grouped aggregation."""
    out = recs.groupBy("from_user_id").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("status") == "expired", 1)).alias("expired"))
    decided = F.col("accepted") + F.col("expired")
    return out.withColumn("acceptance_rate", F.when(decided > 0, F.col("accepted") / decided).cast("double"))
