"""Recommendation jobs: proposals, exports and history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.codes import decode
from ..functions.ids import stable_uuid
from ..operators import records as rc
from ..operators import requests as rq
from ..operators import workflow as wf
from ..session import fresh_path
from ..sources import extend_table, read_table, write_new_snapshot


def _proposals(spark, data_dir):
    decoded = rq.decode_proposals(read_table(spark, data_dir, "proposals"))
    return wf.proposal_outcomes(decoded, read_table(spark, data_dir, "users"))


def proposal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a pending recommendation from the caller, or refuse the proposal and say why."""
    return _proposals(spark, data_dir).select("request_id", "outcome")


def recommendations_after_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing recommendations plus one pending row per created proposal (new location)."""
    recs = read_table(spark, data_dir, "recommendations")
    new = recs.unionByName(wf.created_recommendations(_proposals(spark, data_dir)))
    return write_new_snapshot(new, fresh_path(spark, "recommendations")).select(*wf.REC_COLUMNS)


def history_after_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """History plus the first pending row of each new recommendation, written to a new
    location; ids are stable, so a rerun on the result adds no second copy."""
    new = wf.creation_history(wf.created_recommendations(_proposals(spark, data_dir)))
    history = read_table(spark, data_dir, "events_recommendation").select(*wf.HISTORY_COLUMNS)
    return extend_table(history, new, fresh_path(spark, "history"))


def recommendation_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored recommendation in its row JSON shape."""
    return rc.recommendation_docs(read_table(spark, data_dir, "recommendations"))


def recommendation_response_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recommendation in the public response shape (status as a tagged object)."""
    return rc.recommendation_responses(read_table(spark, data_dir, "recommendations"))


def history_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status-history row in its JSON shape."""
    return rc.history_docs(read_table(spark, data_dir, "events_recommendation"))


def dangling_mushroom_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations of mushrooms missing from the catalogue."""
    return wf.dangling_mushroom_refs(read_table(spark, data_dir, "recommendations"),
                                     read_table(spark, data_dir, "mushroom"))


def recommendations_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations with no status-history row."""
    return wf.without_history(read_table(spark, data_dir, "recommendations"),
                              read_table(spark, data_dir, "events_recommendation"))


def recommendation_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations per stored status, with the status kind."""
    return wf.status_counts(read_table(spark, data_dir, "recommendations"))


def history_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recommendation's latest status by its history, flagging ambiguous last moments."""
    return wf.latest_status(read_table(spark, data_dir, "events_recommendation"))


def snapshot_history_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations whose stored status disagrees with their history."""
    return wf.snapshot_history_mismatch(read_table(spark, data_dir, "recommendations"),
                                        wf.latest_status(read_table(spark, data_dir, "events_recommendation")))


def time_to_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from creation to the first terminal status, by the history."""
    return wf.time_to_terminal(read_table(spark, data_dir, "events_recommendation"))


def approx_accept_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time to acceptance."""
    return wf.accept_time_quantiles(wf.time_to_terminal(read_table(spark, data_dir, "events_recommendation")))


def daily_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History entries per UTC day and status."""
    return wf.daily_history_counts(read_table(spark, data_dir, "events_recommendation"))


def user_recommendation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: recommendations sent, received and accepted as recipient."""
    return wf.user_activity(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "recommendations"))


def _decoded_mushrooms(spark, data_dir):
    m = read_table(spark, data_dir, "mushroom")
    return m.select(F.col("id").alias("mushroom_id"), decode("class").alias("class"),
                    decode("cap_color").alias("cap_color"))


def top_recommended_mushrooms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recommended mushrooms with their decoded class and cap colour.

    Counts are partially aggregated, the top ``n`` is a bounded top-k, and only those
    ``n`` rows are joined to the catalogue and numbered.
    """
    counts = (read_table(spark, data_dir, "recommendations").groupBy("mushroom_id")
              .agg(F.count(F.lit(1)).alias("recommendations")))
    top = counts.orderBy(F.desc("recommendations"), F.asc("mushroom_id")).limit(n)
    # The top-n side holds at most n rows, so it is the one broadcast: the catalogue is
    # scanned once and never shuffled, whatever its size.
    matched = _decoded_mushrooms(spark, data_dir).join(F.broadcast(top.select("mushroom_id")), "mushroom_id")
    joined = top.join(matched, "mushroom_id", "left")
    w = Window.orderBy(F.desc("recommendations"), F.asc("mushroom_id"))
    return joined.select(F.row_number().over(w).alias("rank"), "mushroom_id", "recommendations",
                         "class", "cap_color")


def mushroom_class_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance rate by decoded class of the recommended mushroom."""
    recs = read_table(spark, data_dir, "recommendations").select("mushroom_id", "status")
    j = recs.join(_decoded_mushrooms(spark, data_dir).select("mushroom_id", "class"), "mushroom_id", "left")
    out = (j.groupBy(F.coalesce(F.col("class"), F.lit("missing")).alias("class"))
           .agg(F.count(F.lit(1)).alias("recommendations"),
                F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
                F.count(F.when(F.col("status") == "expired", 1)).alias("expired")))
    total = F.col("accepted") + F.col("expired")
    return out.withColumn("acceptance_rate", F.when(total > 0, F.col("accepted") / total).cast("double"))


def stale_recommendation_expiry(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Nightly maintenance: expire what has been pending without activity for ``days`` days.

    Writes the new snapshot (returned) and the history with one row per expired recommendation
    side by side to a new location. A recommendation changes only if it is still pending, and its
    history id is stable, so running the job on its own results changes nothing.
    """
    recs = read_table(spark, data_dir, "recommendations").select(*wf.REC_COLUMNS)
    history = read_table(spark, data_dir, "events_recommendation").select(*wf.HISTORY_COLUMNS)
    snapshot, results = wf.compare_and_set(recs, wf.expiry_updates(recs, history, days))
    expired = results.where("result = 'applied'").select(
        stable_uuid("history:expiry", F.col("id")).alias("id"), F.col("id").alias("recommendation_id"),
        F.lit("expired").alias("status"), F.col("ts").alias("created_at"))
    root = fresh_path(spark, "expiry")
    extend_table(history, expired, f"{root}/events_recommendation.parquet")
    return write_new_snapshot(snapshot, f"{root}/recommendations.parquet")


def recommendation_funnel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation week: recommendations created and how many reached each later status."""
    return wf.weekly_funnel(read_table(spark, data_dir, "recommendations"),
                            read_table(spark, data_dir, "events_recommendation"))


def sender_acceptance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending user: recommendations sent, accepted and expired, and the acceptance
    rate, to spot senders whose suggestions are ignored."""
    return wf.sender_profile(read_table(spark, data_dir, "recommendations"))


# Expected-result SQL (DuckDB dialect) over the raw tables; the tests compare the jobs above with it.

DANGLING_MUSHROOM_REFS_SQL = """
SELECT id, mushroom_id, status FROM recommendations r
WHERE NOT EXISTS (SELECT 1 FROM mushroom m WHERE m.id = r.mushroom_id)
"""

RECOMMENDATIONS_WITHOUT_HISTORY_SQL = """
SELECT id, status, created_at FROM recommendations r
WHERE NOT EXISTS (SELECT 1 FROM events_recommendation e WHERE e.recommendation_id = r.id)
"""

RECOMMENDATION_STATUS_COUNTS_SQL = """
SELECT status,
       CASE WHEN status IN ('pending', 'viewed', 'rejected') THEN 'active'
            WHEN status IN ('accepted', 'expired') THEN 'terminal' END AS kind,
       count(*) AS recommendations
FROM recommendations GROUP BY status
"""

HISTORY_LATEST_STATUS_SQL = """
WITH last AS (SELECT recommendation_id, count(*) AS entries, max(created_at) AS last_at
              FROM events_recommendation GROUP BY recommendation_id),
at_last AS (SELECT e.recommendation_id, count(DISTINCT e.status) AS n, min(e.status) AS s
            FROM events_recommendation e JOIN last l
              ON l.recommendation_id = e.recommendation_id AND e.created_at = l.last_at
            GROUP BY e.recommendation_id)
SELECT l.recommendation_id, l.entries, l.last_at, a.n > 1 AS tied, CASE WHEN a.n = 1 THEN a.s END AS last_status
FROM last l JOIN at_last a USING (recommendation_id)
"""

SNAPSHOT_HISTORY_MISMATCH_SQL = """
WITH last AS (SELECT recommendation_id, max(created_at) AS last_at FROM events_recommendation GROUP BY 1),
at_last AS (SELECT e.recommendation_id, count(DISTINCT e.status) AS n, min(e.status) AS s
            FROM events_recommendation e JOIN last l
              ON l.recommendation_id = e.recommendation_id AND e.created_at = l.last_at
            GROUP BY e.recommendation_id),
h AS (SELECT recommendation_id, n > 1 AS tied, CASE WHEN n = 1 THEN s END AS last_status FROM at_last)
SELECT r.id, r.status AS snapshot_status, h.last_status AS history_status, coalesce(h.tied, false) AS tied
FROM recommendations r LEFT JOIN h ON h.recommendation_id = r.id
WHERE h.last_status IS NULL OR h.last_status <> r.status
"""

TIME_TO_TERMINAL_SQL = """
WITH a AS (
  SELECT recommendation_id,
         min(created_at) FILTER (WHERE status = 'pending') AS p,
         min(created_at) FILTER (WHERE status = 'accepted') AS acc,
         min(created_at) FILTER (WHERE status = 'expired') AS exp
  FROM events_recommendation GROUP BY recommendation_id)
SELECT recommendation_id,
       CASE WHEN acc = exp THEN NULL WHEN exp IS NULL OR acc < exp THEN 'accepted' ELSE 'expired' END AS terminal_status,
       (epoch_us(least(acc, exp)) - epoch_us(p)) / 1000000.0 AS seconds
FROM a WHERE p IS NOT NULL AND (acc IS NOT NULL OR exp IS NOT NULL)
"""

DAILY_HISTORY_COUNTS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS entries
FROM events_recommendation GROUP BY 1, 2
"""

USER_RECOMMENDATION_ACTIVITY_SQL = """
SELECT u.id AS user_id,
       (SELECT count(*) FROM recommendations r WHERE r.from_user_id = u.id) AS sent,
       (SELECT count(*) FROM recommendations r WHERE r.to_user_id = u.id) AS received,
       (SELECT count(*) FROM recommendations r WHERE r.to_user_id = u.id AND r.status = 'accepted') AS accepted_received
FROM users u
"""

TOP_RECOMMENDED_MUSHROOMS_SQL = """
WITH c AS (SELECT mushroom_id, count(*) AS recommendations FROM recommendations GROUP BY 1
           ORDER BY recommendations DESC, mushroom_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY c.recommendations DESC, c.mushroom_id) AS INTEGER) AS rank,
       c.mushroom_id, c.recommendations,
       CASE WHEN m.id IS NULL THEN NULL WHEN m.class = 'e' THEN 'edible' WHEN m.class = 'p' THEN 'poisonous'
            ELSE 'unknown' END AS class,
       CASE WHEN m.id IS NULL THEN NULL ELSE
         CASE m.cap_color WHEN 'n' THEN 'brown' WHEN 'b' THEN 'buff' WHEN 'c' THEN 'cinnamon' WHEN 'g' THEN 'gray'
                          WHEN 'r' THEN 'green' WHEN 'p' THEN 'pink' WHEN 'u' THEN 'purple' WHEN 'e' THEN 'red'
                          WHEN 'w' THEN 'white' WHEN 'y' THEN 'yellow' WHEN 'o' THEN 'orange' WHEN 'k' THEN 'black'
                          WHEN 'l' THEN 'light_brown' ELSE 'unknown' END END AS cap_color
FROM c LEFT JOIN mushroom m ON m.id = c.mushroom_id
"""

MUSHROOM_CLASS_ACCEPTANCE_SQL = """
WITH j AS (
  SELECT CASE WHEN m.id IS NULL THEN 'missing' WHEN m.class = 'e' THEN 'edible'
              WHEN m.class = 'p' THEN 'poisonous' ELSE 'unknown' END AS class, r.status
  FROM recommendations r LEFT JOIN mushroom m ON m.id = r.mushroom_id)
SELECT class, count(*) AS recommendations,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'expired') AS expired,
       CASE WHEN count(*) FILTER (WHERE status IN ('accepted', 'expired')) > 0
            THEN CAST(count(*) FILTER (WHERE status = 'accepted') AS DOUBLE)
                 / count(*) FILTER (WHERE status IN ('accepted', 'expired')) END AS acceptance_rate
FROM j GROUP BY class
"""


def stale_pending_recommendations(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Recommendations still pending with no activity for ``days`` days, measured from the
    latest history entry in the table (the data's own "now")."""
    history = read_table(spark, data_dir, "events_recommendation")
    now = history.agg(F.max("created_at")).first()[0]
    recs = read_table(spark, data_dir, "recommendations")
    if now is None:
        return wf.stale_pending(recs, history, days, None).where(F.lit(False))
    return wf.stale_pending(recs, history, days, now)


STALE_PENDING_RECOMMENDATIONS_SQL = """
WITH now AS (SELECT max(created_at) AS t FROM events_recommendation),
last AS (SELECT recommendation_id, max(created_at) AS last_activity FROM events_recommendation GROUP BY 1),
j AS (SELECT r.id, r.from_user_id, r.mushroom_id, coalesce(l.last_activity, r.created_at) AS last_activity
      FROM recommendations r LEFT JOIN last l ON l.recommendation_id = r.id WHERE r.status = 'pending')
SELECT id, from_user_id, mushroom_id, last_activity,
       (epoch_us((SELECT t FROM now)) - epoch_us(last_activity)) / 86400000000.0 AS idle_days
FROM j WHERE (epoch_us((SELECT t FROM now)) - epoch_us(last_activity)) / 86400000000.0 >= 30
"""

RECOMMENDATION_FUNNEL_WEEKLY_SQL = """
WITH reached AS (
  SELECT recommendation_id AS id,
         max(CASE WHEN status = 'viewed' THEN 1 ELSE 0 END) AS viewed,
         max(CASE WHEN status = 'rejected' THEN 1 ELSE 0 END) AS rejected,
         max(CASE WHEN status = 'accepted' THEN 1 ELSE 0 END) AS accepted,
         max(CASE WHEN status = 'expired' THEN 1 ELSE 0 END) AS expired
  FROM events_recommendation GROUP BY 1)
SELECT CAST(date_trunc('week', CAST(r.created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
       count(*) AS created, coalesce(sum(viewed), 0) AS viewed, coalesce(sum(rejected), 0) AS rejected,
       coalesce(sum(accepted), 0) AS accepted, coalesce(sum(expired), 0) AS expired
FROM recommendations r LEFT JOIN reached h ON h.id = r.id
GROUP BY 1
"""

SENDER_ACCEPTANCE_PROFILE_SQL = """
SELECT from_user_id, count(*) AS sent,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'expired') AS expired,
       CASE WHEN count(*) FILTER (WHERE status IN ('accepted', 'expired')) > 0
            THEN CAST(count(*) FILTER (WHERE status = 'accepted') AS DOUBLE)
                 / count(*) FILTER (WHERE status IN ('accepted', 'expired')) END AS acceptance_rate
FROM recommendations GROUP BY from_user_id
"""
