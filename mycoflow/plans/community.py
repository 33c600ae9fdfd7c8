"""Jobs on how users deal with each other's recommendations, and the restore of the service tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import decode
from ..operators import community as cm
from ..operators.restore import restore
from ..session import fresh_path
from ..sources import read_table


def unexplained_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations whose history the workflow cannot have produced: lost, misdated or forged entries."""
    return cm.unexplained_histories(read_table(spark, data_dir, "events_recommendation"))


def user_trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the community trusts each user's recommendations."""
    return cm.trust_scores(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "recommendations"))


def acceptance_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows for predicting acceptance, free of anything dated after the recommendation."""
    classes = read_table(spark, data_dir, "mushroom").select(
        F.col("id").alias("mushroom_id"), decode("class", default="unknown").alias("class"))
    return cm.acceptance_training_rows(read_table(spark, data_dir, "recommendations"),
                                       read_table(spark, data_dir, "events_recommendation"), classes)


def service_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the service tables under their constraints; every row with whether it was loaded, or which rule it breaks."""
    tables = (read_table(spark, data_dir, t) for t in ("users", "recommendations", "events_recommendation"))
    parts = []
    for name, (loaded, refused) in restore(*tables, fresh_path(spark, "restore")).items():
        for rows, rule in ((loaded, F.lit(None).cast("string")), (refused, F.col("rule"))):
            parts.append(rows.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                     F.lit(rows is loaded).alias("loaded"), rule.alias("rule")))
    return reduce(DataFrame.unionAll, parts)


# Expected-result SQL (DuckDB dialect) over the raw tables; the tests compare the jobs above with it.

ACCEPTANCE_TRAINING_SET_SQL = """
WITH a AS (SELECT recommendation_id AS id, min(created_at) AS at FROM events_recommendation WHERE status = 'accepted' GROUP BY 1),
r AS (SELECT r.*, a.at FROM recommendations r LEFT JOIN a USING (id)),
s AS (SELECT r.id, count(*) FILTER (o.created_at < r.created_at) AS sent, count(*) FILTER (o.at < r.created_at) AS accepted
      FROM r JOIN r o ON o.from_user_id = r.from_user_id AND o.id <> r.id GROUP BY 1),
m AS (SELECT r.id, count(*) FILTER (o.created_at < r.created_at) AS sent, count(*) FILTER (o.at < r.created_at) AS accepted
      FROM r JOIN r o ON o.mushroom_id = r.mushroom_id AND o.id <> r.id GROUP BY 1)
SELECT r.id, r.status = 'accepted' AS accepted,
       CASE WHEN c.id IS NULL THEN 'missing' WHEN class = 'e' THEN 'edible' WHEN class = 'p' THEN 'poisonous' ELSE 'unknown' END AS class,
       coalesce(s.sent, 0) AS sender_sent, coalesce(s.accepted, 0) AS sender_accepted,
       coalesce(m.sent, 0) AS mushroom_sent, coalesce(m.accepted, 0) AS mushroom_accepted
FROM r LEFT JOIN s USING (id) LEFT JOIN m USING (id) LEFT JOIN mushroom c ON c.id = r.mushroom_id
WHERE r.status IN ('accepted', 'expired')
"""

SERVICE_RESTORE_SQL = """
WITH u AS (SELECT id, CASE WHEN length(password) > 255 THEN 'length'
                           WHEN EXISTS (SELECT 1 FROM users o WHERE o.email = users.email AND o.id < users.id AND length(o.password) <= 255)
                           THEN 'unique' END AS rule FROM users),
ok AS (SELECT id FROM u WHERE rule IS NULL),
r AS (SELECT id, CASE WHEN length(status) > 20 THEN 'length' WHEN from_user_id = to_user_id THEN 'check'
                      WHEN from_user_id NOT IN (FROM ok) OR to_user_id NOT IN (FROM ok) THEN 'foreign_key' END AS rule
      FROM recommendations),
h AS (SELECT id, CASE WHEN length(status) > 20 THEN 'length'
                      WHEN recommendation_id NOT IN (SELECT id FROM r WHERE rule IS NULL) THEN 'foreign_key' END AS rule
      FROM events_recommendation)
SELECT table_name, id AS row_id, rule IS NULL AS loaded, rule
FROM (SELECT 'users' AS table_name, * FROM u UNION ALL SELECT 'recommendations', * FROM r
      UNION ALL SELECT 'events_recommendation', * FROM h)
"""
