"""User-account jobs: listing, export, sign-ups, deletions and their cascades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as ac
from ..operators import requests as rq
from ..operators.constraints import audit
from ..operators.paging import page
from ..operators.records import user_docs
from ..operators.workflow import REC_COLUMNS, HISTORY_COLUMNS
from ..session import fresh_path
from ..sources import read_table, write_new_snapshot, write_text_records


def user_page(spark: SparkSession, data_dir: str, limit: int = 10, offset: int = 0) -> DataFrame:
    """One page of users by ascending id, without password hashes."""
    return page(ac.public_users(read_table(spark, data_dir, "users")), "id", limit, offset)


def user_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user in the public JSON shape, written as text records."""
    docs = user_docs(read_table(spark, data_dir, "users"))
    back = write_text_records(docs, "doc", fresh_path(spark, "exports", "user_json"))
    return back.select(F.get_json_object("doc", "$.id").alias("id"), "doc")


def _signups(spark, data_dir):
    users = read_table(spark, data_dir, "users")
    decoded = rq.decode_signups(read_table(spark, data_dir, "signups"))
    return users, ac.signup_outcomes(decoded, users)


def signup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert or reject each sign-up request (taken email or bad body)."""
    return _signups(spark, data_dir)[1].select("request_id", "outcome")


def users_after_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing users plus one account per inserted sign-up, written to a new location."""
    users, outcomes = _signups(spark, data_dir)
    new = users.unionByName(ac.inserted_users(outcomes))
    return write_new_snapshot(new, fresh_path(spark, "users"))


def _deletions(spark, data_dir):
    users = read_table(spark, data_dir, "users")
    decoded = rq.decode_deletions(read_table(spark, data_dir, "deletions"))
    return users, ac.deletion_outcomes(decoded, users)


def deletion_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete, no such user, or bad request for each deletion request."""
    return _deletions(spark, data_dir)[1].select("request_id", "user_id", "outcome")


def users_after_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users snapshot after all deletions, written to a new location."""
    users, outcomes = _deletions(spark, data_dir)
    return write_new_snapshot(ac.remove_users(users, ac.deleted_ids(outcomes)), fresh_path(spark, "users"))


def recommendations_after_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations left after the deletion cascade, written to a new location."""
    _, outcomes = _deletions(spark, data_dir)
    recs = read_table(spark, data_dir, "recommendations")
    kept = ac.cascade_recommendations(recs, ac.deleted_ids(outcomes))
    return write_new_snapshot(kept, fresh_path(spark, "recommendations")).select(*REC_COLUMNS)


def history_after_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """History without the rows of recommendations the cascade removed."""
    _, outcomes = _deletions(spark, data_dir)
    recs = read_table(spark, data_dir, "recommendations")
    history = read_table(spark, data_dir, "events_recommendation")
    removed = ac.removed_recommendations(recs, ac.deleted_ids(outcomes))
    kept = ac.cascade_history(history, removed)
    return write_new_snapshot(kept, fresh_path(spark, "history")).select(*HISTORY_COLUMNS)


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose email addresses differ only by letter case."""
    return ac.email_case_collisions(read_table(spark, data_dir, "users"))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of users, recommendations and history that breaks a declared constraint."""
    tables = {n: read_table(spark, data_dir, n) for n in ("users", "recommendations", "events_recommendation")}
    return audit(tables)


# Expected-result SQL (DuckDB dialect) over the raw tables; the tests compare the jobs above with it.

USER_PAGE_SQL = """
SELECT id, user_name, email FROM users ORDER BY lower(id), id LIMIT 10 OFFSET 0
"""

EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(email) AS email_key, count(*) AS accounts FROM users GROUP BY 1 HAVING count(*) >= 2
"""

DELETION_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT request_id, ts, user_id FROM deletions),
v AS (SELECT request_id, ts,
             CASE WHEN regexp_full_match(user_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
                  THEN lower(user_id) END AS user_id
      FROM d),
k AS (SELECT v.*, u.id IS NOT NULL AS known,
             row_number() OVER (PARTITION BY v.user_id, u.id IS NOT NULL ORDER BY ts, request_id) AS rn
      FROM v LEFT JOIN users u ON u.id = v.user_id)
SELECT request_id, user_id,
       CASE WHEN user_id IS NULL THEN 'bad_request' WHEN known AND rn = 1 THEN 'deleted' ELSE 'no_such_user' END AS outcome
FROM k
"""

CONSTRAINT_AUDIT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id AS row_id, 'not_null' AS rule, c AS column_name
  FROM (SELECT id, unnest(['id', 'user_name', 'email', 'password']) AS c,
               unnest([id IS NULL, user_name IS NULL, email IS NULL, password IS NULL]) AS bad FROM users) WHERE bad
  UNION ALL SELECT 'users', id, 'length', 'password' FROM users WHERE length(password) > 255
  UNION ALL SELECT 'users', id, 'primary_key', 'id' FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'users', id, 'unique', 'email' FROM users WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'recommendations', id, 'not_null', c
  FROM (SELECT id, unnest(['id', 'from_user_id', 'mushroom_id', 'status', 'created_at', 'updated_at']) AS c,
               unnest([id IS NULL, from_user_id IS NULL, mushroom_id IS NULL, status IS NULL, created_at IS NULL,
                       updated_at IS NULL]) AS bad FROM recommendations) WHERE bad
  UNION ALL SELECT 'recommendations', id, 'length', 'status' FROM recommendations WHERE length(status) > 20
  UNION ALL SELECT 'recommendations', id, 'primary_key', 'id' FROM recommendations
            WHERE id IN (SELECT id FROM recommendations GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'recommendations', id, 'foreign_key', 'from_user_id' FROM recommendations
            WHERE from_user_id IS NOT NULL AND from_user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'recommendations', id, 'foreign_key', 'to_user_id' FROM recommendations
            WHERE to_user_id IS NOT NULL AND to_user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'recommendations', id, 'check', 'from_user_id' FROM recommendations WHERE from_user_id = to_user_id
  UNION ALL SELECT 'events_recommendation', id, 'not_null', c
  FROM (SELECT id, unnest(['id', 'recommendation_id', 'status', 'created_at']) AS c,
               unnest([id IS NULL, recommendation_id IS NULL, status IS NULL, created_at IS NULL]) AS bad
        FROM events_recommendation) WHERE bad
  UNION ALL SELECT 'events_recommendation', id, 'length', 'status' FROM events_recommendation WHERE length(status) > 20
  UNION ALL SELECT 'events_recommendation', id, 'primary_key', 'id' FROM events_recommendation
            WHERE id IN (SELECT id FROM events_recommendation GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'events_recommendation', id, 'foreign_key', 'recommendation_id' FROM events_recommendation
            WHERE recommendation_id IS NOT NULL
              AND recommendation_id NOT IN (SELECT id FROM recommendations WHERE id IS NOT NULL))
"""
