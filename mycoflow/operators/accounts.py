"""User accounts: sign-ups under a unique-email rule, deletions with their cascade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import stable_uuid
from ..session import cut_lineage

USER_COLUMNS = ["id", "user_name", "email", "password"]


def public_users(users: DataFrame) -> DataFrame:
    """``id, user_name, email``: the password hash is dropped."""
    return users.select("id", "user_name", "email")


def _order_key() -> F.Column:
    return F.struct(F.col("ts"), F.col("request_id"))


def signup_outcomes(decoded: DataFrame, users: DataFrame) -> DataFrame:
    """``request_id, ts, valid, user_name, email, password, outcome`` per sign-up request.

    Among valid requests for one email (exact text) the earliest by ``(ts, request_id)``
    is inserted unless an existing user holds the email. A small table with the earliest
    request per email, left out if the email is taken, is written once; the requests join
    to it in a stage of their own, where Spark can split those of a very popular email.
    """
    valid = decoded.where(F.col("valid"))
    firsts = cut_lineage(valid.groupBy("email").agg(F.min(_order_key()).alias("first"))
                         .join(users.select("email"), "email", "left_anti"))
    decided = (valid.join(firsts, "email", "left")
               .withColumn("outcome", F.when(_order_key() == F.col("first"), "inserted").otherwise("duplicate_email"))
               .drop("first"))
    bad = decoded.where(~F.col("valid")).withColumn("outcome", F.lit("bad_request"))
    return decided.unionByName(bad)


def inserted_users(outcomes: DataFrame) -> DataFrame:
    """New user rows for inserted sign-ups, with stable generated ids."""
    return (outcomes.where(F.col("outcome") == "inserted")
            .select(stable_uuid("user", F.col("request_id")).alias("id"), "user_name", "email", "password"))


def deletion_outcomes(decoded: DataFrame, users: DataFrame) -> DataFrame:
    """``request_id, ts, user_id, outcome`` per deletion request.

    The earliest valid request naming an existing user deletes it; later ones and
    unknown ids find no such user; malformed ids are bad requests.
    """
    known = users.select(F.col("id").alias("user_id")).withColumn("known", F.lit(True))
    valid = decoded.where(F.col("valid")).join(known, "user_id", "left")
    firsts = (valid.where(F.col("known")).groupBy("user_id")
              .agg(F.min(_order_key()).alias("first")))
    decided = (valid.join(firsts, "user_id", "left")
              .withColumn("outcome", F.when(F.col("known") & (_order_key() == F.col("first")), "deleted")
                          .otherwise("no_such_user"))
              .select("request_id", "ts", "user_id", "outcome"))
    bad = decoded.where(~F.col("valid")).select("request_id", "ts", "user_id", F.lit("bad_request").alias("outcome"))
    return decided.unionByName(bad)


def deleted_ids(outcomes: DataFrame) -> DataFrame:
    """Distinct ids of deleted users (column ``id``)."""
    return outcomes.where(F.col("outcome") == "deleted").select(F.col("user_id").alias("id")).distinct()


def remove_users(users: DataFrame, deleted: DataFrame) -> DataFrame:
    return users.join(deleted, "id", "left_anti")


def removed_recommendations(recs: DataFrame, deleted: DataFrame) -> DataFrame:
    """Ids of recommendations sent or received by a deleted user.

    Two equi-joins (one per key column) instead of one join on an OR, which would
    degrade to a nested loop.
    """
    by_from = recs.join(deleted.withColumnRenamed("id", "from_user_id"), "from_user_id", "left_semi")
    by_to = recs.join(deleted.withColumnRenamed("id", "to_user_id"), "to_user_id", "left_semi")
    return by_from.select("id").union(by_to.select("id")).distinct()


def cascade_recommendations(recs: DataFrame, deleted: DataFrame) -> DataFrame:
    """Recommendations whose sender and recipient both survive (NULL recipient survives)."""
    kept = recs.join(deleted.withColumnRenamed("id", "from_user_id"), "from_user_id", "left_anti")
    kept = kept.join(deleted.withColumnRenamed("id", "to_user_id"), "to_user_id", "left_anti")
    return kept.select(*recs.columns)


def cascade_history(history: DataFrame, removed: DataFrame) -> DataFrame:
    """History rows whose recommendation was not removed."""
    return history.join(removed.withColumnRenamed("id", "recommendation_id"), "recommendation_id",
                        "left_anti").select(*history.columns)


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Email keys (lower-cased) shared by two or more accounts."""
    return (users.groupBy(F.lower("email").alias("email_key"))
            .agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= 2))
