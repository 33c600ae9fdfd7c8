"""Loading exported service tables under the declared constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import write_new_snapshot
from .joins import left_join

#: Longest stored values, in characters.
PASSWORD_LENGTH, STATUS_LENGTH = 255, 20


def _first_rule(**broken: Column) -> Column:
    """Name of the first broken rule, NULL when the row breaks none."""
    return F.coalesce(*(F.when(faulty, name) for name, faulty in broken.items()))


def judged_users(users: DataFrame) -> DataFrame:
    """``users`` with ``rule``. Of several accounts with one email, the one with the smallest id is kept."""
    too_long = F.coalesce(F.length("password") > PASSWORD_LENGTH, F.lit(False))
    holders = users.where(~too_long).groupBy("email").agg(F.min("id").alias("holder"))
    return (users.join(holders, "email", "left")
            .select(*(users[c] for c in users.columns), _first_rule(length=too_long, unique=F.col("holder") < F.col("id")).alias("rule")))


def _dangling(rows: DataFrame, column: str, loaded: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` joined with the loaded ids, and whether ``column`` names none of them (NULL names nothing)."""
    mark = f"{column}_loaded"
    ids = loaded.select(F.col("id").alias(column)).distinct().withColumn(mark, F.lit(True))
    return left_join(rows, ids, column), F.col(column).isNotNull() & F.col(mark).isNull()


def judged_recommendations(recs: DataFrame, users: DataFrame) -> DataFrame:
    """``recs`` with ``rule``, given the users that were loaded."""
    rows, no_sender = _dangling(recs, "from_user_id", users)
    rows, no_recipient = _dangling(rows, "to_user_id", users)
    rule = _first_rule(length=F.length("status") > STATUS_LENGTH, check=F.col("from_user_id") == F.col("to_user_id"),
                       foreign_key=no_sender | no_recipient)
    return rows.select(*recs.columns, rule.alias("rule"))


def judged_history(history: DataFrame, recs: DataFrame) -> DataFrame:
    """``history`` with ``rule``, given the recommendations that were loaded."""
    rows, dangling = _dangling(history, "recommendation_id", recs)
    return rows.select(*history.columns, _first_rule(length=F.length("status") > STATUS_LENGTH, foreign_key=dangling).alias("rule"))


def restore(users: DataFrame, recs: DataFrame, history: DataFrame, target: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Load the three tables in order; returns (loaded, refused) of each, read back from ``target``.

    A reference holds only if the row it names was itself loaded. Loaded rows stand unchanged under
    ``target``/<table>, refused ones with their ``rule`` under ``target``/quarantine/<table>.
    """
    done: dict[str, tuple[DataFrame, DataFrame]] = {}

    def load(name: str, judged: DataFrame) -> DataFrame:
        loaded = write_new_snapshot(judged.where("rule is null").drop("rule"), f"{target}/{name}")
        done[name] = loaded, write_new_snapshot(judged.where("rule is not null"), f"{target}/quarantine/{name}")
        return loaded

    loaded_users = load("users", judged_users(users))
    loaded_recs = load("recommendations", judged_recommendations(recs, loaded_users))
    load("events_recommendation", judged_history(history, loaded_recs))
    return done
