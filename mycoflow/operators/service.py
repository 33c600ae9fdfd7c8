"""The whole service log replayed at once: sign-ups, deletions, proposals and commands
interleaved in ``(ts, request_id)`` order, each seeing what earlier requests left.

The kinds interact only through a few facts, each computed with joins and grouped
aggregates rather than a request-by-request loop:

* A deletion's outcome depends only on the users snapshot (new accounts get ids no
  request can name), so deletions are decided first; each deleted user gets a *death*
  position.
* A sign-up's email is taken by an existing account until that account's death, and by
  the earliest inserted sign-up for it after that; per email this is a grouped ``min``
  over the requests after the death.
* A proposal's actor must exist and not be dead yet.
* Commands replay as in :mod:`mycoflow.operators.replay`, with deaths: a dead actor is
  unknown, and a recommendation disappears when its sender, or its recipient at that
  moment, dies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import accounts as ac
from . import replay as rp
from . import requests as rq
from . import workflow as wf
from .joins import left_join
from ..session import cut_lineage


def deaths_of(deletion_outcomes: DataFrame) -> DataFrame:
    """``user_id, death`` (replay position of the deletion) for every deleted user."""
    return (deletion_outcomes.where(F.col("outcome") == "deleted")
            .select("user_id", rp.position().alias("death")))


def signups_with_deaths(decoded: DataFrame, users: DataFrame, deaths: DataFrame) -> DataFrame:
    """Sign-up outcomes when accounts deleted earlier free their email."""
    pos = rp.position()
    # Several users may hold one email; it is free only after the last of them is deleted.
    holder = (users.select("id", "email").join(deaths.withColumnRenamed("user_id", "id"), "id", "left")
              .groupBy("email").agg(F.lit(True).alias("held"), F.count(F.when(F.col("death").isNull(), 1)).alias("alive"),
                                    F.max("death").alias("last"))
              .select("email", "held", F.when(F.col("alive") == 0, F.col("last")).alias("freed_at")))
    valid = decoded.where(F.col("valid")).join(holder, "email", "left")
    open_ = F.col("held").isNull() | (F.col("freed_at").isNotNull() & (pos > F.col("freed_at")))
    firsts = (valid.where(open_).groupBy("email").agg(F.min(pos).alias("first")))
    decided = (valid.join(firsts, "email", "left")
              .withColumn("outcome", F.when(open_ & (pos == F.col("first")), "inserted").otherwise("duplicate_email"))
              .select(*decoded.columns, "outcome"))
    bad = decoded.where(~F.col("valid")).withColumn("outcome", F.lit("bad_request"))
    return decided.unionByName(bad)


def proposals_with_deaths(decoded: DataFrame, users: DataFrame, deaths: DataFrame) -> DataFrame:
    """Proposal outcomes when an actor deleted earlier is unknown."""
    actors = (wf.known_actor(users)
              .join(deaths.select(F.col("user_id").alias("actor_id"), "death"), "actor_id", "left"))
    j = left_join(decoded, actors, "actor_id")
    alive = F.col("known").isNotNull() & (F.col("death").isNull() | (rp.position() < F.col("death")))
    outcome = (F.when(F.col("actor_id").isNull(), "unauthenticated")
               .when(~F.col("valid"), "bad_request")
               .when(~alive, "unknown_actor")
               .otherwise("created"))
    return j.withColumn("outcome", outcome).drop("known", "death")


def replay_service(logs: dict[str, DataFrame], users: DataFrame, recs: DataFrame, history: DataFrame):
    """Returns ``(outcomes, final_users, final_recommendations, final_history)``.

    Intermediate tables (deletion outcomes, the enriched commands, each pass's hits and
    the per-kind outcomes) are always materialised: they are reused many times, and
    without the cut the combined plan grows too large to optimise.
    """
    dels = ac.deletion_outcomes(rq.decode_deletions(logs["deletions"]), users)
    # Every other request kind consults the deletions; decide them once.
    dels = cut_lineage(dels)
    deaths = deaths_of(dels)
    sign = signups_with_deaths(rq.decode_signups(logs["signups"]), users, deaths)
    props = proposals_with_deaths(rq.decode_proposals(logs["proposals"]), users, deaths)
    cmds, hits, passes = rp.replay(rq.decode_commands(logs["commands"]), recs, users, deaths)
    # Outcomes feed both the report and the three final tables; decide them once.
    sign, props, cmds = cut_lineage(sign), cut_lineage(props), cut_lineage(cmds)

    outcomes = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("log_name"), "request_id", "outcome")
        for name, df in (("signups", sign), ("deletions", dels), ("proposals", props), ("commands", cmds))])

    gone = deaths.select(F.col("user_id").alias("id"))
    final_users = ac.remove_users(users, gone).unionByName(ac.inserted_users(sign))

    # Snapshot recommendations: removed when their sender, or their last recipient, died.
    last = F.coalesce(*[F.col(f"hit{m}") for m in range(passes, 0, -1)])
    touched = rp.snapshot_after(recs, hits, passes)
    last_pos = hits.select(F.col("recommendation_id").alias("id"), last["pos"].alias("_last_pos"))
    d = deaths.select("user_id", "death")
    alive_recs = (touched.join(last_pos, "id", "left")
                  .join(d.withColumnRenamed("user_id", "from_user_id").withColumnRenamed("death", "_fd"),
                        "from_user_id", "left")
                  .join(d.withColumnRenamed("user_id", "to_user_id").withColumnRenamed("death", "_td"),
                        "to_user_id", "left")
                  .where(F.col("_fd").isNull() & F.col("_td").isNull())
                  .select(*wf.REC_COLUMNS))
    created = wf.created_recommendations(props)
    created_alive = created.join(gone.withColumnRenamed("id", "from_user_id"), "from_user_id", "left_anti")
    final_recs = alive_recs.unionByName(created_alive.select(*wf.REC_COLUMNS))

    new_history = (history.unionByName(wf.creation_history(created))
                   .unionByName(rp.applied_history(cmds)))
    # History of recommendations that never were in the snapshot stays; that of removed ones goes.
    known_recs = recs.select(F.col("id").alias("recommendation_id")).unionByName(
        created.select(F.col("id").alias("recommendation_id")))
    removed = known_recs.join(final_recs.select(F.col("id").alias("recommendation_id")), "recommendation_id",
                              "left_anti")
    final_history = new_history.join(removed, "recommendation_id", "left_anti").select(*wf.HISTORY_COLUMNS)
    return outcomes, final_users, final_recs, final_history
