"""Ordered replay of workflow commands through the recommendation state machine.

Commands on one recommendation apply in ``(ts, request_id)`` order, and a refused command
leaves the state unchanged, so each command's outcome depends on which earlier commands
applied. The transition graph has no cycles; its longest path bounds how many commands
can apply to one recommendation (three for the default table). The replay therefore runs
that many passes. Pass ``i`` finds, per recommendation, the first command after the
previous hit that is legal from the previous hit's status:

    hits_i = candidates JOIN hits_{i-1} ON recommendation_id
             WHERE pos > prev_pos AND next_status(prev_status, event) IS NOT NULL
             GROUP BY recommendation_id  ->  min((ts, request_id, new_status, actor))

The passes form one query, so that the candidates are shuffled by recommendation once for all
of them. Only the commands of busy recommendations are spread over several tasks by a salt: they
take the ``min`` per salt and then per id. With the (at most three) hits per recommendation known,
one more join assigns every command the status it saw and hence its outcome. Ids are packed to
half their length on the way.

The optional ``deaths`` table (``user_id, death``) replays commands interleaved with user
deletions: a deleted actor is unknown from its deletion on, and a recommendation whose
sender, or its recipient at that moment, is deleted disappears (later commands find
nothing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import packed_id, stable_uuid, unpacked_id
from ..functions.statuses import STATUSES, TERMINAL, TRANSITIONS, is_event, longest_path, next_status
from ..session import cut_lineage
from .joins import left_join

#: Commands are counted in so many slots of recommendations. A slot with more than BUSY of them
#: holds a busy recommendation, whose commands are spread over SALTS tasks.
SLOTS, BUSY, SALTS = 1 << 16, 250_000, 32
OUTCOME_COLUMNS = ["request_id", "recommendation_id", "outcome", "status_after"]


def position(ts: str = "ts", request_id: str = "request_id") -> Column:
    """Replay order key: ``(ts, request_id)``."""
    return F.struct(F.col(ts).alias("ts"), F.col(request_id).alias("request_id"))


_POS = "struct<ts:timestamp,request_id:bigint>"


def _before(pos: Column, death: Column) -> Column:
    """``pos`` comes before ``death`` (no death means forever)."""
    return death.isNull() | (pos < death)


def _deaths(deaths: DataFrame | None, key: str, name: str) -> DataFrame | None:
    if deaths is None:
        return None
    return deaths.select(F.col("user_id").alias(key), F.col("death").alias(name))


def _with_death(df: DataFrame, deaths: DataFrame | None, key: str, name: str) -> DataFrame:
    d = _deaths(deaths, key, name)
    return df.withColumn(name, F.lit(None).cast(_POS)) if d is None else left_join(df, d, key)


def enrich(commands: DataFrame, recs: DataFrame, users: DataFrame, deaths: DataFrame | None = None):
    """Decoded commands with whether (and until when) their actor exists, and the recommendations' state.

    Returns ``(commands, recommendations)``; the second is the per-recommendation
    starting state (status, sender, and when sender or recipient is deleted). Ids are packed.
    """
    r = recs.select("id", F.col("status").alias("status0"), "from_user_id", F.col("to_user_id").alias("to0"))
    r = _with_death(_with_death(r, deaths, "from_user_id", "from_death"), deaths, "to0", "to0_death")
    r = r.select(packed_id(F.col("id")).alias("recommendation_id"), "status0", packed_id(F.col("from_user_id")).alias("from_user_id"),
                 "from_death", "to0_death", F.lit(True).alias("found"))
    a = _with_death(users.select("id"), deaths, "id", "actor_death").select(
        packed_id(F.col("id")).alias("actor_id"), F.lit(True).alias("known"), "actor_death")
    c = commands.select("request_id", "ts", "valid", "event", *(packed_id(F.col(k)).alias(k) for k in ("actor_id", "recommendation_id")))
    return left_join(c, a, "actor_id").withColumn("known", F.coalesce("known", F.lit(False))), r


def _is_sender() -> Column:
    """The actor sent the recommendation (a NULL sender matches nobody)."""
    return F.coalesce(F.col("actor_id") == F.col("from_user_id"), F.lit(False))


def _candidates(c: DataFrame) -> DataFrame:
    """Commands that pass every rule that does not depend on their recommendation."""
    ok = (F.col("actor_id").isNotNull() & F.col("valid") & is_event(F.col("event")) & F.col("known")
          & F.col("recommendation_id").isNotNull() & _before(position(), F.col("actor_death")))
    return c.where(ok).select("recommendation_id", "ts", "request_id", "event", "actor_id", "actor_death")


def _slot() -> Column:
    """The slot of a recommendation, for counting commands without a row per recommendation."""
    return F.pmod(F.xxhash64("recommendation_id"), F.lit(SLOTS))


def replay_hits(c: DataFrame, r: DataFrame, transitions: dict | None = None, checkpoint: bool = True, busy: int = BUSY):
    """Per recommendation: ``hit1 .. hitN`` structs ``(pos, status, to_user, death)`` of its applied
    commands in order (NULL when fewer applied). Returns ``(hits, passes)``."""
    transitions = transitions or TRANSITIONS
    passes = longest_path(transitions)
    cands, key = _candidates(c), ["recommendation_id"]
    crowded = [row["slot"] for row in cands.groupBy(_slot().alias("slot")).count().where(F.col("count") > busy).collect()]
    start = r.select("recommendation_id", "from_user_id", "from_death", F.col("status0").alias("status"),
                     F.least("from_death", "to0_death").alias("dead_at"), F.lit(None).cast(_POS).alias("after"))
    if crowded:
        key = [*key, "salt"]
        spread = _slot().isin(crowded)
        cands = cands.withColumn("salt", F.when(spread, F.pmod(F.xxhash64("request_id"), F.lit(SALTS)).cast("int")).otherwise(0))
        start = start.withColumn("salt", F.explode(F.sequence(F.lit(0), F.when(spread, SALTS - 1).otherwise(0))))
    found, state, hits = None, start, []
    for i in range(passes):
        pos, legal = position(), next_status(F.col("status"), F.col("event"), transitions)
        eligible = (legal.isNotNull() & ~_is_sender() & (F.col("after").isNull() | (pos > F.col("after")))
                    & _before(pos, F.col("dead_at")))
        hit = F.struct(pos.alias("pos"), legal.alias("status"), F.col("actor_id").alias("to_user"), F.col("actor_death").alias("death"))
        name, earlier = f"hit{i + 1}", [F.first(h).alias(h) for h in hits]
        found = state.join(cands, key, "left" if i else "inner").groupBy(*key).agg(*earlier, F.min(F.when(eligible, hit)).alias(name))
        if crowded:
            found = found.groupBy("recommendation_id").agg(*earlier, F.min(name).alias(name))
        found = found.where(F.col("hit1").isNotNull())
        hits.append(name)
        # The next pass starts after this hit; the recommendation now disappears with its
        # sender or with the new recipient.
        state = start.drop("status", "dead_at", "after").join(found, "recommendation_id").select(
            *key, "from_user_id", "from_death", *hits, F.col(f"{name}.status").alias("status"),
            F.least("from_death", f"{name}.death").alias("dead_at"), F.col(f"{name}.pos").alias("after"))
    return (cut_lineage(found) if checkpoint else found), passes


def outcomes(c: DataFrame, r: DataFrame, hits: DataFrame, passes: int, transitions: dict | None = None) -> DataFrame:
    """Every command's outcome and the status after it."""
    transitions = transitions or TRANSITIONS
    j = left_join(c, r.join(hits, "recommendation_id", "left"), "recommendation_id")
    pos = position()
    hs = [F.col(f"hit{k}") for k in range(1, passes + 1)]
    # A command after hit k (and not after hit k+1) saw hit k's status.
    before = F.col("status0")
    for h in hs:
        before = F.when(h.isNotNull() & (pos > h["pos"]), h["status"]).otherwise(before)
    is_hit = [F.coalesce(pos == h["pos"], F.lit(False)) for h in hs]
    applied = F.lit(False)
    new = F.lit(None).cast("string")
    for h, hit in zip(hs, is_hit):
        applied = applied | hit
        new = F.when(hit, h["status"]).otherwise(new)
    last_hit = F.coalesce(*reversed(hs))
    # A recommendation can only disappear after its last applied command.
    dead_at = F.least(F.col("from_death"), F.when(last_hit.isNotNull(), last_hit["death"]).otherwise(F.col("to0_death")))
    dead = (last_hit.isNull() | (pos > last_hit["pos"])) & F.coalesce(pos > dead_at, F.lit(False))
    j = j.withColumns({"found": F.coalesce("found", F.lit(False)), "_before": before, "_applied": applied, "_new": new, "_dead": dead})
    b, dead = F.col("_before"), F.col("_dead")
    legal = next_status(b, F.col("event"), transitions)
    outcome = (F.when(F.col("actor_id").isNull(), "unauthenticated")
               .when(~F.col("valid"), "bad_request")
               .when(~F.col("found") | dead, "not_found")
               .when(~F.coalesce(b.isin(*STATUSES), F.lit(False)), "invalid_status")
               .when(b.isin(*TERMINAL), "terminal")
               .when(~is_event(F.col("event")), "invalid_event")
               .when(legal.isNull(), "invalid_transition")
               .when(_is_sender(), "self_recommendation")
               .when(~F.col("known") | ~_before(pos, F.col("actor_death")), "unknown_actor")
               .otherwise("applied"))
    status_after = F.when(F.col("valid") & F.col("found") & ~dead,
                          F.when(F.col("_applied"), F.col("_new")).otherwise(b))
    return j.select("request_id", "ts", *(unpacked_id(F.col(k)).alias(k) for k in ("actor_id", "recommendation_id")), "event",
                    outcome.alias("outcome"), status_after.alias("status_after"))


def replay(commands: DataFrame, recs: DataFrame, users: DataFrame, deaths: DataFrame | None = None,
           transitions: dict | None = None, checkpoint: bool = True, busy: int = BUSY):
    """Replay decoded commands; returns ``(outcomes, hits, passes)``.

    Recommendations that share a slot with more than ``busy`` commands have theirs spread over tasks.
    """
    c, r = enrich(commands, recs, users, deaths)
    if checkpoint:
        c = cut_lineage(c)
    hits, passes = replay_hits(c, r, transitions, checkpoint, busy)
    applied = hits.select(unpacked_id(F.col("recommendation_id")).alias("recommendation_id"), *(
        F.col(h).withField("to_user", unpacked_id(F.col(h)["to_user"])).alias(h) for h in hits.columns[1:]))
    return outcomes(c, r, hits, passes, transitions), applied, passes


def snapshot_after(recs: DataFrame, hits: DataFrame, passes: int) -> DataFrame:
    """Recommendations with status and recipient set by their last applied command."""
    last = F.coalesce(*[F.col(f"hit{m}") for m in range(passes, 0, -1)])
    h = hits.select("recommendation_id", last.alias("last")).where(F.col("last").isNotNull())
    j = recs.join(h.withColumnRenamed("recommendation_id", "id"), "id", "left")
    return j.select("id", "from_user_id",
                    F.when(F.col("last").isNotNull(), F.col("last.to_user")).otherwise(F.col("to_user_id")).alias("to_user_id"),
                    "mushroom_id",
                    F.when(F.col("last").isNotNull(), F.col("last.status")).otherwise(F.col("status")).alias("status"),
                    "note", "created_at", "updated_at")


def snapshot_from_outcomes(recs: DataFrame, outcome_rows: DataFrame) -> DataFrame:
    """Recommendations with status and recipient set by their last applied command,
    read from the outcome table (at most a handful of applied rows per recommendation)."""
    last = (outcome_rows.where(F.col("outcome") == "applied")
            .groupBy(F.col("recommendation_id").alias("id"))
            .agg(F.max(F.struct("ts", "request_id", "status_after", "actor_id")).alias("last")))
    j = recs.join(last, "id", "left")
    hit = F.col("last").isNotNull()
    return j.select("id", "from_user_id",
                    F.when(hit, F.col("last.actor_id")).otherwise(F.col("to_user_id")).alias("to_user_id"),
                    "mushroom_id", F.when(hit, F.col("last.status_after")).otherwise(F.col("status")).alias("status"),
                    "note", "created_at", "updated_at")


def applied_history(outcome_rows: DataFrame) -> DataFrame:
    """One history row per applied command, with a stable id (a rerun adds no new ids)."""
    return (outcome_rows.where(F.col("outcome") == "applied")
            .select(stable_uuid("history:command", F.col("request_id")).alias("id"), "recommendation_id",
                    F.col("status_after").alias("status"), F.col("ts").alias("created_at")))
