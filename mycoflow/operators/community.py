"""What recommendations and their history say about users: trust, training rows and broken histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.statuses import STATUSES, paths
from ..session import cut_lineage

#: Share of a user's trust that comes from votes, and the largest relative error of a trust score.
DAMPING = 0.85
TOLERANCE = 1e-7
#: Steps of the trust iteration between two written tables.
STEPS = 4

_HOUR = 3_600_000_000


def unexplained_histories(history: DataFrame) -> DataFrame:
    """Recommendations whose history rows fit no run of the workflow, and when they stopped fitting.

    A run passes each status once, so the first time of every status and the first repeat decide;
    no history is gathered or sorted as a whole. A history is broken once it fits none of the runs.
    """
    first = (history.groupBy("recommendation_id").agg(
        F.count("*").alias("entries"),
        F.min(F.when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), F.col("created_at"))).alias("unknown"),
        *(F.min(F.when(F.col("status") == s, F.col("created_at"))).alias(s) for s in STATUSES)))
    place = F.row_number().over(Window.partitionBy("recommendation_id", "status").orderBy("created_at"))
    repeats = (history.select("recommendation_id", "status", "created_at").withColumn("place", place).where("place = 2")
               .groupBy("recommendation_id").agg(F.min("created_at").alias("repeated")))

    def leaves(run: tuple[str, ...]):
        skipped = [F.when(F.col(a).isNull() | (F.col(a) > F.col(b)), F.col(b)) for a, b in zip(run, run[1:])]
        return F.least("unknown", "repeated", *(F.col(s) for s in STATUSES if s not in run), *skipped)

    runs = F.array(*(leaves(run) for run in paths()))
    return (first.join(repeats, "recommendation_id", "left").withColumn("left_at", runs)
            .where(~F.exists("left_at", lambda t: t.isNull()))
            .select("recommendation_id", "entries", F.array_max("left_at").alias("broken_at")))


def trust_scores(users: DataFrame, recs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust of every user, where an accepted recommendation is the recipient's vote for its sender.

    A voter's trust is shared among the votes they cast; the trust of those who cast none goes to all
    users alike. That even part only scales the scores, so the iteration leaves it out and the result
    is scaled to a mean of 1. The scores only grow, and once none grows by more than ``tolerance``, what
    all later steps would add is at most that share of each score. Users are numbered for the iteration,
    since numbers take much less room than ids.
    """
    people = cut_lineage(users.select(F.col("id").alias("name")).distinct().withColumn("user_id", F.monotonically_increasing_id()))
    votes = (recs.where("status = 'accepted' and from_user_id <> to_user_id")
             .groupBy("from_user_id", "to_user_id").agg(F.count("*").alias("votes"))
             .join(people.toDF("from_user_id", "user_id"), "from_user_id")
             .join(people.toDF("to_user_id", "voter"), "to_user_id").select("voter", "user_id", "votes"))
    votes = cut_lineage(votes)
    cast = votes.groupBy("voter").agg(F.sum("votes").alias("cast"))
    shares = cut_lineage(votes.join(cast, "voter").select("voter", "user_id", (DAMPING * F.col("votes") / F.col("cast")).alias("share")))
    scores = people.select("user_id", F.lit(1.0).alias("score"))
    count = total = people.count()
    while count:
        before, score = scores.select("user_id", F.col("score").alias("before")), scores.select("user_id", "score")
        for _ in range(STEPS):
            given = (shares.join(score.withColumnRenamed("user_id", "voter"), "voter")
                     .groupBy("user_id").agg(F.sum(F.col("share") * F.col("score")).alias("given")))
            score = before.join(given, "user_id", "left").select("user_id", (1 + F.coalesce("given", F.lit(0.0))).alias("score"), "before")
        scores = cut_lineage(score)
        total, grown = scores.agg(F.sum("score"), F.max(F.col("score") - F.col("before"))).first()
        if grown <= tolerance:
            break
    return people.join(scores, "user_id").select(F.col("name").alias("user_id"), (F.col("score") * (count / total if count else 1.0)).alias("trust"))


def _counts_before(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Adds how many ``sent`` and ``accepted`` rows with the same ``key`` have a smaller ``t``.

    Whole hours are summed first, so that only the rows of one hour are sorted together.
    """
    kinds = ("sent", "accepted")
    rows = rows.withColumn("hour", F.floor(F.col("t") / _HOUR))
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy(key, "hour").agg(*(F.sum(k).alias(k) for k in kinds))
             .select(key, "hour", *(F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(f"{k}_hours") for k in kinds)))
    within = Window.partitionBy(key, "hour").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumns({f"{k}_within": F.coalesce(F.sum(k).over(within), F.lit(0)) for k in kinds})
            .join(hours, [key, "hour"])
            .withColumns({f"{name}_{k}": F.col(f"{k}_hours") + F.col(f"{k}_within") for k in kinds})
            .drop("hour", *(f"{k}_{part}" for k in kinds for part in ("hours", "within"))))


def acceptance_training_rows(recs: DataFrame, history: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per decided recommendation, with what was known of its sender and mushroom at its creation.

    ``classes`` has (mushroom_id, class). Counts take in other recommendations only, and only what is
    dated before this one; a recommendation counts as accepted from its first accepted history row on.
    """
    accepted = (history.where("status = 'accepted'").groupBy(F.col("recommendation_id").alias("id"))
                .agg(F.min(F.unix_micros("created_at")).alias("accepted_at")))
    known = cut_lineage(recs.select("id", "from_user_id", "mushroom_id", "status", F.unix_micros("created_at").alias("t"))
                        .join(accepted, "id", "left"))
    own = F.coalesce(F.col("accepted_at") < F.col("t"), F.lit(False)).cast("long")
    keys = ["from_user_id", "mushroom_id"]
    rows = (known.select("id", *keys, "status", "t", F.lit(1).alias("sent"), F.lit(0).alias("accepted"), own.alias("own"))
            .unionByName(known.where("accepted_at is not null").select(
                *keys, F.col("accepted_at").alias("t"), F.lit(0).alias("sent"), F.lit(1).alias("accepted")), allowMissingColumns=True))
    rows = _counts_before(_counts_before(rows, "from_user_id", "sender"), "mushroom_id", "mushroom")
    return (rows.where("sent = 1 and status in ('accepted', 'expired')").join(classes, "mushroom_id", "left")
            .select("id", (F.col("status") == "accepted").alias("accepted"), F.coalesce("class", F.lit("missing")).alias("class"),
                    "sender_sent", (F.col("sender_accepted") - F.col("own")).alias("sender_accepted"),
                    "mushroom_sent", (F.col("mushroom_accepted") - F.col("own")).alias("mushroom_accepted")))
