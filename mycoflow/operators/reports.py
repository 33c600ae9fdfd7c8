"""Reports that combine the catalogue, specimens, recommendations and client logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import seconds_between, utc_date
from ..functions.statuses import STATUSES
from ..session import cut_lineage
from .catalogue import clean_catalogue
from .specimens import toxicity_values

_MINUTE = 60_000_000


def retry_report(attempts: DataFrame, commands: DataFrame) -> DataFrame:
    """How often each client sent the same command, by retries and by new clicks.

    ``attempts`` is the clients' log, ``commands`` the decoded request log. The busiest minute of a
    group is found minute by minute: an attempt is compared with those of its own minute and the
    next, so that a client which never stops is spread over tasks.
    """
    known = commands.where("valid").select("request_id", "recommendation_id", "event")
    key = ["client_id", "recommendation_id", "event"]
    sent = (attempts.where("client_id is not null").join(known, "request_id")
            .select(*key, "request_id", F.unix_micros("sent_at").alias("t"))
            .withColumn("own", F.floor(F.col("t") / _MINUTE)))
    sent = cut_lineage(sent)
    totals = (sent.groupBy(*key).agg(F.count("*").alias("attempts"), F.countDistinct("request_id").alias("requests"))
              .where("attempts > 1"))
    ahead = Window.partitionBy(*key, "minute").orderBy("t").rangeBetween(0, _MINUTE - 1)
    peaks = (sent.withColumn("minute", F.explode(F.array(F.col("own"), F.col("own") - 1)))
             .withColumn("within", F.count("*").over(ahead)).where("own = minute")
             .groupBy(*key).agg(F.max("within").alias("peak_minute")))
    return totals.join(peaks, key).select(
        *key, "attempts", "requests", (F.col("requests") - 1).alias("repeated_clicks"),
        (F.col("attempts") - F.col("requests")).alias("retries"), "peak_minute")


def status_backlog(history: DataFrame) -> DataFrame:
    """How many recommendations stood in each status at the end of every UTC day.

    Each change of a recommendation's end-of-day status adds one to the new status and takes one
    from the old; running sums over the days give the backlog.
    """
    order = F.array_position(F.array(*map(F.lit, STATUSES)), F.col("status"))
    last = (history.where(F.col("status").isin(*STATUSES))
            .groupBy("recommendation_id", utc_date(F.col("created_at")).alias("day"))
            .agg(F.max(F.struct("created_at", order.alias("order"), "status")).alias("last")))
    before = F.lag("last.status").over(Window.partitionBy("recommendation_id").orderBy("day"))
    moves = last.select("day", F.col("last.status").alias("new"), before.alias("old"))
    moves = moves.select("day", F.explode(F.array(
        F.struct(F.col("new").alias("status"), F.lit(1).alias("change")),
        F.struct(F.col("old").alias("status"), F.lit(-1).alias("change")))).alias("m")).select("day", "m.*").where("status is not null")
    moves = cut_lineage(moves.groupBy("day", "status").agg(F.sum("change").alias("change")))
    days = (moves.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
            .select(F.explode(F.sequence("a", "b")).alias("day")))
    grid = days.withColumn("status", F.explode(F.array(*map(F.lit, STATUSES))))
    running = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(moves, ["day", "status"], "left")
            .select("day", "status", F.sum(F.coalesce("change", F.lit(0))).over(running).alias("recommendations")))


def mushroom_toxicity(specimens: DataFrame, identifications: DataFrame) -> DataFrame:
    """(mushroom_id, max_toxicity): the highest toxicity among the specimens of each mushroom."""
    measured = toxicity_values(specimens).where("toxicity is not null").select(F.col("id").alias("specimen_id"), "toxicity")
    return (identifications.where("mushroom_id is not null").join(measured, "specimen_id")
            .groupBy("mushroom_id").agg(F.max("toxicity").alias("max_toxicity")))


def _rate(accepted: str = "accepted", expired: str = "expired") -> Column:
    decided = F.col(accepted) + F.col(expired)
    return F.when(decided > 0, F.col(accepted) / decided).cast("double")


def acceptance_by_toxicity(recs: DataFrame, toxicity: DataFrame) -> DataFrame:
    """Outcomes of recommendations by the toxicity of their mushroom, in whole steps."""
    return (recs.select("mushroom_id", "status").join(toxicity, "mushroom_id", "left")
            .groupBy(F.floor("max_toxicity").alias("toxicity_band"))
            .agg(F.count("*").alias("recommendations"), F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
                 F.count(F.when(F.col("status") == "expired", 1)).alias("expired"))
            .withColumn("acceptance_rate", _rate()))


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of a numeric column, exact however many rows a key has.

    Counts per rounded value tell which values the middle rows round to; only those rows are sorted.
    """
    rows = rows.select(key, F.col(value).alias("v"), F.floor(value).alias("step"))
    below = Window.partitionBy(key).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (rows.groupBy(key, "step").agg(F.count("*").alias("n"))
             .withColumns({"before": F.coalesce(F.sum("n").over(below), F.lit(0)), "total": F.sum("n").over(Window.partitionBy(key))})
             .withColumns({"low": F.floor((F.col("total") + 1) / 2), "high": F.floor(F.col("total") / 2) + 1})
             .where("low <= before + n and high > before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy(key, "step").orderBy("v"))
    return (rows.join(steps, [key, "step"]).withColumn("rank", rank).where("rank in (low, high)")
            .groupBy(key).agg(F.avg("v").alias("median")))


def acceptance_age(recs: DataFrame, history: DataFrame, classes: DataFrame) -> DataFrame:
    """Mean and median age at first acceptance by class; ``classes`` has (mushroom_id, class)."""
    accepted = (history.where("status = 'accepted'").groupBy(F.col("recommendation_id").alias("id"))
                .agg(F.min("created_at").alias("accepted_at")))
    ages = (recs.select("id", "mushroom_id", "created_at").join(accepted, "id").join(classes, "mushroom_id", "left")
            .select(F.coalesce("class", F.lit("missing")).alias("class"),
                    seconds_between(F.col("created_at"), F.col("accepted_at")).alias("seconds")))
    ages = cut_lineage(ages)
    means = ages.groupBy("class").agg(F.count("*").alias("accepted"), F.avg("seconds").alias("mean_seconds"))
    return (means.join(exact_median(ages, "class", "seconds"), "class")
            .select("class", "accepted", "mean_seconds", F.col("median").alias("median_seconds")))


def open_risks(recs: DataFrame, mushrooms: DataFrame, toxicity: DataFrame) -> DataFrame:
    """Class, toxicity and look-alikes of the mushroom in every open recommendation.

    Look-alikes share decoded cap and bruising. They are counted per combination of these traits,
    never compared pair by pair.
    """
    traits = ["cap_shape", "cap_surface", "cap_color", "bruises"]
    silver = clean_catalogue(mushrooms).select("id", "class", *traits)
    poisonous = (F.col("class") == "poisonous").cast("long")
    alike = silver.groupBy(*traits).agg(F.count("*").alias("same"), F.sum(poisonous).alias("same_poisonous"))
    known = silver.join(alike, traits).select(
        F.col("id").alias("mushroom_id"), "class", (F.col("same") - 1).alias("lookalikes"),
        (F.col("same_poisonous") - poisonous).alias("poisonous_lookalikes"))
    return (recs.where(F.col("status").isin("pending", "viewed", "rejected")).select("id", "mushroom_id")
            .join(known, "mushroom_id", "left").join(toxicity, "mushroom_id", "left")
            .select("id", "mushroom_id", F.coalesce("class", F.lit("missing")).alias("class"), "max_toxicity",
                    "lookalikes", "poisonous_lookalikes"))
