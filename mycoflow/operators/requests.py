"""Request logs: deduplication, body decoding, quarantine and retry reports.

A client retry repeats a whole row, so each log is deduplicated on ``request_id``
(a shuffle with map-side partial aggregation). Bodies are parsed on the JVM into
variant fields, so JSON types are checked exactly: ``"1"`` is a string, ``1`` is not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.ids import is_uuid, packed_id, unpacked_id
from ..functions.jsonfields import is_json_string, json_string, json_type, parse_fields, parsed_ok

LOGS = ("signups", "deletions", "proposals", "commands")


def dedupe_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id`` (retries are exact copies, so any copy will do)."""
    return log.dropDuplicates(["request_id"])


def _optional_string(v: Column) -> Column:
    t = json_type(v)
    return v.isNull() | (t == "null") | (t == "string")


def _raw(keep_raw: bool, column: str = "body") -> list:
    return [F.col(column).alias("raw")] if keep_raw else []


def decode_signups(signups: DataFrame, keep_raw: bool = False) -> DataFrame:
    """``request_id, ts, valid, user_name, email, password`` per request (plus ``raw``,
    the stored body, with ``keep_raw``)."""
    keys = ["userName", "email", "password"]
    p = parse_fields(F.col("body"), keys)
    valid = parsed_ok(p, F.col("body"))
    for k in keys:
        valid = valid & is_json_string(p.getField(k))
    valid = F.coalesce(valid, F.lit(False))
    return dedupe_requests(signups).select(
        "request_id", "ts", valid.alias("valid"),
        *[F.when(valid, json_string(p.getField(k))).alias(n)
          for k, n in zip(keys, ["user_name", "email", "password"])], *_raw(keep_raw))


def decode_proposals(proposals: DataFrame, keep_raw: bool = False) -> DataFrame:
    """``request_id, ts, actor_id, valid, from_user_id, mushroom_id, note`` per request."""
    p = parse_fields(F.col("body"), ["fromUserId", "mushroomId", "note"])
    frm, mush, note = p.getField("fromUserId"), p.getField("mushroomId"), p.getField("note")
    valid = F.coalesce(parsed_ok(p, F.col("body")) & is_json_string(frm) & is_uuid(json_string(frm))
                       & is_json_string(mush) & is_uuid(json_string(mush)) & _optional_string(note),
                       F.lit(False))
    return dedupe_requests(proposals).select(
        "request_id", "ts", "actor_id", valid.alias("valid"),
        F.when(valid, F.lower(json_string(frm))).alias("from_user_id"),
        F.when(valid, F.lower(json_string(mush))).alias("mushroom_id"),
        F.when(valid, json_string(note)).alias("note"), *_raw(keep_raw))


def decode_commands(commands: DataFrame, keep_raw: bool = False) -> DataFrame:
    """``request_id, ts, actor_id, valid, recommendation_id, event`` per request."""
    p = parse_fields(F.col("body"), ["recommendationId", "event"])
    rec, event = p.getField("recommendationId"), p.getField("event")
    valid = F.coalesce(parsed_ok(p, F.col("body")) & is_json_string(rec) & is_uuid(json_string(rec)) & is_json_string(event),
                       F.lit(False))
    decoded = commands.select(
        "request_id", "ts", packed_id(F.col("actor_id")).alias("actor_id"), valid.alias("valid"),
        packed_id(F.when(valid, F.lower(json_string(rec)))).alias("recommendation_id"),
        F.when(valid, json_string(event)).alias("event"), *_raw(keep_raw))
    # The decoded columns with packed ids are smaller than the body, so they are what the deduplication moves.
    return dedupe_requests(decoded).withColumns({k: unpacked_id(F.col(k)) for k in ("actor_id", "recommendation_id")})


def decode_deletions(deletions: DataFrame, keep_raw: bool = False) -> DataFrame:
    """``request_id, ts, valid, user_id`` (lower-cased UUID text, NULL when malformed)."""
    valid = is_uuid(F.col("user_id"))
    return dedupe_requests(deletions).select(
        "request_id", "ts", valid.alias("valid"), F.when(valid, F.lower("user_id")).alias("user_id"),
        *_raw(keep_raw, "user_id"))


DECODERS = {"signups": decode_signups, "deletions": decode_deletions,
            "proposals": decode_proposals, "commands": decode_commands}


def quarantined(log_name: str, decoded_with_raw: DataFrame) -> DataFrame:
    """``log_name, request_id, ts, raw`` of the malformed rows of a decoded log."""
    return (decoded_with_raw.where(~F.col("valid"))
            .select(F.lit(log_name).alias("log_name"), "request_id", "ts", "raw"))


def invalid_requests(log_name: str, log: DataFrame) -> DataFrame:
    """``log_name, request_id, ts, raw`` for each malformed request of one log.

    The stored text rides along through the decoder, so no join back to the log is needed.
    """
    return quarantined(log_name, DECODERS[log_name](log, keep_raw=True))


def quarantine(logs: dict[str, DataFrame]) -> DataFrame:
    """Every malformed request across the given logs."""
    return reduce(DataFrame.unionByName, [invalid_requests(n, df) for n, df in logs.items()])


def duplicate_requests(logs: dict[str, DataFrame]) -> DataFrame:
    """``log_name, request_id, copies, identical`` for request ids seen twice or more.

    ``identical`` compares whole rows with NULL equal to NULL: the smallest and largest
    row of a group are equal exactly when all rows are, and both are kept in constant
    memory per group.
    """
    parts = []
    for name, df in logs.items():
        row = F.struct(*[F.col(c) for c in df.columns])
        parts.append(df.groupBy("request_id")
                     .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
                     .where(F.col("copies") >= 2)
                     .select(F.lit(name).alias("log_name"), "request_id", "copies",
                             F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))
    return reduce(DataFrame.unionByName, parts)


def land_log(log: DataFrame) -> DataFrame:
    """One copy per request with ``ts_date``, the UTC date, for a day-partitioned table.

    Rows are range-partitioned by ``(ts_date, request_id)``: each write task then holds a
    few consecutive days (a large day spreads over several tasks), so the day-partitioned
    write makes few files per day. Copies share ``ts``, so deduplicating on
    ``(ts_date, request_id)`` is deduplicating on ``request_id``, and it reuses that
    partitioning instead of shuffling again.
    """
    dated = log.withColumn("ts_date", utc_date(F.col("ts")))
    return dated.repartitionByRange("ts_date", "request_id").dropDuplicates(["ts_date", "request_id"]) \
        .select(*log.columns, "ts_date")


def decode_requests(log: DataFrame, kind: str) -> DataFrame:
    """Typed rows of one request log (``signups``, ``deletions``, ``proposals`` or
    ``commands``), one per request, with ``valid`` marking well-formed ones."""
    if kind not in DECODERS:
        raise ValueError(f"unknown request log {kind!r}; one of {sorted(DECODERS)}")
    return DECODERS[kind](log)
