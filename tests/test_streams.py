"""Streams give the batch jobs' results, whatever arrived before them and however it is cut."""

from __future__ import annotations

from mycoflow.plans import accounts, commands, streams
from mycoflow.sources import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def copy_logs(spark, source, target, log, files=1, keep="true"):
    """Copy the tables a stream reads; the log lands file by file in the order of its times."""
    for name in {"users", "recommendations"} - {log}:
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    part = read_table(spark, source, log).where(keep)
    ends = part.selectExpr("unix_micros(ts) t").approxQuantile("t", [i / files for i in range(1, files)] + [1.0], 0.0)
    for low, high in zip([-1, *ends], ends):
        (part.where(f"unix_micros(ts) > {int(low)} and unix_micros(ts) <= {int(high)}").coalesce(1)
         .write.mode("append").parquet(f"{target}/{log}.parquet"))


def test_a_replaced_log_gives_the_batch_result(spark, sf0001, scratch):
    copy_logs(spark, sf0001, f"{scratch}/a", "signups", keep="request_id % 7 = 0")
    small = streams.signup_stream_apply(spark, f"{scratch}/a").count()
    read_table(spark, sf0001, "signups").write.mode("overwrite").parquet(f"{scratch}/a/signups.parquet")
    found = streams.signup_stream_apply(spark, f"{scratch}/a")
    assert found.count() > small
    assert rows(found) == rows(accounts.signup_outcomes(spark, f"{scratch}/a").select(*found.columns))


def test_micro_batches_and_merged_state(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr("mycoflow.streaming.common.COMPACT_EVERY", 2)
    copy_logs(spark, sf0001, scratch, "commands", files=5)
    root = f"{scratch}/root"
    found = streams.command_stream_replay(spark, scratch, max_files_per_trigger=1, root=root)
    before = rows(found)
    assert before == rows(commands.command_replay_outcomes(spark, scratch).select(*found.columns))
    # Resuming finds nothing new: no request is repeated or lost.
    assert rows(streams.command_stream_replay(spark, scratch, max_files_per_trigger=1, root=root)) == before


def test_few_keys_read_few_files(spark, scratch):
    from mycoflow.streaming.common import KeyedTable
    df = spark.range(200).selectExpr("concat('k', id) as id", "id as n")
    table = KeyedTable(df, "id", scratch)
    keys = spark.createDataFrame([("k7",), ("none",)], "id string")
    touched = table.touched(keys)
    # Made unreadable for the test: every slot but those of the keys.
    for slot in set(range(table.slots)) - set(touched):
        spark.createDataFrame([("not parquet",)], "x string").write.mode("overwrite").text(f"{scratch}/rows/slot={slot}")
    assert [tuple(r) for r in table.read(keys, touched).collect()] == [("k7", 7)]
    assert KeyedTable(df.limit(0), "id", scratch).slots == table.slots
