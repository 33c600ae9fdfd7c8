"""Which request bodies count as one JSON object. All bodies and ids are made up for tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mycoflow.functions.ids import is_uuid
from mycoflow.functions.jsonfields import json_number_field
from mycoflow.operators.requests import decode_signups

GOOD = '{"userName":"a","email":"b","password":"c"}'
BODIES = {
    GOOD: True, f"  {GOOD}\n": True, '{"userName":"a","email":"b","password":"c","x":[1,{"y":null}]}': True,
    f"{GOOD} junk": False, f"{GOOD}}}": False, f"{GOOD}{GOOD}": False, f"{GOOD},{GOOD}": False, f"{GOOD}] [": False, f"{GOOD}]": False,
    GOOD.replace('"', "'"): False, '{"userName":"a","email":"b","password":"c","x":NaN}': False,
    f"[{GOOD}]": False, GOOD[:-1]: False, "": False, " ": False, "null": False, '"a"': False, '{"userName":"a","email":"b"}': False,
}


def test_only_whole_json_objects_are_valid(spark):
    rows = [(i, dt.datetime(2026, 1, 1), body) for i, body in enumerate([*BODIES, None])]
    found = decode_signups(spark.createDataFrame(rows, "request_id long, ts timestamp, body string"))
    valid = {r["request_id"]: r["valid"] for r in found.collect()}
    assert {rows[i][2]: ok for i, ok in valid.items()} == {**BODIES, None: False}


def test_ids_end_where_the_text_ends(spark):
    uuid = "00000000-0000-4000-8000-00000000000A"
    df = spark.createDataFrame([(uuid,), (uuid + "\n",), (" " + uuid,), (None,)], "t string")
    assert [r[0] for r in df.select(is_uuid(F.col("t"))).collect()] == [True, False, False, False]


def number(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(json_number_field(F.col("t"), "n")).first()[0]


def test_numbers(spark):
    assert [number(spark, t) for t in ('{"n":"3.5"}', '{"n":2}', '{"n":null}', "{}", None)] == [3.5, 2.0, None, None, None]
    for text in ('{"n":"3.5\\n"}', '{"n":true}', '{"n":1', "[1]", '{"n":1} x'):
        with pytest.raises(Exception, match="not a"):
            number(spark, text)
