"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from mycoflow.operators import accounts as ac
from mycoflow.operators import catalogue as cat
from mycoflow.operators import replay as rp
from mycoflow.operators import requests as rq
from mycoflow.plans import catalogue, workflow
from mycoflow.sources import read_table

PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_cleaning_is_one_stage(spark, sf0001):
    p = plan(cat.clean_catalogue(read_table(spark, sf0001, "mushroom"), "2026-01-01"))
    assert "Exchange" not in p and not any(x in p for x in PYTHON)


def test_projection_prunes_columns(spark, sf0001):
    p = plan(catalogue.trait_decode_strict(spark, sf0001))
    read = p[p.index("ReadSchema"):]
    assert "season" not in read and "habitat" not in read and "odor" not in read


def test_cascade_uses_equi_joins(spark, sf0001):
    recs = read_table(spark, sf0001, "recommendations")
    deleted = read_table(spark, sf0001, "users").select("id").limit(5)
    for df in (ac.cascade_recommendations(recs, deleted), ac.removed_recommendations(recs, deleted)):
        p = plan(df)
        assert not any(x in p for x in NESTED)


def test_replay_is_jvm_only_without_nested_loops(spark, sf0001):
    cmds = rq.decode_commands(read_table(spark, sf0001, "commands"))
    out, hits, _ = rp.replay(cmds, read_table(spark, sf0001, "recommendations"),
                             read_table(spark, sf0001, "users"), checkpoint=False)
    for df in (out, hits):
        p = plan(df)
        assert not any(x in p for x in PYTHON) and not any(x in p for x in NESTED)
        assert "Window" not in p and "collect_list" not in p


def test_paging_is_top_k(spark, sf0001):
    p = plan(catalogue.mushroom_page(spark, sf0001, 10, 5))
    assert "TakeOrderedAndProject" in p and "Exchange" not in p


def test_top_mushrooms_never_shuffles_the_catalogue(spark, sf0001):
    p = plan(workflow.top_recommended_mushrooms(spark, sf0001))
    assert not any(x in p for x in NESTED)
    assert "BroadcastExchange" in p


def test_scale_settings_grow_with_input(spark, sf001):
    from mycoflow.session import input_bytes, scale_settings
    small = scale_settings(input_bytes(spark, sf001, ["commands"]))
    big = scale_settings(100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 200_000
    assert input_bytes(spark, sf001, ["commands"]) > 0


def test_command_line_runs_a_job(spark, sf0001, capsys):
    from mycoflow.__main__ import jobs, main
    assert "command_replay_outcomes" in jobs() and "_replay_commands" not in jobs()
    assert main(["class_bruise_counts", sf0001, "--show", "5"]) == 0
    assert "specimens" in capsys.readouterr().out


def test_left_join_keeps_null_keys_out_of_the_shuffle(spark):
    from mycoflow.operators.joins import left_join
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None)], "n int, k string")
    right = spark.createDataFrame([("a", 10)], "k string, v int")
    got = sorted((r["n"], r["k"], r["v"]) for r in left_join(left, right, "k").collect())
    assert got == [(1, "a", 10), (2, None, None), (3, "b", None), (4, None, None)]


def test_lineage_scope_removes_only_its_own_tables(spark, sf0001):
    from mycoflow.session import cut_lineage, lineage_scope, path_exists
    keep = cut_lineage(spark.range(3))
    with lineage_scope(spark):
        tmp = cut_lineage(spark.range(5))
        assert tmp.count() == 5
        inner = tmp.inputFiles()[0].rsplit("/", 1)[0]
    assert not path_exists(spark, inner)
    assert keep.count() == 3
