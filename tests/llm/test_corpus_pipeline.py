"""The whole pipeline over a small made-up corpus."""

import os
import tracemalloc

import pyarrow as pa
import pytest

from mycoflow.llm import arrays, bpe, jaccard_join, language_id


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_decisions_take_effect(spark, scratch):
    import corpus_pipeline

    base = [f"word{i} house water light" for i in range(30)]
    clean = " ".join(base)
    passage = "this passage belongs to a benchmark item of more than ten words"
    rows = [(1, clean, "en", "a", 1), (2, clean + " tail", "en", "a", 1), (3, "123 456", "en", "a", 1),
            (4, " ".join(reversed(base)) + " " + passage, "en", "a", 1), (5, "Only here: password=abcdefghijklmnop", "en", "a", 1), (6, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(found) == [1, 5]
    assert found[5].n_chars == len("Only here: [SECRET]")
    assert "secret</w>" in found[5].decoded and "abcdef" not in found[5].decoded


CLASHES = ("row", "lang_pred", "lang_score", "place", "secret_row", "secret_spans", "leaked_id", "node", "grams", "n", "component_id", "items")


@pytest.mark.parametrize("name", ["language", "near_duplicates", "decontamination", "secrets"])
def test_stages_keep_columns_of_any_name(spark, scratch, name):
    import corpus_pipeline

    # Made up for the test: missing and repeated ids, missing texts, copies, a leaked passage and a secret.
    words = " ".join(f"house{i} water" for i in range(40))
    passage = "this passage belongs to a benchmark item of more than ten words"
    texts = [(1, words), (1, words), (2, words + " end"), (3, "b other text"), (3, "a other text"), (4, None), (5, ""), (None, words),
             (6, passage), (7, "token=0123456789abcdef")]
    base = "doc_id long, text string, lang string, source string, n_chars int"
    rows = [(i, t, "en", None, 1, *range(len(CLASHES))) for i, t in texts]
    docs = spark.createDataFrame(rows, base + "".join(f", {c} int" for c in CLASHES))
    spark.createDataFrame([(1, passage), (None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    out = stage(spark, docs, scratch)
    assert out.columns == docs.columns
    found = out.collect()
    assert all([r[c] for c in CLASHES] == list(range(len(CLASHES))) for r in found)
    kept = sorted(((r.doc_id or 0, r.text) for r in found), key=str)
    all_of = sorted(((i or 0, t) for i, t in texts), key=str)
    expected = {"language": [x for x in all_of if x[1]],
                "near_duplicates": [x for x in sorted({*all_of}, key=str) if x not in [(2, words + " end"), (3, "b other text")]],
                "decontamination": [x for x in all_of if x[1] != passage],
                "secrets": sorted([x for x in all_of if x[0] != 7] + [(7, "[SECRET]")], key=str)}
    assert kept == expected[name]
    assert stage(spark, docs.limit(0), scratch).count() == 0


def test_text_runs_keep_every_row():
    texts = ["ab", None, "", "é" * 50, "c", None, "dd", "e" * 9]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(8), "text": pa.array(texts, pa.string())})
    found = [(rows.column("doc_id").to_pylist(), own) for rows, own in arrays.text_runs(batch, 10)]
    assert [i for ids, _ in found for i in ids] == list(range(8))
    assert [t for _, own in found for t in own] == [t or "" for t in texts]
    assert len(found) == 3
    assert list(arrays.text_runs(batch.slice(0, 0))) == []


@pytest.mark.parametrize("step", ["ngrams", "learning", "language", "words"])
def test_memory_does_not_follow_the_batch(spark, monkeypatch, step):
    """A task holds a bounded run of a batch's texts and results, not those of all its rows."""
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    nothing = spark.createDataFrame([], "lang string, slot int, word string, count long")
    functions = []

    def caught(self, run, schema):
        functions.append(run)
        return nothing

    monkeypatch.setattr(type(docs), "mapInArrow", caught)
    if step == "ngrams":
        jaccard_join._incidence(docs, 5, 1.0)
    elif step == "learning":
        language_id.train(docs)
    elif step == "language":
        language_id.identify(docs, language_id.train(docs))
    else:
        # Stands in for a tokenizer: the words of a text are all that counting needs.
        monkeypatch.setitem(bpe._LOADED, "bpe", ("bpe:test", type("Plain", (), {"split": staticmethod(str.split)})))
        bpe._word_counts(docs, None, "test")

    def peak(rows: int) -> int:
        texts = [f"{i} " + "house water light " * 170 for i in range(rows)]
        batch = pa.RecordBatch.from_pydict({"doc_id": range(rows), "text": texts, "lang": ["en"] * rows, "slot": [0] * rows})
        del texts
        tracemalloc.start()
        for _ in functions[-1](iter([batch])):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(10)  # tables that are made once
    assert peak(4000) - peak(1000) < 4_000_000  # the texts alone differ by 9 MB
