"""Benchmark passages in documents against a search for every window."""

import random
import re

from cases import LOWER, documents, odd_texts

from mycoflow.llm.decontamination import find_contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return tuple(WORDS.findall((text or "").translate(LOWER)))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(w[i:i + 10], set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if w[i:i + size] in windows:
                    found |= windows[w[i:i + size]]
                    hit |= set(range(i, i + size))
        out[doc] = (len(w), len(hit), sorted(map(str, found)))
    return out


def find(spark, docs, items):
    rows = find_contamination(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows.collect()}


def test_equals_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [*"abcdefgh", "É", "é", "Word", "x1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 3, 9, 10, 14, 25])))) for i in range(40)]
    items += [(40, None), (41, "..."), (3, items[3][1]), (42, items[5][1]), (43, "é")]
    docs = []
    for i in range(150):
        text = rng.choices(vocabulary, k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            part = (rng.choice(items)[1] or "").split()
            text[3:3] = part if rng.random() < 0.6 else part[:8]
        docs.append((i, rng.choice([" ", "-", ".\n"]).join(text)))
    docs += [(1000 + i, t) for i, t in enumerate(odd_texts())]
    assert find(spark, docs, items) == brute_force(docs, items)


def test_empty_tables(spark):
    assert find(spark, [], [(1, "a b c")]) == {}
    assert find(spark, [(1, "a b c")], []) == {1: (3, 0, [])}


def test_repeated_rows_and_missing_ids(spark):
    docs = documents(spark, [(1, "a b c d"), (1, "a b c d"), (None, "b c d")])
    items = spark.createDataFrame([(7, "b c d"), (None, "a b c")], "item_id long, text string")
    found = find_contamination(docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_hit, tuple(r["items"])) for r in found) == [(0, 3, ("7",)), (1, 4, ("7",)), (1, 4, ("7",))]
