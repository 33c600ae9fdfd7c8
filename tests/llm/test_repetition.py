"""Repetition measures against a comparison of all suffixes."""

import random

from cases import PLAIN_WORDS, documents, odd_texts

from mycoflow.llm.repetition import COLUMNS, SYMBOLS, measure, repetition_rules


def brute_force(text):
    words = PLAIN_WORDS.findall(text)
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)

    def covered(least):
        return len({p for i, size in enumerate(longest) if size >= least for p in range(i, i + size)})

    lines = [line for line in text.split("\n") if PLAIN_WORDS.search(line)]
    return [len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text), len(lines) - len(set(lines)),
            covered(3), covered(10), max(longest, default=0)]


def test_equals_brute_force():
    rng = random.Random(4)
    parts = ["a ", "b ", "a b ", "\n", "c\t", "é ", "#x ", "a b a ", "one two three four five six seven eight nine ten eleven\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(400)]
    assert measure(texts).tolist() == [brute_force(t) for t in texts]


def test_verdicts(spark):
    clean = " ".join(f"w{i}" for i in range(80))
    rows = [(0, clean), (1, " ".join(["same"] * 80)), (2, "too short"), (3, clean + " " + clean), (4, clean), (4, clean)]
    # Made up: a passage that comes twice covers 40 % of a text, which the windows allow.
    rows += [(5, clean + " " + " ".join(clean.split()[:20]))]
    rows += [(10 + i, t) for i, t in enumerate(odd_texts())]
    found = repetition_rules(documents(spark, rows)).collect()
    kept = [(r.doc_id, r.base_failed, r.kept) for r in found if r.doc_id < 10]
    assert sorted(kept) == [(0, False, True), (1, True, False), (2, True, False), (3, True, False), (4, False, True), (4, False, True), (5, False, False)]
    assert all(r.base_failed and not r.kept for r in found if r.doc_id >= 10)
    assert found[0].asDict().keys() == {"doc_id", *COLUMNS, "base_failed", "kept"}


def test_columns_named_like_results_are_replaced(spark):
    found = repetition_rules(documents(spark, [(1, "a b", "old", 7)], ", kept string, n_words int"))
    assert [(r.kept, r.n_words) for r in found.collect()] == [(False, 2)]
    assert repetition_rules(documents(spark, [])).count() == 0
