"""Spelling variants against a comparison of all pairs of words."""

import random

import numpy as np
import pytest
from cases import documents, odd_texts

from mycoflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(counts: dict, ratio: int = 5) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_words(seed: int, n: int) -> list[str]:
    """Made up for the test: edited copies of few words over few letters, with accents."""
    rng, words = random.Random(seed), set()
    while len(words) < n:
        w = rng.choice(sorted(words)[:40]) if len(words) > 40 else "".join(rng.choices("abcé", k=rng.randint(6, 13)))
        i = rng.randrange(len(w) + 1)
        w = w[:i] + rng.choice(["", "a", "b", "cé"]) + w[i + rng.randrange(2):]
        if len(w) >= 6:
            words.add(w)
    return sorted(words)


@pytest.mark.parametrize("seed", range(4))
def test_index_finds_every_variant(seed):
    words = made_up_words(seed, 300)
    index, length = spelling.VariantIndex(words), np.array([len(w) for w in words])
    found = set()
    for longer in (False, True):
        a, b = index.search(words, length // 2, np.full(len(words), longer))
        found |= {(words[i], words[j]) for i, j in zip(a, b)}
    expected = {(w, v) for w in words for v in words if one_edit(w, v) and len(v) >= len(w) and v[:len(w) // 2] == w[:len(w) // 2]}
    assert found == expected


def rows(df) -> dict:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 30)
    rng = random.Random(9)
    counts = {w: int(5 * rng.paretovariate(0.4)) for w in made_up_words(7, 500) + ["a" * 3000, "a" * 3001]}
    assert rows(spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))) == brute_force(counts)


def test_words_of_texts(spark):
    texts = ["Garden gardén GARDEN"] * 30 + ["garde-n gardens"] * 6 + ["colour ÷colour× color"] * 5 + odd_texts()
    found = rows(spelling.spelling_variants(documents(spark, [(i, t, "x") for i, t in enumerate(texts)], ", word string")))
    assert found == brute_force({"garden": 60, "gardén": 30, "gardens": 6, "colour": 5, "÷colour×": 5})
    assert found["gardens"][:2] == ("garden", "garden")


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [(1, None), (2, "short")])).count() == 0
