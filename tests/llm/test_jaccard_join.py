"""The similarity join against a brute-force comparison of all pairs."""

import random

from cases import LOWER, PLAIN_WORDS, documents, odd_texts

from mycoflow.llm import jaccard_join
from mycoflow.llm.components import connected_components
from mycoflow.llm.jaccard_join import jaccard_components


def shingles(text, size=5):
    words = PLAIN_WORDS.findall((text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows, percent=80):
    sets = {d: shingles(t) for d, t in rows}
    parent = {d: d for d in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {d: (len(sets[d]), find(d)) for d in ids}


def near_copies(seed, n):
    """Made-up texts: chains and stars of edited copies, with passages that others share."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    bases = [rng.choices(vocabulary, k=rng.choice([3, 6, 12, 40, 90, 200])) for _ in range(12)]
    texts = []
    for _ in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words += passage
        texts.append((" " if rng.random() < 0.8 else "\n").join(words))
        bases.append(words) if rng.random() < 0.2 else None
    return texts


def test_equals_brute_force(spark):
    rows = list(enumerate(near_copies(1, 260) + odd_texts()))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents(spark, rows)).collect()}
    assert found == brute_force(rows)


def test_groups_of_edited_copies_lose_no_link(spark):
    # Made up: copies so far apart that no single one is similar to all others.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(120):
        words = list(base)
        for _ in range(rng.choice([1, 1, 2])):
            words[rng.choice([3, 20, 21, 22, 40, 57])] = f"x{i}"
        rows.append((i, " ".join(words)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents(spark, rows)).collect()}
    assert found == brute_force(rows)


def edited_copies(seed, n, edits, shared=False):
    """Made-up texts: ``n`` copies of one text of 150 words, each with words of its own put in or in place of others.

    With ``shared``, words are also left out, or replaced by ones that other copies have too.
    """
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        words = [f"w{k}" for k in range(150)]
        for e in range(rng.choice(edits)):
            at = rng.randrange(len(words))
            words[at:at + rng.choice([0, 1])] = rng.choice([[f"x{i}_{e}"], [f"y{e}"], []]) if shared else [f"x{i}_{e}"]
        texts.append(" ".join(words))
    return texts


def test_large_group_of_edited_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    compared = []
    verified = jaccard_join._verified

    def counted(pairs, rows, percent):
        compared.append(pairs.count())
        return verified(pairs, rows, percent)

    monkeypatch.setattr(jaccard_join, "_verified", counted)
    rows = list(enumerate(edited_copies(7, 500, [3, 4, 5, 6])))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents(spark, rows)).collect()}
    assert found == brute_force(rows)
    assert sum(compared) < 20 * len(rows)


def test_edited_copies_at_other_thresholds(spark):
    rows = list(enumerate(edited_copies(8, 100, [0, 1, 2, 4, 8, 12], shared=True) + near_copies(9, 60)))
    for percent in (50, 90):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents(spark, rows), percent=percent).collect()}
        assert found == brute_force(rows, percent)


def test_many_unrelated_texts_with_shared_passages(spark):
    # Made up: long texts put together from passages that many others hold too.
    rng = random.Random(6)
    passages = [" ".join(f"p{k}_{i}" for i in range(400)) for k in range(40)]
    rows = [(i, " ".join(rng.sample(passages, 5))) for i in range(400)]
    found = {r.doc_id: r.component_id for r in jaccard_components(documents(spark, rows)).collect()}
    sets = {d: frozenset(t.split()) for d, t in rows}
    first = {}
    for d in sorted(sets):
        first.setdefault(sets[d], d)
    assert found == {d: first[sets[d]] for d in sets}


def test_repeated_and_missing_ids(spark):
    rows = [(5, "one two three four five six", 1), (5, "one two three four five six", 1), (2, "ONE two three four five six", 2),
            (None, "one two three four five six", 3), (9, None, 4)]
    found = jaccard_components(documents(spark, rows, ", n int")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 2, 0), (2, 2, 2), (5, 2, 2), (5, 2, 2), (9, 0, 9)]


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
