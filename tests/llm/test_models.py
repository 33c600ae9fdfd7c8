"""Held-out accuracy of the language and quality models on small made-up corpora."""

import random
import tracemalloc

import numpy as np
from cases import documents, odd_texts
from pyspark.sql import functions as F

from mycoflow.llm import language_id, quality_net

WORDS = {
    "en": "the and of house water light through never where which would about".split(),
    "de": "der und nicht haus wasser licht durch immer welche würde über schön".split(),
    "ru": "дом вода свет через никогда где который было очень под хорошо".split(),
    "el": "σπίτι νερό φως ποτέ πού οποίο ήταν πολύ κάτω καλά".split(),
}


def speech(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n))


def model(spark, rng):
    rows = [(i, speech(rng, lang, 40), lang) for i, lang in enumerate(list(WORDS) * 15)] + [(99, None, "en"), (100, "x", None)]
    return language_id.train(documents(spark, rows, ", lang string"))


def test_languages_and_mixed_spans(spark):
    rng = random.Random(5)
    learned = model(spark, rng)
    texts = [(i, speech(rng, lang, 12), lang) for i, lang in enumerate(list(WORDS) * 5)]
    found = language_id.identify(documents(spark, texts, ", lang string"), learned).collect()
    assert all(r.lang_pred == r.lang and r.lang_score > 0.9 for r in found)
    first, second = speech(rng, "en", 30), speech(rng, "de", 20)
    row = language_id.identify(documents(spark, [(1, f"{first}. {second}!")]), learned).first()
    assert row.lang_pred == "en"
    assert [(s.start, s.end, s.lang) for s in row.lang_spans] == [
        (0, len(first), "en"), (len(first) + 2, len(first) + 2 + len(second), "de")]


def test_steady_texts_take_the_best_path():
    rng = np.random.default_rng(6)
    scores = rng.normal(0, 6, (400, 3)).astype(np.float32)
    first = np.array([0, 1, 40, 100, 400])
    best = np.add.reduceat(scores, first[:-1], axis=0).argmax(axis=1)
    path = language_id._viterbi(scores, first)
    steady = language_id._steady(scores, first, best)
    for i, ok in enumerate(steady):
        if ok:
            assert (path[first[i]:first[i + 1]] == best[i]).all()
    assert steady[0] and not steady[3]


def test_viterbi_equals_all_paths():
    from itertools import product

    rng = np.random.default_rng(8)
    scores = rng.normal(0, 12, (7, 3))

    def total(path):
        return sum(s[k] for s, k in zip(scores, path)) - language_id.SWITCH_PENALTY * sum(a != b for a, b in zip(path, path[1:]))

    best = max(product(range(3), repeat=7), key=total)
    assert tuple(language_id._viterbi(scores, np.array([0, 7]))) == best


def test_texts_without_language(spark):
    learned = model(spark, random.Random(7))
    rows = [(i, t) for i, t in enumerate(odd_texts())] + [(50, "123 !?")]
    found = {r.doc_id: r for r in language_id.identify(documents(spark, rows), learned).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 50}
    assert found[0].lang_score == 0 and found[0].lang_spans == []
    nothing = language_id.train(documents(spark, [], ", lang string"))
    assert language_id.identify(documents(spark, [(1, "text")]), nothing).first().lang_pred == "und"
    assert language_id.identify(documents(spark, []), learned).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = random.Random(9)

    def text(good):
        words = [speech(rng, "en", 1) for _ in range(rng.randrange(30, 120))]
        start = " ".join(words)
        return start if good else start + " " + " ".join([rng.choice(words)] * 30 if rng.random() < 0.5 else [w.upper() + "!!" for w in words])

    rows = [(i, text(i % 2), i % 2) for i in range(900)]
    table = documents(spark, rows, ", quality int")
    net = quality_net.train(table.select("doc_id", "text"), table.where("doc_id < 700").select("doc_id", "quality"))
    scored = quality_net.score_texts(table.where("doc_id >= 700"), net)
    right = scored.select(F.avg(((F.col("quality_score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    odd = quality_net.score_texts(documents(spark, list(enumerate(odd_texts()))), net).collect()
    assert all(0 <= r.quality_score <= 1 for r in odd)
    assert odd[0].quality_score == odd[1].quality_score  # missing and empty


def test_quality_gradient():
    net = quality_net.fit([b"some text", b"other text!"], np.array([1.0, 0.0], dtype=np.float32))
    net = quality_net.Net(*(p.astype(np.float64) for p in net))
    part, label = quality_net.cells([b"abcabcabc" * 9, b"the house"]), np.array([1.0, 0.0])

    def loss():
        s = quality_net.score(net, part)
        return -np.mean(label * np.log(s) + (1 - label) * np.log(1 - s))

    for parameter, gradient in zip(net, quality_net._gradients(net, part, label)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = parameter[at]
        parameter[at] = before + 1e-4
        up = loss()
        parameter[at] = before - 1e-4
        down = loss()
        parameter[at] = before
        assert abs((up - down) / 2e-4 - gradient[at]) < 1e-3 * max(1, abs(gradient[at]))


def test_quality_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    net = quality_net.train(documents(spark, [(1, "a")]), labels)
    assert quality_net.score_texts(documents(spark, [(1, "a"), (2, None)]), net).first().quality_score == 0.5


def test_only_letters_make_a_language():
    nothing = ["\u2764\ufe0f", "123\u20e3", "\u0301", "1 2 3", "\U000e0101", None]
    learned = language_id.Model(["en"], np.zeros((1 << language_id.TABLE_BITS, 1), dtype=np.float32), np.ones((len(language_id.SCRIPTS), 1), dtype=bool))
    assert language_id._label([t or "" for t in nothing], learned)[0] == ["und"] * len(nothing)
    assert language_id._label(["\U00030001", "e\u0301", "\u0301 a"], learned)[0] == ["en"] * 3


def test_long_texts_score_alike_in_pieces():
    rng = np.random.default_rng(5)
    words = [b"the ", b"spores ", b"aaaaaaaa", b"7f3a9c", b"\0\0"]
    texts = [b"".join(words[i] for i in rng.integers(0, len(words), n)) for n in (1, 60, 200, 900)]
    texts += [(texts[-1] * 2)[:n] for n in (256, 257, 448, 449, 480, 512)]
    net = quality_net.fit([b"some text", b"other text!"], np.array([1.0, 0.0], dtype=np.float32))
    for text in texts:
        whole = quality_net.score(net, quality_net.cells([text]))
        for piece in (128, 256, 1024):
            assert np.allclose(quality_net.score_long(net, text, piece), whole, atol=1e-6)


def test_memory_of_a_very_long_text():
    net = quality_net.fit([b"some text", b"other text!"], np.array([1.0, 0.0], dtype=np.float32))
    text = b"the spores fall. " * 2_000_000
    tracemalloc.start()
    quality_net.score_long(net, text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000
