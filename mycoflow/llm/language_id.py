"""Language identification of whole, possibly mixed-language texts.

A model holds, per language, the log probabilities of letter trigrams inside words and the
scripts the language is written in. A word's script narrows its candidate languages; a
Viterbi pass over the word scores, with a penalty for each switch of language, labels the
spans of a text.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mycoflow.llm import arrays

#: Size of the table that trigrams are hashed into, as a power of two.
TABLE_BITS = 17
#: What a switch of language costs, as a log probability.
SWITCH_PENALTY = 12.0
#: A language is written in the scripts that hold at least this share of its letters.
SCRIPT_SHARE = 0.01

#: First code point of each script's main ranges; letters before the first one are Latin.
SCRIPT_RANGES = [
    (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, "Syriac"), (0x0750, "Arabic"), (0x0780, "Thaana"), (0x08A0, "Arabic"), (0x0900, "Devanagari"),
    (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Oriya"), (0x0B80, "Tamil"),
    (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Ethiopic"), (0x13A0, "Cherokee"), (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Latin"), (0x2E80, "Han"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "Other"), (0xF900, "Han"), (0xFB50, "Arabic"), (0xFF00, "Latin"), (0x10000, "Other"), (0x20000, "Han"),
]
SCRIPTS = ["Latin", *sorted({name for _, name in SCRIPT_RANGES} - {"Latin"})]


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: whether it may stand in a word (letters and marks), whether it is a letter, its
    lower case, its script. No letter lies beyond plane 3."""
    chars = [chr(c) for c in range(0x40000)]
    kind = np.array([unicodedata.category(c)[0] for c in chars])
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in chars], dtype=np.uint32)
    begins = np.array([0, *(first for first, _ in SCRIPT_RANGES)])
    names = np.array([0, *(SCRIPTS.index(name) for _, name in SCRIPT_RANGES)], dtype=np.int64)
    return np.isin(kind, ["L", "M"]), kind == "L", lower, names[np.searchsorted(begins, np.arange(len(chars)), side="right") - 1]


class _Words(NamedTuple):
    """The words of a run of texts: where they are, and the trigram slot of each of their letters."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word (one extra)
    origin: np.ndarray  # where each text starts
    slot: np.ndarray
    letter: np.ndarray  # index in ``slot`` of each word's first letter (one extra)
    script: np.ndarray


def _words(texts: list[str]) -> _Words:
    inside, letters, lower, script = _tables()
    points, origin = arrays.code_points(texts)
    known = np.minimum(points, len(inside) - 1)
    start, end = arrays.runs(inside[known])
    before = np.concatenate([[0], np.cumsum(letters[known])])
    real = before[end] > before[start]  # marks alone, as on digits or emoji, are no word
    start, end = start[real], end[real]
    edges = np.zeros(len(points) + 1, dtype=np.int8)
    edges[start], edges[end] = 1, -1
    word = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    shaped = np.where(word, lower[known], 0).astype(np.uint32)
    padded = np.concatenate([[0], shaped, [0]]).astype(np.uint32)
    hashed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    slot = (hashed[word] >> np.uint32(32 - TABLE_BITS)).astype(np.int64)
    letter = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    return _Words(start, end, np.searchsorted(start, origin), origin, slot, letter, script[known[start]])


class Model(NamedTuple):
    """Languages, log probability of each trigram slot by language, and the languages by script."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray


def train(docs: DataFrame) -> Model:
    """Learn from every row of ``docs`` (text, lang) whose language is not null.

    The counts are summed by Spark; the driver gets one number for each language and filled
    trigram slot, of which there are 2^TABLE_BITS at most however large the corpus is.
    """
    slots = 1 << TABLE_BITS

    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in arrays.text_runs(batch):
                langs = rows.column("lang").to_pylist()
                for lang in set(langs):
                    total = totals.setdefault(lang, np.zeros(slots + len(SCRIPTS), dtype=np.int64))
                    words = _words([t for t, own in zip(texts, langs) if own == lang])
                    total[:slots] += np.bincount(words.slot, minlength=slots)
                    size = words.end - words.start
                    total[slots:] += np.bincount(words.script, weights=size, minlength=len(SCRIPTS)).astype(np.int64)
        for lang, total in totals.items():
            filled = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(filled), pa.string()),
                                              "slot": pa.array(filled, pa.int32()), "count": pa.array(total[filled])})

    counts = (docs.select("text", "lang").where("lang is not null and text is not null")
              .mapInArrow(run, "lang string, slot int, count long").groupBy("lang", "slot").agg(F.sum("count").alias("count"))
              .toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((slots + len(SCRIPTS), len(languages)))
    table[counts["slot"], np.searchsorted(languages, counts["lang"])] = counts["count"]
    trigrams, scripts = table[:slots], table[slots:]
    filled = max(1, int((trigrams.sum(axis=1) > 0).sum()))
    weights = np.log((trigrams + 0.5) / (trigrams.sum(axis=0) + 0.5 * filled)).astype(np.float32)
    candidates = scripts > SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    candidates[~candidates.any(axis=1)] = True  # a script that no language is written in narrows nothing
    return Model(languages, weights, candidates)


def _steady(scores: np.ndarray, first: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Texts for which one language throughout is the best path.

    Leaving language ``best`` gains at most the largest sum, over any stretch of words, of
    what the others score above it; no stretch may gain more than a switch costs.
    """
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    own = best[text]
    rest = scores.copy()
    rest[np.arange(len(own)), own] = -np.inf
    gain = np.cumsum(np.maximum(rest.max(axis=1) - scores[np.arange(len(own)), own], -1e3), dtype=np.float64)
    before = np.concatenate([[0.0], gain[:-1]])
    step = 2e3 * (len(gain) + 1)  # keeps the running minimum within a text
    lowest = np.minimum.accumulate(before - text * step) + text * step
    most = np.full(len(count), -np.inf)
    np.maximum.at(most, text, gain - lowest)
    return most <= SWITCH_PENALTY


def _viterbi(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best language of each word; texts (runs of words) advance together, one word a step."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    came = np.zeros(scores.shape, dtype=np.int16)
    total = np.zeros((len(order), scores.shape[1]))
    path = np.zeros(len(scores), dtype=np.int64)
    active = [int(n) for n in np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), side="left")]
    own = np.arange(scores.shape[1])
    for step, n in enumerate(active):
        now, at = total[:n], begin[:n] + step
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - SWITCH_PENALTY
        came[at] = np.where(now >= switched, own, top[:, None])
        total[:n] = np.maximum(now, switched) + scores[at]
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begin[:n] + step
        path[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return path


def _label(texts: list[str], model: Model) -> tuple[list, list, list]:
    """Language, score and spans (start, end, lang) of each text."""
    words = _words(texts)
    if not len(words.start) or not model.languages:
        return ["und"] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    scores = np.add.reduceat(model.weights[words.slot], words.letter[:-1], axis=0)
    scores = np.where(model.candidates[words.script], scores, scores.min() - 100.0)
    count = np.diff(words.first)
    full = np.flatnonzero(count)
    first = np.concatenate([words.first[full], [len(scores)]])
    best = np.add.reduceat(scores, first[:-1], axis=0, dtype=np.float64).argmax(axis=1)
    path = np.repeat(best, np.diff(first))
    mixed = np.flatnonzero(~_steady(scores, first, best))
    if len(mixed):
        at = np.concatenate([np.arange(first[i], first[i + 1]) for i in mixed])
        path[at] = _viterbi(scores[at], np.concatenate([[0], np.cumsum(np.diff(first)[mixed])]))
    size = words.end - words.start
    langs, certain, spans = ["und"] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    for text, a, b in zip(full.tolist(), first[:-1].tolist(), first[1:].tolist()):
        cut = [a, *(np.flatnonzero(np.diff(path[a:b])) + a + 1).tolist(), b]
        letters = np.bincount(path[a:b], weights=size[a:b], minlength=len(model.languages))
        top = int(letters.argmax())
        mine = scores[a:b][path[a:b] == top].sum(axis=0, dtype=np.float64)
        langs[text] = model.languages[top]
        certain[text] = float(letters[top] / letters.sum() / np.exp(np.minimum(mine - mine[top], 700)).sum())
        origin = int(words.origin[text])
        spans[text] = [{"start": int(words.start[i]) - origin, "end": int(words.end[j - 1]) - origin,
                        "lang": model.languages[path[i]]} for i, j in zip(cut, cut[1:])]
    return langs, certain, spans


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``.

    ``lang_spans`` labels stretches of words: code point offsets, end exclusive, and language.
    ``lang_pred`` is the language with most letters; ``lang_score`` (0 to 1) is its share of the
    letters times how sure the model is of it. Only the text is read. Equal languages are
    settled in alphabetical order.

    A text that is null or has no letter gives ``und``, 0 and no spans, as does every text if
    the model has learned no language. Columns of these three names are replaced, others and
    repeated rows stay. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name.lower() not in ("lang_pred", "lang_score", "lang_spans")]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def run(batches):
        for batch in batches:
            for rows, texts in arrays.text_runs(batch):
                langs, scores, spans = _label(texts, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(f.name) for f in kept), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(spans, pa.list_(span))], names=[*(f.name for f in kept), "lang_pred", "lang_score", "lang_spans"])

    added = T.StructType.fromDDL("lang_pred string, lang_score double, lang_spans array<struct<start:long,end:long,lang:string>>")
    schema = T.StructType(kept + added.fields)
    return docs.select(*(f.name for f in kept)).mapInArrow(run, schema)
