"""Quality rules on repetition inside a text, found with a suffix array over its words.

The suffix array of all words of a batch (each text with an alphabet of its own) is built by
prefix doubling; only suffixes that still tie are sorted again. The longest common prefix of
neighbouring suffixes gives, for every word, the longest repeated substring that starts
there. The union of these spans is what a text repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mycoflow.llm import arrays

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: A text needs this many words.
MIN_WORDS = 50
#: Words of the windows whose repeats may cover half a text at most.
WINDOW = 3
#: Repeated substrings of at least this many words count for the two limits below.
LONG_REPEAT = 10
#: Largest share of the words that long repeats may cover, below what the windows may.
MAX_COVERED = 0.3
#: Longest repeat, as a share of the words.
MAX_LONGEST = 0.2

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words", "longest_repeat"]


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words the longest substring starting there has that occurs
    elsewhere in its text. ``words`` are hashes, ``text`` the ascending text of each."""
    n = len(words)
    rank = _dense(arrays.mix(words + arrays.mix(text.astype(np.uint64))))
    levels = [rank]
    while True:
        # Suffixes that share their first 2^k words with no other are in their final place.
        tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(tied):
            break
        step = 1 << (len(levels) - 1)
        later = tied + step
        inside = later < n
        inside[inside] = text[later[inside]] == text[tied[inside]]
        second = np.zeros(len(tied), dtype=np.int64)
        second[inside] = rank[later[inside]] + 1
        order = np.lexsort((second, rank[tied]))
        at, first, second = tied[order], rank[tied][order], second[order]
        # Ranks leave room for a group's members: each takes the group's rank plus its place.
        new_group = np.concatenate([[True], first[1:] != first[:-1]])
        new_rank = new_group | np.concatenate([[True], second[1:] != second[:-1]])
        place = np.arange(len(at))
        if len(levels) == 1:
            # Spread the dense ranks once, so that every suffix has a rank of its own in the end.
            begin = np.concatenate([[0], np.cumsum(np.bincount(rank))])
            rank = begin[rank]
            levels[0] = rank
            first = rank[at]
        start = np.maximum.accumulate(np.where(new_group, place, 0))
        rank = rank.copy()
        rank[at] = first + np.maximum.accumulate(np.where(new_rank, place, 0)) - start
        levels.append(rank)
    suffixes = np.argsort(rank, kind="stable")
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(max(0, n - 1), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        # A shared rank means 2^k shared words; at the end of a text no two suffixes share one.
        ok = np.flatnonzero((a < n) & (b < n))
        ok = ok[levels[k][a[ok]] == levels[k][b[ok]]]
        common[ok] += 1 << k
        a[ok] += 1 << k
        b[ok] += 1 << k
    longest = np.zeros(n, dtype=np.int64)
    longest[suffixes[1:]] = common
    longest[suffixes[:-1]] = np.maximum(longest[suffixes[:-1]], common)
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Whether each word lies in a repeated substring of at least ``least`` words."""
    at = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, dtype=np.int64)
    change[at] += 1
    np.subtract.at(change, at + longest[at], 1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: list[str]) -> np.ndarray:
    """One row of COLUMNS per text."""
    points, origin = arrays.code_points(texts)
    n = len(texts)
    space = arrays.is_space(points)
    begin, end = arrays.runs(~space)
    text = np.searchsorted(origin, begin, side="right") - 1
    out = np.zeros((n, len(COLUMNS)), dtype=np.int64)

    def per_text(which: np.ndarray, weights=None) -> np.ndarray:
        return np.bincount(which, weights=weights, minlength=n).astype(np.int64)

    symbols = np.flatnonzero(np.isin(points, [ord(c) for c in SYMBOLS]))
    breaks = np.flatnonzero(points == 10)
    starts = np.concatenate([[0], breaks[:-1] + 1])
    filled = np.searchsorted(begin, breaks) > np.searchsorted(begin, starts)
    lines = arrays.run_hashes(points, starts[filled], breaks[filled])
    owner = np.searchsorted(origin, starts[filled], side="right") - 1
    distinct = np.unique(arrays.mix(lines + arrays.mix(owner.astype(np.uint64))), return_index=True)[1]
    out[:, 0] = per_text(text)
    out[:, 1] = per_text(text, end - begin)
    out[:, 2] = per_text(np.searchsorted(origin, symbols, side="right") - 1)
    out[:, 3] = per_text(owner) - per_text(owner[distinct])
    if len(begin):
        longest = longest_repeats(arrays.run_hashes(points, begin, end), text)
        out[:, 4] = per_text(text[_covered(longest, WINDOW)])
        out[:, 5] = per_text(text[_covered(longest, LONG_REPEAT)])
        np.maximum.at(out[:, 6], text, longest)
    return out


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its repetition measures and two verdicts.

    ``base_failed``: fewer than 50 words, or repeated three-word windows cover over half of
    them. ``kept``: not failed, and repeats of ten words or more neither cover over 30 % of the
    words nor are longer than 20 % of them. Words are runs of anything but white space.

    A null, empty or blank text has no words and fails. Columns other than ``text`` stay, as do
    repeated rows; columns named like a result are replaced. An empty table gives an empty result.
    """
    names = {*COLUMNS, "text", "base_failed", "kept"}
    others = [f for f in docs.schema if f.name.lower() not in names]

    def run(batches):
        for batch in batches:
            parts = [measure(texts) for _, texts in arrays.slices(batch.column("text").to_pylist())]
            table = np.concatenate(parts) if parts else np.zeros((0, len(COLUMNS)), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *map(pa.array, table.T.copy())],
                                             names=[*(f.name for f in others), *COLUMNS])

    schema = T.StructType(others + [T.StructField(c, T.LongType()) for c in COLUMNS])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    clean = ((F.col("n_long_repeat_words") <= MAX_COVERED * F.col("n_words"))
             & (F.col("longest_repeat") <= F.greatest(F.lit(LONG_REPEAT), MAX_LONGEST * F.col("n_words"))))
    return (docs.select(*(f.name for f in others), "text").mapInArrow(run, schema)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & clean))
