"""Spelling variants of a vocabulary: words one edit apart, and the form that each stands for.

The vocabulary is searched with a bidirectional FM-index. A word that differs from another by one
error has one half without it. So the search matches one half exactly, then turns and extends across
the other half, where it may take one error. All words of an index are written one after the other
with a delimiter between them; a match is an interval of suffix ranks, kept for the text and for its
reverse, so that it can grow at either end.

Words whose half agrees begin (or end) alike. The vocabulary is dealt out by these beginnings and
endings, so every word is searched in the few small indexes that can hold its variants.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mycoflow.llm.pieces import PIECES, paired_pieces
from mycoflow.session import cut_lineage

#: A run of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words of one index, about.
INDEX_WORDS = 20_000
#: Matches that are extended at a time.
CHUNK = 1 << 15
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rotations(text: np.ndarray) -> np.ndarray:
    """Starts of all rotations of ``text`` in sorted order, by prefix doubling."""
    rank, step, n = text.astype(np.int64), 1, len(text)
    while True:
        key = rank * (n + 1) + np.roll(rank, -step)
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == n - 1 or step >= 2 * n:
            return order


class _Ranks:
    """The Burrows-Wheeler transform of a text, with counts of its symbols before any place."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.order = _rotations(text)
        self.symbols = text[self.order - 1]
        blocks = len(text) // 64 + 1
        self.blocks = np.zeros(blocks * 64, dtype=np.uint16)
        self.blocks[:len(text)] = self.symbols
        self.blocks = self.blocks.reshape(-1, 64)
        counts = np.zeros((blocks + 1, symbols + 1), dtype=np.int32)
        np.add.at(counts, (np.arange(len(text)) // 64 + 1, self.symbols.astype(np.int64) + 1), 1)
        #: Symbols below each one, in all blocks before each one.
        self.below = np.cumsum(np.cumsum(counts, axis=0), axis=1)

    def count(self, symbol: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols before ``place`` are smaller than ``symbol``, and how many equal it."""
        block = place >> 6
        part, inside = self.blocks[block], np.arange(64) < (place & 63)[:, None]
        wanted = symbol[:, None]
        below = self.below[block, symbol]
        return (below + ((part < wanted) & inside).sum(axis=1),
                self.below[block, symbol + 1] - below + ((part == wanted) & inside).sum(axis=1))


class VariantIndex:
    """A bidirectional index over distinct words."""

    def __init__(self, words: list[str]):
        joined = "\0" + "\0".join(words) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.alphabet, text = np.unique(points, return_inverse=True)
        self.starts = np.flatnonzero(text == 0)
        size = len(self.alphabet)
        self.left, self.right = _Ranks(text, size), _Ranks(text[::-1], size)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.size = len(text)

    def _extend(self, state: np.ndarray, symbol: np.ndarray, right: bool) -> np.ndarray:
        """Grow matches by a symbol. A state is (rank in the text, rank in its reverse, size)."""
        ranks, own, other = (self.right, 1, 0) if right else (self.left, 0, 1)
        out = np.empty_like(state)
        for at in range(0, len(state), CHUNK):
            part, c = state[at:at + CHUNK], symbol[at:at + CHUNK]
            below, before = ranks.count(c, part[:, own])
            below_end, end = ranks.count(c, part[:, own] + part[:, 2])
            out[at:at + CHUNK, own] = self.first[c] + before
            out[at:at + CHUNK, other] = part[:, other] + below_end - below
            out[at:at + CHUNK, 2] = end - before
        return out

    def _children(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the state, symbol) of every symbol but the delimiter that follows a match."""
        same, back = np.unique(state[:, 1:], axis=0, return_inverse=True)
        size = same[:, 1]
        place = np.arange(size.sum()) + np.repeat(same[:, 0] - np.cumsum(size) + size, size)
        pairs = np.unique(np.repeat(np.arange(len(same)), size) * len(self.alphabet) + self.right.symbols[place])
        node, symbol = np.divmod(pairs, len(self.alphabet))
        node, symbol = node[symbol > 0], symbol[symbol > 0]
        begin = np.searchsorted(node, np.arange(len(same) + 1))
        number = np.diff(begin)[back.ravel()]
        child = np.arange(number.sum()) + np.repeat(begin[:-1][back.ravel()] - np.cumsum(number) + number, number)
        return np.repeat(np.arange(len(state)), number), symbol[child]

    def search(self, words: list[str], half: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the query, index of the word found) of all words one error away.

        The first ``half`` characters must agree. Where ``longer`` is true the other word has one
        character more, else one that differs.
        """
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        code = np.searchsorted(self.alphabet, points)
        known = self.alphabet[np.minimum(code, len(self.alphabet) - 1)] == points
        code = np.where(known, code, -1)
        length = np.array([len(w) for w in words], dtype=np.int64)
        begin = np.cumsum(length) - length

        def take(query: np.ndarray, state: np.ndarray, at: np.ndarray, right: bool) -> tuple[np.ndarray, np.ndarray]:
            """Extend by the query's own character; which matches go on."""
            inside = (at >= 0) & (at < length[query])
            symbol = np.where(inside, code[np.minimum(begin[query] + np.maximum(at, 0), len(code) - 1)], 0)
            ok = np.flatnonzero(symbol >= 0)
            new = self._extend(state[ok], symbol[ok], right)
            alive = new[:, 2] > 0
            return ok[alive], new[alive]

        # Backwards over the exact half, up to the delimiter before it.
        query, state = np.arange(len(words)), np.tile(np.array([0, 0, self.size]), (len(words), 1))
        done_query, done_state, step = [], [], 0
        while len(query):
            kept, state = take(query, state, half[query] - 1 - step, right=False)
            query = query[kept]
            over = half[query] == step
            done_query.append(query[over])
            done_state.append(state[over])
            query, state, step = query[~over], state[~over], step + 1
        query, state = np.concatenate(done_query), np.concatenate(done_state)
        # Forwards over the rest: ``state`` without an error so far, ``wrong`` with one.
        at = half[query]
        wrong_query, wrong, wrong_at = query[:0], state[:0], at[:0]
        found_query, found_rank = [], []
        while len(query) or len(wrong_query):
            if len(query):
                parent, symbol = self._children(state)
                own = np.where(at < length[query], code[np.minimum(begin[query] + at, len(code) - 1)], 0)[parent]
                more = longer[query][parent]
                ok = more | (own != 0) & (symbol != own)
                parent, symbol, more = parent[ok], symbol[ok], more[ok]
                new = self._extend(state[parent], symbol, right=True)
                new_query, new_at = query[parent], at[parent] + ~more
            else:
                new_query, new, new_at = query, state, at
            kept, wrong = take(wrong_query, wrong, wrong_at, right=True)
            wrong_query, wrong_at = wrong_query[kept], wrong_at[kept] + 1
            over = wrong_at > length[wrong_query]
            found_query.append(wrong_query[over])
            found_rank.append(wrong[over, 0])
            wrong_query = np.concatenate([wrong_query[~over], new_query])
            wrong, wrong_at = np.concatenate([wrong[~over], new]), np.concatenate([wrong_at[~over], new_at])
            going = np.flatnonzero(at < length[query])
            kept, state = take(query[going], state[going], at[going], right=True)
            query, at = query[going][kept], at[going][kept] + 1
        query, rank = np.concatenate(found_query), np.concatenate(found_rank)
        return query, np.searchsorted(self.starts, self.left.order[rank])


def lower_ascii(column: Column) -> Column:
    """Lower-case A-Z, leaving every other character alone."""
    return F.translate(column, UPPER, LOWER)


def word_occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, word) of every run of Latin letters in ``docs`` (doc_id, text), A-Z lower-cased."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(occurrences: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return (occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


LINK = "word string, near string, near_n long"


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) one inserted, deleted or replaced character apart, both ways."""
    places = max(1, words.count() // INDEX_WORDS)
    both = words.select(F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("w")),
                                          F.struct(F.lit(True).alias("back"), F.reverse("word").alias("w")))).alias("s"), "n").select("s.*", "n")
    size = F.length("w")

    def place(length: Column) -> Column:
        # All searches that can end at a word of this length agree with it in so many first characters.
        head = F.substr(F.col("w"), F.lit(1), F.floor(F.greatest(length - 1, F.lit(min_length)) / 2).cast("int"))
        return F.pmod(F.xxhash64("back", length, head), F.lit(places))

    indexed = both.select(place(size).alias("place"), "w", "n", "back")
    queries = both.withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        place(size + F.col("longer").cast("int")).alias("place"), "w", "n", "back", "longer")

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"word": [], "near": [], "near_n": []}
        for back in (False, True):
            own = rows.filter(pa.compute.equal(rows.column("back"), back))
            ask = asked.filter(pa.compute.equal(asked.column("back"), back))
            if not own.num_rows or not ask.num_rows:
                continue
            words, queries = own.column("w").to_pylist(), ask.column("w").to_pylist()
            length, longer = np.array([len(w) for w in queries]), ask.column("longer").to_numpy(zero_copy_only=False)
            query, found = VariantIndex(words).search(queries, length - length // 2 if back else length // 2, longer)
            turn = slice(None, None, -1 if back else 1)
            n, asked_n = own.column("n").to_numpy(), ask.column("n").to_numpy()
            # Words of equal length find each other; a shorter one finds the longer one for both.
            for a, b, a_n, b_n, mirrored in zip(query.tolist(), found.tolist(), asked_n[query].tolist(), n[found].tolist(), longer[query].tolist()):
                a, b = queries[a][turn], words[b][turn]
                for x, y, y_n in ((a, b, b_n), (b, a, a_n))[:1 + mirrored]:
                    out["word"].append(x)
                    out["near"].append(y)
                    out["near_n"].append(y_n)
        return pa.table({"word": pa.array(out["word"], pa.string()), "near": pa.array(out["near"], pa.string()), "near_n": pa.array(out["near_n"], pa.int64())})

    indexed, queries = paired_pieces(indexed, queries, "w", 4 * INDEX_WORDS)
    return indexed.groupBy(*PIECES).cogroup(queries.groupBy(*PIECES)).applyInArrow(search, LINK).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms from each word ends; every round doubles the steps taken."""
    now = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        after = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(now.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        now = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return now


def group_variants(words: DataFrame, ratio: int = 5, min_length: int = 6) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    ``form`` is the most frequent word one edit away (the first in code-point order on a tie), if it is at
    least ``ratio`` times as frequent; else null, as is ``form_n``. ``root`` follows the forms to the last.

    Words must be distinct and have ``min_length`` characters or more (at least 2). Other columns are
    ignored; an empty table gives an empty result.
    """
    words = cut_lineage(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    good = -F.col("best.n") >= ratio * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(good, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(good, -F.col("best.n")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Spelling variants among the words of ``docs`` (doc_id, text); see ``group_variants``.

    Texts that are null or without Latin letters add no words; repeated rows count as often as they occur.
    """
    return group_variants(vocabulary(word_occurrences(docs), min_length, min_count), ratio, min_length)
