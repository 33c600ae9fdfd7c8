"""Byte-pair encoding and decoding of whole texts with a word-level BPE vocabulary.

Words that are frequent in the corpus are compiled, with their ids, into a transducer that
every executor maps into memory; the others are merged pair by pair, exactly as the
vocabulary's merge list says. The job reads the texts once to count words and once to
encode them; nothing is shuffled but word counts.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import uuid
from collections import Counter
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mycoflow.llm import arrays
from mycoflow.llm.lexicon import Lexicon, compile_lexicon
from mycoflow.session import cut_lineage, job_path

#: Most frequent words that the transducer holds.
LEXICON_WORDS = 50_000
#: Longer words, in bytes, are always merged: separator lines would fill the driver and the look-up.
LEXICON_BYTES = 64
#: Words a task remembers between batches.
MEMO_WORDS = 500_000
#: Words of up to these many bytes are merged together, longer ones alone.
SHORT_WORDS = (8, 16, 32)
#: Texts made of characters below this one are split here; the rest by the tokenizers library.
PLAIN_LIMIT = 0x180
#: White space to Python, but not to the tokenizer.
ODD_SPACES = "\x1c\x1d\x1e\x1f"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _of_kind(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(PLAIN_LIMIT) if unicodedata.category(chr(c))[0] == kind)


class WordBpe:
    """A tokenizer file of the kind BPE with word ends, lower case and white space dropped."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        spec = json.loads(content)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [self.vocab[a + b] for a, b in merges]
        self.suffix: str = spec["model"]["end_of_word_suffix"]
        self.made_ids = np.array(self.made)
        keys = np.array([a * 65536 + b for a, b in self.merges])
        self.pair_ranks = np.argsort(keys)
        self.pairs = keys[self.pair_ranks]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in chain(self.vocab.items(), self.special.items())}
        self.letters = byte_letters()
        self.inner, self.last = (np.array([self.vocab[c + end] for c in self.letters]) for end in ("", self.suffix))
        self.library = Tokenizer.from_str(content)
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        letter, digit = _of_kind("L"), _of_kind("N")
        self.words = re.compile(rf"[{letter}]+|[{digit}]|'s|'t|'re|'ve|'m|'ll|'d|[^\s{letter}{digit}]+")
        self.odd = re.compile(rf"[^\x00-\x1b\x20-{chr(PLAIN_LIMIT - 1)}]")

    def split(self, text: str) -> list[str]:
        """The words of a text, special tokens among them, before any merge."""
        if self.cut is None or not any(s in text for s in self.special):
            return self._split(text)
        return [w for part in self.cut.split(text) for w in ([part] if part in self.special else self._split(part))]

    def _split(self, text: str) -> list[str]:
        if text.isascii() and not any(c in text for c in ODD_SPACES) or self.odd.search(text) is None:
            return self.words.findall(text.lower())
        clean = self.library.normalizer.normalize_str(text)
        back = {c: b for b, c in enumerate(self.letters)}
        return [bytes(back[c] for c in word).decode("utf-8")
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the merge of lowest rank first, the leftmost of equal ones."""
        if word in self.special:
            return [self.special[word]]
        chars = [self.letters[b] for b in word.encode("utf-8")]
        chars[-1] += self.suffix
        ids = [self.vocab[c] for c in chars]
        after = list(range(1, len(ids) + 1))
        ahead = list(range(-1, len(ids) - 1))
        merges = self.merges
        heap = [(merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i] if ids[i] is not None else len(ids)
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.made[rank], None, after[j]
            if after[i] < len(ids):
                ahead[after[i]] = i
            for a, b in ((ahead[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (near := (ids[a], ids[b])) in merges:
                    heapq.heappush(heap, (merges[near], a, near))
        return [i for i in ids if i is not None]

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """``merge`` of many words, all short ones advancing together, one merge a step."""
        data = [w.encode("utf-8") for w in words]
        size = np.array([len(d) for d in data], dtype=np.int64)
        out: list[list[int]] = [[]] * len(words)
        special = np.array([w in self.special for w in words], dtype=bool)
        for low, high in zip((0, *SHORT_WORDS), SHORT_WORDS):
            rows = np.flatnonzero((size > low) & (size <= high) & ~special)
            if len(rows):
                letters = np.array([data[i] for i in rows], dtype=f"S{high}").view(np.uint8).reshape(len(rows), high)
                for row, ids in zip(rows.tolist(), self._merge_rows(letters, size[rows])):
                    out[row] = ids
        for row in np.flatnonzero((size > SHORT_WORDS[-1]) | special).tolist():
            out[row] = self.merge(words[row])
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids, or the number of merges if there is none."""
        key = left * 65536 + right
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[found] == key) & (left >= 0) & (right >= 0), self.pair_ranks[found], len(self.made))

    def _merge_rows(self, letters: np.ndarray, size: np.ndarray) -> list[list[int]]:
        n, width = letters.shape
        column = np.arange(width)
        ids = np.where(column < size[:, None], self.inner[letters], -1)
        ids[np.arange(n), size - 1] = self.last[letters[np.arange(n), size - 1]]
        ranks = np.full((n, width), len(self.made))
        ranks[:, :-1] = self._ranks(ids[:, :-1], ids[:, 1:])
        live = np.arange(n)
        while len(live):
            own_ids, own_ranks = ids[live], ranks[live]
            row, at = np.arange(len(live)), own_ranks.argmin(axis=1)
            rank = own_ranks[row, at]
            going = rank < len(self.made)
            live, own_ids, own_ranks, at, rank = live[going], own_ids[going], own_ranks[going], at[going], rank[going]
            row = np.arange(len(live))
            own_ids[row, at] = self.made_ids[rank]
            # What follows the merged pair moves one place to the left.
            source = np.minimum(column + (column > at[:, None]), width - 1)
            own_ids = np.take_along_axis(own_ids, source, axis=1)
            own_ids[:, -1] = -1
            own_ranks = np.take_along_axis(own_ranks, np.minimum(column + (column >= at[:, None]), width - 1), axis=1)
            own_ranks[:, -1] = len(self.made)
            for side in (at - 1, at):
                ok = (side >= 0) & (side < width - 1)
                own_ranks[row[ok], side[ok]] = self._ranks(own_ids[row[ok], side[ok]], own_ids[row[ok], side[ok] + 1])
            ids[live], ranks[live] = own_ids, own_ranks
        return [[i for i in word if i >= 0] for word in ids.tolist()]

    def decode(self, ids: list[int]) -> str:
        """The tokens of these ids, with a space between; special tokens stay."""
        return " ".join(map(self.token.__getitem__, ids))


_LOADED: dict[str, object] = {}


def _once(key: str, make):
    """One object per worker process and key; a new key replaces the old one of its kind."""
    kind = key.partition(":")[0]
    if _LOADED.get(kind, (None,))[0] != key:
        _LOADED[kind] = (key, make())
    return _LOADED[kind][1]


def _word_counts(docs: DataFrame, content, key: str) -> DataFrame:
    """(word, count) over all texts; each batch is counted before anything is shuffled."""
    def run(batches):
        bpe = _once(f"bpe:{key}", lambda: WordBpe(content.value))
        for batch in batches:
            counts: Counter[str] = Counter()
            for _, texts in arrays.text_runs(batch):
                for text in texts:
                    counts.update(bpe.split(text))
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                              "count": pa.array(counts.values(), pa.int64())})

    return docs.select("text").mapInArrow(run, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _share_file(spark: SparkSession, data: bytes) -> str:
    """Write a file to the work folder and hand it to every executor; returns its name there."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = job_path(spark, "_files", name)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path)
    return name


def _frequent(counts: DataFrame) -> list[str]:
    """The most frequent words, as many as reach a count that LEXICON_WORDS at most reach."""
    counts = cut_lineage(counts.where((F.col("count") > 1) & (F.octet_length("word") <= LEXICON_BYTES)))
    least, total = None, 0
    for row in counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).collect():
        total += row["words"]
        if total > LEXICON_WORDS:
            break
        least = row["count"]
    return [] if least is None else [r["word"] for r in counts.where(F.col("count") >= least).select("word").collect()]


class _Places(dict):
    """A number for each word, given when it is first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class _Encoder:
    """Encodes the words of a batch: known ones from the transducer, the others by merging."""

    def __init__(self, bpe: WordBpe, path: str):
        self.bpe, self.lexicon = bpe, Lexicon(path)
        self._forget()

    def _forget(self) -> None:
        self.place = _Places()
        self.tokens: list[str] = []
        self.ids = np.zeros(0, dtype=np.int32)
        self.offset = np.zeros(1, dtype=np.int64)

    def _learn(self) -> None:
        """Encode the words that have a place but no ids yet."""
        new = list(islice(self.place, len(self.tokens), None))
        ranks = self.lexicon.ranks([w.encode("utf-8") for w in new]).tolist()
        merged = iter(self.bpe.merge_all([word for word, rank in zip(new, ranks) if rank < 0]))
        ids = [self.lexicon.lookup(rank) if rank >= 0 else next(merged) for rank in ranks]
        self.tokens += map(self.bpe.decode, ids)
        ends = self.offset[-1] + np.cumsum(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))
        self.offset = np.concatenate([self.offset, ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), dtype=np.int32)])

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Ids and decoded text of each text."""
        words = [self.bpe.split(t) for t in texts]
        if len(self.place) > MEMO_WORDS:
            self._forget()
        places = [list(map(self.place.__getitem__, w)) for w in words]
        self._learn()
        decoded = [" ".join(map(self.tokens.__getitem__, p)) for p in places]
        flat = np.fromiter(chain.from_iterable(places), dtype=np.int64)
        size = self.offset[flat + 1] - self.offset[flat]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.offset[flat] - ends[:-1], size)]
        cuts = ends[np.concatenate([[0], np.cumsum([len(p) for p in places])]).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every row of ``docs`` with its text as ``ids`` (array of int) and ``decoded`` from these ids.

    ``tokenizer`` is the path of a tokenizer file of the kind BPE with word ends; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names. Ids equal those of the
    tokenizers library without added special tokens; strings of special tokens inside a text
    become their ids, as there. ``decoded`` joins the tokens with spaces, word ends shown.

    A null or empty text gives no ids and an empty string. Whole texts are encoded, however
    long. Repeated rows stay; columns other than ``text`` stay, except that old ones named
    ``ids`` and ``decoded`` are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    content, key = spark.sparkContext.broadcast(text), uuid.uuid4().hex
    frequent = _frequent(_word_counts(docs, content, key))
    bpe = WordBpe(text)
    name = _share_file(spark, compile_lexicon({w.encode("utf-8"): bpe.merge(w) for w in frequent}))
    kept = [c for c in docs.columns if c.lower() not in ("text", "ids", "decoded")]

    def run(batches):
        bpe = _once(f"bpe:{key}", lambda: WordBpe(content.value))
        encoder = _once(f"encoder:{name}", lambda: _Encoder(bpe, SparkFiles.get(name)))
        for batch in batches:
            for rows, texts in arrays.text_runs(batch):
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), *encoder.encode(texts)], names=[*kept, "ids", "decoded"])

    schema = T.StructType(docs.select(*kept).schema.fields + T.StructType.fromDDL("ids array<int>, decoded string").fields)
    return docs.select(*kept, "text").mapInArrow(run, schema)
