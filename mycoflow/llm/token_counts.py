"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece inside a word; a Viterbi pass
carries, for each position, only the best score and the number of pieces on the best path.
White space starts a new piece in these vocabularies, so a text's count is the sum over
its words and each distinct word is solved once per batch.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from mycoflow.llm import arrays

#: Words a task remembers between batches.
MEMO_WORDS = 500_000
#: How far below the lowest score of the vocabulary a character without a piece scores.
UNKNOWN_PENALTY = 10.0
#: Scores below this one are placeholders (of runs of spaces), not log probabilities.
PLACEHOLDER = -1e6
_SPACE = "▁"


def read_pieces(model: bytes) -> tuple[dict[str, float], bool, bool]:
    """(piece scores, whether unknown characters become bytes, whether a text gets a space in
    front) of a sentencepiece model file. A placeholder counts as one below the lowest score."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    normal = proto.SentencePiece.NORMAL
    scores = {p.piece: p.score for p in proto.pieces if p.type == normal}
    lowest = min((s for s in scores.values() if s > PLACEHOLDER), default=0.0) - 1
    return ({piece: max(score, lowest) for piece, score in scores.items()},
            proto.trainer_spec.byte_fallback, proto.normalizer_spec.add_dummy_prefix)


class PieceCounter:
    """Counts the pieces of the best segmentation.

    Ties follow the unigram tokenizer: positions are filled from left to right and a path
    replaces the one before only with a higher score, so that of equal paths into a position
    the one whose last piece starts first stays.
    """

    def __init__(self, pieces: dict[str, float], bytes_for_unknown: bool = True, space_in_front: bool = True):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.bytes_for_unknown, self.front = bytes_for_unknown, _SPACE if space_in_front else ""
        # A word carries the spaces before it; no piece may reach over its end.
        self.crossing = any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces)
        self.words = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self.memo: dict[str, int] = {}

    def split(self, text: str) -> list[str]:
        """Parts of a text that can be counted on their own."""
        if not text:
            return []
        text = self.front + text.replace(" ", _SPACE)
        return [text] if self.crossing else self.words.findall(text)

    def count(self, word: str) -> int:
        """Pieces of one part."""
        if word not in self.memo:
            if len(self.memo) >= MEMO_WORDS:
                self.memo.clear()
            self.memo[word] = self._viterbi(word)
        return self.memo[word]

    def _viterbi(self, word: str) -> int:
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(word):
            ending[end].append(match)
        best, pieces = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(n):
            score, count, single = None, 0, False
            for size, value in sorted(ending[end], reverse=True):
                start = end + 1 - size
                single = single or size == 1
                if score is None or best[start] + value > score:
                    score, count = best[start] + value, pieces[start] + 1
            if not single and (score is None or best[end] + self.unknown > score):
                score = best[end] + self.unknown
                count = pieces[end] + (len(word[end].encode("utf-8")) if self.bytes_for_unknown else 1)
            best[end + 1], pieces[end + 1] = score, count
        return pieces[n]


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Every row of ``docs`` with ``n_tokens``, the token count of its text.

    ``model`` is the path of a sentencepiece model file whose pieces and scores are taken as a
    unigram vocabulary; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    Whole texts count, however long; a null or empty text has no tokens. Columns other than
    ``text`` stay (an old ``n_tokens`` is replaced), as do repeated rows. An empty table gives
    an empty result.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c.lower() not in ("text", "n_tokens")]

    def run(batches):
        counter = PieceCounter(*read_pieces(content.value))
        for batch in batches:
            counts = []
            for _, texts in arrays.slices(batch.column("text").to_pylist()):
                counts += [sum(map(counter.count, counter.split(t))) for t in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(counts, pa.int64())],
                                             names=[*kept, "n_tokens"])

    return docs.select(*kept, "text").mapInArrow(run, docs.select(*kept).schema.add("n_tokens", "long"))
