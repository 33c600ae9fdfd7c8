"""Encoding and token counts against the tokenizers' own libraries."""

import os
import random

import pytest
from cases import documents, odd_texts

from mycoflow.llm.bpe import WordBpe, encode_texts
from mycoflow.llm.lexicon import Lexicon, compile_lexicon
from mycoflow.llm.token_counts import PLACEHOLDER, PieceCounter, count_tokens, read_pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rng = random.Random(3)
    picks = ["the ", "Nation", "'s", "<|endoftext|>", "<|startoftext|>", " ", "\n", "é", "É", "Σ", "ΑΣ ", "é", "İ", "ǅ", "½", "7", "😀", "!?", "zq" * 20]
    return odd_texts() + ["".join(rng.choices(picks, k=rng.randrange(20))) for _ in range(300)]


def test_encoding_equals_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    found = {r.doc_id: r for r in encode_texts(documents(spark, rows, ", decoded string")).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_encoding_an_empty_table(spark):
    assert encode_texts(documents(spark, [])).count() == 0


def test_merging_together_equals_merging_alone():
    bpe = WordBpe(open(path("word_bpe_49k.json"), encoding="utf-8").read())
    words = ["a", "station", "stations", "aaaaaaaa", "aaaaaaaaa", "é" * 9, "x" * 33, "internationalization", "!!!", "<|endoftext|>"]
    assert bpe.merge_all(words) == [bpe.merge(w) for w in words]


def test_lexicon(tmp_path):
    entries = {w.encode(): [len(w), i] for i, w in enumerate(["a", "ab", "nation", "station", "stations", "é", "és"])}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    words = [*entries, b"", b"statio", b"stationss", b"b"]
    found = [lexicon.lookup(r) if r >= 0 else None for r in lexicon.ranks(words)]
    assert found == [entries.get(w) for w in words]
    assert len(lexicon.final) < sum(map(len, entries))  # endings are shared
    (tmp_path / "empty").write_bytes(compile_lexicon({}))
    assert Lexicon(str(tmp_path / "empty")).ranks([b"a", b""]).tolist() == [-1, -1]


def test_token_counts_equal_the_library(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(open(path("piece_bpe_32k.model"), "rb").read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    lowest = min(p.score for p in proto.pieces if p.score > PLACEHOLDER) - 1
    for piece in proto.pieces:
        piece.score = max(piece.score, lowest)
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    rows = list(enumerate(t for t in texts() if t is None or len(t) < 1000))
    found = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, rows)).collect()}
    assert found == {i: len(library.encode(t or "")) for i, t in rows}
    assert count_tokens(documents(spark, [])).count() == 0


def test_ties_keep_the_path_with_the_longer_last_piece():
    counter = PieceCounter({"a": -1.0, "b": -1.0, "ab": -2.0, "▁": -1.0})
    assert counter.count("ab") == 1
    assert read_pieces(open(path("piece_bpe_32k.model"), "rb").read())[1:] == (True, True)
