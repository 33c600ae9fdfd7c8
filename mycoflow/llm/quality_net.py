"""Quality classifier: a byte-level convolutional network, trained and applied with NumPy.

A text is cut into cells of 16 bytes. A cell's input is the sum of learned byte vectors and,
for each of 24 distances, how many of its bytes equal the byte that far before them. Learned
filters slide over chunks of four cells that overlap by half and cover the whole text; each
filter's largest response goes into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL = 16
#: Cells of a chunk; chunks start every STRIDE cells.
CHUNK, STRIDE = 4, 2
DISTANCES = 24
BYTE_WIDTH = 8
FILTERS = 24

#: Most labelled texts the network learns from, and the longest text among them in characters.
TRAINING_TEXTS = 4000
TRAINING_CHARS = 50_000
EPOCHS = 14
BATCH = 64
RATE = 4e-3
#: Bytes scored at a time; longer texts are scored piece by piece.
SLICE_BYTES = 1 << 20


class Net(NamedTuple):
    """Parameters: byte vectors, filters by cell of the chunk, and the output layer."""

    bytes: np.ndarray  # 256 x BYTE_WIDTH
    filters: np.ndarray  # CHUNK x (BYTE_WIDTH + DISTANCES) x FILTERS
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


class Cells(NamedTuple):
    """The cells of several texts, one text after another."""

    data: np.ndarray  # cells x CELL bytes
    equal: np.ndarray  # cells x DISTANCES, shares of equal bytes
    first: np.ndarray  # first cell of each text (one extra)


def cells(texts: list[bytes]) -> Cells:
    """Every text ends in at least 24 zero bytes, so that no byte is compared with another text's."""
    row = CELL * STRIDE
    sizes = [max(CHUNK * CELL, -(-(len(t) + DISTANCES) // row) * row) for t in texts]
    data = np.frombuffer(b"".join(t.ljust(n, b"\0") for t, n in zip(texts, sizes)), dtype=np.uint8)
    filled = data != 0
    equal = np.zeros((len(data) // CELL, DISTANCES), dtype=np.float32)
    same = np.zeros(len(data), dtype=np.uint8)
    for k in range(1, DISTANCES + 1):
        same[:k] = 0
        np.logical_and(data[k:] == data[:-k], filled[k:], out=same[k:].view(bool))
        # Adds up eight bytes that are 0 or 1 in one multiplication.
        eights = (same.view(np.uint64) * np.uint64(0x0101010101010101)) >> np.uint64(56)
        equal[:, k - 1] = eights[::2] + eights[1::2]
    equal /= CELL
    return Cells(data.reshape(-1, CELL), equal, np.concatenate([[0], np.cumsum(sizes)]) // CELL)


def _inputs(net: Net, part: Cells) -> np.ndarray:
    summed = net.bytes[part.data.ravel()].reshape(len(part.data), CELL, -1).sum(axis=1)
    return np.concatenate([summed, part.equal], axis=1)


def _responses(net: Net, part: Cells, inputs: np.ndarray) -> np.ndarray:
    """Response of every filter to every chunk; chunks that would reach into the next text have none."""
    response = np.tile(net.bias, (len(inputs) // STRIDE, 1))
    for k in range(CHUNK):
        rows = inputs[k::STRIDE] @ net.filters[k]
        response[:len(rows)] += rows
    response[part.first[1:] // STRIDE - 1] = -1e9
    return response


def _probability(net: Net, top: np.ndarray) -> np.ndarray:
    """Probability of good quality from the filters' largest responses, one row a text."""
    return 1 / (1 + np.exp(-np.clip(np.maximum(top, 0) @ net.out + net.out_bias[0], -30, 30)))


def score(net: Net, part: Cells) -> np.ndarray:
    """Probability of good quality of each text."""
    response = _responses(net, part, _inputs(net, part))
    return _probability(net, np.maximum.reduceat(response, part.first[:-1] // STRIDE, axis=0))


def score_long(net: Net, text: bytes, piece: int = SLICE_BYTES) -> np.ndarray:
    """What ``score`` gives for one text, in memory for ``piece`` bytes (a multiple of a chunk's length).

    Pieces overlap by one chunk. Chunks at a cut, which lack the bytes before or after it, are left
    to the neighbouring piece.
    """
    top = np.full((1, FILTERS), -np.inf, dtype=np.float32)
    start, end = 0, 0
    while end < len(text) or not end:
        end = start + piece
        part = cells([text[start:end]])
        response = _responses(net, part, _inputs(net, part))
        inner = response[1 if start else 0:-2 if end < len(text) else None]
        top = np.maximum(top, inner.max(axis=0))
        start = end - CHUNK * CELL
    return _probability(net, top)


def _gradients(net: Net, part: Cells, label: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss; only the chunk with a filter's largest response passes it on."""
    inputs = _inputs(net, part)
    response = _responses(net, part, inputs)
    starts = part.first // STRIDE
    chunk = np.array([a + response[a:b].argmax(axis=0) for a, b in zip(starts[:-1], starts[1:])])
    top = np.take_along_axis(response, chunk, axis=0)
    pooled = np.maximum(top, 0)
    error = (1 / (1 + np.exp(-np.clip(pooled @ net.out + net.out_bias[0], -30, 30))) - label) / len(label)
    back = np.where(top > 0, error[:, None] * net.out, 0).astype(np.float32)
    filters, letters = np.zeros_like(net.filters), np.zeros_like(net.bytes)
    for k in range(CHUNK):
        cell = chunk * STRIDE + k
        filters[k] = np.einsum("tf,tfc->cf", back, inputs[cell])
        to_bytes = back[:, :, None] * net.filters[k, :BYTE_WIDTH].T
        data = part.data[cell].reshape(-1, CELL)
        spread = np.repeat(to_bytes.reshape(-1, BYTE_WIDTH), CELL, axis=0)
        for d in range(BYTE_WIDTH):
            letters[:, d] += np.bincount(data.ravel(), weights=spread[:, d], minlength=256)
    return [letters, filters, back.sum(axis=0), pooled.T @ error, np.array([error.sum()])]


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 7) -> Net:
    """Train on texts labelled 1 (good) or 0 with Adam; without texts every score is 0.5."""
    rng = np.random.default_rng(seed)
    net = Net(*(x.astype(np.float32) for x in (
        rng.normal(0, 0.1, (256, BYTE_WIDTH)), rng.normal(0, 0.15, (CHUNK, BYTE_WIDTH + DISTANCES, FILTERS)),
        np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS) if texts else np.zeros(FILTERS), np.zeros(1))))
    mean, square = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    steps = EPOCHS * -(-len(texts) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            step += 1
            chosen = order[at:at + BATCH]
            rate = RATE * min(1.0, 2 * (1 - (step - 1) / steps))
            for p, m, s, g in zip(net, mean, square, _gradients(net, cells([texts[i] for i in chosen]), labels[chosen])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
    return net


def train(docs: DataFrame, labels: DataFrame) -> Net:
    """Learn from ``labels`` (doc_id, quality) and the texts of ``docs`` (doc_id, text).

    At most TRAINING_TEXTS labelled documents are used, chosen by a hash of their ids; that
    bounds what the driver receives. Longer texts than TRAINING_CHARS are not learned from.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_TEXTS))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
            .limit(TRAINING_TEXTS).toPandas().sort_values(["doc_id", "quality", "text"]))
    return fit([t.encode("utf-8") for t in rows["text"]], rows["quality"].to_numpy(dtype=np.float32))


def _slices(texts: list[str | None]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8")
        if part and size + len(data) > SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data)
    if part:
        yield part


def score_texts(docs: DataFrame, net: Net) -> DataFrame:
    """Every row of ``docs`` with ``quality_score``, the probability that its text is good.

    Only the text is read, all of it. A null text counts as an empty one, which is scored like
    any other. Columns other than ``text`` stay (an old ``quality_score`` is replaced), as do
    repeated rows. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(net))
    others = [f for f in docs.schema if f.name.lower() not in ("text", "quality_score")]

    def run(batches):
        own = Net(*shared.value)
        for batch in batches:
            parts = [score(own, cells(texts)) if len(texts[0]) <= SLICE_BYTES else score_long(own, texts[0])
                     for texts in _slices(batch.column("text").to_pylist())]
            scores = np.concatenate([np.zeros(0), *parts])
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(scores, pa.float64())],
                                             names=[*(f.name for f in others), "quality_score"])

    schema = T.StructType(others + [T.StructField("quality_score", T.DoubleType())])
    return docs.select(*(f.name for f in others), "text").mapInArrow(run, schema)
