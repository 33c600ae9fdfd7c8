"""Batches of texts as NumPy arrays of code points, words and word hashes.

The vectorised jobs of this package share these helpers. A batch is cut into slices of
bounded size (one text is never cut), so a task's memory follows its longest text, not
the batch Arrow hands over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) runs holding about ``limit`` characters; null is empty."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > limit:
            yield first, run
            first, size, run = i, 0, []
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run


def text_runs(batch: pa.RecordBatch, limit: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """(rows, their texts) of ``batch`` in runs of about ``limit`` bytes of ``text``; null is empty.

    Only one run at a time is held as Python strings, however many rows a batch has. A batch
    without rows has no runs.
    """
    size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    first = np.flatnonzero(np.diff((np.cumsum(size) - size) // limit, prepend=-1)).tolist()
    for a, b in zip(first, [*first[1:], len(size)]):
        rows = batch.slice(a, b - a)
        yield rows, [text or "" for text in rows.column("text").to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a line feed after each, and where each text starts (one extra)."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return points, starts


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def is_space(points: np.ndarray) -> np.ndarray:
    """The separators of plain words: space and the control characters tab to carriage return."""
    return (points == 32) | ((points >= 9) & (points <= 13))


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """Lower-case A-Z, leaving every other character alone."""
    return points + ((points >= 65) & (points <= 90)).astype(np.uint32) * np.uint32(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_CACHE: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_CACHE.get("up", ())) < n:
        size = max(n, SLICE_CHARS + (1 << 16))
        _CACHE["up"], _CACHE["down"] = _powers(size, _BASE), _powers(size, _INVERSE)
    return _CACHE["up"][:n], _CACHE["down"][:n]


def run_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of code points; equal runs get equal hashes in every batch."""
    up, down = _power_tables(len(points) + 1)
    total = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])
