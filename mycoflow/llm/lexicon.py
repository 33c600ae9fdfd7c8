"""A minimal acyclic transducer from words to id sequences, read through a memory map.

Words share prefixes and suffixes, so the automaton is far smaller than the word list.
Each arc carries a number; the numbers along a word's path add up to the word's rank,
which selects its ids. One file holds everything and is mapped, not parsed: the worker
processes of a machine share its pages.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file content for ``entries`` (non-empty words only)."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    below: list[int] = []  # words accepted from each finished state on
    arcs: list[tuple[int, int, int, int]] = []  # state, byte, number, target
    final: list[int] = []

    def finish(ends: bool, edges: list[tuple[int, int]]) -> int:
        """The one state with this future, made if it is new."""
        key = (ends, tuple(edges))
        if key not in register:
            register[key] = state = len(below)
            number = int(ends)
            for byte, target in edges:
                arcs.append((state, byte, number, target))
                number += below[target]
            below.append(number)
            final.append(int(ends))
        return register[key]

    open_states: list[list] = [[False, []]]  # the path of the previous word: accepting, arcs so far
    before = b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            state = finish(*open_states.pop())
            open_states[-1][1].append((before[len(open_states) - 1], state))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close(shared)
        open_states += [[False, []] for _ in word[shared:]]
        open_states[-1][0] = True
        before = word
    close(0)
    root = finish(*open_states[0])

    table = np.array(sorted(arcs), dtype=np.int64).reshape(-1, 4)
    ids = [entries[w] for w in words]
    ends = np.cumsum([len(i) for i in ids]) if ids else np.zeros(0)
    flat = np.array([x for i in ids for x in i], dtype=np.int32)
    parts = [np.array([root, len(table), len(final), len(words), max(map(len, words), default=0)], dtype=np.int32),
             (table[:, 0] * 256 + table[:, 1]).astype(np.int32), table[:, 2].astype(np.int32), table[:, 3].astype(np.int32),
             np.array(final, dtype=np.int32), np.concatenate([[0], ends]).astype(np.int32), flat]
    return b"".join(p.tobytes() for p in parts)


class Lexicon:
    """Looks up many words at once in a compiled lexicon file."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.int32, mode="r")
        self.root, n_arcs, n_states, n_words, self.longest = (int(x) for x in data[:5])
        cuts = np.cumsum([5, n_arcs, n_arcs, n_arcs, n_states, n_words + 1])
        self.arc, self.number, self.target, self.final, self.offset, self.ids = np.split(data[:], cuts)[1:]

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word in the lexicon, or -1."""
        rank = np.full(len(words), -1, dtype=np.int64)
        size = np.array([len(w) for w in words], dtype=np.int64)
        at = np.flatnonzero((size > 0) & (size <= self.longest)) if len(self.arc) else np.zeros(0, dtype=np.int64)
        padded = np.array([words[i] for i in at], dtype=f"S{max(self.longest, 1)}")
        letters = padded.view(np.uint8).reshape(len(at), padded.itemsize)
        state, total = np.full(len(at), self.root), np.zeros(len(at), dtype=np.int64)
        for step in range(self.longest if len(at) else 0):
            done = size[at] == step
            rank[at[done]] = np.where(self.final[state[done]] == 1, total[done], -1)
            key = state * 256 + letters[:, step]
            found = np.minimum(np.searchsorted(self.arc, key), len(self.arc) - 1)
            go = ~done & (self.arc[found] == key)
            at, letters, state, total = at[go], letters[go], self.target[found[go]], total[go] + self.number[found[go]]
        rank[at] = np.where(self.final[state] == 1, total, -1)
        return rank

    def lookup(self, rank: int) -> list[int]:
        """The ids of the word of this rank."""
        return self.ids[self.offset[rank]:self.offset[rank + 1]].tolist()
