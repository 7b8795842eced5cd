"""Arrays of varying length kept as one flat array with starts and lengths."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from itertools import chain
from types import ModuleType

import numpy as np

#: Memory for distinct pieces and their values that a task keeps; beyond that it forgets them between batches.
KNOWN_BYTES = 64 << 20
#: What a piece takes beside its own characters: an object, a place in a table and one in a list.
PIECE_BYTES = 160


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths follow one another."""
    return np.cumsum(lengths) - lengths


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every run, one run after another."""
    return np.repeat(starts - starts_of(lengths), lengths) + np.arange(lengths.sum())


class Numbered(dict):
    """Numbers keys in the order of their first lookup and lists them in ``keys_seen``."""

    def __init__(self):
        super().__init__()
        self.keys_seen: list = []

    def __missing__(self, key):
        self[key] = number = len(self.keys_seen)
        self.keys_seen.append(key)
        return number


def gather(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the chosen runs of ``values`` into groups of ``counts`` runs; return them and the length of each group."""
    taken = lengths[chosen]
    ends = np.concatenate([[0], np.cumsum(taken)])[np.concatenate([[0], np.cumsum(counts)])]
    return values[positions(starts_of(lengths)[chosen], taken)], np.diff(ends)


class PieceCache:
    """Encodes texts given as lists of pieces, and each distinct piece only once.

    ``encode_pieces`` turns a list of new pieces into their values, one piece
    after another, and the number of values of each.
    """

    def __init__(self, encode_pieces: Callable[[list], tuple[np.ndarray, np.ndarray]], dtype: type = np.int32):
        self.encode_pieces, self.dtype = encode_pieces, dtype
        self.forget()

    def forget(self) -> None:
        self.known, self.values, self.lengths = Numbered(), np.empty(0, self.dtype), np.empty(0, np.int64)
        self.held = 0

    def encode(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The values of the texts, one text after another, and the number of values of each."""
        if self.held + self.values.nbytes + self.lengths.nbytes > KNOWN_BYTES:
            self.forget()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        fresh = self.known.keys_seen[len(self.lengths):]
        if fresh:
            values, lengths = self.encode_pieces(fresh)
            self.values = np.concatenate([self.values, values.astype(self.dtype)])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.held += sum(map(len, fresh)) + PIECE_BYTES * len(fresh)
        return gather(self.values, self.lengths, numbers, counts)


def kept_in_worker(key: Hashable, make: Callable):
    """An object that later tasks of the same Python worker find again, such as a cache of encoded words.

    Spark reuses its workers, but hands each task fresh copies of the code's
    globals, so the object lives in a module of its own.  A worker keeps one
    object; asking for another lets go of it, so that the caches of successive
    jobs do not add up.
    """
    state = sys.modules.setdefault("_tierflow_worker", ModuleType("_tierflow_worker")).__dict__
    if state.get("kept_key") != key:
        state.pop("kept", None)
        state["kept_key"], state["kept"] = key, make()
    return state["kept"]
