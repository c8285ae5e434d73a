"""Byte-pair merges of many words at once.

Words with equally many parts stand side by side as the columns of a matrix.  One step
merges the pair of lowest rank in each of them, so all are one part shorter and meet the
words that had that length from the start.  As many steps as the longest word has parts
give every word the same ids as merging it alone.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# Bytes of the longest word merged here; a rank and a place below this share one integer.
LONGEST = 32
NEVER = np.int32(1 << 30)
# Two ids below this share 32 bits.
MOST_IDS = 1 << 16


class PairRanks:
    """Ranks of pairs of ids, looked up for whole arrays.

    A pair whose slot is taken in one table goes to the next, much smaller one.
    """

    def __init__(self, pairs: np.ndarray):
        self.tables = []
        left, chance = np.arange(len(pairs), dtype=np.int32), np.random.default_rng(5)
        while len(left):
            bits = len(left).bit_length() + 3
            factor, shift = np.uint32(chance.integers(1 << 31) * 2 + 1), np.uint32(32 - bits)
            slots = (pairs[left] * factor) >> shift
            # An empty slot holds a pair that is never looked for there.
            keys, ranks = np.full(1 << bits, pairs[left[0]]), np.full(1 << bits, NEVER)
            keys[slots], ranks[slots] = pairs[left], left * np.int32(LONGEST)
            self.tables.append((factor, shift, keys, ranks))
            left = left[keys[slots] != pairs[left]]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair times LONGEST, or NEVER."""
        wanted = (left << np.uint32(16)) | right
        found = np.full(wanted.shape, NEVER)
        for factor, shift, keys, ranks in self.tables:
            slots = (wanted * factor) >> shift
            np.copyto(found, ranks.take(slots), where=keys.take(slots) == wanted)
        return found


def pick(ids: np.ndarray, sizes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Ids of the chosen items one after the other; ``ids`` holds those of all items, ``sizes`` their numbers."""
    own = sizes[items]
    ends = np.cumsum(own)
    shift = (np.cumsum(sizes) - sizes)[items] - (ends - own)
    places = np.repeat(shift.astype(np.int32), own)
    places += np.arange(len(places), dtype=np.int32)
    return ids.take(places)


class WordMerges:
    """All merges of a vocabulary, for arrays of words.

    ``ranks`` holds the rank of each pair of ids, as ``left << 32 | right``, in ascending
    order, and ``merged`` the id that it becomes.  ``inner`` and ``last`` give the id of a
    byte inside a word and at its end.
    """

    def __init__(self, ranks: Mapping[int, int], merged: list[int], inner: np.ndarray, last: np.ndarray):
        pairs = np.fromiter(ranks, np.uint64, len(ranks))
        self.rank = PairRanks(((pairs >> np.uint64(16)) | (pairs & np.uint64(MOST_IDS - 1))).astype(np.uint32))
        self.merged = np.array(merged, np.uint32)
        self.inner, self.last = inner.astype(np.uint32), last.astype(np.uint32)

    def __call__(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and their number for each; words have 1 to LONGEST bytes."""
        if not len(words):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        _, offsets, data = words.buffers()
        starts = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        letters, sizes = np.frombuffer(data, np.uint8), np.diff(starts)
        order = np.argsort(sizes, kind="stable")
        ends = np.append(0, np.cumsum(np.bincount(sizes, minlength=LONGEST + 1)))
        parts, ranks, owner = np.empty((LONGEST, 0), np.uint32), np.empty((LONGEST - 1, 0), np.int32), order[:0]
        finished, counts = [], np.zeros(len(words), np.int64)
        for size in range(LONGEST, 0, -1):
            own = order[ends[size] : ends[size + 1]]
            if len(own):
                spelled = letters[starts[own] + np.arange(size)[:, None]]
                fresh = np.concatenate([self.inner[spelled[:-1]], self.last[spelled[-1:]]])
                parts = np.concatenate([parts, fresh], axis=1)
                ranks = np.concatenate([ranks, self.rank(fresh[:-1], fresh[1:])], axis=1)
                owner = np.concatenate([owner, own])
            if size == 1:
                least = np.full(len(owner), NEVER)
            else:
                least = (ranks + np.arange(size - 1, dtype=np.int32)[:, None]).min(0)
            done = least >= NEVER
            finished.append((owner[done], parts[:, done]))
            counts[owner[done]] = size
            if size > 1:
                parts, ranks = self._step(parts[:, ~done], ranks[:, ~done], least[~done])
                owner = owner[~done]
        ids, firsts = np.empty(counts.sum(), np.int32), np.cumsum(counts) - counts
        for own, found in finished:
            ids[firsts[own] + np.arange(len(found))[:, None]] = found
        return ids, counts

    def _step(self, parts: np.ndarray, ranks: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts and ranks after one merge in each column, at the place and rank that ``least`` holds."""
        place, column = least % LONGEST, np.arange(parts.shape[1])
        rows = np.arange(len(parts) - 1)[:, None]
        parts = np.where(rows <= place, parts[:-1], parts[1:])
        parts[place, column] = self.merged[least // LONGEST]
        ranks = np.where(rows[:-1] < place, ranks[:-1], ranks[1:])
        for boundary in (place - 1, place):  # before and after the new part
            inside = np.flatnonzero((boundary >= 0) & (boundary < len(ranks)))
            i, j = boundary[inside], column[inside]
            ranks[i, j] = self.rank(parts[i, j], parts[i + 1, j])
        return parts, ranks
