"""Byte-pair encoding of many distinct words at once, and a store of the words already encoded.

Words repeat, so each task encodes a word once.  All new words of a slice are
folded together: in each step every word merges its best-ranked pair, the
leftmost if it occurs more than once, until no word has a pair left.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from meteoform.llm.words import hash_units

#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def spread(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions begin[i] to begin[i] + lengths[i], for all i in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(begin - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Merges:
    """Pairs of token ids that merge, best rank first, and the id that each gives."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys, self._rank, self._merged = keys[order], order, np.asarray(merged)
        self._none = len(keys)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), self._none - 1)
        return np.where(self._keys[at] == keys, self._rank[at], self._none)

    def fold(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each of the words, given one after another; returns the same form."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(ids), self._none)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._ranks(ids[inner], ids[inner + 1])
        done_ids, done_words = [], []
        while len(ids):
            begin = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(begin, len(ids)))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), begin)
            going = best >> 32 < self._none
            if not going.all():
                stay = np.repeat(going, size)
                done_ids.append(ids[~stay])
                done_words.append(word[~stay])
                moved = np.cumsum(stay) - 1
                ids, word, rank = ids[stay], word[stay], rank[stay]
                if not len(ids):
                    break
                best = best[going]
                at = moved[best & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            ids[at] = self._merged[best >> 32]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))
            for i in (at, at[at > 0] - 1):
                rank[i] = self._none
                i = i[i + 1 < len(ids)]
                i = i[word[i] == word[i + 1]]
                rank[i] = self._ranks(ids[i], ids[i + 1])
        if not done_ids:
            return ids, lengths
        words = np.concatenate(done_words)
        return np.concatenate(done_ids)[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))


class WordStore:
    """Token ids of texts, through those of their distinct words (with the white space before each)."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], lower: bool):
        self._encode, self._lower = encode, lower
        self._forget()

    def _forget(self) -> None:
        # Hashes of the known words, ascending, and for each where its ids begin and how many it has.
        self._known = np.zeros(0, dtype=np.uint64)
        self._begin = np.zeros(0, dtype=np.int64)
        self._length = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(1 << 20, dtype=np.uint32)
        self._used = 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, lengths = self._encode(words)
        used = self._used + len(ids)
        while used > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:used] = ids
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._begin = np.insert(self._begin, at, self._used + np.cumsum(lengths) - lengths)
        self._length = np.insert(self._length, at, lengths)
        self._used = used

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, and where each text's ids begin."""
        hashes, first, raw, edges = hash_units(texts, self._lower)
        if not len(hashes):
            return np.zeros(0, np.uint32), first
        if len(self._known) > REMEMBERED:
            self._forget()
        order = np.argsort(hashes)
        ranked = hashes[order]
        change = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        distinct = ranked[change]
        at = np.searchsorted(self._known, distinct)
        new = np.flatnonzero((at == len(self._known)) | (np.append(self._known, np.uint64(0))[at] != distinct))
        if len(new):
            data, where = raw.tobytes(), order[change][new]
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(edges[where].tolist(), edges[where + 1].tolist())])
            at = np.searchsorted(self._known, distinct)
        slots = np.empty(len(hashes), dtype=np.int64)
        slots[order] = at[np.cumsum(change) - 1]
        lengths = self._length[slots]
        ids = self._ids[spread(self._begin[slots], lengths)]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[first]
