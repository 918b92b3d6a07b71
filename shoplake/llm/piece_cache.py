"""Encoding of texts by way of their distinct pieces, each encoded once per worker process."""

from __future__ import annotations

import numpy as np

from shoplake.llm.words import HashTable, Texts, span_hashes

CACHED = 3_000_000


class PieceCache:
    """Subclasses say where a text may be cut, and encode pieces; the memory for known pieces is bounded."""

    def __init__(self) -> None:
        self.forget()

    def cuts(self, texts: Texts) -> np.ndarray:
        """Byte positions at which the text on both sides is encoded independently."""
        raise NotImplementedError

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        raise NotImplementedError

    def forget(self) -> None:
        self.table, self.used, self.ids = HashTable(22), 0, np.zeros(1 << 20, np.int32)

    def learn(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember the ids of distinct pieces."""
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.table.add(hashes, ((self.used + np.cumsum(sizes) - sizes) << 24) | sizes)
        self.used += len(ids)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a chunk of texts, and where those of each text start and end."""
        inner = np.zeros(len(texts.data) + 1, bool)
        inner[self.cuts(texts)] = inner[texts.offsets] = True
        cuts = np.flatnonzero(inner)
        starts, ends = cuts[:-1], cuts[1:]
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(texts.offsets), np.int64)
        hashes = span_hashes(texts.data, starts, ends)
        places = self.table.find(hashes)
        new = np.flatnonzero(places < 0)
        if len(new):
            if self.table.size + len(new) > CACHED:
                self.forget()
                new = np.arange(len(hashes))
            _, first = np.unique(hashes[new], return_index=True)
            order = np.sort(new[first])
            self.learn(hashes[order], *self.encode_pieces(texts.data, starts[order], ends[order]))
            places = self.table.find(hashes)
        sizes = places & ((1 << 24) - 1)
        last = np.cumsum(sizes)
        ids = self.ids[np.repeat((places >> 24) - last + sizes, sizes) + np.arange(last[-1])]
        return ids, np.concatenate([[0], last])[np.searchsorted(cuts, texts.offsets)]
