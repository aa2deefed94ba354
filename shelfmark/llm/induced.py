"""Sorting all suffixes of a text by induction, with the common prefix of neighbours.

The suffixes that start a rise after a fall are sorted first; every other suffix follows from
the one after it.  Scanning in order, each suffix puts its predecessor into a queue under that
suffix's first symbol, together with the length of the prefix it shares with the one queued
before it.  The queue keeps what does not fit in memory on disk.  The same induction first sorts
the stretches between those starts, which gives a shorter text of names to sort.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

QUEUE_BYTES = 64 << 20
_FAR = np.int32(1 << 30)


class Queue:
    """Batches of (position, common prefix) by symbol, first in, first out."""

    def __init__(self, symbols: int, limit: int):
        self.batches: list[list] = [[] for _ in range(symbols)]
        self.held, self.limit, self.file = 0, limit, None

    def push(self, symbol: int, batch: np.ndarray) -> None:
        self.batches[symbol].append(batch)
        self.held += batch.nbytes
        if self.held > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for waiting in self.batches:
                for i, x in enumerate(waiting):
                    if isinstance(x, np.ndarray):
                        waiting[i] = (self.file.tell(), x.shape[1])
                        self.file.write(x.tobytes())
            self.held = 0

    def pop(self, symbol: int) -> np.ndarray:
        found, self.batches[symbol] = self.batches[symbol], []
        for i, x in enumerate(found):
            if isinstance(x, np.ndarray):
                self.held -= x.nbytes
            else:
                self.file.seek(x[0])
                found[i] = np.frombuffer(self.file.read(8 * x[1]), np.int32).reshape(2, -1).copy()
        return np.concatenate(found, 1) if found else np.zeros((2, 0), np.int32)


def _induce(text: np.ndarray, run: np.ndarray, wanted: np.ndarray, seeds: dict[int, np.ndarray], rising: bool, limit: int) -> Iterator[tuple[int, bool, np.ndarray]]:
    """All seeds and wanted suffixes in order: symbol, whether they were seeds, positions and common prefixes."""
    symbols = int(text.max()) + 1
    queue, since = Queue(symbols, limit), np.zeros(symbols, np.int32)

    def follow(batch: np.ndarray) -> None:
        """Queue the predecessors; they share one symbol more than the least shared since the last one queued there."""
        nonlocal since
        at, common = batch
        before = at - 1
        usable = np.flatnonzero(wanted[before] & (at > 0))
        symbol = text[before[usable]]
        usable = usable[np.argsort(symbol, kind="stable")]
        count = np.bincount(symbol, minlength=symbols)
        later, to = np.minimum(since, common.min()), np.cumsum(count)
        common = np.append(common, _FAR)
        for c in np.flatnonzero(count):
            own = usable[to[c] - count[c] : to[c]]
            least = np.minimum.reduceat(common, own + 1)
            first = min(since[c], common[: own[0] + 1].min())
            queue.push(int(c), np.stack([before[own], 1 + np.minimum(np.append(first, least[:-1]), _FAR - 1)]).astype(np.int32))
            later[c] = least[-1]
        since = later

    for c in range(symbols) if rising else reversed(range(symbols)):
        last = -1
        while (batch := queue.pop(c)).size:
            batch[1, 0] = batch[1, 0] if last >= 0 else 0
            yield c, False, batch
            follow(batch)
            last = batch[0, -1]
        if c in seeds:
            batch = seeds[c]
            # Both start with this symbol only, repeated; one goes on lower and one higher.
            batch[1, 0] = min(run[last], run[batch[0, 0]]) if last >= 0 else 0
            yield c, True, batch
            follow(batch)


def _by_symbol(text: np.ndarray, at: np.ndarray, common: np.ndarray) -> dict[int, np.ndarray]:
    """Seeds in order, split by their first symbol."""
    cut = np.flatnonzero(np.diff(text[at].astype(np.int32), prepend=-1))
    return {int(text[at[a]]): np.stack([at[a:b], common[a:b]]).astype(np.int32) for a, b in zip(cut, np.append(cut[1:], len(at)), strict=True)}


def _common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """How many symbols the suffixes at a and b share, as far as `depth`."""
    padded = np.append(text, np.zeros(depth + 16, np.uint8))
    words = np.ndarray(len(text) + depth + 8, ">u8", padded, strides=(1,))
    common, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        x = (words[a[open_] + common[open_]] ^ words[b[open_] + common[open_]]).astype(np.uint64)
        common[open_] += sum((x < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8)) + (x == 0)
        open_ = open_[(x == 0) & (common[open_] < depth)]
    return np.minimum(common, depth)


def sorted_suffixes(text: np.ndarray, depth: int, limit: int = QUEUE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Start of every suffix but the last in falling order, and what each shares with the one before.

    `text` is of bytes, and its last one is 0 and stands nowhere else.  Order and common
    prefixes are exact as far as `depth` symbols.
    """
    n = len(text)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]) + 1, n)
    end = np.repeat(ends, np.diff(ends, prepend=0))
    run = (end - np.arange(n)).astype(np.int32)
    rises = np.append(text, 255)[end] > text
    starts = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1

    def both(seeds: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        falling: dict[int, list] = {}
        for c, seed, batch in _induce(text, run, ~rises, seeds, True, limit):
            if not seed:
                falling.setdefault(c, []).append(batch)
        back = {}
        for c, batches in falling.items():
            at, common = np.concatenate(batches, 1)
            back[c] = np.stack([at[::-1], np.append(0, common[:0:-1])]).astype(np.int32)
        found = np.concatenate([x[2] for x in _induce(text, run, rises, back, False, limit)] or [np.zeros((2, 0), np.int32)], 1)
        return found[0], found[1]

    order = starts[np.argsort(text[starts], kind="stable")]
    at, common = both(_by_symbol(text, order, np.ones(len(order), np.int32)))
    is_start = np.zeros(n, np.bool_)
    is_start[starts] = True
    own = np.flatnonzero(is_start[at])
    if len(own) > 1:
        # Equal stretches up to the next start get the same name.
        length = np.zeros(n, np.int64)
        length[starts[:-1]] = np.diff(starts) + 1
        shared = np.minimum.reduceat(np.append(common, _FAR), own + 1)[:-1]
        size = length[at[own]]
        new = np.append(True, (size[1:] != size[:-1]) | (shared < size[1:]))
        name = np.zeros(n, np.int64)
        name[at[own]] = len(own) + 1 - np.cumsum(new)
        rank, step = name[starts], 1
        while True:  # each name stands for two symbols at least
            key = rank * (len(rank) + 2) + np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
            order = np.argsort(key, kind="stable")
            new = np.append(0, np.diff(key[order]) != 0)
            rank = np.empty(len(rank), np.int64)
            rank[order] = np.cumsum(new) + 1
            step *= 2
            if new[1:].all() or 2 * step > depth + 2 or step >= len(rank):
                break
        order = starts[order]
    common = np.append(0, _common_prefix(text, order[:-1], order[1:], depth))
    return both(_by_symbol(text, order, common))
