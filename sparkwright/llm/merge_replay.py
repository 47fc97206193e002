"""Byte-pair merges applied to many words at once, in rank order.

All words of a block are laid end to end as one symbol array. An inverted
index lists, for every merge rank, the positions where that pair stands.
The lowest rank present is taken from the index, merged at all its positions
in one step, and only the neighbours of those positions get new pairs, which
are entered in the index. So a merge that never occurs costs nothing and a
frequent one costs one array operation for the whole block.
"""

from __future__ import annotations

import heapq

import numpy as np

NO_RANK = np.iinfo(np.int32).max
_END = (1 << 20) - 1  # no vocabulary is this large
_MIX = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """Which adjacent symbols merge, in which order, and into what.

    ``left``, ``right``, ``rank`` and ``merged`` are parallel arrays; symbol
    ids lie below 2^20 - 1. Several pairs may share a rank when they spell the
    same symbol.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray,
                 merged: np.ndarray):
        keys = (left.astype(np.uint64) << np.uint64(20)) | right.astype(np.uint64)
        bits = max(4, int(np.ceil(np.log2(max(len(keys), 1) * 4))))
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, np.iinfo(np.uint64).max, np.uint64)
        self._rank = np.full(1 << bits, NO_RANK, np.int32)
        self.merged = np.zeros(int(rank.max(initial=-1)) + 1, np.int32)
        self.merged[rank] = merged
        todo, slot = np.arange(len(keys)), self._slots(keys)
        while len(todo):  # a taken slot sends the later key to the next one
            free = self._rank[slot] == NO_RANK
            first = np.zeros(len(todo), bool)
            first[np.unique(slot, return_index=True)[1]] = True
            put = free & first
            self._keys[slot[put]], self._rank[slot[put]] = keys[todo[put]], rank[todo[put]]
            todo, slot = todo[~put], (slot[~put] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> self._shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, NO_RANK where the pair doesn't merge."""
        keys = (left.astype(np.uint64) << np.uint64(20)) | right.astype(np.uint64)
        slot = self._slots(keys)
        out = self._rank[slot]
        todo = np.flatnonzero((self._keys[slot] != keys) & (out != NO_RANK))
        out[todo] = NO_RANK
        slot = slot[todo]
        while len(todo):
            slot = (slot + 1) & self._mask
            rank, hit = self._rank[slot], self._keys[slot] == keys[todo]
            out[todo[hit]] = rank[hit]
            on = ~hit & (rank != NO_RANK)
            todo, slot = todo[on], slot[on]
        return out


def replay(table: MergeTable, symbols: np.ndarray,
           lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word as far as it goes.

    ``symbols`` holds the words' first symbols end to end, ``lengths`` how many
    each word has. Returns the same two arrays after all merges.
    """
    n = len(symbols)
    if not n:
        return symbols.astype(np.int32), lengths.copy()
    sym = np.append(symbols.astype(np.int32), np.int32(_END))
    nxt, prv = np.arange(1, n + 2), np.arange(-1, n)
    nonempty = lengths[lengths > 0]
    ends = np.cumsum(nonempty)
    nxt[ends - 1] = n
    nxt[n] = n
    prv[np.append(0, ends[:-1])] = n
    rank = np.append(table.ranks(sym[:n], sym[nxt[:n]]), np.int32(NO_RANK))
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def enter(places: np.ndarray) -> None:
        ranks = rank[places]
        keep = ranks != NO_RANK
        places, ranks = places[keep], ranks[keep]
        if not len(places):
            return
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        at = [0, *cuts.tolist(), len(places)]
        for r, a, b in zip(ranks[[0, *cuts]].tolist(), at, at[1:]):
            if r in index:
                index[r].append(places[a:b])
            else:
                index[r] = [places[a:b]]
                heapq.heappush(queue, r)

    enter(np.arange(n))
    while queue:
        r = heapq.heappop(queue)
        found = index.pop(r)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        at = at[rank[at] == r]
        if not len(at):
            continue
        if len(at) > 1:
            at = np.unique(at)
            chained = nxt[at[:-1]] == at[1:]
            if chained.any():  # as in "aaa": from the left, every other one
                i = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(False, chained), 0, i))
                at = at[(i - run) % 2 == 0]
        gone = nxt[at]
        after = nxt[gone]
        sym[at] = table.merged[r]
        nxt[at] = after
        inner = after != n
        prv[after[inner]] = at[inner]
        rank[gone] = NO_RANK
        sym[gone] = -1
        before = prv[at]
        touched = np.concatenate([at, before[before != n]])
        rank[touched] = table.ranks(sym[touched], sym[nxt[touched]])
        enter(touched)
    alive = sym[:n] >= 0
    counts = lengths.copy()
    counts[lengths > 0] = np.add.reduceat(alive, np.append(0, ends[:-1]))
    return sym[:n][alive], counts
