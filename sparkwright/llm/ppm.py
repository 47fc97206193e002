"""Prediction by partial matching over byte contexts.

A symbol is predicted from the longest context in which it was seen. A
context that doesn't know the symbol escapes to the next shorter one, with
method D's estimate: half a count for each different symbol it has seen, taken
from the counts of these symbols. Symbols known to the longer context are then
excluded from the shorter one's counts. Below the empty context all symbols
are equally likely.

The context trie is kept as sorted arrays of n-grams. An n-gram is one
integer: the byte before the symbol on top, then the one before that, and so
on, the symbol itself at the bottom. A context is thus a prefix, and all
n-grams that share their nearest bytes can be scored apart from others.
"""

from __future__ import annotations

import numpy as np

ORDER = 6
#: Contexts up to this length are known everywhere: at most 2^24 n-grams.
LOW_ORDER = 2
#: What each symbol seen in a context gives up for those not seen there.
DISCOUNT = 0.5
#: Stands before the start of a text in contexts.
GAP = 0x20
#: The symbol for the end of a text; no word has a line feed.
TEXT_END = b"\n"


def text_grams(symbols: np.ndarray, starts: np.ndarray, first: int,
               last: int) -> tuple[np.ndarray, np.ndarray]:
    """Which text each of the symbols ``first`` to ``last`` is in, and its n-gram.

    ``symbols`` are the bytes of texts that follow each other, ``starts`` the
    places where texts begin. Contexts end at the start of their text.
    """
    some = slice(np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, last))
    begin, end = starts[some], np.append(starts, len(symbols))[1:][some]
    text = np.repeat(np.arange(some.start, some.stop), np.minimum(end, last) - np.maximum(begin, first))
    # Eight bytes up to a symbol, read as one number, have the nearest on top.
    pad = np.zeros(max(7 - first, 0), np.uint8)
    row = np.concatenate([pad, symbols[max(first - 7, 0):last]])
    grams = np.ndarray(last - first, "<i8", row, 0, (1,)) & ((1 << 56) - 1)
    grams = ((grams >> (8 * (7 - ORDER))) << 8) | symbols[first:last]
    for place in range(ORDER):
        at = begin + place
        at = at[(at >= first) & (at < np.minimum(end, last))] - first
        gap = 8 * (ORDER - place)
        grams[at] = (grams[at] >> (gap + 8) << (gap + 8)) | (GAP << gap) | (grams[at] & 255)
    return text, grams


def shorten(grams: np.ndarray, order: int, of: int = ORDER) -> np.ndarray:
    """The same symbols after only the nearest ``order`` bytes."""
    return ((grams >> (8 * (of - order + 1))) << 8) | (grams & 255)


class Level:
    """What contexts of one length have seen."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams`` may repeat; those with count 0 were never seen."""
        seen = counts > 0
        self.grams, at = np.unique(grams[seen], return_inverse=True)
        self.counts = np.bincount(at, counts[seen], len(self.grams))
        self.contexts, self._context_of = np.unique(self.grams >> 8, return_inverse=True)
        n = len(self.contexts)
        self.totals = np.bincount(self._context_of, self.counts, n)
        self.kinds = np.bincount(self._context_of, minlength=n).astype(float)
        self.shadows = np.zeros(n)

    def cast_shadow(self, order: int, shorter: Level) -> Level:
        """Learn how much of the shorter context's counts belongs to symbols
        that each context here knows, too."""
        below = shorter.counts_of(shorten(self.grams, order - 1, order))
        self.shadows = np.bincount(self._context_of, below, len(self.contexts))
        return self

    def counts_of(self, grams: np.ndarray) -> np.ndarray:
        return _look_up(self.grams, grams, self.counts)[0]

    def contexts_of(self, grams: np.ndarray) -> list[np.ndarray]:
        return _look_up(self.contexts, grams >> 8, self.totals, self.kinds, self.shadows)


def _look_up(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The values at ``wanted``, 0 where it isn't among the sorted ``keys``."""
    if not len(keys):
        return [np.zeros(len(wanted)) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = keys[at] == wanted
    return [np.where(hit, v[at], 0.0) for v in values]


def low_levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels 0 to ``LOW_ORDER`` from n-grams of the latter's length."""
    levels = []
    for order in range(LOW_ORDER + 1):
        level = Level(shorten(grams, order, LOW_ORDER), counts)
        levels.append(level.cast_shadow(order, levels[-1]) if order else level)
    return levels


def log_probabilities(grams: np.ndarray, counts: np.ndarray, low: list[Level]) -> np.ndarray:
    """The base-10 logarithm of each n-gram's probability.

    All n-grams that share the nearest ``LOW_ORDER + 1`` bytes with one of
    ``grams`` must be there, with how often each was seen.
    """
    levels = list(low)
    for order in range(LOW_ORDER + 1, ORDER + 1):
        levels.append(Level(shorten(grams, order), counts).cast_shadow(order, levels[-1]))
    result, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
    shadow, known = np.zeros(len(grams)), np.zeros(len(grams))
    for order in range(ORDER, -1, -1):
        own = shorten(grams, order)
        count = levels[order].counts_of(own)
        total, kinds, next_shadow = levels[order].contexts_of(own)
        fresh = kinds - known  # symbols that no longer context knew
        useful = open_ & (fresh > 0)
        room = np.where(useful, total - shadow, 1.0)
        hit = useful & (count > 0)
        result += np.where(hit, np.log10(np.where(hit, count - DISCOUNT, 1.0) / room), 0.0)
        missed = useful & ~hit
        result += np.where(missed, np.log10(np.where(missed, DISCOUNT * fresh, 1.0) / room), 0.0)
        open_ &= ~hit
        shadow, known = next_shadow, kinds
    return result - np.where(open_, np.log10(np.maximum(256 - known, 1)), 0.0)
