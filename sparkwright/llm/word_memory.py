"""A bounded memory for what is worked out once per distinct word."""

from __future__ import annotations

from collections.abc import Callable


class WordMemory:
    """Keeps the values of words that were used lately.

    About half of a corpus's distinct words occur once. When ``most`` words are
    held, they are set aside; those used again come back, the others go when
    the memory is next full. Common words are therefore learnt once.
    """

    def __init__(self, learn: Callable[[list[str]], list[bytes]], most: int = 200_000):
        self._learn, self._most = learn, most
        self._recent: dict[str, bytes] = {}
        self._aside: dict[str, bytes] = {}

    def values(self, words: set[str]) -> dict[str, bytes]:
        """A table with the value of each of ``words``, valid until the next call."""
        if len(self._recent) > self._most:
            self._aside, self._recent = self._recent, {}
        recent, aside = self._recent, self._aside
        missing = [w for w in words if w not in recent]
        new = [w for w in missing if w not in aside]
        recent.update((w, aside[w]) for w in missing if w in aside)
        recent.update(zip(new, self._learn(new)))
        return recent
