"""Quartile bucket digests: short fingerprints that stay alike for like texts.

Every three neighbouring bytes of a text are hashed to one of ``BUCKETS``
counters. The digest keeps, for each counter, in which quarter of all
counters its value lies, and the text's length on a logarithmic scale. Two
digests are compared counter by counter; the difference has an upper bound,
so likeness runs from 0 to 1.
"""

from __future__ import annotations

from math import log

import numpy as np

BUCKETS = 256
#: Difference of two counters by how many quarters lie between them.
STEPS = np.array([0, 1, 2, 6])
#: Lengths that differ by a factor of 1.1 differ by one step of the length code.
LENGTH_BASE = 1.1
LENGTH_WEIGHT = 2
#: At and beyond this difference texts have nothing in common.
FAR = 1.25 * BUCKETS


def _scramblers() -> np.ndarray:
    """For each place in a triplet, a fixed shuffle of the byte values."""
    values = np.arange(256, dtype=np.uint64)
    keys = [(values + np.uint64(256 * k + 1)) * np.uint64(0x9E3779B97F4A7C15) for k in range(3)]
    return np.array([np.argsort(k ^ (k >> np.uint64(29))) for k in keys], np.uint8)


_FIRST, _SECOND, _THIRD = _scramblers()


def digest(text: str) -> str:
    """The fingerprint in hexadecimal: two digits for the length, then two bits
    for each counter. Texts under three bytes differ by their length only."""
    raw = np.frombuffer(text.encode(), np.uint8)
    code = min(255, round(log(1 + len(raw), LENGTH_BASE)))
    counts = np.zeros(BUCKETS, np.int64)
    if len(raw) >= 3:
        counts = np.bincount(_FIRST[raw[:-2]] ^ _SECOND[raw[1:-1]] ^ _THIRD[raw[2:]],
                             minlength=BUCKETS)
    ranked = np.sort(counts)
    bounds = ranked[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = np.searchsorted(bounds, counts, "left").astype(np.uint8).reshape(-1, 4)
    packed = quarters @ np.array([64, 16, 4, 1], np.uint8)
    return f"{code:02x}{packed.tobytes().hex()}"


def _unpacked(fingerprint: str) -> tuple[int, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex(fingerprint), np.uint8)
    return int(raw[0]), (raw[1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3


def likeness(one: str, other: str) -> float:
    """1 for equal digests, 0 at a difference of ``FAR`` or more."""
    if one == other:
        return 1.0
    (length, quarters), (length_2, quarters_2) = _unpacked(one), _unpacked(other)
    apart = np.abs(quarters.astype(np.int8) - quarters_2.astype(np.int8))
    difference = int(STEPS[apart].sum()) + LENGTH_WEIGHT * abs(length - length_2)
    return max(0.0, 1 - difference / FAR)
