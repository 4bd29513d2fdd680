"""A minimal perfect hash of 64-bit keys: every key has a number of its own below their count, at about three bits a key.

Keys are thrown onto a bit array; those that land alone are done, and the rest
go on to the next, smaller array. A key's number is how many bits are set
before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidelog.llm.text import mix


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    step = np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    return (mix(keys.astype(np.uint64) + step) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``starts`` has where each level's bits begin, ``before`` how many bits are set before each word."""

    words: np.ndarray
    starts: np.ndarray
    before: np.ndarray

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. Other keys get any number or -1, so whoever may meet them compares the stored key."""
        numbers = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            at = start + _place(keys[left], level, end - start)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            alone = (word >> bit & np.uint64(1)).astype(bool)
            lower = word[alone] & ((np.uint64(1) << bit[alone]) - np.uint64(1))
            numbers[left[alone]] = self.before[at[alone] >> 6] + np.bitwise_count(lower)
            left = left[~alone]
            if not len(left):
                break
        return numbers


def build(keys: np.ndarray) -> PerfectHash:
    """The hash of distinct keys."""
    bits, starts = [], [0]
    while len(keys):
        size = -(-len(keys) // 64) * 64
        at = _place(keys, len(bits), size)
        alone = np.bincount(at, minlength=size) == 1
        bits.append(alone)
        starts.append(starts[-1] + size)
        keys = keys[~alone[at]]
    words = np.packbits(np.concatenate(bits or [np.zeros(64, bool)]), bitorder="little").view(np.uint64)
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
    return PerfectHash(words, np.array(starts), before)
