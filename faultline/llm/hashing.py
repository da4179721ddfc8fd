"""Hashes of any slice of a text at a fixed cost, for many slices at once."""

from __future__ import annotations

import numpy as np

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Slices:
    """Polynomial hashes modulo 2**64 of slices of byte strings; ``kind`` 0 and 1 are independent."""

    def __init__(self, kind: int = 0):
        self._base = _BASES[kind]
        self._values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(self._base))
        self._powers = self._inverse = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums that ``of`` takes slices from."""
        if len(data) >= len(self._powers):
            size = max(1 << 16, 2 * len(data))
            for name, base in (("_powers", self._base), ("_inverse", pow(self._base, -1, 1 << 64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[: len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self._inverse[start])


class Shingles:
    """Sets of word sequences.  Words are split at ASCII white space, with A to Z in lower case."""

    def __init__(self, length: int):
        self._length, self._slices = length, Slices()

    def of(self, text: str | None) -> np.ndarray:
        """The sorted distinct hashes; one for the whole text if it has fewer words, none without words."""
        data = np.frombuffer((text or "").encode("utf-8").lower(), np.uint8)
        in_word = np.concatenate([[False], ~_SPACES[data], [False]])
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        start, end = edges[::2], edges[1::2]
        if not len(start):
            return np.zeros(0, np.uint64)
        words = self._slices.of(self._slices.sums(data), start, end)
        n = min(self._length, len(words))
        out = words[: len(words) - n + 1]
        for i in range(1, n):
            out = mixed(out) * np.uint64(31) + words[i : len(words) - n + 1 + i]
        return np.unique(mixed(out + np.uint64(n)))
