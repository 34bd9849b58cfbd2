"""Vectorised 64-bit hashes of the words and word runs of many texts at once.

A word is a run of bytes other than the ASCII space and the control
characters tab to carriage return. All functions work on the UTF-8 bytes of
an Arrow string array, so no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_random = np.random.default_rng(20260)
#: A random 64-bit value for each byte value, with A-Z as a-z in the second.
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
#: Base of the polynomials over bytes and over words.
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of a run of texts: text i has the words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def hashes(self, folded: bool = True) -> np.ndarray:
        """One hash a word; with `folded`, A-Z count as a-z."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        values = (FOLDED_VALUES if folded else BYTE_VALUES)[self.data[np.repeat(self.starts, lengths) + place]]
        return mix(np.add.reduceat(values * powers(int(lengths.max()))[place], np.cumsum(lengths) - lengths))


def words_of(texts: pa.StringArray) -> Words:
    """Find the words; null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    low = int(bounds[0])
    data = np.frombuffer(data, np.uint8, int(bounds[-1]) - low, low) if data and bounds[-1] > low else np.zeros(0, np.uint8)
    bounds = bounds - low
    inside = ~SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A word also begins and ends where a text does.
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds), bounds)


def shingle_sets(texts: pa.StringArray, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `size` words, A-Z folded.

    A text with fewer words has its whole sequence as the only run; a text
    without words has an empty set.
    """
    words = words_of(texts)
    hashes = words.hashes()
    factors = powers(size + 1)[1:]
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        runs += hashes[i : i + len(runs)] * factors[i]
    runs = mix(runs)
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= size:
            out.append(np.unique(runs[low : high - size + 1]))
        elif high > low:
            # The length keeps a short text apart from any longer run.
            out.append(mix(np.array([(hashes[low:high] * factors[: high - low]).sum() + np.uint64(high - low)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
