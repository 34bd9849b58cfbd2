"""Hashed n-grams of many texts at once, as entries of a table of fixed size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from netlens.llm.hashing import BASE, Words, mix, words_of


def _grouped(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of `size` hashes that stay inside a text, and the text of each."""
    n = max(len(hashes) - size + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * BASE + hashes[i : i + n]
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = texts[:n] == texts[size - 1 :]
    return mix(runs[inside] + np.uint64(size)), texts[:n][inside]


def word_ngrams(words: Words, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, text of each) of all runs of so many words, A-Z folded."""
    hashes = words.hashes()
    found = [_grouped(hashes, words.first, size) for size in sizes]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def byte_ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, text of each) of all runs of so many bytes."""
    return _grouped(words.data.astype(np.uint64), words.bounds, size)


def hashed_counts(texts: pa.StringArray, entries: int, sizes: tuple[int, ...] = (1, 2)) -> tuple[np.ndarray, np.ndarray]:
    """(entry, text) of every word n-gram of the texts."""
    hashes, of = word_ngrams(words_of(texts), sizes)
    return (hashes % np.uint64(entries)).astype(np.int64), of
