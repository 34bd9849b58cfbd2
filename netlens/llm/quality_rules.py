"""Quality of texts: plain rules first, then a classifier over hashed word and character n-grams.

The classifier is a logistic regression on the shares that hashed n-grams have
in a text, fitted on labelled texts and calibrated on others of them, so its
output is the probability that a text is labelled good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import map_batches
from netlens.llm.hashing import SPACE, Words, mix, powers, words_of
from netlens.llm.ngrams import byte_ngrams, word_ngrams

#: Entries of the weight table for each kind of n-gram.
ENTRIES = 1 << 16
#: Labelled texts that the fit uses at most, about.
TRAINING_ROWS = 4_000
#: Texts are kept from this probability on.
KEEP_PROBABILITY = 0.5
#: A text fails with fewer words, or when more than this percentage of them is repeated.
LEAST_WORDS, REPEATED_PERCENT = 50, 50
#: Bytes that count as symbols.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STEPS = 150


def text_counts(texts: pa.StringArray, words: Words) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""

    def total(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[words.bounds])

    hashes, repeated, duplicates = words.hashes(folded=False), [], []
    windows = np.zeros(max(len(hashes) - 2, 0), np.uint64)
    for i, factor in enumerate(powers(4)[1:]):
        windows += hashes[i : i + len(windows)] * factor
    windows = mix(windows)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        _, which, times = np.unique(windows[low : max(high - 2, low)], return_inverse=True, return_counts=True)
        found = np.flatnonzero(times[which] > 1)
        marked = np.zeros(high - low, bool)
        for i in range(3):
            marked[found + i] = True
        repeated.append(int(marked.sum()))
    for text in texts.to_pylist():
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        duplicates.append(len(lines) - len(set(lines)))
    letters = ~SPACE[words.data] & ((words.data & 0xC0) != 0x80)
    return {"n_words": np.diff(words.first), "word_chars": total(letters), "n_symbols": total(SYMBOLS[words.data]), "n_dup_lines": np.array(duplicates, np.int64), "n_repeat_words": np.array(repeated, np.int64)}


def _entries(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table entries and texts of the word n-grams and, behind them, of the character n-grams."""
    found = word_ngrams(words, (1, 2)), byte_ngrams(words, 3)
    return [((hashes % np.uint64(ENTRIES)).astype(np.int64) + i * ENTRIES, of) for i, (hashes, of) in enumerate(found)]


def _logits(words: Words, weights: np.ndarray) -> np.ndarray:
    n, total = len(words.first) - 1, np.zeros(len(words.first) - 1)
    for entries, of in _entries(words):
        total += np.bincount(of, weights[entries], n) / np.maximum(np.bincount(of, minlength=n), 1)
    return total + weights[-1]


class QualityModel:
    """Fitted on a sample of labelled texts."""

    def __init__(self, docs: DataFrame, labels: DataFrame):
        """`docs` (doc_id, text) and `labels` (doc_id, quality); labels other than 0 and 1 are not used."""
        labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        some = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * TRAINING_ROWS / max(1, labels.count())
        # The sample has a bounded size, so the texts stay where they are.
        sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(labels.where(some)), "doc_id").select("text", "quality")

        def shares(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = words_of(batch.column(0))
            rows: list[dict[int, float]] = [{} for _ in range(batch.num_rows)]
            for entries, of in _entries(words):
                keys, times = np.unique(of * 2 * ENTRIES + entries, return_counts=True)
                share = times / np.bincount(of, minlength=batch.num_rows)[keys // (2 * ENTRIES)]
                for key, value in zip(keys.tolist(), share.tolist(), strict=True):
                    rows[key // (2 * ENTRIES)][key % (2 * ENTRIES)] = value
            return pa.record_batch([batch.column(1).cast(pa.int32()), pa.array([np.array([*r], np.int32) for r in rows], pa.list_(pa.int32())), pa.array([np.array([*r.values()], np.float32) for r in rows], pa.list_(pa.float32()))], ["quality", "entries", "shares"])

        found = map_batches(sample, shares, "quality int, entries array<int>, shares array<float>").toArrow()
        self.weights = docs.sparkSession.sparkContext.broadcast(_fit(found))

    def judge(self, docs: DataFrame) -> DataFrame:
        """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, probability, kept) per row.

        Null and blank texts have no words and fail. Repeated rows stay; other
        columns are not read.
        """
        weights = self.weights
        counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

        def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = words_of(batch.column(1))
            own = text_counts(batch.column(1), words)
            failed = (own["n_words"] < LEAST_WORDS) | (100 * own["n_repeat_words"] > REPEATED_PERCENT * own["n_words"])
            probability = 1 / (1 + np.exp(-np.clip(_logits(words, weights.value), -50, 50)))
            columns = [*(own[name].astype(np.int64) for name in counts), failed, probability, ~failed & (probability >= KEEP_PROBABILITY)]
            return pa.record_batch([batch.column(0), *map(pa.array, columns)], ["doc_id", *counts, "base_failed", "probability", "kept"])

        return map_batches(docs.select("doc_id", docs["text"].cast("string")), judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in counts)}, base_failed boolean, probability double, kept boolean")


def _fit(sample: pa.Table) -> np.ndarray:
    """Weights of all entries and, last, the intercept. Without both labels every text has the probability of the one there is."""
    weights = np.zeros(2 * ENTRIES + 1)
    y = sample["quality"].to_numpy().astype(float)
    if len(set(y)) < 2:
        weights[-1] = 3.0 if not len(y) or y[0] else -3.0
        return weights
    lists = sample["entries"].combine_chunks()
    entries, shares = lists.flatten().to_numpy(), sample["shares"].combine_chunks().flatten().to_numpy().astype(np.float64)
    rows = np.repeat(np.arange(len(y)), np.diff(lists.offsets.to_numpy()))
    # Frequent n-grams have larger shares; dividing by their spread lets rare ones count.
    spread = np.sqrt(np.bincount(entries, shares**2, 2 * ENTRIES) / len(y)) + 1e-4
    x = shares / spread[entries]
    fitting = np.arange(len(y)) % 4 != 3
    own, intercept = np.zeros(2 * ENTRIES), 0.0
    mean, square = np.zeros(2 * ENTRIES), np.zeros(2 * ENTRIES)
    for step in range(1, STEPS + 1):
        logits = np.bincount(rows, x * own[entries], len(y)) + intercept
        error = np.where(fitting, 1 / (1 + np.exp(-np.clip(logits, -50, 50))) - y, 0) / fitting.sum()
        slope = np.bincount(entries, x * error[rows], 2 * ENTRIES) + 1e-4 * own
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        own -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        intercept -= 0.5 * error.sum()
    # Calibration on the texts that the fit didn't see; the penalty keeps it finite where the labels separate.
    logits, held = np.bincount(rows, x * own[entries], len(y)) + intercept, ~fitting
    scale = logits.std() + 1e-9
    z, a = np.column_stack([logits[held] / scale, np.ones(held.sum())]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ a, -30, 30)))
        a += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(2), z.T @ (y[held] - p) - 0.1 * a)
    weights[:-1], weights[-1] = a[0] / scale * own / spread, a[0] / scale * intercept + a[1]
    return weights
