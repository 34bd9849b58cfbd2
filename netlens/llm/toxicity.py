"""Toxicity of texts from two Kneser-Ney character models, of toxic and of ordinary wording.

Both models predict a letter of a word from the letters before it. Each has
its own counts for whole contexts and falls back to counts that both share,
so a rare or inflected expression is judged by its stem. A text is as toxic as
its most toxic words: their log-likelihood ratios a letter, and the mean over
the text, give a calibrated score.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import Scratch, join_by_id, map_batches

#: Letters of an n-gram.
ORDER = 5
#: What is taken off each count and given to the shared model.
DISCOUNT = 0.75
#: Entries of the table that scoring uses; n-grams share an entry by their CRC.
ENTRIES = 1 << 22
#: Entries that are put in order together.
BLOCK = 1 << 16
#: Scores from which on a text counts as toxic.
TOXIC_SCORE = 0.7
#: Words whose ratios a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

#: Suffixes of what is learnt from all texts and from each half of them, and the counts of the halves.
HALVES = ("", "_0", "_1")
COUNTS = ("toxic_0", "toxic_1", "ordinary_0", "ordinary_1")

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    """The words of a text in lower case."""
    return _WORD.findall(text.lower())


def word_counts(labelled: DataFrame) -> DataFrame:
    """(word, toxic_0, toxic_1, ordinary_0, ordinary_1): labelled texts (text, toxic, half) of each kind and half that hold the word."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: dict[str, list[int]] = {}
        for text, toxic, half in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for word in set(words(text or "")):
                counts.setdefault(word, [0] * 4)[2 * (toxic != 1) + half] += 1
        return pa.record_batch([pa.array(counts, pa.string()), *(pa.array([c[i] for c in counts.values()], pa.int64()) for i in range(4))], ["word", *COUNTS])

    found = map_batches(labelled.select("text", "toxic", "half"), count, ", ".join(["word string", *(f"{c} bigint" for c in COUNTS)]))
    return found.groupBy("word").agg(*(F.sum(c).alias(c) for c in COUNTS))


def log_ratios(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """(entry, ratio, ratio_0, ratio_1): log P(letter | context, toxic) - log P(letter | context, ordinary), by the CRC of the n-gram.

    The first ratio is learnt from all texts, the others from one half each. The
    entry of a context alone holds the ratio of a letter that neither kind has after it.
    Each step is written, so that no query holds the plans of those before it.
    """
    padded = F.concat(F.lit("^" * (ORDER - 1)), "word", F.lit("$"))
    grams = counts.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substr(padded, i, F.lit(ORDER)))).alias("gram"), *COUNTS)
    grams = scratch.keep(grams.groupBy("gram").agg(*(F.sum(c).alias(c) for c in COUNTS)))
    grams = grams.withColumns({kind: F.col(f"{kind}_0") + F.col(f"{kind}_1") for kind in ("toxic", "ordinary")})
    context = F.expr("substr(gram, 1, length(gram) - 1)")

    # Shared model: an n-gram counts as often as different letters precede it.
    tables, now = [], grams.select("gram")
    for _ in range(ORDER - 1):
        now = scratch.keep(now.groupBy(F.expr("substr(gram, 2)").alias("gram")).agg(F.count("*").alias("n")))
        tables.append(now)
    shared = tables.pop().select("gram", ((F.col("n") + 1) / 1000.0).alias("lower"))
    total = shared.agg(F.sum("lower")).first()[0] or 1.0
    shared = shared.withColumn("lower", F.col("lower") / total)
    for table in reversed(tables):
        own = table.withColumn("context", context).withColumn("suffix", F.expr("substr(gram, 2)"))
        of = own.groupBy("context").agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
        joined = own.join(of, "context").join(shared.withColumnRenamed("gram", "suffix"), "suffix")
        shared = scratch.keep(joined.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("all")).alias("lower")))

    own = grams.withColumn("context", context).withColumn("suffix", F.expr("substr(gram, 2)"))
    of = scratch.keep(own.groupBy("context").agg(*(f(kind) for kind in ("toxic", "ordinary", *COUNTS) for f in (lambda k: F.sum(k).alias(f"{k}_all"), lambda k: F.sum((F.col(k) > 0).cast("int")).alias(f"{k}_kinds")))))
    given = lambda kind: F.when(F.col(f"{kind}_all") > 0, DISCOUNT * F.col(f"{kind}_kinds") / F.col(f"{kind}_all")).otherwise(1.0)
    chance = lambda kind: F.when(F.col(f"{kind}_all") > 0, F.greatest(F.col(kind) - DISCOUNT, F.lit(0)) / F.col(f"{kind}_all")).otherwise(0.0) + given(kind) * F.col("lower")
    seen = own.join(of, "context").join(shared.withColumnRenamed("gram", "suffix"), "suffix")
    entry = lambda gram: F.crc32(F.encode(gram, "utf-8")) % ENTRIES
    ratios = seen.select(entry(F.col("gram")).alias("entry"), *(F.log(chance(f"toxic{half}") / chance(f"ordinary{half}")).alias(f"ratio{half}") for half in HALVES), (F.col("toxic") + F.col("ordinary")).alias("weight"))
    unseen = of.select(entry(F.col("context")).alias("entry"), *(F.log(given(f"toxic{half}") / given(f"ordinary{half}")).alias(f"ratio{half}") for half in HALVES), (F.col("toxic_all") + F.col("ordinary_all")).alias("weight"))
    # Where n-grams share an entry, the most frequent one has it.
    return ratios.union(unseen).groupBy("entry").agg(F.max(F.struct("weight", *(f"ratio{half}" for half in HALVES))).alias("x")).select("entry", *(F.col(f"x.ratio{half}").cast("float").alias(f"ratio{half}") for half in HALVES))


def ratio_blocks(ratios: DataFrame) -> DataFrame:
    """(block, ratio, ratio_0, ratio_1): the ratios of BLOCK entries in order, as compressed 32-bit floats; an entry without a ratio has NaN."""
    names = [f"ratio{half}" for half in HALVES]

    def fill(rows: pa.Table) -> pa.Table:
        entries, columns = rows["entry"].to_numpy(), []
        for name in names:
            block = np.full(BLOCK, np.nan, np.float32)
            block[entries % BLOCK] = rows[name].to_numpy()
            columns.append(pa.array([zlib.compress(block.tobytes(), 1)], pa.binary()))
        return pa.table([pa.array([int(entries[0]) // BLOCK], pa.int32()), *columns], ["block", *names])

    return ratios.groupBy(F.expr(f"entry div {BLOCK}")).applyInArrow(fill, ", ".join(["block int", *(f"{name} binary" for name in names)]))


def unpacked(blocks: tuple[tuple[int, bytes], ...]) -> np.ndarray:
    """The ratios of all ENTRIES from compressed blocks."""
    table = np.full((ENTRIES // BLOCK, BLOCK), np.nan, np.float32)
    for at, block in blocks:
        table[at] = np.frombuffer(zlib.decompress(block), np.float32)
    return table.ravel()


class RatioTable:
    """A ratio for each of all ENTRIES. It stays compressed until a worker looks at it: most entries have none."""

    def __init__(self, blocks: Broadcast):
        self.blocks = blocks

    @property
    def value(self) -> np.ndarray:
        return unpacked(self.blocks.value)

    def scorer(self) -> WordScorer:
        return _scorer(self.blocks.value)


def ratio_table(blocks: DataFrame, name: str) -> RatioTable:
    """One column of `ratio_blocks` as one table."""
    found = tuple((at, bytes(block)) for at, block in blocks.select("block", name).collect())
    return RatioTable(blocks.sparkSession.sparkContext.broadcast(found))


class WordScorer:
    """Log-likelihood ratios of words, from the table of `log_ratios`."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.seen: dict[str, float] = {}

    def ratio(self, word: str) -> float:
        if (known := self.seen.get(word)) is not None:
            return known
        padded, total = "^" * (ORDER - 1) + word + "$", 0.0
        for i in range(len(word) + 1):
            found = self.table[zlib.crc32(padded[i : i + ORDER].encode()) % ENTRIES]
            if found != found:
                found = self.table[zlib.crc32(padded[i : i + ORDER - 1].encode()) % ENTRIES]
            total += float(found) if found == found else 0.0
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        self.seen[word] = total
        return total

    def features(self, text: str) -> tuple[float, ...]:
        """Ratios of the two most toxic words, their means a letter, the mean of all words, and the log of their number."""
        own = words(text)
        ratios = list(map(self.ratio, own))
        (first, a), (second, b) = (nlargest(2, zip(ratios, own, strict=True)) + [(0.0, "")] * 2)[:2]
        return first, second, first / (len(a) + 1), second / (len(b) + 1), sum(ratios) / max(1, len(own)), float(np.log1p(len(own)))


@lru_cache(maxsize=2)
def _scorer(blocks: tuple[tuple[int, bytes], ...]) -> WordScorer:
    return WordScorer(unpacked(blocks))


class ToxicityModel:
    """Fitted on labelled texts; `score` gives values from 0 to 1, higher for likelier toxic ones."""

    def __init__(self, docs: DataFrame, labels: DataFrame, allowed: Column | None = None):
        """`docs` (doc_id, text) and `labels` (doc_id, toxic); only rows with `allowed`, an expression on doc_id, are learnt from.

        All of them give the counts, and all fit the calibration: for that, each
        half of the texts is measured by the counts of the other half, as unseen
        texts will be. Rows without text or label are not used.
        """
        allowed = F.lit(True) if allowed is None else allowed
        labels = labels.where("toxic in (0, 1)").where(allowed).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        scratch = Scratch(docs.sparkSession, "toxicity")
        texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").where(allowed)
        labelled = scratch.keep(join_by_id(texts, labels).withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")))
        blocks = scratch.keep(ratio_blocks(log_ratios(scratch.keep(word_counts(labelled)), scratch)))
        first, second = ratio_table(blocks, "ratio_0"), ratio_table(blocks, "ratio_1")
        unseen = self.features(labelled.where("half = 0"), "toxic", second).union(self.features(labelled.where("half = 1"), "toxic", first))
        measured = scratch.keep(unseen)
        first.blocks.destroy()
        second.blocks.destroy()
        self.weights = _calibrate(measured)
        self.table = ratio_table(blocks, "ratio")
        scratch.drop(*scratch._alive)

    def features(self, docs: DataFrame, name: str, table: RatioTable | None = None) -> DataFrame:
        """(`name`, features array<double>) of each text, by the model's table or another one."""
        table = table or self.table

        def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
            scorer = table.scorer()
            return pa.record_batch([batch.column(0), pa.array([scorer.features(t or "") for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))], [name, "features"])

        return map_batches(docs.select(name, "text"), measure, f"{name} {docs.schema[name].dataType.simpleString()}, features array<double>")

    def score(self, features: Column) -> Column:
        """The calibrated score of the features of a text."""
        terms = [F.lit(float(w)) * features[i] for i, w in enumerate(self.weights[1:])]
        return 1 / (1 + F.exp(-(F.lit(float(self.weights[0])) + sum(terms, F.lit(0.0)))))

    def ordinary(self, docs: DataFrame) -> DataFrame:
        """The rows of `docs` whose text is not toxic, with all their columns; null and empty texts stay."""
        table, weights = self.table, self.weights
        place = docs.columns.index("text")

        def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
            scorer = table.scorer()
            found = np.array([scorer.features(t or "") for t in batch.column(place).to_pylist()])
            score = 1 / (1 + np.exp(-(weights[0] + found @ weights[1:])))
            return batch.filter(pa.array(score < TOXIC_SCORE))

        return map_batches(docs, keep, docs.schema)


def _calibrate(measured: DataFrame) -> np.ndarray:
    """Intercept and weights of a logistic regression with a small penalty on `measured` (toxic, features).

    Newton's method: each step needs only sums over the rows, so it is one
    small query. Without both kinds of rows, the ratio of the most toxic word
    decides.
    """
    if measured.select("toxic").distinct().count() < 2:
        return np.array([-6.0, 1.0, 0, 0, 0, 0, 0])
    moments = measured.select(*(f(F.col("features")[i]) for f in (F.mean, F.stddev) for i in range(6))).first()
    mean, spread = np.array(moments[:6]), np.array(moments[6:])
    spread[spread == 0] = 1
    penalty = np.array([0.0, *[1.0] * 6])

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss with its first and second derivatives."""

        def add(batch: pa.RecordBatch) -> pa.RecordBatch:
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            rows = np.column_stack([np.ones(len(toxic)), (batch.column(1).flatten().to_numpy().reshape(-1, 6) - mean) / spread])
            margin = rows @ weights
            chance = (1 + np.tanh(margin / 2)) / 2
            values = [(np.logaddexp(0, margin) - toxic * margin).sum(), *(chance - toxic) @ rows, *((rows.T * (chance * (1 - chance))) @ rows).ravel()]
            return pa.record_batch([pa.array(range(len(values)), pa.int32()), pa.array(values, pa.float64())], ["place", "value"])

        parts = map_batches(measured.select("toxic", "features"), add, "place int, value double")
        found = np.array([r[1] for r in sorted(parts.groupBy("place").agg(F.sum("value")).collect())])
        return found[0] + penalty @ weights**2 / 2, found[1:8] + penalty * weights, found[8:].reshape(7, 7) + np.diag(penalty)

    best, least, weights = np.zeros(7), np.inf, np.zeros(7)
    while True:
        loss, slope, curvature = sums(weights)
        if loss > least * (1 + 1e-9):
            # The step was too long.
            weights = (weights + best) / 2
            continue
        step = np.linalg.solve(curvature, slope)
        best, least, weights = weights, loss, weights - step
        if np.abs(step).max() < 1e-7:
            break
    return np.array([weights[0] - (weights[1:] * mean / spread).sum(), *(weights[1:] / spread)])
