"""Importance resampling: a sample of raw texts that resembles a target.

Two generative models count hashed word n-grams, one in target texts, one in
all texts. The ratio of the probabilities that they give to a text is its
weight; adding Gumbel noise to the log of the weights and taking the largest
values samples by weight without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import Scratch, join_by_id, map_batches, slices
from netlens.llm.ngrams import hashed_counts

#: Entries of the models.
ENTRIES = 1 << 14
#: N-grams whose evidence a text's weight holds: its mean log ratio counts so often, so that long texts don't drown the noise.
EVIDENCE = 50


def entry_counts(texts: DataFrame) -> np.ndarray:
    """How often each entry occurs in `texts` (text); every task adds up its own counts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTRIES, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(hashed_counts(part.column(0), ENTRIES)[0], minlength=ENTRIES)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["entry", "n"])

    found = texts.select("text").mapInArrow(count, "entry bigint, n bigint").groupBy("entry").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(ENTRIES)
    out[found["entry"]] = found["n"]
    return out


def resample(docs: DataFrame, target_ids: DataFrame, share: float) -> DataFrame:
    """(doc_id, log_weight, sample_key, kept) per row of `docs` (doc_id, text); about `share` of the rows is kept.

    `target_ids` (doc_id) names the target texts; the model of the target counts
    all of them. Exactly round(share * rows) rows with the largest keys are kept; rows that repeat a doc_id and its text
    have one key and share their fate. Texts without words have the weight 0 of
    an average text minus the evidence, so they go last. Null doc_ids are
    allowed. Equal input gives the same sample.
    """
    scratch, texts = Scratch(docs.sparkSession, "resampling"), docs.select("doc_id", F.col("text").cast("string").alias("text"))
    ids = target_ids.where("doc_id is not null").select("doc_id").distinct()
    target = entry_counts(join_by_id(texts, ids)) + 1
    raw = entry_counts(texts) + 1
    ratios = docs.sparkSession.sparkContext.broadcast(np.log(target / target.sum()) - np.log(raw / raw.sum()))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries, of = hashed_counts(batch.column(1), ENTRIES)
        n = np.bincount(of, minlength=batch.num_rows)
        mean = np.bincount(of, ratios.value[entries], batch.num_rows) / np.maximum(n, 1)
        return pa.record_batch([batch.column(0), pa.array(np.where(n > 0, EVIDENCE * mean, -float(EVIDENCE)))], ["doc_id", "log_weight"])

    weighed = map_batches(texts, weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, log_weight double")
    chance = (F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = scratch.keep(weighed.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(chance))))
    rows = keyed.count()
    wanted = round(share * rows)
    if wanted <= 0 or wanted >= rows:
        return keyed.withColumn("kept", F.lit(wanted > 0))
    # The least key taken lies in a narrow band, and only that band is sorted.
    low, high = keyed.agg(F.percentile_approx("sample_key", [max(0.0, 1 - wanted / rows - 0.001), min(1.0, 1 - wanted / rows + 0.001)], 10_000)).first()[0]
    above = keyed.where(F.col("sample_key") > high).count()
    band = keyed.where(F.col("sample_key").between(low, high)).orderBy(F.desc("sample_key")).offset(max(0, wanted - above - 1)).limit(1).first()
    return keyed.withColumn("kept", F.col("sample_key") >= (band["sample_key"] if band else low))
