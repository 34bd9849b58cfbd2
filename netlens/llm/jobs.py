"""The jobs of this subpackage: each takes (spark, data_dir) and returns one result row per input row."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import byte_bpe, line_templates, main_text, merge_rounds, mixing, near_duplicates, quality_rules, resampling, token_counts, toxicity, vector_duplicates, whitening
from netlens.llm.batches import map_batches
from netlens.sources.tables import read_table


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, *, tokenizers: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_encoding_digests(spark: SparkSession, data_dir: str, *, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken", tokenizers))


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): ids as little-endian unsigned 32-bit integers.

    A null text counts as empty. Encoding and decoding share one pass, so the
    ids never leave the worker.
    """
    with open(rank_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = byte_bpe.codec(vocabulary.value)
        ids = codec.encode(pc.fill_null(batch.column(1), "").to_pylist())
        columns = [pa.array([len(x) for x in ids], pa.int64()), pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()), pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids], pa.string())]
        return pa.record_batch([batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select("doc_id", docs["text"].cast("string")), digests, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to, and which one of it is kept."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in other documents."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_dropped_lines")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labelled ones; the rest is held out for tests."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.ToxicityModel(docs, labels, ~held_out)
    scored = model.features(docs.select("doc_id", F.col("text").cast("string").alias("text")), "doc_id").select("doc_id", held_out.alias("held_out"), model.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document, repeats counted."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    rows = mix.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether the rules and the classifier keep it."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.QualityModel(docs, read_table(spark, data_dir, "labels")).judge(docs)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents that resembles those labelled good, as large as their share among the labelled."""
    labels = read_table(spark, data_dir, "labels").where("quality in (0, 1)")
    share = labels.agg(F.avg("quality")).first()[0]
    return resampling.resample(read_table(spark, data_dir, "documents"), labels.where("quality = 1"), 1.0 if share is None else share)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of similar embeddings of the same label."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_merge_round_digests(spark: SparkSession, data_dir: str, *, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document, encoded in merge rounds."""
    return merge_rounds.encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each usable embedding and each of the first 32 principal components."""
    rows = read_table(spark, data_dir, "embeddings")
    model = whitening.Whitening(rows)
    shares = F.array(*map(F.lit, model.shares)) if model.shares else F.array().cast("array<double>")
    found = model.apply(rows).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened", shares[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
