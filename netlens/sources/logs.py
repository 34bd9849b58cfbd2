"""Log sources: the log index, raw datagrams, NDJSON and JSON-array files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.functions import json as J
from netlens.sources.tables import read_table

LOG_INDEX_COLUMNS = ["log_id", "doc_timestamp", "doc_version", "host", "message", "level",
                     "value", "tags"]

DATAGRAM_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("host_ip", T.StringType(), True),
    T.StructField("message", T.StringType(), False),
])


def scan_log_index(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                   options: dict | None = None, path: str | None = None) -> DataFrame:
    """The log index with its text columns forced to strings and tags to an array.

    ``fmt`` and ``options`` pass through to the reader, so a search-index
    connector can stand in for Parquet.
    """
    if fmt == "parquet" and path is None:
        df = read_table(spark, data_dir, "log_index", spread_rows=True)
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(path or data_dir)
    cols = []
    for c in LOG_INDEX_COLUMNS:
        if c == "log_id":
            cols.append(F.col(c).cast("bigint").alias(c))
        elif c == "tags":
            cols.append(F.col(c).cast("array<string>").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return df.select(*cols)


def read_log_datagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw syslog datagrams with the declared schema."""
    df = read_table(spark, data_dir, "log_datagrams", spread_rows=True)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DATAGRAM_SCHEMA.fields])


def read_log_lines(spark: SparkSession, path: str, log_type: str, stream: bool = False) -> DataFrame:
    """Raw log lines from a landing folder, stamped with a constant type."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("text").load(path)
    return df.select(F.col("value").alias("message"), F.lit(log_type).alias("type"),
                     F.col("_metadata.file_path").alias("source_file"))


# ---------------------------------------------------------------- NDJSON

NDJSON_FIELDS = ["hostname", "app_name", "msg", "severity_num", "facility", "timestamp"]


def _int_or_int_text(v, key: str):
    text = J.jstr(v, key)
    return F.when(J.is_json_int(v, key), F.try_variant_get(v, f"$['{key}']", "int")) \
        .when((J.jtype(v, key) == "STRING") & text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))


def _text(v, line, key: str):
    """A field as text; a number keeps the digits that the line has for it."""
    text = J.jstr(v, key)
    written = F.regexp_extract_all(line, F.lit(rf'"{key}"\s*:\s*(-?[0-9][-+.eE0-9]*)'))
    same = F.filter(written, lambda w: w.try_cast("double") == text.try_cast("double"))
    number = J.jtype(v, key).rlike("INT$|DECIMAL|DOUBLE|FLOAT")
    return F.when(number, F.coalesce(F.try_element_at(same, F.lit(-1)), text)).otherwise(text)


def parse_ndjson_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Decode NDJSON lines into typed log fields.

    A line that is a JSON object gives its fields (numbers as text where a
    text field is expected; severity and facility as integers when they are
    integers or integer strings) and a null error; any other line gives null
    fields and error 'decode'.  Surrounding whitespace is ignored.
    """
    v = J.json_object(F.col(line_col))
    df = lines.withColumn("_v", v)
    ok = F.col("_v").isNotNull()
    out = [c for c in lines.columns if c != line_col]
    return df.select(
        *out,
        _text(F.col("_v"), F.col(line_col), "hostname").alias("hostname"),
        _text(F.col("_v"), F.col(line_col), "app_name").alias("app_name"),
        _text(F.col("_v"), F.col(line_col), "msg").alias("msg"),
        _int_or_int_text(F.col("_v"), "severity_num").alias("severity_num"),
        _int_or_int_text(F.col("_v"), "facility").alias("facility"),
        _text(F.col("_v"), F.col(line_col), "timestamp").alias("timestamp"),
        F.when(~ok, F.lit("decode")).alias("error"),
    )


def read_ndjson_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read NDJSON log files line by line, keeping undecodable lines with an error."""
    lines = spark.read.format("text").load(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    return parse_ndjson_lines(lines)


# ---------------------------------------------------------------- JSON arrays

ARRAY_RECORD_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("hostname", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("msg", T.StringType()),
    T.StructField("severity_num", T.IntegerType()),
    T.StructField("facility", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
]))


def parse_json_array_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per element of a document holding a single JSON array of records.

    ``position`` is the 0-based element index; an invalid or empty document
    gives no rows.  Other columns of ``docs`` are carried.
    """
    keep = [c for c in docs.columns if c != text_col]
    parsed = docs.withColumn("_a", F.from_json(F.col(text_col), ARRAY_RECORD_SCHEMA))
    return (parsed.select(*keep, F.posexplode("_a").alias("position", "_r"))
            .select(*keep, F.col("position").cast("int"), "_r.*"))


def read_json_array_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of log records (a file is one unit)."""
    docs = spark.read.format("text").option("wholetext", True).load(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"))
    return parse_json_array_documents(docs)
