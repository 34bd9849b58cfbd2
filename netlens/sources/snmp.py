"""SNMP inputs: varbinds, scrapes, targets, module definitions, catalogue, walk files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.sources.tables import read_table

VARBIND_COLUMNS = ["target", "module", "scrape_ts", "seq", "oid", "wire_type", "int_value",
                   "float_value", "text_value", "bytes_value"]

# Walk-file tags and the wire types they stand for.
WALK_TAGS = {"2": "Integer", "4": "OctetString", "5": "Null", "6": "ObjectIdentifier",
             "64": "IpAddress", "65": "Counter32", "66": "Gauge32", "67": "TimeTicks",
             "68": "Opaque", "70": "Counter64"}


def read_varbinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "varbinds", spread_rows=True).select(*VARBIND_COLUMNS)


def read_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrapes")


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snmp_targets")


def read_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snmp_modules")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_catalog").dropDuplicates(["module", "name"])


def parse_walk_text(files: DataFrame, file_col: str = "file", text_col: str = "text") -> DataFrame:
    """Recorded walks (one document per file) to typed varbind rows.

    Lines are ``oid|tag|value``; blank and '#' lines are skipped but keep
    their number; a tag ending in 'x' means a hex value; numbers may carry
    a trailing comment after whitespace.
    """
    lines = (files.select(F.col(file_col).alias("file"),
                          F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "raw"))
             .select("file", (F.col("pos") + 1).cast("int").alias("line_no"),
                     F.regexp_replace(F.col("raw"), r"\r$", "").alias("raw")))
    data = lines.where((F.trim(F.col("raw")) != "") & ~F.trim(F.col("raw")).startswith("#"))
    parts = F.split(F.col("raw"), r"\|", 3)
    tag = F.get(parts, 1)
    value = F.coalesce(F.get(parts, 2), F.lit(""))
    base = F.regexp_replace(tag, "x$", "")
    is_hex = tag.endswith("x")
    tag_map = F.create_map(*[x for k, v in WALK_TAGS.items() for x in (F.lit(k), F.lit(v))])
    wire = F.try_element_at(tag_map, base)
    number = F.regexp_extract(value, r"^\s*([+-]?\d+)", 1)
    numeric = base.isin("2", "65", "66", "67", "70")
    return data.select(
        "file", "line_no",
        F.get(parts, 0).alias("oid"),
        wire.alias("wire_type"),
        F.when(numeric & (number != ""), number.try_cast("decimal(20,0)")).alias("int_value"),
        F.when(base == "6", value).alias("text_value"),
        F.when(base == "4", F.when(is_hex, F.unhex(value)).otherwise(F.encode(value, "UTF-8")))
         .alias("bytes_value"))


def read_snmp_walks(spark: SparkSession, path: str) -> DataFrame:
    """Read walk files; each file is one unit (one device walk)."""
    files = spark.read.format("text").option("wholetext", True).load(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("text"))
    return parse_walk_text(files)
