"""Periods in which a device reports the same value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEVICE = ["target", "module"]


def value_periods(values: DataFrame, scrapes: DataFrame) -> DataFrame:
    """One row per longest run of consecutive scrapes in which an oid has the same value.

    ``values`` holds one row per scrape and oid; ``scrapes`` (target, module,
    scrape_ts) are those that count. A scrape without the oid ends its period.
    """
    device = Window.partitionBy(*DEVICE).orderBy("scrape_ts")
    numbered = scrapes.withColumns({"number": F.row_number().over(device), "next_ts": F.lead("scrape_ts").over(device)})
    rows = values.join(numbered, [*DEVICE, "scrape_ts"])
    # Scrapes in a row that hold one value keep the same distance to their row number among all rows with it.
    same = Window.partitionBy(*DEVICE, "oid", "value").orderBy("number")
    return (rows.withColumn("run", F.col("number") - F.row_number().over(same)).groupBy(*DEVICE, "oid", "value", "run")
            .agg(F.min("scrape_ts").alias("valid_from"), F.max_by("next_ts", "number").alias("valid_to"),
                 F.min("metric").alias("metric"), F.count("*").alias("observations"))
            .select(*DEVICE, "oid", "valid_from", "valid_to", "metric", "value", "observations"))
