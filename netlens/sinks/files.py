"""File sinks for job outputs.

Paths and formats are arguments; nothing here deletes anything it did not
write in the same call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.timefmt import parse_utc


def write_log_index(logs: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append normalised logs to a log index (Parquet folder or any format option)."""
    logs.write.mode("append").format(fmt).options(**(options or {})).save(path)


def write_hourly_logs(parsed_hour: DataFrame, path: str) -> None:
    """Write one hour of parsed logs as JSON under day=/hour_window= folders.

    Dynamic partition overwrite replaces only the folders present in this
    hour's rows; an empty hour writes nothing at all.
    """
    if parsed_hour.isEmpty():
        return
    (parsed_hour.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "hour_window").json(path))


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Store per-hour vectors with log_id and context, partitioned by hour."""
    (vectors.withColumn("hour", F.date_format("hour_start", "yyyy-MM-dd-HH"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path))


def write_anomalies(anomalies: DataFrame, path: str, hours: DataFrame | None = None) -> None:
    """Store anomaly reports as JSON lines, replacing only the hours present.

    ``hours`` (hour_start) names all hours that the report covers; those
    without anomalies become empty, whatever an earlier run found in them.
    """
    named = anomalies.withColumn("hour", F.date_format("hour_start", "yyyy-MM-dd-HH"))
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").json(path)
    if hours is not None:
        quiet = hours.select(F.date_format("hour_start", "yyyy-MM-dd-HH").alias("hour")).distinct().join(named.select("hour"), "hour", "left_anti")
        for row in quiet.where("hour is not null").collect():
            anomalies.limit(0).write.mode("overwrite").json(f"{path.rstrip('/')}/hour={row['hour']}")


def snapshot_folder(now: str) -> str:
    return parse_utc(now).strftime("%Y%m%d_%H%M%S")


def export_snapshot(logs: DataFrame, base: str, now: str) -> str:
    """Write a slice as JSON to <base>/<yyyyMMdd_HHmmss of now>, overwriting it."""
    target = f"{base.rstrip('/')}/{snapshot_folder(now)}"
    logs.write.mode("overwrite").json(target)
    return target


def write_raw_batches(written: DataFrame, path: str, mode: str = "append") -> None:
    """Land written NDJSON lines unchanged under year/month/day/hour of UTC arrival.

    Only lines that were written are landed, so a batch with nothing new
    writes no file.  The mode ``overwrite`` replaces the hours in ``written``
    and no others.
    """
    loc = F.split(F.col("location"), "/")
    (written.select(F.col("line").alias("value"), loc[0].alias("year"), loc[1].alias("month"),
                    loc[2].alias("day"), loc[3].alias("hour"))
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "day", "hour").text(path))


def land_batches(written: DataFrame, path: str) -> None:
    """Land written NDJSON lines unchanged in the folders YYYY/MM/DD/HH of their UTC arrival.

    Spark names the folders it writes ``key=value``. So the files are written to
    a staging folder below ``path`` and then moved, each under a name of its own;
    earlier files stay. Only hours with new lines get a file.
    """
    spark, run = written.sparkSession, uuid.uuid4().hex
    stage = f"{path.rstrip('/')}/_staging-{run}"
    written.select(F.col("line").alias("value"), F.replace("location", F.lit("/"), F.lit("-")).alias("hour")) \
        .write.partitionBy("hour").text(stage)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(stage).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in files.listStatus(hadoop.Path(stage)):
        if not folder.isDirectory():
            continue
        hour = hadoop.Path(f"{path.rstrip('/')}/{folder.getPath().getName().removeprefix('hour=').replace('-', '/')}")
        files.mkdirs(hour)
        for file in files.listStatus(folder.getPath()):
            if not files.rename(file.getPath(), hadoop.Path(hour, f"{run}-{file.getPath().getName()}")):
                raise OSError(f"could not move {file.getPath()} to {hour}")
    # What is left is the staging folder of this call.
    files.delete(hadoop.Path(stage), True)


def write_notifications(outbox: DataFrame, path: str) -> None:
    """Write the notification outbox separately for each receiver."""
    outbox.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("receiver").json(path)


def write_ecs_csv(rows: DataFrame, path: str) -> None:
    """Write flat ECS rows with a header, all fields quoted, newlines in message as spaces."""
    out = rows.withColumn("message", F.regexp_replace(F.col("message"), r"[\r\n]+", " "))
    out.write.mode("append").option("header", True).option("quoteAll", True).option("escape", '"').csv(path)


def write_message_text(records: DataFrame, path: str, column: str = "msg") -> None:
    """Append each record's message as one text line; line breaks inside it become spaces."""
    line = F.regexp_replace(F.coalesce(F.col(column), F.lit("")), r"[\r\n]+", " ")
    records.select(line.alias("value")).write.mode("append").text(path)


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Write the alert-state table partitioned by alertname."""
    alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("alertname").parquet(path)


def write_rollups(rollups: DataFrame, path: str) -> None:
    """Write rollups to a history table with a folder for each day, replacing only the days present."""
    (rollups.withColumn("day", F.to_date("bucket_start")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
