"""One small model per hour, fitted on distinct feature rows and their counts.

Most logs repeat the features of others, so an hour is first reduced to its
distinct feature rows. Axes, centres and the distance cut are fitted on those;
logs are read again only to be scored, and only the outliers among them are
shuffled. What reaches the driver is a few numbers per hour.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.operators import anomaly as A
from netlens.sources.kept import keep

HOUR = "hour_start"


def distinct_features(features: DataFrame) -> DataFrame:
    """(hour_start, features..., n): the distinct feature rows of each hour and how many logs have them."""
    return features.groupBy(HOUR, *A.FEATURES).agg(F.count("*").alias("n"))


def hourly_axes(cells: DataFrame) -> DataFrame:
    """Means and the first two principal axes of every hour with at least two different feature rows."""
    x = [F.col(c).cast("double") for c in A.FEATURES]
    means = cells.groupBy(HOUR).agg(F.count("*").alias("kinds"), F.sum("n").alias("total"), *(
        (F.sum(v * F.col("n")) / F.sum("n")).alias(f"m{i}") for i, v in enumerate(x))).where("kinds > 1").drop("kinds")
    means = means.sparkSession.createDataFrame(means.collect(), means.schema)
    # Centred before they are multiplied: addresses are large numbers with small differences.
    away = [v - F.col(f"m{i}") for i, v in enumerate(x)]
    joined = cells.join(F.broadcast(means), HOUR)
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = joined.groupBy(HOUR, "total", *(f"m{i}" for i in range(len(x)))).agg(
        *((F.sum(away[i] * away[j] * F.col("n")) / F.col("total")).alias(f"c{i}_{j}") for i, j in pairs))
    return A.principal_axes(sums.withColumn("varies", F.lit(True)))


def weighted_clusters(points: DataFrame, rounds: int = 20, still: float = 1e-4) -> dict:
    """Three centres (x, y) for each hour of ``points`` (hour_start, pca_x, pca_y, n).

    They start evenly spread along the first axis. A round assigns each point to
    its nearest centre and moves the centres to their points' means; one without
    points stays. An hour ends after a round that moves no centre by more than
    ``still``, or after ``rounds``.
    """
    ends = points.groupBy(HOUR).agg(F.min("pca_x").alias("a"), F.max("pca_x").alias("b")).collect()
    centres = {r[HOUR]: [(r["a"], 0.0), ((r["a"] + r["b"]) / 2, 0.0), (r["b"], 0.0)] for r in ends}
    moving = dict(centres)
    for _ in range(rounds):
        if not moving:
            break
        near = A.assign_nearest(points.join(F.broadcast(centre_table(points, moving)), HOUR), 3)
        mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c)
        after = {hour: list(own) for hour, own in moving.items()}
        for r in near.groupBy(HOUR, "cluster").agg(mean("pca_x"), mean("pca_y")).collect():
            after[r[HOUR]][r["cluster"]] = (r["pca_x"], r["pca_y"])
        moving = {hour: own for hour, own in after.items() if max(map(math.dist, own, moving[hour])) > still}
        centres |= after
    return centres


def centre_table(points: DataFrame, centres: dict) -> DataFrame:
    """The centres as one row per hour, in the columns cx0, cy0, ..."""
    rows = [(hour, *(float(v) for centre in own for v in centre)) for hour, own in centres.items()]
    names = ", ".join(f"c{a}{i} double" for i in range(3) for a in "xy")
    return points.sparkSession.createDataFrame(rows, f"{HOUR} timestamp, {names}")


def weighted_quantile(values: DataFrame, percent: int, by: str = HOUR, value: str = "distance") -> DataFrame:
    """(by, cut): the smallest value that at least ``percent`` % of a group's rows don't exceed, exact.

    ``values`` holds (by, value, n). They are sorted by range, so a large group
    spreads over many parts; totals per part tell which one holds the cut, and
    only that part is searched.
    """
    values = values.groupBy(by, value).agg(F.sum("n").alias("n"))
    parts = keep(values.repartitionByRange(by, value).withColumn("part", F.spark_partition_id()), "sorted-values")
    group = Window.partitionBy(by)
    upto = F.sum("n").over(group.orderBy("part"))
    sums = parts.groupBy(by, "part").agg(F.sum("n").alias("n")).withColumns({"upto": upto, "total": F.sum("n").over(group)})
    reached = lambda upto: 100 * F.col(upto) >= percent * F.col("total")
    holding = sums.where(reached("upto") & (100 * (F.col("upto") - F.col("n")) < percent * F.col("total")))
    inside = parts.join(holding.select(by, "part", "total", (F.col("upto") - F.col("n")).alias("before")), [by, "part"])
    inside = inside.withColumn("upto", F.col("before") + F.sum("n").over(group.orderBy(value)))
    return inside.where(reached("upto")).groupBy(by).agg(F.min(value).alias("cut"))


def outliers(features: DataFrame, percent: int = 95) -> DataFrame:
    """Rows of ``features`` farther from their hour's nearest centre than ``percent`` % of the hour's rows.

    Adds pca_x, pca_y, cluster and distance. Hours whose rows all have the same
    features have none.
    """
    cells = keep(distinct_features(features), "distinct-features")
    axes = hourly_axes(cells)
    points = keep(A.project(cells, F.broadcast(axes)).select(HOUR, "pca_x", "pca_y", "n"), "points")
    centres = centre_table(points, weighted_clusters(points))
    scored = A.assign_nearest(points.join(F.broadcast(centres), HOUR), 3)
    cuts = weighted_quantile(scored, percent)
    cuts = cuts.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    rows = A.project(features, F.broadcast(axes)).join(F.broadcast(centres), HOUR)
    return A.assign_nearest(rows, 3).join(F.broadcast(cuts), HOUR).where("distance > cut").drop("cut")
