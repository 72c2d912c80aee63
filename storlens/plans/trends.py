"""Storage trends over scan dates: growth per owner, per-host forecasts,
anomalous days and the fastest-growing directory subtrees.

Each trend first reduces the snapshot rows to one row per (key, date) with
a hash aggregate; the windows and fits then run on those small series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import storage_usage


def growth_by_owner(snapshot: DataFrame) -> DataFrame:
    """Per owner and date over all hosts: files, bytes and the change since the
    owner's previous date."""
    daily = snapshot.groupBy("owner", "scan_date").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").cast("bigint").alias("total_bytes")
    )
    w = Window.partitionBy("owner").orderBy("scan_date")
    return daily.withColumn("delta_bytes", F.col("total_bytes") - F.lag("total_bytes").over(w))


def host_daily_totals(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("host", "scan_date").agg(F.sum("size_bytes").cast("bigint").alias("total_bytes"))


def capacity_forecast(snapshot: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Least-squares line through each host's daily totals and its value
    ``horizon_days`` after the last scan; null with fewer than two dates."""
    pts = host_daily_totals(snapshot).withColumn("x", F.unix_date("scan_date").cast("double"))
    fit = pts.groupBy("host").agg(
        F.count(F.lit(1)).alias("points"),
        F.max("scan_date").alias("last_date"),
        F.count_distinct("scan_date").alias("_dates"),
        F.regr_slope(F.col("total_bytes").cast("double"), "x").alias("_b"),
        F.regr_intercept(F.col("total_bytes").cast("double"), "x").alias("_a"),
    )
    enough = F.col("_dates") >= 2
    slope = F.when(enough, F.col("_b"))
    forecast = F.when(
        enough, F.col("_a") + F.col("_b") * (F.unix_date("last_date") + F.lit(horizon_days)).cast("double")
    )
    return fit.select(
        "host",
        "points",
        "last_date",
        slope.alias("slope_bytes_per_day"),
        forecast.alias("forecast_bytes"),
    )


def growth_anomalies(snapshot: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Host-days whose change departs from the host's other daily changes by
    more than ``threshold`` population standard deviations.

    The mean and variance of the *other* changes are derived from the
    host's sums with exact decimal arithmetic, so a host whose other changes
    are all equal has a variance of exactly zero and is never flagged.
    """
    totals = host_daily_totals(snapshot)
    w = Window.partitionBy("host").orderBy("scan_date")
    deltas = totals.withColumn("delta_bytes", F.col("total_bytes") - F.lag("total_bytes").over(w)).filter(
        F.col("delta_bytes").isNotNull()
    )
    dec = "decimal(38,0)"
    d = F.col("delta_bytes").cast(dec)
    per_host = Window.partitionBy("host")
    with_sums = deltas.select(
        "host",
        "scan_date",
        "delta_bytes",
        F.count(F.lit(1)).over(per_host).alias("_n"),
        F.sum(d).over(per_host).alias("_s"),
        F.sum(d * d).over(per_host).alias("_ss"),
    )
    m_cnt = (F.col("_n") - 1).cast(dec)
    s_o = F.col("_s") - F.col("delta_bytes").cast(dec)
    ss_o = F.col("_ss") - F.col("delta_bytes").cast(dec) * F.col("delta_bytes").cast(dec)
    # m_cnt^2 * variance = m_cnt * sum(x^2) - (sum x)^2, exact in decimal
    var_num = m_cnt * ss_o - s_o * s_o
    scored = with_sums.filter(F.col("_n") - 1 >= 2).select(
        "host",
        "scan_date",
        "delta_bytes",
        (s_o.cast("double") / m_cnt.cast("double")).alias("_m"),
        var_num.alias("_vn"),
        (F.sqrt(var_num.cast("double")) / m_cnt.cast("double")).alias("_sd"),
    )
    z = (F.col("delta_bytes").cast("double") - F.col("_m")) / F.col("_sd")
    return (
        scored.filter(F.col("_vn") > 0)
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > F.lit(threshold))
        .select("host", "scan_date", "delta_bytes", "z")
    )


def fastest_growing_directories(snapshot: DataFrame, k: int = 10, usage: DataFrame | None = None) -> DataFrame:
    """Per host, the k subtrees that grew most between its first and last
    scan dates (a subtree absent on a date counts 0).

    ``usage`` is the snapshot's :func:`storage_usage` if it is stored already;
    without it, only the two dates of each host are summed.
    """
    span = snapshot.groupBy("host").agg(F.min("scan_date").alias("first"), F.max("scan_date").alias("last")).filter(
        F.col("first") < F.col("last")
    )
    at_ends = (F.col("scan_date") == F.col("first")) | (F.col("scan_date") == F.col("last"))
    if usage is None:
        usage = storage_usage(snapshot.join(span, "host").filter(at_ends).drop("first", "last"))
    sides = usage.join(span, "host").filter(at_ends).groupBy("host", "dir_path").agg(
        F.sum(F.when(F.col("scan_date") == F.col("first"), F.col("total_bytes")).otherwise(0)).cast("bigint").alias(
            "first_bytes"
        ),
        F.sum(F.when(F.col("scan_date") == F.col("last"), F.col("total_bytes")).otherwise(0)).cast("bigint").alias(
            "last_bytes"
        ),
    )
    grown = sides.withColumn("growth_bytes", F.col("last_bytes") - F.col("first_bytes"))
    w = Window.partitionBy("host").orderBy(F.desc("growth_bytes"), F.asc("dir_path"))
    return (
        grown.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("host", "rank", "dir_path", "first_bytes", "last_bytes", "growth_bytes")
    )
