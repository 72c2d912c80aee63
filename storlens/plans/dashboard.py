"""Rebuild the dashboard's report tables from the stored snapshot table.

Run after each snapshot write: every report is recomputed from the stored
rows (not from the landed tables) and written as its own Parquet table, so
the dashboard reads small precomputed tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import duplicates
from ..session import materialize
from ..sources.snapshots import read_snapshots
from . import reports, trends
from .snapshot import SNAPSHOT_DDL

REPORTS_AT_ONCE = 4


def report_tables(snapshot: DataFrame, runs: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every dashboard report over the given snapshot rows.

    Duplicates go by the stored hashes, so only files that have one count.
    The use of every directory is summed once, here, for both reports on it.
    """
    usage = materialize(reports.storage_usage(snapshot))
    out = {
        "duplicate_candidates": duplicates.duplicate_candidates(snapshot.filter(F.col("partial_hash").isNotNull())),
        "confirmed_duplicates": duplicates.confirmed_duplicates(snapshot),
        "count_by_extension": reports.count_by_extension(snapshot),
        "usage_by_owner": reports.usage_by_owner(snapshot),
        "usage_by_group": reports.usage_by_group(snapshot),
        "daily_scans": reports.daily_scans(snapshot),
        "host_usage": reports.host_usage(snapshot),
        "storage_usage": usage,
        "top_largest_files": reports.top_largest_files(snapshot),
        "top_files_per_owner": reports.top_files_per_owner(snapshot),
        "small_file_hotspots": reports.small_file_hotspots(snapshot),
        "extension_owner_cube": reports.extension_owner_cube(snapshot),
        "size_histogram": reports.size_histogram(snapshot),
        "large_files": reports.large_files(snapshot),
        "approx_size_quantiles": reports.approx_size_quantiles(snapshot),
        "growth_by_owner": trends.growth_by_owner(snapshot),
        "capacity_forecast": trends.capacity_forecast(snapshot),
        "growth_anomalies": trends.growth_anomalies(snapshot),
        "fastest_growing_directories": trends.fastest_growing_directories(snapshot, usage=usage),
    }
    if runs is not None:
        out["stale_files"] = reports.stale_files(snapshot, runs)
    return out


def refresh_dashboard(
    spark: SparkSession, snapshot_table: str, out_path: str, runs: DataFrame | None = None
) -> DataFrame:
    """Write each report to ``<out_path>/<report>``; returns ``(report, rows)``.

    Most reports end in a few small tasks, so several run at once to keep all
    cores busy.
    """
    snapshot = read_snapshots(spark, snapshot_table, SNAPSHOT_DDL)

    def write(name: str, df: DataFrame) -> tuple[str, int]:
        target = f"{out_path.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        return name, spark.read.parquet(target).count()

    tables = report_tables(snapshot, runs)
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        # each job keeps the caller's job group and scheduler pool
        written = [pool.submit(inheritable_thread_target(spark)(write), name, df) for name, df in tables.items()]
        counts = [w.result() for w in written]
    return spark.createDataFrame(counts, "report string, rows bigint")
