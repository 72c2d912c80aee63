"""Dashboard reports over snapshot inventory rows.

Every report takes snapshot rows (``host, scan_date, path, size_bytes,
owner, group, extension, parent_path, ...``), whether they come from the
stored snapshot table or straight from the snapshot plan, and returns a
small aggregate. Each ``(host, scan_date)`` is one snapshot.

All grouping is hash aggregation with partial aggregation before the
shuffle, so a hot key (one owner, one spool directory) is pre-combined in
every task. Top-k reports rank with ``row_number`` filtered to ``<= k``,
which Spark plans as a per-partition group limit before the shuffle, so at
most k rows per group and task cross the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import ancestors, is_under

SNAPSHOT_KEY = ["host", "scan_date"]
GIB = 1 << 30


def _usage(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
    )


def count_by_extension(snapshot: DataFrame) -> DataFrame:
    """Files and bytes per extension in each snapshot ('' is its own group)."""
    return _usage(snapshot, *SNAPSHOT_KEY, "extension")


def usage_by_owner(snapshot: DataFrame) -> DataFrame:
    """Files and bytes per owner in each snapshot."""
    return _usage(snapshot, *SNAPSHOT_KEY, "owner")


def usage_by_group(snapshot: DataFrame) -> DataFrame:
    """Files and bytes per group in each snapshot."""
    return _usage(snapshot, *SNAPSHOT_KEY, "group")


def daily_scans(snapshot: DataFrame) -> DataFrame:
    """Per scan date across the fleet: hosts scanned, files and bytes."""
    return snapshot.groupBy("scan_date").agg(
        F.count_distinct("host").alias("host_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
    )


def host_usage(snapshot: DataFrame) -> DataFrame:
    """Per snapshot: files, bytes, largest file and distinct owners."""
    return snapshot.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
        F.count_distinct("owner").alias("owner_count"),
    )


def storage_usage(snapshot: DataFrame) -> DataFrame:
    """Files and bytes below every directory subtree of each snapshot.

    Rows are first combined per containing directory, so the explode to
    ancestors runs once per directory, not once per file; the '/' row is
    the snapshot total.
    """
    per_dir = snapshot.groupBy(*SNAPSHOT_KEY, "parent_path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b")
    )
    dirs = per_dir.select(
        *SNAPSHOT_KEY,
        F.explode(F.array_distinct(F.concat(ancestors("parent_path"), F.array("parent_path")))).alias(
            "dir_path"
        ),
        "n",
        "b",
    )
    return dirs.groupBy(*SNAPSHOT_KEY, "dir_path").agg(
        F.sum("n").cast("bigint").alias("file_count"), F.sum("b").cast("bigint").alias("total_bytes")
    )


def _top_k(df: DataFrame, keys: list[str], k: int, order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_largest_files(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The k largest files of each snapshot, ties broken by path."""
    ranked = _top_k(snapshot, SNAPSHOT_KEY, k, [F.desc("size_bytes"), F.asc("path")])
    return ranked.select(*SNAPSHOT_KEY, "rank", "path", "owner", "size_bytes")


def top_files_per_owner(snapshot: DataFrame, k: int = 3) -> DataFrame:
    """Each owner's k largest files in each snapshot."""
    ranked = _top_k(snapshot, [*SNAPSHOT_KEY, "owner"], k, [F.desc("size_bytes"), F.asc("path")])
    return ranked.select(*SNAPSHOT_KEY, "owner", "rank", "path", "size_bytes")


def small_file_hotspots(snapshot: DataFrame, k: int = 20) -> DataFrame:
    """Directories holding the most files directly, per snapshot."""
    per_dir = _usage(snapshot, *SNAPSHOT_KEY, "parent_path")
    ranked = _top_k(per_dir, SNAPSHOT_KEY, k, [F.desc("file_count"), F.asc("parent_path")])
    return ranked.select(*SNAPSHOT_KEY, "rank", "parent_path", "file_count", "total_bytes")


def extension_owner_cube(snapshot: DataFrame) -> DataFrame:
    """Files and bytes per scan date by (owner, extension), per owner, per
    extension and overall; ``level`` names the row kind and summed-over
    columns are null."""
    sets = snapshot.groupingSets(
        [["scan_date", "owner", "extension"], ["scan_date", "owner"], ["scan_date", "extension"], ["scan_date"]],
        "scan_date",
        "owner",
        "extension",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("owner_extension"))
        .when(F.col("_gid") == 1, F.lit("owner"))
        .when(F.col("_gid") == 2, F.lit("extension"))
        .otherwise(F.lit("all"))
    )
    return sets.select("scan_date", level.alias("level"), "owner", "extension", "file_count", "total_bytes")


def size_bucket(size_col: str = "size_bytes"):
    """-1 for empty files, else the largest b with 2^b <= size (exact, via the
    bit length of the size)."""
    s = F.col(size_col)
    return F.when(s == 0, F.lit(-1)).otherwise(F.length(F.bin(s)) - 1).cast("int")


def size_histogram(snapshot: DataFrame) -> DataFrame:
    """Files and bytes per power-of-two size bucket in each snapshot."""
    return _usage(snapshot.withColumn("bucket", size_bucket()), *SNAPSHOT_KEY, "bucket")


def large_files(snapshot: DataFrame, threshold_bytes: int = GIB) -> DataFrame:
    """Rows at or above the threshold (1 GiB by default)."""
    return snapshot.filter(F.col("size_bytes") >= F.lit(threshold_bytes)).select(
        *SNAPSHOT_KEY, "path", "owner", "size_bytes"
    )


def filter_inventory(
    snapshot: DataFrame,
    owners: list[str] | None = None,
    extensions: list[str] | None = None,
    directory: str | None = None,
    from_date: dt.date | str | None = None,
    to_date: dt.date | str | None = None,
) -> DataFrame:
    """Rows meeting every given condition; absent conditions do not filter.

    ``directory`` selects its subtree: one trailing '/' is removed and the
    path must continue with '/', so '/vol/p.1' does not select '/vol/p.10/x'.
    ``_`` and ``%`` are ordinary characters (no ``LIKE``).
    """
    out = snapshot
    if owners is not None:
        out = out.filter(F.col("owner").isin(list(owners)))
    if extensions is not None:
        out = out.filter(F.col("extension").isin(list(extensions)))
    if directory is not None:
        d = directory[:-1] if directory.endswith("/") and directory != "/" else directory
        out = out.filter(is_under("path", F.lit(d)))
    return within_dates(out, from_date, to_date)


def within_dates(df: DataFrame, from_date: dt.date | str | None, to_date: dt.date | str | None) -> DataFrame:
    """Rows whose ``scan_date`` lies within the dates, both inclusive and optional."""
    if from_date is not None:
        df = df.filter(F.col("scan_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        df = df.filter(F.col("scan_date") <= F.lit(to_date).cast("date"))
    return df


def stale_files(snapshot: DataFrame, runs: DataFrame, days: int = 365) -> DataFrame:
    """Per owner, files not modified for ``days`` before their run started.

    ``runs`` maps ``(host, scan_date)`` to the effective run's
    ``started_at``. Compared in microseconds since the epoch.
    """
    cutoff = F.unix_micros("started_at") - F.lit(days * 86_400 * 1_000_000)
    stale = snapshot.join(runs.select(*SNAPSHOT_KEY, "started_at"), SNAPSHOT_KEY).filter(
        F.unix_micros("mtime") < cutoff
    )
    return stale.groupBy(*SNAPSHOT_KEY, "owner").agg(
        F.count(F.lit(1)).alias("stale_files"),
        F.sum("size_bytes").cast("bigint").alias("stale_bytes"),
        F.min("mtime").alias("oldest_mtime"),
    )


def approx_size_quantiles(snapshot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile size per snapshot.

    ``percentile_approx`` keeps a mergeable sketch per group; with the
    default accuracy the rank error is at most 1/10,000 of the rows.
    """
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return snapshot.groupBy(*SNAPSHOT_KEY).agg(q.alias("q")).select(
        *SNAPSHOT_KEY,
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
