"""Which scanner runs count, and one listing row per path.

A host may run its scanner several times on a day (a failed run and a rerun,
or two successful runs). The *effective scan* of a host and day is its run
with status ``ok`` that started last, the larger ``scan_id`` breaking ties.
Host-days without a successful run have no effective scan.

Within a run the same path can be landed several times: retried batches
repeat rows exactly, and a root nested in another root lists its subtree a
second time under its own ``scan_root``. :func:`listed_entries` keeps one row
per path: the one of the longest (nearest) ``scan_root``, then the latest
``listed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_COLUMNS = [
    "scan_root",
    "kind",
    "size_bytes",
    "mtime",
    "uid",
    "gid",
    "st_mode",
    "link_target",
    "listed_at",
]

SNAPSHOT_KINDS = ["file", "symlink", "other"]


def effective_runs(scan_runs: DataFrame) -> DataFrame:
    """One row per (host, scan_date) with the run that counts for that day.

    A single aggregation (no sort): the winner is the run with the greatest
    ``(started_at, scan_id)`` among the ``ok`` runs of the day.
    """
    cols = [c for c in scan_runs.columns if c not in ("host", "scan_date")]
    best = (
        scan_runs.filter(F.col("status") == "ok")
        .groupBy("host", "scan_date")
        .agg(F.max_by(F.struct(*cols), F.struct("started_at", "scan_id")).alias("run"))
    )
    return best.select("host", "scan_date", "run.*")


def mark_effective(scan_runs: DataFrame) -> DataFrame:
    """All runs, with ``is_effective`` telling whether a run is its day's effective scan."""
    eff = effective_runs(scan_runs).select("scan_id", F.lit(True).alias("is_effective"))
    return scan_runs.join(eff, "scan_id", "left").withColumn(
        "is_effective", F.coalesce(F.col("is_effective"), F.lit(False))
    )


def listed_entries(fs_entries: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per (scan_id, path) of the given runs, over rows with no error.

    ``runs`` holds at least ``scan_id``, ``host`` and ``scan_date``; rows of
    other runs are dropped before the shuffle. The collapse is one
    aggregation on ``(scan_id, path)`` with a partial aggregation before the
    shuffle, so repeated rows are merged before they cross the network; a
    later join on ``(scan_id, path)`` can reuse this partitioning.
    """
    run_keys = runs.select("scan_id", "host", "scan_date")
    # one join with the small run table; host and scan_date ride in the struct
    clean = fs_entries.filter(F.col("error").isNull()).join(run_keys, "scan_id")
    picked = clean.groupBy("scan_id", "path").agg(
        F.max(
            F.struct(
                F.length("scan_root").alias("_root_len"),
                F.col("listed_at"),
                *[F.col(c) for c in ENTRY_COLUMNS if c != "listed_at"],
                F.col("host"),
                F.col("scan_date"),
            )
        ).alias("e")
    )
    return picked.select(
        F.col("e.host").alias("host"),
        F.col("e.scan_date").alias("scan_date"),
        "scan_id",
        "path",
        *[F.col(f"e.{c}").alias(c) for c in ENTRY_COLUMNS],
    )
