"""Every version of every path, with the dates it was valid.

A version is a run of consecutive effective scans of a host that list a path
with the same values. The stored table keeps each version once, from
``valid_from`` until ``valid_to``, the date of the first later scan without it
(null while it lasts). Any past scan can be read back from it
(:func:`scan_on`), so the daily copies need not be kept.

The table is partitioned by ``closed``, the ``valid_to`` of its versions or
``open``. Adding the scan of a day compares it with the open versions and
touches only the open partition and that day's; older ones are neither read
nor written. A scan that comes late, between two recorded ones or as a rerun
of a recorded day, replays the later scans of its host, which are read back
from the history itself. Which scans are in the table is recorded last, so a
run that was stopped is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.scans import effective_runs
from ..session import materialize
from ..sources.landed import Landed
from ..sources.snapshots import read_or_empty, replace_partitions
from .snapshot import effective_entries

VALUES = ["kind", "size_bytes", "mtime", "uid", "gid", "st_mode"]
HISTORY_DDL = (
    "host string, path string, kind string, size_bytes bigint, mtime timestamp, uid bigint, gid bigint, "
    "st_mode int, valid_from date, valid_to date"
)
RECORDED_DDL = "host string, scan_date date, scan_id bigint, recorded_at timestamp"
OPEN = "open"


def _versions(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, f"{table_path.rstrip('/')}/versions", HISTORY_DDL + ", closed string")


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """All versions of all paths."""
    return _versions(spark, table_path).drop("closed")


def scan_on(spark: SparkSession, table_path: str, date: dt.date) -> DataFrame:
    """Each host's entries as its last scan up to ``date`` listed them; versions closed by then aren't opened."""
    day = F.lit(date.isoformat())
    lasting = (F.col("closed") == OPEN) | (F.col("closed") > day)
    return _versions(spark, table_path).filter(lasting & (F.col("valid_from") <= day.cast("date"))).select("host", "path", *VALUES)


def recorded_scans(spark: SparkSession, table_path: str) -> DataFrame:
    """The scan that counts for each recorded host and date."""
    log = read_or_empty(spark, f"{table_path.rstrip('/')}/scans", RECORDED_DDL)
    return log.groupBy("host", "scan_date").agg(F.max_by("scan_id", "recorded_at").alias("scan_id"))


def join_versions(before: DataFrame, entries: DataFrame, scans: DataFrame) -> DataFrame:
    """Versions from those open before and the entries of later scans.

    ``scans`` holds every later scan of each host (``host, scan_date``), also
    those that listed nothing. Open versions count as scan 0. A path's rows are
    one short history, so the window sorts few rows per path.
    """
    per_host = Window.partitionBy("host").orderBy("scan_date")
    turns = scans.select("host", "scan_date", F.row_number().over(per_host).alias("turn"), F.lead("scan_date").over(per_host).alias("next_date"))
    first = turns.filter("turn = 1").select("host", F.col("scan_date").alias("next_date"))
    columns = ["host", "path", F.struct(*VALUES).alias("values"), "turn", "valid_from", "next_date"]
    listed = entries.join(turns, ["host", "scan_date"]).withColumn("valid_from", F.col("scan_date")).select(*columns)
    lasting = before.join(first, "host").withColumn("turn", F.lit(0)).select(*columns)
    history = Window.partitionBy("host", "path").orderBy("turn")
    # a stopped run may have left a version both open and closed, so two rows of one turn continue each other
    goes_on = (F.lag("turn").over(history) >= F.col("turn") - 1) & F.lag("values").over(history).eqNullSafe(F.col("values"))
    marked = lasting.unionByName(listed).withColumn("starts", F.when(goes_on, 0).otherwise(1))
    numbered = marked.withColumn("version", F.sum("starts").over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = numbered.groupBy("host", "path", "version").agg(
        F.first("values").alias("values"), F.min("valid_from").alias("valid_from"), F.max_by("next_date", "turn").alias("valid_to")
    )
    return joined.select("host", "path", "values.*", "valid_from", "valid_to")


def extend_history(spark: SparkSession, landed: Landed, table_path: str) -> DataFrame:
    """Add every effective scan that isn't recorded yet; returns the table.

    Scans that are recorded but no longer landed stay in the history.
    """
    recorded = materialize(recorded_scans(spark, table_path))
    runs = materialize(effective_runs(landed.scan_runs).join(recorded, ["host", "scan_date", "scan_id"], "left_anti"))
    if runs.isEmpty():
        return read_history(spark, table_path)
    since = materialize(runs.groupBy("host").agg(F.min("scan_date").alias("since")))
    later = recorded.join(since, "host").filter("scan_date >= since").join(runs, ["host", "scan_date"], "left_anti").select("host", "scan_date")
    later = materialize(later)
    behind = not recorded.join(since, "host").filter("scan_date >= since").isEmpty()

    oldest = since.agg(F.min("since").cast("string")).first()[0]
    recent = _versions(spark, table_path).filter((F.col("closed") == OPEN) | (F.col("closed") >= oldest))
    lasted = recent.join(since, "host").filter(F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("since")))
    replaced = materialize(lasted)
    _, entries = effective_entries(landed, runs)
    entries = entries.select("host", "scan_date", "path", *VALUES)
    if behind:
        known = replaced.join(later, "host").filter("valid_from <= scan_date and (valid_to is null or valid_to > scan_date)")
        entries = entries.unionByName(known.select(*entries.columns))
    scans = runs.select("host", "scan_date").unionByName(later)
    fresh = join_versions(replaced.filter("valid_from < since"), entries, scans)
    fresh = materialize(fresh.withColumn("closed", F.coalesce(F.col("valid_to").cast("string"), F.lit(OPEN))))

    touched = sorted({r["closed"] for r in fresh.select("closed").unionByName(replaced.select("closed")).distinct().collect()} | {OPEN})
    stored = _versions(spark, table_path).filter(F.col("closed").isin(touched)).join(since, "host", "left")
    others = stored.filter("since is null or valid_to < since").drop("since")
    after = materialize(others.unionByName(fresh.select(*others.columns)))
    versions = f"{table_path.rstrip('/')}/versions"
    if behind:
        # old and new rows together first, so that no version is missing if the run stops between partitions
        replace_partitions(materialize(after.unionByName(replaced.select(*after.columns))), versions, "closed", touched)
    for part in ([d for d in touched if d != OPEN], [OPEN]):
        if part:
            replace_partitions(after.filter(F.col("closed").isin(part)), versions, "closed", part)
    runs.select("host", "scan_date", "scan_id", F.current_timestamp().alias("recorded_at")).write.mode("append").parquet(
        f"{table_path.rstrip('/')}/scans"
    )
    return read_history(spark, table_path)
