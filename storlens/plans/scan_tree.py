"""Scan real trees into inventories: the full hashed inventory (the scanner
job) and the five-column compact inventory (the publishing scan).

Listing, stat calls, owner lookups and file reads all run in executor
tasks; the funnel reads bytes only where needed: a ranged head-and-tail
read for files at or above the hashing minimum, and a full chunked read
only for duplicate candidates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.modes import octal_mode
from ..functions.paths import file_extension, file_name, parent_path, path_depth
from ..operators.duplicates import mark_candidates
from ..operators.inventory import valid_mtime
from ..operators.owners import resolve_owners, user_names
from ..session import materialize
from ..sources import jdbc, tree
from ..sources.snapshots import read_backup, write_backup, write_snapshot
from .snapshot import SNAPSHOT_COLUMNS


def scan_tree(
    spark: SparkSession,
    roots: list[str],
    scan_date: dt.date,
    min_hash_bytes: int = 1024,
    sample_bytes: int = 4096,
    num_partitions: int | None = None,
    accounts: DataFrame | None = None,
    account_groups: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Full inventory rows of the trees under ``roots`` for ``scan_date``.

    Returns ``(rows, rejects)``: rejects are entries that could not be
    listed or stat'ed, with their error. Owner names come from the given
    directories, or from lookups on the executors when none are given.
    """
    raw = materialize(tree.scan_files(spark, roots, num_partitions))
    good = raw.filter(F.col("error").isNull())
    rejects = raw.filter(F.col("error").isNotNull()).select("scan_root", "path", "error")
    if accounts is None or account_groups is None:
        accounts, account_groups = tree.machine_directories(good)

    files = good.filter(F.col("kind") == "file").select(
        F.lit("local").alias("host"), F.lit(scan_date).alias("scan_date"), "path", "size_bytes", "mtime"
    )
    eligible = files.filter(F.col("size_bytes") >= F.lit(min_hash_bytes))
    sampled = tree.hash_paths(eligible, sample_bytes, full=False, num_partitions=num_partitions).select(
        "path", "partial_hash"
    )
    with_sample = materialize(files.join(sampled, "path", "left"))
    marked = mark_candidates(with_sample)
    candidates = marked.filter(F.col("is_candidate"))
    digests = tree.hash_paths(candidates, full=True, num_partitions=num_partitions).select("path", "full_hash")
    hashed = materialize(
        marked.join(digests, "path", "left").select("path", "partial_hash", "full_hash")
    )
    named = resolve_owners(good.filter(F.col("kind") != "dir"), accounts, account_groups)
    rows = named.join(hashed, "path", "left").select(
        F.lit("local").alias("host"),
        F.lit(scan_date).alias("scan_date"),
        "path",
        F.lit(False).alias("is_dir"),
        "size_bytes",
        "mtime",
        "owner",
        "group",
        octal_mode("st_mode").alias("mode"),
        file_extension("path").alias("extension"),
        path_depth("path", "scan_root").alias("depth"),
        parent_path("path").alias("parent_path"),
        "partial_hash",
        "full_hash",
    )
    return rows.select(*SNAPSHOT_COLUMNS), rejects


def run_scan_tree_job(
    spark: SparkSession, roots: list[str], scan_date: dt.date, table_path: str, **options
) -> DataFrame:
    """Scan, then replace the ``scan_date`` partition of the snapshot table;
    returns the rows written."""
    rows, _ = scan_tree(spark, roots, scan_date, **options)
    rows = materialize(rows)
    write_snapshot(rows, table_path, dates=[scan_date])
    return rows


def scan_compact(
    spark: SparkSession, roots: list[str], num_partitions: int | None = None, accounts: DataFrame | None = None
) -> DataFrame:
    """Compact inventory of the trees: every non-directory name whose target,
    following links, is a regular file, with the final target's size and
    time. Broken links and link cycles are left out; nothing is hashed."""
    _, names = tree.walk(spark, roots, None, num_partitions)
    entries = names.filter((F.col("entry_kind") == "entry") & F.col("error").isNull()).select(
        F.col("name_path").alias("path")
    )
    followed = tree.stat_paths(entries, num_partitions, follow_symlinks=True).filter(F.col("kind") == "file")
    if accounts is None:
        accounts, _ = tree.machine_directories(followed.withColumn("gid", F.lit(None).cast("bigint")))
    return user_names(followed, accounts, "left").select(
        file_name("path").alias("file_name"),
        F.col("path").alias("file_path"),
        "owner",
        "size_bytes",
        F.col("mtime").alias("modification_time"),
    )


def run_tree_publish_job(
    spark: SparkSession,
    roots: list[str],
    backup_path: str,
    run_id: str,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 10,
) -> DataFrame:
    """Scan trees into the compact inventory and publish it.

    Files whose owner has no user name and times at or before the epoch are
    dropped; the rows are written as the backup of ``run_id``, then the
    serving table is replaced from that backup so both hold the same rows.
    Returns the serving table read back; a failed database write raises.
    """
    compact = scan_compact(spark, roots, num_partitions).filter(F.col("owner").isNotNull())
    rows = valid_mtime(compact, "modification_time")
    write_backup(rows, backup_path, run_id, num_partitions)
    ddl = "file_name string, file_path string, owner string, size_bytes bigint, modification_time timestamp"
    backup = read_backup(spark, backup_path, run_id, ddl)
    jdbc.write_jdbc(backup, url, table, properties, num_partitions=num_partitions)
    return jdbc.read_jdbc(spark, url, table, properties)
