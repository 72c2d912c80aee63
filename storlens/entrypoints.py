"""Ready-to-run jobs over a folder of landed tables.

Each function takes the caller's ``SparkSession`` and the folder holding the
landed tables (``scan_runs.parquet``, ``fs_entries.parquet``, ...) and
returns a DataFrame. Jobs that write tables (snapshots, backups, the current
inventory, the serving table) write below a fresh folder inside the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import blocks, changes, duplicates, exposure, inventory, owners, roots
from .operators.scans import effective_runs, listed_entries
from .operators.symlinks import resolve_symlinks
from .plans import health, history, jobs, reports, transfers, trends
from .plans.snapshot import SNAPSHOT_COLUMNS, SNAPSHOT_DDL, effective_entries, hash_files, snapshot_parts, snapshot_rows
from .session import materialize, work_path
from .sources import jdbc, snapshots
from .sources.landed import Landed, read_landed
from .sources.object_store import OBJECT_LISTING_DDL, object_inventory


def _landed(spark: SparkSession, tables_dir: str) -> Landed:
    return Landed.load(spark, tables_dir)


def _snapshot(spark: SparkSession, tables_dir: str, with_hashes: bool = False) -> DataFrame:
    return snapshot_rows(_landed(spark, tables_dir), with_hashes=with_hashes)


def _hashed_files(spark: SparkSession, tables_dir: str, digests: bool = True) -> DataFrame:
    landed = _landed(spark, tables_dir)
    runs, entries = effective_entries(landed)
    return hash_files(entries, runs, landed.file_blobs, digests)


def _entries(spark: SparkSession, tables_dir: str):
    return effective_entries(_landed(spark, tables_dir))


# --- duplicate funnel -------------------------------------------------------


def size_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose size is shared by another file of the same snapshot."""
    _, entries = _entries(spark, tables_dir)
    return duplicates.size_collisions(entries.filter(F.col("kind") == "file"))


def sample_fingerprints(spark: SparkSession, tables_dir: str, sample_bytes: int = 4096) -> DataFrame:
    """MD5 of head and tail sample bytes of every blob with content."""
    blobs = read_landed(spark, tables_dir, "file_blobs").filter(F.col("content").isNotNull())
    hashed = blobs.select(
        "scan_id",
        "path",
        F.length("content").cast("bigint").alias("content_bytes"),
        duplicates.sample_fingerprint("content", sample_bytes).alias("partial_hash"),
    )
    return hashed.groupBy("scan_id", "path").agg(
        F.min(F.struct("content_bytes", "partial_hash")).alias("h")
    ).select("scan_id", "path", "h.*")


def content_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of the whole content of every blob with content."""
    blobs = read_landed(spark, tables_dir, "file_blobs").filter(F.col("content").isNotNull())
    hashed = blobs.select(
        "scan_id",
        "path",
        F.length("content").cast("bigint").alias("content_bytes"),
        duplicates.content_digest("content").alias("full_hash"),
    )
    return hashed.groupBy("scan_id", "path").agg(
        F.min(F.struct("content_bytes", "full_hash")).alias("h")
    ).select("scan_id", "path", "h.*")


def candidate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(size, sampled hash) groups of two or more files per snapshot."""
    return duplicates.candidate_groups(_hashed_files(spark, tables_dir, digests=False)).select(
        "host", "scan_date", "size_bytes", "partial_hash", "file_count"
    )


def mark_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file with its sampled hash and whether it is a duplicate candidate."""
    return _hashed_files(spark, tables_dir, digests=False).select(
        "host", "scan_date", "path", "size_bytes", "partial_hash", "is_candidate"
    )


def attach_full_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file with its sampled hash and, for candidates, its full digest."""
    return _hashed_files(spark, tables_dir).select(
        "host", "scan_date", "path", "size_bytes", "partial_hash", "full_hash"
    )


def confirmed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical content and the bytes their extra copies take."""
    return duplicates.confirmed_duplicates(_hashed_files(spark, tables_dir)).select(
        "host", "scan_date", "size_bytes", "full_hash", "file_count", "first_path", "redundant_bytes"
    )


def duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate groups with first path and potential savings, no full hash needed."""
    return duplicates.duplicate_candidates(_hashed_files(spark, tables_dir, digests=False))


def duplicate_cleanup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep / redundant label for every file of each confirmed duplicate group."""
    return duplicates.cleanup_plan(_hashed_files(spark, tables_dir))


def duplicate_bytes_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redundant copies and reclaimable bytes per owner."""
    landed = _landed(spark, tables_dir)
    runs, entries = effective_entries(landed)
    hashed = hash_files(entries, runs, landed.file_blobs)
    plan = duplicates.cleanup_plan(hashed).filter(F.col("action") == "redundant")
    named = owners.resolve_owners(
        entries.select("host", "scan_date", "path", "uid", "gid"), landed.accounts, landed.account_groups
    )
    return (
        plan.join(named.select("host", "scan_date", "path", "owner"), ["host", "scan_date", "path"])
        .groupBy("host", "scan_date", "owner")
        .agg(F.count(F.lit(1)).alias("redundant_files"), F.sum("reclaim_bytes").cast("bigint").alias("reclaim_bytes"))
    )


def cross_host_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents stored on more than one host (every readable file compares)."""
    landed = _landed(spark, tables_dir)
    runs, entries = effective_entries(landed)
    fps = duplicates.blob_fingerprints(landed.file_blobs)
    files = entries.filter(F.col("kind") == "file").select("host", "scan_id", "path")
    host_files = files.join(fps, ["scan_id", "path"]).select("host", "full_hash", "content_bytes")
    return duplicates.cross_host_duplicates(host_files).select(
        "full_hash", "content_bytes", "host_count", "file_count", "first_host", "redundant_bytes"
    )


# --- raw rows ---------------------------------------------------------------


def skip_unreadable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable raw rows; unreadable ones go to a reject table written aside."""
    readable, rejects = inventory.skip_unreadable(read_landed(spark, tables_dir, "fs_entries"))
    rejects.write.mode("overwrite").parquet(work_path(spark, "rejects"))
    return readable


def valid_mtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose modification time is strictly after the epoch."""
    return inventory.valid_mtime(read_landed(spark, tables_dir, "fs_entries"))


def hash_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular files marked eligible for sampled hashing by their run's minimum."""
    entries = read_landed(spark, tables_dir, "fs_entries").filter(
        F.col("error").isNull() & (F.col("kind") == "file")
    )
    runs = read_landed(spark, tables_dir, "scan_runs").select("scan_id", "min_hash_bytes")
    return inventory.hash_eligible(entries.join(runs, "scan_id"), F.col("min_hash_bytes")).select(
        "scan_id", "scan_root", "path", "size_bytes", "eligible"
    )


def file_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full inventory columns for raw rows with no error that are not directories."""
    landed = _landed(spark, tables_dir)
    rows = landed.fs_entries.filter(F.col("error").isNull() & (F.col("kind") != "dir"))
    return inventory.file_metadata(rows, landed.accounts, landed.account_groups)


def compact_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact five-column rows for raw regular-file rows with no error."""
    landed = _landed(spark, tables_dir)
    rows = landed.fs_entries.filter(F.col("error").isNull() & (F.col("kind") == "file"))
    return inventory.compact_metadata(rows, landed.accounts)


def resolve_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner and group names of raw rows, numbers for both when either is unknown."""
    landed = _landed(spark, tables_dir)
    rows = landed.fs_entries.filter(F.col("uid").isNotNull() & F.col("gid").isNotNull())
    return owners.resolve_owners(rows, landed.accounts, landed.account_groups).select(
        "scan_id", "path", "uid", "gid", "owner", "group"
    )


def resolve_owners_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner names of raw rows; rows of unknown users are dropped."""
    landed = _landed(spark, tables_dir)
    rows = landed.fs_entries.filter(F.col("uid").isNotNull())
    return owners.resolve_owners_strict(rows, landed.accounts).select("scan_id", "path", "uid", "owner")


def ingest_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, de-duplicated raw rows; the rest are quarantined with a reason."""
    landed = _landed(spark, tables_dir)
    clean, quarantine = inventory.ingest_listing(landed.fs_entries, landed.scan_runs)
    base = work_path(spark, "ingest")
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    clean.write.mode("overwrite").parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/clean")


def symlink_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every run resolved through chains of links."""
    landed = _landed(spark, tables_dir)
    listed = listed_entries(landed.fs_entries, landed.scan_runs)
    return resolve_symlinks(listed).select("scan_id", "path", "final_path", "status", "hops")


def union_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's configured roots merged, without repeats or nested roots."""
    return roots.union_roots(read_landed(spark, tables_dir, "scan_runs"))


def scan_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roots of completed runs that no listed row reached."""
    landed = _landed(spark, tables_dir)
    return roots.scan_coverage(landed.scan_runs, landed.fs_entries)


# --- snapshot reports -------------------------------------------------------


def count_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per extension in each snapshot."""
    return reports.count_by_extension(_snapshot(spark, tables_dir))


def usage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per owner in each snapshot."""
    return reports.usage_by_owner(_snapshot(spark, tables_dir))


def usage_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per group in each snapshot."""
    return reports.usage_by_group(_snapshot(spark, tables_dir))


def daily_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts, files and bytes per scan date across the fleet."""
    return reports.daily_scans(_snapshot(spark, tables_dir))


def host_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's files, bytes, largest file and owners per scan date."""
    return reports.host_usage(_snapshot(spark, tables_dir))


def storage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes below every directory subtree of each snapshot."""
    return reports.storage_usage(_snapshot(spark, tables_dir))


def top_largest_files(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k largest files of each snapshot, ties broken by path."""
    return reports.top_largest_files(_snapshot(spark, tables_dir), k)


def top_files_per_owner(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each owner's k largest files in each snapshot."""
    return reports.top_files_per_owner(_snapshot(spark, tables_dir), k)


def small_file_hotspots(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Directories holding the most files directly, per snapshot."""
    return reports.small_file_hotspots(_snapshot(spark, tables_dir), k)


def extension_owner_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes by owner and extension with subtotals, per scan date."""
    return reports.extension_owner_cube(_snapshot(spark, tables_dir))


def size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per power-of-two size bucket in each snapshot."""
    return reports.size_histogram(_snapshot(spark, tables_dir))


def large_files(spark: SparkSession, tables_dir: str, threshold_bytes: int = reports.GIB) -> DataFrame:
    """Snapshot rows at or above the size threshold."""
    return reports.large_files(_snapshot(spark, tables_dir), threshold_bytes)


def filter_inventory(
    spark: SparkSession,
    tables_dir: str,
    owners: list[str] | None = None,
    extensions: list[str] | None = None,
    directory: str | None = None,
    from_date: dt.date | str | None = None,
    to_date: dt.date | str | None = None,
) -> DataFrame:
    """Snapshot rows meeting every given owner, extension, directory and date
    condition; only the runs within the dates are read."""
    landed = _landed(spark, tables_dir)
    runs = reports.within_dates(effective_runs(landed.scan_runs), from_date, to_date)
    return reports.filter_inventory(snapshot_parts(landed, runs=runs).rows, owners, extensions, directory)


def stale_files(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Per owner, files not modified for a long time before their scan."""
    landed = _landed(spark, tables_dir)
    snap = snapshot_rows(landed, with_hashes=False)
    return reports.stale_files(snap, effective_runs(landed.scan_runs), days)


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile size per snapshot."""
    return reports.approx_size_quantiles(_snapshot(spark, tables_dir))


def growth_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's stored bytes per scan date and the change since the previous date."""
    return trends.growth_by_owner(_snapshot(spark, tables_dir))


def capacity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line fit of each host's daily totals and its value 30 days on."""
    return trends.capacity_forecast(_snapshot(spark, tables_dir))


def growth_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-days whose change departs sharply from the host's other changes."""
    return trends.growth_anomalies(_snapshot(spark, tables_dir))


def fastest_growing_directories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each host's subtrees that grew most between its first and last scans."""
    return trends.fastest_growing_directories(_snapshot(spark, tables_dir), k)


def object_store_inventory(
    spark: SparkSession, tables_dir: str, prefixes: list[tuple[str, str]] | None = None, scan_date: dt.date | None = None
) -> DataFrame:
    """Inventory rows of the objects under ``(bucket, prefix)`` pairs, by default all.

    Without a ``scan_date``, the report's day is that of its latest object.
    """
    listing = spark.read.schema(OBJECT_LISTING_DDL).parquet(f"{tables_dir}/object_listing.parquet")
    if prefixes is None:
        roots = listing.select("bucket", F.lit("").alias("prefix")).distinct()
    else:
        roots = spark.createDataFrame(prefixes, "bucket string, prefix string")
    if scan_date is None:
        latest = listing.agg(F.max(F.unix_micros("last_modified"))).first()[0] or 0
        scan_date = dt.date(1970, 1, 1) + dt.timedelta(microseconds=latest)
    return object_inventory(listing, roots, scan_date)


# --- scan health and changes -----------------------------------------------


def scan_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's rows, repeats, errors, stragglers, duration and effectiveness."""
    landed = _landed(spark, tables_dir)
    return health.scan_health(landed.scan_runs, landed.fs_entries)


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable entries per host, day and error, across all runs."""
    landed = _landed(spark, tables_dir)
    return health.reject_report(landed.scan_runs, landed.fs_entries)


def approx_distinct_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paths per host and day, all runs included."""
    landed = _landed(spark, tables_dir)
    return health.approx_distinct_paths(landed.scan_runs, landed.fs_entries)


def unknown_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and group ids in use that the directories do not know."""
    landed = _landed(spark, tables_dir)
    _, entries = effective_entries(landed)
    return health.unknown_ids(entries, landed.accounts, landed.account_groups)


def permission_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular files that are world-writable, setuid, setgid or have no permission bits."""
    _, entries = _entries(spark, tables_dir)
    return health.permission_audit(entries)


def exposed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that any local user can change or replace, given all directories above them."""
    landed = _landed(spark, tables_dir)
    return exposure.exposed_files(materialize(listed_entries(landed.fs_entries, effective_runs(landed.scan_runs))))


def block_dedup_savings(spark: SparkSession, tables_dir: str, block_bytes: int = 4096) -> DataFrame:
    """Bytes that block-level deduplication would save per host and across the fleet."""
    landed = _landed(spark, tables_dir)
    return blocks.dedup_savings(blocks.latest_contents(landed.file_blobs, landed.scan_runs), block_bytes)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths added, removed or changed between a host's consecutive scans."""
    runs, entries = _entries(spark, tables_dir)
    return changes.snapshot_diff(entries, runs)


def permission_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths whose mode bits or owning ids changed between consecutive scans."""
    runs, entries = _entries(spark, tables_dir)
    return changes.permission_changes(entries, runs)


def new_large_files(spark: SparkSession, tables_dir: str, threshold_bytes: int = changes.GIB) -> DataFrame:
    """Files that became large since the previous scan: new or grown past the threshold."""
    runs, entries = _entries(spark, tables_dir)
    return changes.new_large_files(entries, runs, threshold_bytes)


def migration_diff(
    spark: SparkSession, tables_dir: str, source_host: str | None = None, target_host: str | None = None
) -> DataFrame:
    """Files missing, extra or of another size on the target host.

    A host that is not given is the first other one in code point order.
    """
    landed = _landed(spark, tables_dir)
    runs = effective_runs(landed.scan_runs)
    if source_host is None or target_host is None:
        hosts = [r["host"] for r in runs.select("host").distinct().orderBy("host").limit(3).collect()]
        source_host = source_host or next((h for h in hosts if h != target_host), None)
        target_host = target_host or next((h for h in hosts if h != source_host), None)
    runs, entries = effective_entries(landed, runs.filter(F.col("host").isin(source_host, target_host)))
    return changes.migration_diff(entries, runs, source_host, target_host)


# --- writing jobs -----------------------------------------------------------


def snapshot_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the snapshot table and its reject table; return the table read back."""
    base = work_path(spark, "snapshots")
    table_path = table_path or f"{base}/inventory"
    jobs.run_snapshot_job(spark, _landed(spark, tables_dir), table_path, f"{base}/rejects")
    return jobs.read_snapshot_table(spark, table_path)


def read_snapshots(
    spark: SparkSession, tables_dir: str, from_date=None, to_date=None, latest: bool = False
) -> DataFrame:
    """Write the snapshot table, then read it back with the given range."""
    base = work_path(spark, "snapshots")
    jobs.run_snapshot_job(spark, _landed(spark, tables_dir), f"{base}/inventory", f"{base}/rejects")
    return snapshots.read_snapshots(spark, f"{base}/inventory", SNAPSHOT_DDL, from_date, to_date, latest).select(
        *SNAPSHOT_COLUMNS
    )


def write_snapshot(spark: SparkSession, tables_dir: str, scan_date: str | None = None) -> DataFrame:
    """Rewrite one date (default: the latest) of a stored snapshot table from
    freshly computed rows; return the whole table read back."""
    landed = _landed(spark, tables_dir)
    base = work_path(spark, "snapshots")
    table = f"{base}/inventory"
    jobs.run_snapshot_job(spark, landed, table, f"{base}/rejects")
    if scan_date is None:
        day_value = jobs.read_snapshot_table(spark, table).agg(F.max("scan_date")).first()[0]
    else:
        day_value = dt.date.fromisoformat(scan_date)
    runs = effective_runs(landed.scan_runs).filter(F.col("scan_date") == F.lit(day_value))
    snapshots.write_snapshot(materialize(snapshot_parts(landed, runs=runs).rows), table, dates=[day_value])
    return jobs.read_snapshot_table(spark, table)


def publish_job(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "file_metadata") -> DataFrame:
    """Backup plus serving table of each host's latest scan; returns the
    serving table read back. Without a URL an in-process Derby database is
    used (only this JVM can see it)."""
    url = url or f"jdbc:derby:memory:storlens_{uuid.uuid4().hex[:8]};create=true"
    run_id = uuid.uuid4().hex[:12]
    return jobs.run_publish_job(
        spark, _landed(spark, tables_dir), work_path(spark, "backups"), run_id, url, table, {}
    )


def write_backup(spark: SparkSession, tables_dir: str, run_id: str = "20260910_020000") -> DataFrame:
    """Write the published rows as the backup of ``run_id``; return it read back."""
    base = work_path(spark, "backups")
    snapshots.write_backup(jobs.publish_rows(_landed(spark, tables_dir)), base, run_id)
    return snapshots.read_backup(spark, base, run_id, jobs.COMPACT_DDL)


def write_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "file_metadata") -> DataFrame:
    """Replace a serving table with the published rows; return it read back."""
    url = url or f"jdbc:derby:memory:storlens_{uuid.uuid4().hex[:8]};create=true"
    rows = materialize(jobs.publish_rows(_landed(spark, tables_dir)))
    jdbc.write_jdbc(rows, url, table, {})
    return jdbc.read_balanced(spark, url, table, rows, "size_bytes", {})


def read_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "file_metadata") -> DataFrame:
    """Serving table read back in parallel, partitioned on ``size_bytes`` with
    deliberately narrow bounds (rows outside them are still read once)."""
    url = url or f"jdbc:derby:memory:storlens_{uuid.uuid4().hex[:8]};create=true"
    jdbc.write_jdbc(jobs.publish_rows(_landed(spark, tables_dir)), url, table, {})
    return jdbc.read_jdbc(spark, url, table, {}, column="size_bytes", lower_bound=1024, upper_bound=1 << 20, num_partitions=4)


def upsert_current_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current per-host inventory after merging every effective scan in order."""
    return jobs.run_upsert_job(spark, _landed(spark, tables_dir), work_path(spark, "current"))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every report table from the stored snapshots; returns one row
    per report table with its row count."""
    from .plans.dashboard import refresh_dashboard

    base = work_path(spark, "dashboard")
    table = f"{base}/inventory"
    landed = _landed(spark, tables_dir)
    jobs.run_snapshot_job(spark, landed, table, f"{base}/rejects")
    return refresh_dashboard(spark, table, f"{base}/reports", effective_runs(landed.scan_runs))


def snapshot_restart(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Resume the snapshot job over a table that a stopped run left behind.

    Without a ``table_path``, the job first writes every second scan date, as
    if it had been stopped then. The start that follows computes only the
    dates that are missing or whose input changed; returns the table read back.
    """
    base = work_path(spark, "snapshots")
    table, rejects = table_path or f"{base}/inventory", f"{table_path or base}/_rejects"
    landed = _landed(spark, tables_dir)
    if table_path is None:
        dates = sorted(r["scan_date"] for r in landed.scan_runs.select("scan_date").distinct().collect())
        jobs.run_snapshot_job(spark, landed, table, rejects, dates[::2])
    jobs.run_snapshot_job(spark, landed, table, rejects)
    return jobs.read_snapshot_table(spark, table)


# --- copies, archives and transfers of the latest inventory -------------------


def backup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's files with the state of their copies in the object store."""
    objects = spark.read.schema(OBJECT_LISTING_DDL).parquet(f"{tables_dir}/object_listing.parquet")
    return transfers.backup_coverage(transfers.latest_files(_landed(spark, tables_dir)), objects)


def archive_plan(spark: SparkSession, tables_dir: str, share_percent: int = 20) -> DataFrame:
    """Each host's longest-unmodified files that free a share of its bytes if archived."""
    return transfers.archive_plan(materialize(transfers.latest_files(_landed(spark, tables_dir))), share_percent)


def migration_batches(spark: SparkSession, tables_dir: str, max_bytes: int = 1 << 30, lists_path: str | None = None) -> DataFrame:
    """Each host's files in transfer batches; their lists are written below ``lists_path``."""
    batches = materialize(transfers.migration_batches(transfers.latest_files(_landed(spark, tables_dir)), max_bytes))
    transfers.write_batches(batches, lists_path or work_path(spark, "transfer-lists"))
    return batches


def inventory_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Extend the stored history of all paths by every scan that it lacks; returns it."""
    return history.extend_history(spark, _landed(spark, tables_dir), table_path or work_path(spark, "history"))
