"""The snapshot plan: landed raw stat rows to the full, hashed file inventory.

For each host and scan date, the effective scan's rows with no error become
one inventory row per path (files, links and other non-directory entries;
links that resolve to a directory are left out, as a walk would not list
them). Each row gets owner and group names, octal mode, extension, depth
below its nearest root, parent directory, and for regular files the sampled
hash and, for duplicate candidates, the full content digest.

The plan is declared once and Catalyst prunes what a report does not use;
reports that need no hashes call :func:`snapshot_rows` with
``with_hashes=False`` so the blob table is never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.modes import octal_mode
from ..functions.paths import file_extension, parent_path, path_depth
from ..operators.duplicates import (
    attach_full_hashes,
    blob_fingerprints,
    mark_candidates,
    with_partial_hashes,
)
from ..operators.owners import resolve_owners
from ..operators.scans import SNAPSHOT_KINDS, effective_runs, listed_entries
from ..operators.symlinks import resolve_symlinks
from ..session import materialize
from ..sources.landed import Landed

SNAPSHOT_COLUMNS = [
    "host",
    "scan_date",
    "path",
    "is_dir",
    "size_bytes",
    "mtime",
    "owner",
    "group",
    "mode",
    "extension",
    "depth",
    "parent_path",
    "partial_hash",
    "full_hash",
]

SNAPSHOT_DDL = (
    "host string, scan_date date, path string, is_dir boolean, size_bytes bigint, "
    "mtime timestamp, owner string, `group` string, mode string, extension string, "
    "depth bigint, parent_path string, partial_hash string, full_hash string"
)


@dataclass(frozen=True)
class SnapshotParts:
    """Intermediate frames of the snapshot plan, for jobs that need more than
    the final rows (the reject table, the hashed file rows, the runs)."""

    runs: DataFrame
    entries: DataFrame
    hashed_files: DataFrame | None
    rows: DataFrame


def effective_entries(landed: Landed, runs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Effective runs and their snapshot entries: one row per path, no errors,
    no directories, links to directories left out.

    Returns ``(runs, entries)``; entries keep the raw stat columns plus
    ``host``, ``scan_date`` and ``scan_id``.
    """
    runs = effective_runs(landed.scan_runs) if runs is None else runs
    # the collapse is the heaviest shuffle of the plan; run it once and reuse it
    listed = materialize(listed_entries(landed.fs_entries, runs))
    links = resolve_symlinks(listed)
    to_dirs = links.filter(F.col("status") == "dir").select("scan_id", "path")
    entries = listed.filter(F.col("kind").isin(SNAPSHOT_KINDS)).join(
        to_dirs, ["scan_id", "path"], "left_anti"
    )
    return runs, entries


def hash_entries(
    entries: DataFrame, runs: DataFrame, file_blobs: DataFrame, digests: bool = True, mark_all: bool = True
) -> DataFrame:
    """All entries with ``partial_hash``, ``is_candidate``, ``full_hash`` and
    ``content_bytes`` following the duplicate funnel; only regular files
    get hashes, links and other entries keep nulls (a link is never hashed).

    The entries meet the (much smaller) blob fingerprints once, and the
    candidate groups once; no second join of the entries with themselves.
    Without ``mark_all``, only entries whose content was read meet the groups:
    the hashes are the same, and ``is_candidate`` is null for the others.
    """
    settings = runs.select("scan_id", "min_hash_bytes", "sample_bytes")
    blobs = file_blobs.join(settings.select("scan_id", "sample_bytes"), "scan_id")
    fingerprints = blob_fingerprints(blobs, F.col("sample_bytes"), digests)
    with_settings = entries.join(settings.select("scan_id", "min_hash_bytes"), "scan_id")
    sampled = with_partial_hashes(with_settings, fingerprints).withColumn(
        "partial_hash", F.when(F.col("kind") == "file", F.col("partial_hash"))
    )
    marked = mark_candidates(sampled, only=F.col("kind") == "file", asked=None if mark_all else F.col("_digest").isNotNull())
    return attach_full_hashes(marked)


def hash_files(entries: DataFrame, runs: DataFrame, file_blobs: DataFrame, digests: bool = True) -> DataFrame:
    """Regular files of the entries with ``partial_hash``, ``is_candidate`` and
    ``full_hash`` (plus ``content_bytes``) following the duplicate funnel.
    Without ``digests`` the funnel stops before the full hash, which is null."""
    return hash_entries(entries.filter(F.col("kind") == "file"), runs, file_blobs, digests)


def snapshot_parts(landed: Landed, with_hashes: bool = True, runs: DataFrame | None = None) -> SnapshotParts:
    runs, entries = effective_entries(landed, runs)
    base = entries
    hashed = None
    if with_hashes:
        base = hash_entries(entries, runs, landed.file_blobs, mark_all=False)
        hashed = base.filter(F.col("kind") == "file")
    else:
        base = base.withColumn("partial_hash", F.lit(None).cast("string")).withColumn(
            "full_hash", F.lit(None).cast("string")
        )
    named = resolve_owners(base, landed.accounts, landed.account_groups)
    rows = named.select(
        "host",
        "scan_date",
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
    return SnapshotParts(runs=runs, entries=entries, hashed_files=hashed, rows=rows)


def snapshot_rows(landed: Landed, with_hashes: bool = True) -> DataFrame:
    """The full inventory rows of every effective scan (not written)."""
    return snapshot_parts(landed, with_hashes).rows


def reject_rows(fs_entries: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Distinct rows that could not be stat'ed, with their error.

    With ``runs`` given, only rows of those runs, labelled with host and date.
    """
    bad = fs_entries.filter(F.col("error").isNotNull()).select(
        "scan_id", "scan_root", "path", "error"
    )
    if runs is not None:
        bad = bad.join(runs.select("scan_id", "host", "scan_date"), "scan_id")
    return bad.distinct()
