"""Scanner and listing health: run summaries, rejects, unknown ids, risky
permissions and approximate path counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.modes import (
    PERMISSION_BITS,
    SETGID_BIT,
    SETUID_BIT,
    SPECIAL_AND_PERMISSION_BITS,
    WORLD_WRITABLE_BIT,
    has_bit,
    octal_mode,
)
from ..operators.scans import mark_effective


def scan_health(scan_runs: DataFrame, fs_entries: DataFrame) -> DataFrame:
    """One row per run: rows landed, distinct paths, errors, stragglers
    (listed after the run finished), duration and whether it is effective."""
    runs = mark_effective(scan_runs)
    finish = runs.select("scan_id", "finished_at")
    rows = fs_entries.join(finish, "scan_id")
    per_run = rows.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("path").alias("distinct_paths"),
        F.count("error").alias("error_rows"),
        F.count_if(F.col("finished_at").isNotNull() & (F.col("listed_at") > F.col("finished_at"))).alias(
            "late_rows"
        ),
    )
    duration = F.floor(
        (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000)
    ).cast("bigint")
    out = runs.join(per_run, "scan_id", "left")
    return out.select(
        "scan_id",
        "host",
        "scan_date",
        "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("landed_rows", "distinct_paths", "error_rows", "late_rows")],
        duration.alias("duration_seconds"),
        "is_effective",
    )


def reject_report(scan_runs: DataFrame, fs_entries: DataFrame) -> DataFrame:
    """Rows that could not be stat'ed, per host, day and exact error text."""
    bad = fs_entries.filter(F.col("error").isNotNull()).join(
        scan_runs.select("scan_id", "host", "scan_date"), "scan_id"
    )
    return bad.groupBy("host", "scan_date", "error").agg(
        F.count_distinct("path").alias("reject_paths"), F.count(F.lit(1)).alias("reject_rows")
    )


def unknown_ids(entries: DataFrame, accounts: DataFrame, account_groups: DataFrame) -> DataFrame:
    """User and group ids in use that the directories do not know.

    Entries are first combined per (snapshot, id), then anti-joined to the
    directory, so the join sees one row per id in use, not one per file.
    """
    def side(kind: str, col: str, directory: DataFrame, dir_col: str) -> DataFrame:
        used = entries.filter(F.col(col).isNotNull()).groupBy("host", "scan_date", F.col(col).alias("id")).agg(
            F.count(F.lit(1)).alias("entry_count"), F.sum("size_bytes").cast("bigint").alias("total_bytes")
        )
        known = directory.select(F.col(dir_col).alias("id"))
        return used.join(known, "id", "left_anti").select(
            "host", "scan_date", F.lit(kind).alias("id_kind"), "id", "entry_count", "total_bytes"
        )

    return side("uid", "uid", accounts, "uid").unionByName(side("gid", "gid", account_groups, "gid"))


def permission_audit(entries: DataFrame) -> DataFrame:
    """Regular files that are world-writable, setuid, setgid or have no
    permission bits at all, with the full mode."""
    files = entries.filter(F.col("kind") == "file")
    flagged = files.select(
        "host",
        "scan_date",
        "path",
        "uid",
        octal_mode("st_mode", SPECIAL_AND_PERMISSION_BITS).alias("mode"),
        has_bit("st_mode", WORLD_WRITABLE_BIT).alias("world_writable"),
        has_bit("st_mode", SETUID_BIT).alias("setuid"),
        has_bit("st_mode", SETGID_BIT).alias("setgid"),
        (F.col("st_mode").bitwiseAND(F.lit(PERMISSION_BITS)) == 0).alias("no_access"),
    )
    return flagged.filter(F.col("world_writable") | F.col("setuid") | F.col("setgid") | F.col("no_access"))


def approx_distinct_paths(scan_runs: DataFrame, fs_entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paths per host and day, all runs.

    With ``rsd`` 0.01 the relative standard error is 1%, so an estimate off
    by 5% is a five-sigma event.
    """
    rows = fs_entries.select("scan_id", "path").join(scan_runs.select("scan_id", "host", "scan_date"), "scan_id")
    return rows.groupBy("host", "scan_date").agg(
        F.approx_count_distinct("path", rsd).cast("double").alias("est_distinct_paths")
    )
