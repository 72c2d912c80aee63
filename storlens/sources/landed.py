"""Declared schemas and readers for the landed tables.

The scanners of each host land raw rows into a handful of tables. They are
always read with the schemas below, never inferred, so that an empty or
oddly typed file cannot change the column types of a job.

* ``scan_runs``      one row per scanner run (host, day, roots, status, settings)
* ``fs_entries``     raw stat rows, one per listed name (the largest table)
* ``file_blobs``     bytes read from some regular files for hashing
* ``fs_events``      change events from the per-host watchers
* ``accounts``       user directory (uid -> user_name)
* ``account_groups`` group directory (gid -> group_name)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCAN_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.LongType(), False),
        T.StructField("host", T.StringType(), False),
        T.StructField("scan_date", T.DateType(), False),
        T.StructField("roots", T.ArrayType(T.StringType()), False),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("min_hash_bytes", T.IntegerType(), False),
        T.StructField("sample_bytes", T.IntegerType(), False),
    ]
)

FS_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.LongType(), False),
        T.StructField("scan_root", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("kind", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("mtime", T.TimestampType(), True),
        T.StructField("uid", T.LongType(), True),
        T.StructField("gid", T.LongType(), True),
        T.StructField("st_mode", T.IntegerType(), True),
        T.StructField("link_target", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("listed_at", T.TimestampType(), False),
    ]
)

FILE_BLOBS_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("content", T.BinaryType(), True),
        T.StructField("read_error", T.StringType(), True),
    ]
)

FS_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("host", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("dest_path", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("mtime", T.TimestampType(), True),
        T.StructField("uid", T.LongType(), True),
        T.StructField("gid", T.LongType(), True),
        T.StructField("st_mode", T.IntegerType(), True),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType(), False),
        T.StructField("user_name", T.StringType(), False),
    ]
)

ACCOUNT_GROUPS_SCHEMA = T.StructType(
    [
        T.StructField("gid", T.LongType(), False),
        T.StructField("group_name", T.StringType(), False),
    ]
)

SCHEMAS = {
    "scan_runs": SCAN_RUNS_SCHEMA,
    "fs_entries": FS_ENTRIES_SCHEMA,
    "file_blobs": FILE_BLOBS_SCHEMA,
    "fs_events": FS_EVENTS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "account_groups": ACCOUNT_GROUPS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Landed:
    """The landed tables of one folder, each read with its declared schema.

    With ``folder``, jobs can tell from the files' sizes and times what they
    have read before.
    """

    scan_runs: DataFrame
    fs_entries: DataFrame
    file_blobs: DataFrame
    accounts: DataFrame
    account_groups: DataFrame
    folder: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Landed":
        return cls(
            scan_runs=read_landed(spark, tables_dir, "scan_runs"),
            fs_entries=read_landed(spark, tables_dir, "fs_entries"),
            file_blobs=read_landed(spark, tables_dir, "file_blobs"),
            accounts=read_landed(spark, tables_dir, "accounts"),
            account_groups=read_landed(spark, tables_dir, "account_groups"),
            folder=tables_dir,
        )
