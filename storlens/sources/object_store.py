"""Object-store buckets as file inventories.

Object stores have no directories, owners or modes, and listing a large
bucket prefix by prefix from one machine is slow. The scalable input is the
bucket's inventory report (a periodic Parquet or CSV listing of every
object that the store itself writes), read as a table: one row per object
with ``bucket``, ``key``, ``size_bytes`` and ``last_modified`` (and
optionally ``owner``). This module turns such a listing into the same full
inventory rows as a directory scan, so every report works on buckets too.

Keys become paths ``/<bucket>/<key>``; the configured prefixes play the part
of scan roots, the longest one giving the depth. Object stores give '/' no
meaning, so a prefix selects every key that starts with its text:
``logs/2026`` also selects ``logs/2026-01/x``. Empty objects whose key ends in
'/' are folder placeholders and are left out; reports may repeat rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import file_extension, parent_path, part_count
from ..plans.snapshot import SNAPSHOT_COLUMNS

OBJECT_LISTING_DDL = "bucket string, key string, size_bytes bigint, last_modified timestamp, owner string"


def object_paths(listing: DataFrame) -> DataFrame:
    """Each object once with its path; folder placeholders dropped."""
    placeholder = F.col("key").endswith("/") & (F.col("size_bytes") == 0)
    return listing.filter(~placeholder).dropDuplicates(["bucket", "key"]).withColumn(
        "path", F.concat(F.lit("/"), F.col("bucket"), F.lit("/"), F.col("key"))
    )


def object_inventory(
    listing: DataFrame,
    prefixes: DataFrame,
    scan_date: dt.date,
    host: str = "object-store",
) -> DataFrame:
    """Full inventory rows of the objects under the given prefixes.

    ``prefixes`` holds ``bucket, prefix`` ('' for a whole bucket). Each object
    is kept once, under its longest matching prefix, found with an equi-join
    on the beginnings of its key that are as long as some prefix. Keys have at
    most 1,024 bytes, so there are few such lengths.
    """
    lengths = [r[0] for r in prefixes.select(F.length("prefix")).distinct().collect()]
    starts = F.filter(F.lit(lengths or [0]), lambda n: n <= F.length("key"))
    known = prefixes.select("bucket", F.col("prefix").alias("start")).distinct()
    candidates = object_paths(listing).withColumn("n", F.explode(starts)).withColumn("start", F.expr("substring(key, 1, n)"))
    columns = ["key", "path", "size_bytes", "last_modified", "owner"]
    nearest = candidates.join(known, ["bucket", "start"]).groupBy("bucket", "key").agg(F.max(F.struct("n", *columns[1:])).alias("o"))
    rows = nearest.select("key", "o.*")
    owner = F.coalesce(F.col("owner"), F.lit(""))
    rows = rows.select(
        F.lit(host).alias("host"),
        F.lit(scan_date).alias("scan_date"),
        "path",
        F.lit(False).alias("is_dir"),
        "size_bytes",
        F.col("last_modified").alias("mtime"),
        owner.alias("owner"),
        F.lit("").alias("group"),
        F.lit("0o0").alias("mode"),
        file_extension("path").alias("extension"),
        part_count(F.expr("substring(key, n + 1)")).cast("bigint").alias("depth"),
        parent_path("path").alias("parent_path"),
        F.lit(None).cast("string").alias("partial_hash"),
        F.lit(None).cast("string").alias("full_hash"),
    )
    return rows.select(*SNAPSHOT_COLUMNS)
