"""Files that any local user can change or replace.

A file's own permissions don't decide this alone: a directory above it that
others can't enter protects everything below. Every directory is judged once:
only directories that hold an exposed-looking file are expanded into those
above them, and these are compared with the few that are closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.modes import has_bit
from ..functions.paths import ancestors, parent_path

OTHERS_ENTER, OTHERS_WRITE, STICKY = 0o1, 0o2, 0o1000


def _bit(mask: int) -> Column:
    return F.coalesce(has_bit("st_mode", mask), F.lit(False))


def exposed_files(listed: DataFrame) -> DataFrame:
    """Regular files that others can write, or replace through their directory.

    ``listed`` has one row per path of each scan, directories included.
    Directories that weren't listed, or have no mode, count as open to enter,
    but not as writable. ``can_replace`` needs a directory that others can
    write and that isn't sticky.
    """
    dirs = listed.filter(F.col("kind") == "dir")
    closed = dirs.filter(F.col("st_mode").isNotNull() & ~_bit(OTHERS_ENTER)).select("scan_id", F.col("path").alias("above"))
    shared = dirs.filter(_bit(OTHERS_WRITE) & ~_bit(STICKY)).select("scan_id", F.col("path").alias("parent"), F.lit(True).alias("shared"))
    files = listed.filter(F.col("kind") == "file").select(
        "host", "scan_date", "scan_id", "path", "uid", parent_path("path").alias("parent"), _bit(OTHERS_WRITE).alias("can_write")
    )
    found = files.join(shared, ["scan_id", "parent"], "left").withColumn("can_replace", F.coalesce("shared", F.lit(False)))
    found = found.filter("can_write or can_replace")
    parents = found.groupBy("scan_id", "parent").agg(F.first("path").alias("path"))
    barred = parents.withColumn("above", F.explode(ancestors("path"))).join(closed, ["scan_id", "above"], "left_semi")
    return found.join(barred, ["scan_id", "parent"], "left_anti").select("host", "scan_date", "path", "uid", "can_write", "can_replace")
