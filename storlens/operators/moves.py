"""Files that moved between two scans, recognised by their content.

A file gone from one path and one new at another are paired if their contents
are equal. With several such files the pairing is by rank in path order, first
among equal names, then among the rest, so that each file has at most one
partner and every run finds the same pairs. Ranks come from a sort by range,
so even a content that a third of all files share is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import file_name
from ..session import materialize
from .ordering import number_in_groups


def _pair(removed: DataFrame, added: DataFrame, group: list[str]) -> DataFrame:
    """The n-th removed and the n-th added file of each group."""
    old = number_in_groups(removed.withColumnRenamed("path", "old_path"), group, ["old_path"])
    new = number_in_groups(added.withColumnRenamed("path", "new_path"), group, ["new_path"]).select(*group, "nth", "new_path")
    return materialize(old.join(new, [*group, "nth"]).select("scan_id", "old_path", "new_path", "size_bytes"))


def _left_over(files: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    return files.join(pairs.select("scan_id", F.col(side).alias("path")), ["scan_id", "path"], "left_anti")


def moved_files(old: DataFrame, new: DataFrame) -> DataFrame:
    """Files that changed their path between two scans, and those removed or added for good.

    Both inputs have ``scan_id, path, size_bytes, full_hash``, one row per path.
    Files at the same path in both are left out. Empty files never pair.
    """
    key = ["scan_id", "path"]
    removed = materialize(old.join(new.select(*key), key, "left_anti").withColumn("name", file_name("path")))
    added = materialize(new.join(old.select(*key), key, "left_anti").withColumn("name", file_name("path")))
    held = lambda files: files.filter(F.col("size_bytes") > 0)
    same_name = _pair(held(removed), held(added), ["scan_id", "full_hash", "name"])
    rest = _pair(held(_left_over(removed, same_name, "old_path")), held(_left_over(added, same_name, "new_path")), ["scan_id", "full_hash"])
    pairs = same_name.unionByName(rest)
    none = F.lit(None).cast("string")
    gone = _left_over(removed, pairs, "old_path").select("scan_id", F.lit("removed").alias("status"), F.col("path").alias("old_path"), none.alias("new_path"), "size_bytes")
    came = _left_over(added, pairs, "new_path").select("scan_id", F.lit("added").alias("status"), none.alias("old_path"), F.col("path").alias("new_path"), "size_bytes")
    return pairs.withColumn("status", F.lit("moved")).select(gone.columns).unionByName(gone).unionByName(came)
