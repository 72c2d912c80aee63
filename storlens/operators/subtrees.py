"""Whole directories that are copies of one another.

Each file adds two hashes of its path below a directory and its content to the
sums of that directory, for every directory above it. Equal sums, file counts
and sizes mean equal trees. Sums don't depend on order and are combined in each
task before the shuffle, so a directory of any size is one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import ancestors, parent_path
from ..session import materialize

CONTENT = ["sum_a", "sum_b", "file_count", "total_bytes"]


def directory_contents(files: DataFrame) -> DataFrame:
    """Per directory above any of ``files`` (``path, full_hash, size_bytes``): what tells its tree from others."""
    below = files.withColumn("dir_path", F.explode(ancestors("path")))
    cut = F.when(F.col("dir_path") == "/", 0).otherwise(F.length("dir_path"))
    relative = F.substring("path", cut + 1, F.length("path"))
    hashes = [F.xxhash64(F.lit(seed), relative, "full_hash").cast("decimal(20,0)") for seed in (1, 2)]
    return below.groupBy("dir_path").agg(
        F.sum(hashes[0]).alias("sum_a"), F.sum(hashes[1]).alias("sum_b"), F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )


def duplicate_subtrees(files: DataFrame) -> DataFrame:
    """Directories with an equal one elsewhere, each reported only at the top of the copied tree."""
    dirs = materialize(directory_contents(files))
    twins = dirs.groupBy(*CONTENT).agg(F.count("*").alias("dirs"), F.min("dir_path").alias("first_path")).filter("dirs > 1")
    copied = materialize(dirs.join(twins, CONTENT).select("dir_path", "first_path", "file_count", "total_bytes"))
    above = copied.select(F.col("dir_path").alias("parent"))
    parent = F.when(F.col("dir_path") != "/", parent_path("dir_path"))
    return copied.withColumn("parent", parent).join(above, "parent", "left_anti").drop("parent")
