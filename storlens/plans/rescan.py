"""Digests of a whole tree, read again only where files changed.

Hashing reads every byte, a walk only reads directories. The digests of a tree
are therefore kept in a table with the size and modification time that each
file had, and the next scan reads only files for which these differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources import snapshots, tree

DIGESTS_DDL = "path string, size_bytes bigint, mtime timestamp, full_hash string, tree string"


def rescan_changed_files(spark: SparkSession, roots: list[str], table_path: str, name: str = "default") -> DataFrame:
    """Regular files below ``roots``: path, size_bytes, mtime, full_hash and reused.

    ``reused`` says that the recorded digest was taken over because path, size
    and modification time are those of the record; the file was not read. A
    file that can't be read, or changes while it is, has no digest and is read
    again next time.

    The table at ``table_path`` can hold several trees, told apart by ``name``.
    The tree's records are replaced in one step, without files that vanished;
    after a stop, the former ones still stand.
    """
    listed = tree.scan_files(spark, roots).filter(F.col("kind") == "file").select("path", "size_bytes", "mtime")
    recorded = snapshots.read_or_empty(spark, table_path, DIGESTS_DDL).filter((F.col("tree") == name) & F.col("full_hash").isNotNull())
    files = materialize(listed.join(recorded.drop("tree"), ["path", "size_bytes", "mtime"], "left"))
    changed = files.filter(F.col("full_hash").isNull()).drop("full_hash")
    read = changed.join(tree.hash_paths(changed, full=True).select("path", "full_hash"), "path", "left")
    held = files.filter(F.col("full_hash").isNotNull()).withColumn("reused", F.lit(True))
    result = materialize(held.unionByName(read.withColumn("reused", F.lit(False))))
    snapshots.replace_partitions(result.drop("reused").withColumn("tree", F.lit(name)), table_path, "tree", [name])
    return result
