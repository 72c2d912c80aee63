"""What block-level deduplication of file contents would save.

Contents are cut and hashed where they are read; only a digest, a second hash
and the length of each block are shuffled. Repeated blocks are first counted
in each task, so a block that every file holds stays one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = ["digest", "check", "block_length"]


def file_blocks(files: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Digest, second hash and length of each block of ``content``; the last block of a file may be shorter."""
    starts = F.sequence(F.lit(1), F.length("content"), F.lit(block_bytes))
    cut = F.when(F.length("content") > 0, F.transform(starts, lambda at: F.substring("content", at, F.lit(block_bytes))))
    blocks = F.transform(cut, lambda b: F.struct(F.sha2(b, 256).alias("digest"), F.xxhash64(b).alias("check"), F.length(b).alias("block_length")))
    return files.select("host", F.explode(blocks).alias("b")).select("host", "b.*")


def dedup_savings(files: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Bytes saved if each different block were stored once: per host, and across all hosts.

    ``files`` has ``host`` and ``content``, one row per file. Blocks are equal if
    SHA-256, a second independent hash and the length all agree.
    """
    lengths = F.length("content").cast("bigint")
    sizes = files.groupBy("host").agg(F.count("*").alias("file_count"), F.sum(lengths).alias("total_bytes"))
    counted = file_blocks(files, block_bytes).groupBy("host", *BLOCK).agg(F.count("*").alias("copies"))
    total = [F.sum("copies").alias("block_count"), F.count("*").alias("distinct_blocks"), F.sum("block_length").alias("stored")]
    fleet_blocks = counted.groupBy(*BLOCK).agg(F.sum("copies").alias("copies"))
    per_host = sizes.join(counted.groupBy("host").agg(*total), "host", "left").withColumn("level", F.lit("host"))
    level = F.lit("fleet").alias("level")
    whole = sizes.groupBy(level).agg(F.sum("file_count").alias("file_count"), F.sum("total_bytes").alias("total_bytes"))
    fleet = whole.join(fleet_blocks.groupBy(level).agg(*total), "level", "left").withColumn("host", F.lit(None).cast("string"))
    none = F.lit(0).cast("bigint")
    return per_host.unionByName(fleet).select(
        "level", "host", "file_count", "total_bytes", F.coalesce("block_count", none).alias("block_count"),
        F.coalesce("distinct_blocks", none).alias("distinct_blocks"), (F.col("total_bytes") - F.coalesce("stored", none)).alias("saved_bytes"),
    )


def latest_contents(file_blobs: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """``host, path, content`` of each host's last run that read contents; equal paths once."""
    read = file_blobs.filter(F.col("content").isNotNull())
    runs = scan_runs.join(read.select("scan_id").distinct(), "scan_id", "left_semi")
    latest = runs.groupBy("host").agg(F.max_by("scan_id", F.struct("started_at", "scan_id")).alias("scan_id"))
    return read.join(latest, "scan_id").dropDuplicates(["scan_id", "path"]).select("host", "path", "content")
