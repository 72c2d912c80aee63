"""The duplicate-file funnel: cheap tests first, the costly one last.

1. size: files whose size is shared (:func:`size_collisions`);
2. sampled fingerprint: MD5 of the first and last sample bytes;
3. candidate groups by ``(size, sampled hash)`` (:func:`candidate_groups`);
4. full SHA-256 digest for candidates only (:func:`attach_full_hashes`);
5. confirmed groups of identical content (:func:`confirmed_duplicates`).

Everything is a grouping or an equi-join. Groups are counted with hash
aggregates (partial aggregation before the shuffle), never with a window or
``collect_list``: a single key such as "empty files" may hold a large share
of all files, and an aggregate splits it across tasks while a window would
put it in one. Files are then matched to their group's count with a join,
which adaptive execution can split when a key is skewed.

A null sampled hash is an ordinary key: small or unread files of equal size
become candidates on size alone. Joins use a null-safe key for that reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import content_digest, sample_fingerprint

SNAPSHOT_KEY = ["host", "scan_date"]


def blob_fingerprints(file_blobs: DataFrame, sample_bytes=4096, digests: bool = True) -> DataFrame:
    """One row per distinct ``(scan_id, path)`` of readable content.

    Without ``digests`` the full hash is null and never computed.

    Hashes are computed before the de-duplicating shuffle, so only hex
    digests and lengths cross the network, never file bytes. ``sample_bytes``
    is an int or a column (e.g. a run's setting joined beforehand). Rows with
    a read error or null content give no row.
    """
    readable = file_blobs.filter(F.col("content").isNotNull() & F.col("read_error").isNull())
    hashed = readable.select(
        "scan_id",
        "path",
        F.length("content").cast("bigint").alias("content_bytes"),
        sample_fingerprint("content", sample_bytes).alias("partial_hash"),
        (content_digest("content") if digests else F.lit(None).cast("string")).alias("full_hash"),
    )
    return hashed.groupBy("scan_id", "path").agg(
        F.min(F.struct("content_bytes", "partial_hash", "full_hash")).alias("h")
    ).select("scan_id", "path", "h.*")


def _group_key(*cols: str):
    """Null-safe equality key: a struct compares nulls as equal in joins."""
    return F.struct(*[F.col(c) for c in cols])


def size_collisions(files: DataFrame) -> DataFrame:
    """Files whose size is shared by another file of the same snapshot.

    ``files`` holds ``host, scan_date, path, size_bytes``; adds
    ``size_group_count`` (at least 2).
    """
    counts = (
        files.groupBy(*SNAPSHOT_KEY, "size_bytes")
        .agg(F.count(F.lit(1)).alias("size_group_count"))
        .filter(F.col("size_group_count") > 1)
        .select(_group_key(*SNAPSHOT_KEY, "size_bytes").alias("_gk"), "size_group_count")
    )
    keyed = files.withColumn("_gk", _group_key(*SNAPSHOT_KEY, "size_bytes"))
    return keyed.join(counts, "_gk").select(*SNAPSHOT_KEY, "path", "size_bytes", "size_group_count")


def with_partial_hashes(files: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Attach the sampled hash and the content facts to each file.

    ``files`` holds ``scan_id, path, size_bytes, min_hash_bytes``. The sampled
    hash is kept only when the listed size is at least the run's minimum and
    content was read; ``_digest`` and ``content_bytes`` ride along for later
    steps.
    """
    fp = fingerprints.select(
        "scan_id",
        "path",
        "content_bytes",
        F.col("partial_hash").alias("_sample"),
        F.col("full_hash").alias("_digest"),
    )
    joined = files.join(fp, ["scan_id", "path"], "left")
    eligible = (F.col("size_bytes") >= F.col("min_hash_bytes")) & F.col("content_bytes").isNotNull()
    return joined.withColumn("partial_hash", F.when(eligible, F.col("_sample"))).drop("_sample")


def candidate_groups(hashed_files: DataFrame) -> DataFrame:
    """Groups of ``(host, scan_date, size_bytes, partial_hash)`` with two or more
    files; a null ``partial_hash`` is a group of its own per size."""
    return (
        hashed_files.groupBy(*SNAPSHOT_KEY, "size_bytes", "partial_hash")
        .agg(F.count(F.lit(1)).alias("file_count"), F.min("path").alias("first_path"))
        .filter(F.col("file_count") > 1)
    )


def mark_candidates(hashed_files: DataFrame, only=None, asked=None) -> DataFrame:
    """Add ``is_candidate``: another file of the snapshot has equal size and
    equal sampled hash (null equal to null). One row per input row, none
    dropped. With ``only`` (a condition), rows failing it neither count in
    the groups nor become candidates. With ``asked`` (a condition that is never
    null), all count, but only rows meeting it are looked up; the others are
    not shuffled by their group, and their ``is_candidate`` is null."""
    members = hashed_files if only is None else hashed_files.filter(only)
    groups = candidate_groups(members).select(
        _group_key(*SNAPSHOT_KEY, "size_bytes", "partial_hash").alias("_gk"),
        F.lit(True).alias("is_candidate"),
    )
    key = _group_key(*SNAPSHOT_KEY, "size_bytes", "partial_hash")
    looked_up = hashed_files if asked is None else hashed_files.filter(asked)
    keyed = looked_up.withColumn("_gk", key if only is None else F.when(only, key))
    marked = (
        keyed.join(groups, "_gk", "left")
        .withColumn("is_candidate", F.coalesce(F.col("is_candidate"), F.lit(False)))
        .drop("_gk")
    )
    if asked is None:
        return marked
    return marked.unionByName(hashed_files.filter(~asked).withColumn("is_candidate", F.lit(None).cast("boolean")))


def attach_full_hashes(marked_files: DataFrame) -> DataFrame:
    """Fill ``full_hash`` for candidates with content; null for every other file."""
    return marked_files.withColumn(
        "full_hash", F.when(F.col("is_candidate"), F.col("_digest"))
    )


def confirmed_duplicates(hashed_files: DataFrame) -> DataFrame:
    """Groups of identical content: ``(host, scan_date, size_bytes, full_hash)``
    with at least two files, their count, smallest path and the bytes the
    extra copies take. Files without a full hash never count."""
    return (
        hashed_files.filter(F.col("full_hash").isNotNull())
        .groupBy(*SNAPSHOT_KEY, "size_bytes", "full_hash")
        .agg(F.count(F.lit(1)).alias("file_count"), F.min("path").alias("first_path"))
        .filter(F.col("file_count") > 1)
        .withColumn("redundant_bytes", F.col("size_bytes") * (F.col("file_count") - 1))
    )


def duplicate_candidates(hashed_files: DataFrame) -> DataFrame:
    """Candidate groups with their first path and potential savings, largest first."""
    return (
        candidate_groups(hashed_files)
        .withColumn("potential_bytes", F.col("size_bytes") * (F.col("file_count") - 1))
        .select(
            *SNAPSHOT_KEY,
            "size_bytes",
            "partial_hash",
            "file_count",
            "first_path",
            "potential_bytes",
        )
        .orderBy(F.desc("potential_bytes"), "first_path")
    )


def cleanup_plan(hashed_files: DataFrame) -> DataFrame:
    """Label each file of a confirmed group ``keep`` (smallest path) or
    ``redundant``; nothing is deleted. Files outside such groups give no row."""
    groups = confirmed_duplicates(hashed_files).select(
        _group_key(*SNAPSHOT_KEY, "size_bytes", "full_hash").alias("_gk"), "first_path"
    )
    members = (
        hashed_files.filter(F.col("full_hash").isNotNull())
        .withColumn("_gk", _group_key(*SNAPSHOT_KEY, "size_bytes", "full_hash"))
        .join(groups, "_gk")
    )
    keep = F.col("path") == F.col("first_path")
    return members.select(
        *SNAPSHOT_KEY,
        "path",
        "size_bytes",
        "full_hash",
        F.when(keep, F.lit("keep")).otherwise(F.lit("redundant")).alias("action"),
        F.when(keep, F.lit(0).cast("bigint")).otherwise(F.col("size_bytes")).alias("reclaim_bytes"),
    )


def cross_host_duplicates(host_files: DataFrame) -> DataFrame:
    """Contents held by files on at least two distinct hosts.

    ``host_files`` holds ``host, full_hash, content_bytes``, one row per file
    with readable content. Content is identified by digest and length.
    """
    return (
        host_files.groupBy("full_hash", "content_bytes")
        .agg(
            F.count_distinct("host").alias("host_count"),
            F.count(F.lit(1)).alias("file_count"),
            F.min("host").alias("first_host"),
        )
        .filter(F.col("host_count") >= 2)
        .withColumn("redundant_bytes", F.col("content_bytes") * (F.col("file_count") - 1))
    )
