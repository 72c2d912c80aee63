"""Scanning real directory trees on the executors.

The walk is a breadth-first frontier of directories held in a DataFrame.
Each level is spread over the cluster (``repartition``), every task lists
its directories with ``os.scandir`` and emits child directories (the next
frontier) and non-directory names. Each level's listing is materialised
once, so the Spark driver only learns whether the next frontier is empty. Stat calls are then
spread again by path, so one huge directory is listed by one task but
stat'ed by many. Bytes are read only for hashing, with ranged reads for the
sampled fingerprint and chunked reads for the full digest, only of the
files that need them.

Executors must see the same file system (a shared mount); for disks local
to one machine, scan there and analyse the written snapshots centrally.
Links are never followed while walking: a link to a directory is neither
reported nor entered, unless it is itself a root. Names that are not valid UTF-8 are reported with
``\\xNN`` escapes and an ``EILSEQ`` error instead of failing the task.
"""

from __future__ import annotations

import errno
import hashlib
import os
import stat as statmod
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

FRONTIER_DDL = "scan_root string, dir_path string, level bigint"
LISTING_DDL = "scan_root string, dir_path string, level bigint, name_path string, entry_kind string, error string"
STAT_DDL = (
    "path string, kind string, size_bytes bigint, mtime timestamp, uid bigint, gid bigint, "
    "st_mode int, error string"
)
RAW_DDL = (
    "scan_root string, path string, kind string, size_bytes bigint, mtime timestamp, uid bigint, "
    "gid bigint, st_mode int, error string"
)
HASH_DDL = "path string, partial_hash string, full_hash string"
CHUNK_BYTES = 4 * 1024 * 1024
#: Names a listing task holds before it passes them on.
LISTED_TOGETHER = 20_000


def _clean_name(path: str) -> tuple[str, str | None]:
    """Text safe for Arrow: undecodable bytes become ``\\xNN`` escapes."""
    try:
        path.encode("utf-8")
        return path, None
    except UnicodeEncodeError:
        raw = os.fsencode(path)
        return raw.decode("utf-8", errors="backslashreplace"), "EILSEQ: name is not valid UTF-8"


def _error_text(exc: OSError) -> str:
    code = errno.errorcode.get(exc.errno or 0, "EIO")
    return f"{code}: {exc.strerror or exc}"


def _kind(mode: int) -> str:
    if statmod.S_ISREG(mode):
        return "file"
    if statmod.S_ISDIR(mode):
        return "dir"
    if statmod.S_ISLNK(mode):
        return "symlink"
    return "other"


def _normalise_root(root: str) -> str:
    stripped = root.rstrip("/")
    return stripped or "/"


def resolve_roots(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Level-0 frontier: each distinct root as typed (trailing '/' removed);
    a root that is a link to a directory is entered, one that is a regular
    file stands for its parent directory and a missing root gives nothing.
    Checked on an executor."""
    names = sorted({_normalise_root(r) for r in roots})
    df = spark.createDataFrame([(r,) for r in names], "root string")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf["root"]:
                if os.path.isdir(r):
                    out.append((r, r, 0))
                elif os.path.isfile(r):
                    parent = os.path.dirname(r) or "/"
                    out.append((parent, parent, 0))
            yield pd.DataFrame(out, columns=["scan_root", "dir_path", "level"])

    return df.mapInPandas(check, FRONTIER_DDL).distinct()


def _list_level(root_set: frozenset[str]):
    columns = ["scan_root", "dir_path", "level", "name_path", "entry_kind", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for scan_root, dir_path, level in zip(pdf["scan_root"], pdf["dir_path"], pdf["level"]):
                try:
                    with os.scandir(dir_path) as it:
                        for entry in it:
                            if len(rows) >= LISTED_TOGETHER:
                                yield pd.DataFrame(rows, columns=columns)
                                rows = []
                            child = entry.path
                            name, bad = _clean_name(child)
                            if bad:
                                rows.append((scan_root, dir_path, level, name, "name", bad))
                                continue
                            try:
                                if entry.is_dir(follow_symlinks=False):
                                    # a nested root is walked under its own root
                                    if child not in root_set:
                                        rows.append((scan_root, dir_path, level, child, "dir", None))
                                elif entry.is_symlink():
                                    if not entry.is_dir(follow_symlinks=True):
                                        rows.append((scan_root, dir_path, level, child, "entry", None))
                                else:
                                    rows.append((scan_root, dir_path, level, child, "entry", None))
                            except OSError as exc:
                                rows.append((scan_root, dir_path, level, child, "entry", _error_text(exc)))
                except OSError as exc:
                    rows.append((scan_root, dir_path, level, dir_path, "unlistable", _error_text(exc)))
            yield pd.DataFrame(rows, columns=columns)

    return run


def walk(
    spark: SparkSession,
    roots: list[str],
    max_depth: int | None = None,
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Breadth-first walk. Returns ``(directories, names)``: every directory
    reached with its level below its root, and every non-directory name
    (plus names that could not be listed or decoded, with their error)."""
    n = num_partitions or spark.sparkContext.defaultParallelism
    frontier = materialize(resolve_roots(spark, roots))
    root_set = frozenset(r["scan_root"] for r in frontier.select("scan_root").collect())
    dirs = [frontier]
    names = []
    depth = 0
    while not frontier.isEmpty() and (max_depth is None or depth < max_depth):
        listed = materialize(frontier.repartition(n).mapInPandas(_list_level(root_set), LISTING_DDL))
        names.append(listed.filter(F.col("entry_kind") != "dir"))
        frontier = listed.filter(F.col("entry_kind") == "dir").select(
            "scan_root", F.col("name_path").alias("dir_path"), (F.col("level") + 1).alias("level")
        )
        dirs.append(frontier)
        depth += 1
    all_dirs = dirs[0]
    for d in dirs[1:]:
        all_dirs = all_dirs.unionByName(d)
    if names:
        all_names = names[0]
        for part in names[1:]:
            all_names = all_names.unionByName(part)
    else:
        all_names = spark.createDataFrame([], LISTING_DDL)
    return all_dirs, all_names


def list_directories(
    spark: SparkSession, root: str, max_depth: int | None = 1, num_partitions: int | None = None
) -> DataFrame:
    """Directories at levels 0 to ``max_depth`` below ``root`` (None: all)."""
    dirs, _ = walk(spark, [root], max_depth, num_partitions)
    return dirs.select("dir_path", "level")


def _stat_batches(follow: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for p in pdf["path"]:
                try:
                    st = os.stat(p) if follow else os.lstat(p)
                    out.append(
                        (p, _kind(st.st_mode), st.st_size, pd.Timestamp(st.st_mtime_ns // 1000, unit="us", tz="UTC"),
                         st.st_uid, st.st_gid, st.st_mode, None)
                    )
                except OSError as exc:
                    out.append((p, None, None, None, None, None, None, _error_text(exc)))
            yield pd.DataFrame(
                out, columns=["path", "kind", "size_bytes", "mtime", "uid", "gid", "st_mode", "error"]
            ).astype({"size_bytes": "Int64", "uid": "Int64", "gid": "Int64", "st_mode": "Int32"})

    return run


def stat_paths(paths: DataFrame, num_partitions: int | None = None, follow_symlinks: bool = False) -> DataFrame:
    """Stat every distinct ``path`` in parallel. Without ``follow_symlinks`` a
    link is described itself. Paths that fail keep their row with nulls and
    the error text."""
    n = num_partitions or paths.sparkSession.sparkContext.defaultParallelism
    distinct_paths = paths.select("path").distinct()
    return distinct_paths.repartition(n, "path").mapInPandas(_stat_batches(follow_symlinks), STAT_DDL)


def scan_files(spark: SparkSession, roots: list[str], num_partitions: int | None = None) -> DataFrame:
    """Raw stat table of every non-directory entry under the roots, each path
    once, tagged with its nearest root. Unlistable directories and
    undecodable names are kept with their error."""
    _, names = walk(spark, roots, None, num_partitions)
    entries = names.filter(F.col("entry_kind") == "entry")
    stats = stat_paths(entries.select(F.col("name_path").alias("path")), num_partitions)
    ok = entries.filter(F.col("error").isNull()).select("scan_root", F.col("name_path").alias("path")).join(
        stats, "path"
    )
    failed = names.filter(F.col("error").isNotNull()).select(
        "scan_root",
        F.col("name_path").alias("path"),
        F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("timestamp").alias("mtime"),
        F.lit(None).cast("bigint").alias("uid"),
        F.lit(None).cast("bigint").alias("gid"),
        F.lit(None).cast("int").alias("st_mode"),
        "error",
    )
    return ok.select(*[c.split(" ")[0] for c in RAW_DDL.split(", ")]).unionByName(failed)


def _hash_batches(sample_bytes: int, want_full: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for p, size, mtime_us in zip(pdf["path"], pdf["size_bytes"], pdf["mtime_us"]):
                try:
                    before = os.stat(p, follow_symlinks=False)
                    if not statmod.S_ISREG(before.st_mode):
                        out.append((p, None, None))
                        continue
                    with open(p, "rb") as fh:
                        if want_full:
                            h = hashlib.sha256()
                            for chunk in iter(lambda: fh.read(CHUNK_BYTES), b""):
                                h.update(chunk)
                            digest = h.hexdigest()
                        else:
                            length = before.st_size
                            if length <= 2 * sample_bytes:
                                data = fh.read()
                            else:
                                data = fh.read(sample_bytes)
                                fh.seek(length - sample_bytes)
                                data += fh.read(sample_bytes)
                            digest = hashlib.md5(data).hexdigest()
                    after = os.stat(p, follow_symlinks=False)
                    unchanged = (
                        after.st_size == before.st_size == size
                        and after.st_mtime_ns // 1000 == mtime_us
                    )
                    out.append((p, None if want_full else (digest if unchanged else None),
                                digest if (want_full and unchanged) else None))
                except OSError:
                    out.append((p, None, None))
            yield pd.DataFrame(out, columns=["path", "partial_hash", "full_hash"])

    return run


def hash_paths(files: DataFrame, sample_bytes: int = 4096, full: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Sampled fingerprints (or, with ``full``, SHA-256 digests) of regular
    files read from disk. ``files`` holds ``path, size_bytes, mtime``; a file
    whose size or time changed since it was listed gets a null hash."""
    n = num_partitions or files.sparkSession.sparkContext.defaultParallelism
    keyed = files.select("path", "size_bytes", F.unix_micros("mtime").alias("mtime_us"))
    return keyed.repartition(n, "path").mapInPandas(_hash_batches(sample_bytes, full), HASH_DDL)


def _lookup_names(kind: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import grp
        import pwd

        for pdf in batches:
            out = []
            for i in pdf["id"]:
                try:
                    name = pwd.getpwuid(int(i)).pw_name if kind == "user" else grp.getgrgid(int(i)).gr_name
                    out.append((int(i), name))
                except (KeyError, OverflowError, ValueError):
                    pass
            yield pd.DataFrame(out, columns=["id", "name"])

    return run


def machine_directories(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accounts, account_groups)`` for the ids in ``raw``, looked up on the
    executors (distinct ids only)."""
    uids = raw.select(F.col("uid").alias("id")).where(F.col("id").isNotNull()).distinct()
    gids = raw.select(F.col("gid").alias("id")).where(F.col("id").isNotNull()).distinct()
    users = uids.mapInPandas(_lookup_names("user"), "id bigint, name string").select(
        F.col("id").alias("uid"), F.col("name").alias("user_name")
    )
    groups = gids.mapInPandas(_lookup_names("group"), "id bigint, name string").select(
        F.col("id").alias("gid"), F.col("name").alias("group_name")
    )
    return users, groups


def stat_manifest(paths: DataFrame, reject_path: str, num_partitions: int | None = None) -> DataFrame:
    """Stat a user's manifest of paths; paths that fail are also written, with
    their error, to the reject table at ``reject_path``. Returns every row."""
    stats = materialize(stat_paths(paths, num_partitions))
    stats.filter(F.col("error").isNotNull()).select("path", "error").write.mode("append").parquet(reject_path)
    return stats
