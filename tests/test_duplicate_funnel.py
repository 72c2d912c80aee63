"""The size / sampled-hash / digest funnel finds exactly the groups of
identical content (made-up file contents, including decoys that share
size, head and tail but differ in the middle)."""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from storlens.operators import duplicates
from storlens.plans.snapshot import hash_entries
from storlens.sources.landed import FILE_BLOBS_SCHEMA, SCAN_RUNS_SCHEMA

H = b"H" * 4096
T = b"T" * 4096


def _contents(rnd):
    pool = [b"", b"a", b"x" * 1023, b"x" * 1024, H + T, H + b"A" + T, H + b"B" + T, "é".encode() * 3000]
    pool += [bytes(rnd.getrandbits(8) for _ in range(rnd.choice([10, 1500, 9000]))) for _ in range(4)]
    return [rnd.choice(pool) for _ in range(60)]


def test_funnel_equals_brute_force_grouping(spark):
    rnd = random.Random(5)
    t = dt.datetime(2026, 9, 1, 2, 0)
    runs = spark.createDataFrame(
        [(1, "h1", dt.date(2026, 9, 1), ["/d"], t, t, "ok", 1024, 4096)], SCAN_RUNS_SCHEMA
    ).select("scan_id", "host", "scan_date", "min_hash_bytes", "sample_bytes")
    contents = _contents(rnd)
    files = [(f"/d/f{i}", c) for i, c in enumerate(contents)]
    entries = spark.createDataFrame(
        [("h1", dt.date(2026, 9, 1), 1, p, "file", len(c)) for p, c in files],
        "host string, scan_date date, scan_id bigint, path string, kind string, size_bytes bigint",
    )
    blob_rows = [(1, p, bytearray(c), None) for p, c in files]
    blob_rows += blob_rows[:5]  # repeated blob rows are copies
    blobs = spark.createDataFrame(blob_rows, FILE_BLOBS_SCHEMA)
    hashed = hash_entries(entries, runs, blobs)
    got = {
        (r["size_bytes"], r["full_hash"]): (r["file_count"], r["first_path"])
        for r in duplicates.confirmed_duplicates(hashed).collect()
    }
    groups = {}
    for p, c in files:
        groups.setdefault((len(c), hashlib.sha256(c).hexdigest()), []).append(p)
    want = {k: (len(v), min(v)) for k, v in groups.items() if len(v) > 1}
    assert got == want
    # decoys are candidates (same size, head and tail) but never confirmed together
    decoys = hashed.filter(F.col("size_bytes") == 8193).select("partial_hash", "is_candidate").distinct().collect()
    assert all(r["is_candidate"] for r in decoys)
    assert len({r["partial_hash"] for r in decoys}) <= 1


def test_files_never_read_count_in_groups_but_are_not_looked_up(spark):
    t = dt.datetime(2026, 9, 1, 2, 0)
    runs = spark.createDataFrame([(1, "h1", dt.date(2026, 9, 1), ["/d"], t, t, "ok", 1024, 4096)], SCAN_RUNS_SCHEMA).drop("host", "scan_date")
    # /d/read shares its size with a file that was never read, /d/alone with a link
    listed = [("/d/read", "file", 3), ("/d/unread", "file", 3), ("/d/alone", "file", 4), ("/d/link", "symlink", 4), ("/d/null", "file", None)]
    entries = spark.createDataFrame(
        [("h1", dt.date(2026, 9, 1), 1, *e) for e in listed],
        "host string, scan_date date, scan_id bigint, path string, kind string, size_bytes bigint",
    )
    blobs = spark.createDataFrame([(1, "/d/read", bytearray(b"abc"), None), (1, "/d/alone", bytearray(b"abcd"), None)], FILE_BLOBS_SCHEMA)
    rows = lambda df: sorted(tuple(r) for r in df.select("path", "full_hash").collect())
    few = hash_entries(entries, runs, blobs, mark_all=False)
    want = {"/d/read": hashlib.sha256(b"abc").hexdigest()}
    assert rows(few) == rows(hash_entries(entries, runs, blobs)) == sorted((p, want.get(p)) for p, _, _ in listed)
    assert {r["path"] for r in few.filter(F.col("is_candidate").isNotNull()).collect()} == {"/d/read", "/d/alone"}
