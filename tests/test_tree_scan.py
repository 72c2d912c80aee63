"""Scanning a real, hand-made tree on executors."""

import datetime as dt
import hashlib
import os
import tempfile

import pytest

from storlens.plans.scan_tree import scan_compact, scan_tree
from storlens.sources import tree

H = b"H" * 4096
T = b"T" * 4096


@pytest.fixture(scope="module")
def golden():
    root = tempfile.mkdtemp(prefix="golden-")
    files = {
        "a.txt": b"hello",
        ".hidden": b"world",
        "empty": b"",
        "_SUCCESS": b"",
        "d1/copy.TXT": b"hello",
        "d1/below.bin": b"x" * 1023,
        "d1/at.bin": b"x" * 1024,
        "d1/whole.bin": H + T,
        "d1/d2/big1.tar.gz": H + b"A" + T,
        "d1/d2/big2.tar.gz": H + b"A" + T,
        "d1/d2/decoy.": H + b"B" + T,
        "d 3/é.log": b"y" * 2000,
    }
    for rel, data in files.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(root, "vacant"))
    return root, files


def test_golden_tree_inventory(spark, golden):
    root, files = golden
    rows, rejects = scan_tree(spark, [root], dt.date(2026, 9, 10))
    got = {r["path"][len(root):]: r for r in rows.collect()}
    assert len(got) == 12
    assert rejects.count() == 0
    assert sum(r["size_bytes"] for r in got.values()) == 36833
    md5 = lambda b: hashlib.md5(b).hexdigest()
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert got["/d1/at.bin"]["partial_hash"] == "7265f4d211b56873a381d321f586e4a9"
    assert got["/d1/whole.bin"]["partial_hash"] == "6b874a49cb15f1c53d378cbe28ac21c6"
    assert got["/d1/below.bin"]["partial_hash"] is None
    assert got["/a.txt"]["full_hash"] == sha(b"hello")
    assert got["/d1/copy.TXT"]["full_hash"] == sha(b"hello")
    assert got["/empty"]["full_hash"] == sha(b"")
    assert got["/d1/d2/big1.tar.gz"]["full_hash"] == sha(H + b"A" + T)
    assert got["/d1/d2/decoy."]["full_hash"] == sha(H + b"B" + T)
    assert got["/d1/whole.bin"]["full_hash"] is None
    assert got["/d 3/é.log"]["partial_hash"] == md5(b"y" * 2000)
    assert got["/d1/d2/big1.tar.gz"]["extension"] == ".gz"
    assert got["/d1/copy.TXT"]["extension"] == ".txt"
    assert got["/d1/d2/decoy."]["extension"] == ""
    assert got["/.hidden"]["extension"] == ""
    assert got["/d1/d2/big2.tar.gz"]["depth"] == 3
    assert got["/a.txt"]["parent_path"] == root
    candidates = sum(1 for r in got.values() if r["full_hash"] is not None or r["path"].endswith(".hidden"))
    assert candidates >= 8


def test_nested_and_repeated_roots_list_each_path_once(spark, golden):
    root, _ = golden
    raw = tree.scan_files(spark, [root, root + "/", root + "/d1"])
    rows = raw.collect()
    paths = [r["path"] for r in rows]
    assert len(paths) == len(set(paths)) == 12
    by_path = {r["path"]: r for r in rows}
    assert by_path[root + "/d1/at.bin"]["scan_root"] == root + "/d1"
    assert by_path[root + "/a.txt"]["scan_root"] == root


def test_file_root_scans_its_parent_and_missing_root_nothing(spark, golden):
    root, _ = golden
    assert tree.scan_files(spark, [root + "/a.txt"]).count() == 12
    assert tree.scan_files(spark, [root + "/no/such/dir"]).count() == 0
    # a file root inside another root repeats nothing
    paths = [r["path"] for r in tree.scan_files(spark, [root, root + "/d1/at.bin"]).collect()]
    assert len(paths) == len(set(paths)) == 12


def test_a_root_that_is_a_link_is_entered_but_no_link_below_it(spark):
    base = tempfile.mkdtemp(prefix="mounted-")
    os.makedirs(base + "/volume/sub")
    with open(base + "/volume/sub/.f", "wb") as fh:
        fh.write(b"abc")
    os.symlink(base + "/volume", base + "/root")
    os.symlink(base + "/volume", base + "/volume/again")
    rows = tree.scan_files(spark, [base + "/root"]).collect()
    assert [(r["scan_root"], r["path"], r["size_bytes"]) for r in rows] == [(base + "/root", base + "/root/sub/.f", 3)]


def test_links_fifo_and_levels(spark):
    root = tempfile.mkdtemp(prefix="links-")
    os.makedirs(root + "/dir/sub")
    with open(root + "/dir/file", "wb") as fh:
        fh.write(b"abc")
    os.symlink(root + "/dir/file", root + "/to_file")
    os.symlink(root + "/dir", root + "/to_dir")
    os.symlink(root + "/missing", root + "/broken")
    os.symlink(root + "/loop_b", root + "/loop_a")
    os.symlink(root + "/loop_a", root + "/loop_b")
    os.mkfifo(root + "/pipe")
    raw = {r["path"][len(root):]: r for r in tree.scan_files(spark, [root]).collect()}
    assert set(raw) == {"/dir/file", "/to_file", "/broken", "/loop_a", "/loop_b", "/pipe"}
    assert raw["/to_file"]["kind"] == "symlink"
    assert raw["/to_file"]["size_bytes"] == len(root + "/dir/file")
    assert raw["/pipe"]["kind"] == "other"
    compact = {r["file_path"][len(root):]: r for r in scan_compact(spark, [root]).collect()}
    assert set(compact) == {"/dir/file", "/to_file"}
    assert compact["/to_file"]["size_bytes"] == 3
    levels = {r["dir_path"][len(root):]: r["level"] for r in tree.list_directories(spark, root, None).collect()}
    assert levels == {"": 0, "/dir": 1, "/dir/sub": 2}
    assert tree.list_directories(spark, root, 1).count() == 2


def test_stat_paths_routes_failures(spark, golden):
    root, _ = golden
    paths = spark.createDataFrame([(root + "/a.txt",), (root + "/a.txt.missing",)], "path string")
    rows = {r["path"]: r for r in tree.stat_paths(paths).collect()}
    assert rows[root + "/a.txt"]["kind"] == "file" and rows[root + "/a.txt"]["size_bytes"] == 5
    assert rows[root + "/a.txt.missing"]["kind"] is None
    assert rows[root + "/a.txt.missing"]["error"].startswith("ENOENT")


def test_tree_publish_fills_backup_and_serving_table(spark, golden):
    import uuid

    from storlens.plans.scan_tree import run_tree_publish_job
    from storlens.session import work_path

    root, _ = golden
    url = f"jdbc:derby:memory:tree_{uuid.uuid4().hex[:8]};create=true"
    served = run_tree_publish_job(spark, [root], work_path(spark, "backup"), "20260910_020000", url, "files", {})
    rows = served.collect()
    assert len(rows) == 12
    assert {r["file_name"] for r in rows} >= {"a.txt", ".hidden", "_SUCCESS", "é.log"}


def test_same_rows_for_any_partition_count(spark, golden):
    root, _ = golden
    runs = [
        sorted(tuple(r) for r in tree.scan_files(spark, [root, root + "/d1"], num_partitions=n).collect())
        for n in (1, 3, 16)
    ]
    assert runs[0] == runs[1] == runs[2]
    assert len(runs[0]) == 12
