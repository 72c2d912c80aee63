"""Copied trees, moved files, batches and rank helpers against plain Python."""

import random
from collections import defaultdict

import pytest

from storlens.operators.blocks import dedup_savings
from storlens.operators.exposure import exposed_files
from storlens.operators.moves import moved_files
from storlens.operators.subtrees import duplicate_subtrees

FILES = "path string, full_hash string, size_bytes bigint"


def plain_twins(files):
    """Every directory with its whole content, compared as sets."""
    trees = defaultdict(set)
    for path, content, size in files:
        parts = path.split("/")
        for k in range(1, len(parts)):
            trees["/".join(parts[:k]) or "/"].add(("/".join(parts[k:]), content, size))
    groups = defaultdict(list)
    for path, tree in trees.items():
        groups[frozenset(tree)].append(path)
    copied = {path: (min(group), len(tree), sum(s for *_, s in tree)) for tree, group in groups.items() if len(group) > 1 for path in group}
    above = lambda path: path.rsplit("/", 1)[0] or "/"
    return sorted((path, *values) for path, values in copied.items() if path == "/" or above(path) not in copied)


@pytest.mark.parametrize("seed", range(3))
def test_copied_trees_are_found_once_at_their_top(spark, seed):
    pick = random.Random(seed)
    tree = lambda: [("/".join(pick.choice(["x", "y y", "Ü"]) for _ in range(pick.randint(1, 3))) + f"/{pick.randint(0, 3)}", pick.choice("abc")) for _ in range(4)]
    trees = [tree() for _ in range(3)]
    files = {f"/{pick.choice('pqr')}/{k}/{path}": content for k in range(9) for path, content in pick.choice(trees)}
    files |= {"/top": "a", "/q/x/1": "a", "/s/x/1": "a", "/s/x2/1": "a"}
    rows = [(path, content, ord(content) - 97) for path, content in files.items()]
    found = duplicate_subtrees(spark.createDataFrame(rows, FILES))
    assert sorted(map(tuple, found.select("dir_path", "first_path", "file_count", "total_bytes").collect())) == plain_twins(rows)


def plain_moves(old, new):
    """Pair removed and added files one after the other in path order."""
    gone, came = sorted(p for p in old if p not in new), sorted(p for p in new if p not in old)
    pairs = []
    for same in (lambda a, b: a.rsplit("/")[-1] == b.rsplit("/")[-1], lambda a, b: True):
        for path in list(gone):
            other = next((p for p in came if new[p] == old[path] != "" and same(path, p)), None)
            if other:
                pairs.append(("moved", path, other))
                gone.remove(path)
                came.remove(other)
    return sorted(map(str, pairs + [("removed", p, None) for p in gone] + [("added", None, p) for p in came]))


@pytest.mark.parametrize("seed", range(3))
def test_moves_pair_equal_contents_once(spark, seed):
    pick = random.Random(seed)
    scan = lambda: {f"/{pick.choice('ab')}/{pick.choice('cd')}/{pick.randint(0, 9)}": pick.choice(["", "x", "x", "yy", "zzz"]) for _ in range(40)}
    scans = {k: (scan(), scan()) for k in (1, 2)}
    table = lambda side: spark.createDataFrame([(k, p, len(c), c) for k in scans for p, c in scans[k][side].items()], "scan_id long, path string, size_bytes long, full_hash string")
    found = moved_files(table(0), table(1).repartition(5)).collect()
    for k, (old, new) in scans.items():
        assert sorted(str((r["status"], r["old_path"], r["new_path"])) for r in found if r["scan_id"] == k) == plain_moves(old, new)


def test_blocks_across_hosts(spark):
    files = [("a", b"xxxxyyyyzz"), ("a", b"xxxxxxxx"), ("a", b""), ("b", b"yyyyzz"), ("c", b"")]
    found = dedup_savings(spark.createDataFrame([(h, bytearray(c)) for h, c in files], "host string, content binary"), block_bytes=4)
    got = {r["host"]: tuple(r)[2:] for r in found.collect()}
    assert got == {"a": (3, 18, 5, 3, 8), "b": (1, 6, 2, 2, 0), "c": (1, 0, 0, 0, 0), None: (5, 24, 7, 3, 14)}
    assert dedup_savings(spark.createDataFrame([], "host string, content binary")).count() == 0


def test_a_closed_directory_protects_all_below(spark):
    listed = [("/open", "dir", 0o777), ("/open/a", "file", 0o600), ("/open/b", "file", None), ("/tmp", "dir", 0o1777), ("/tmp/a", "file", 0o602),
              ("/shut", "dir", 0o770), ("/shut/in", "dir", 0o777), ("/shut/in/a", "file", 0o666), ("/unlisted/a", "file", 0o666), ("/tmp/b", "file", 0o600)]
    table = spark.createDataFrame([("h", None, 1, p, k, m, 0) for p, k, m in listed], "host string, scan_date date, scan_id long, path string, kind string, st_mode int, uid long")
    got = {r["path"]: (r["can_write"], r["can_replace"]) for r in exposed_files(table).collect()}
    assert got == {"/open/a": (False, True), "/open/b": (False, True), "/tmp/a": (True, False), "/unlisted/a": (True, False)}
