"""Path and mode expressions against plain-Python statements of the rules,
over random names with spaces, tabs, dots, '%', '_' and non-ASCII text."""

import os
import random

from pyspark.sql import functions as F

from storlens.functions.modes import octal_mode
from storlens.functions.paths import (
    ancestors,
    file_extension,
    file_name,
    normalize_posix,
    parent_path,
    path_depth,
    strip_trailing_slashes,
)

ALPHABET = list("abcXYZ09") + [".", " ", "\t", "%", "_", "é", "é", "ß", "-"]


def _name(rnd):
    return "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 8)))


def _paths(n=400, seed=11):
    rnd = random.Random(seed)
    out = ["/a", "/a.", "/.bashrc", "/x/a.tar.gz", "/x/..y", "/d/.", "/" + "n" * 300 + ".Log"]
    for _ in range(n):
        out.append("/" + "/".join(_name(rnd) for _ in range(rnd.randint(1, 6))))
    return out


def py_extension(path):
    name = path.rsplit("/", 1)[-1]
    i = name.rfind(".")
    return name[i:].lower() if 0 < i < len(name) - 1 else ""


def py_ancestors(path):
    parts = path.split("/")
    return sorted({"/"} | {"/".join(parts[:k]) for k in range(2, len(parts))} - {""})


def py_normalize(path):
    out = []
    for part in path.split("/"):
        if part in ("", "."):
            continue
        if part == "..":
            if out:
                out.pop()
        else:
            out.append(part)
    return "/" + "/".join(out)


def test_path_expressions_match_rules(spark):
    paths = _paths()
    df = spark.createDataFrame([(p, "/a") for p in paths], "path string, root string")
    got = df.select(
        "path",
        file_name("path").alias("name"),
        file_extension("path").alias("ext"),
        parent_path("path").alias("parent"),
        path_depth("path", "root").alias("depth"),
        F.array_sort(ancestors("path")).alias("anc"),
        normalize_posix(F.concat("path", F.lit("/../x/./y"))).alias("norm"),
    ).collect()
    for r in got:
        p = r["path"]
        assert r["name"] == p.rsplit("/", 1)[-1]
        assert r["ext"] == py_extension(p), p
        assert r["parent"] == (os.path.dirname(p) or "/")
        assert r["depth"] == len([x for x in p.split("/") if x]) - 1
        assert sorted(r["anc"]) == py_ancestors(p), p
        assert r["norm"] == py_normalize(p + "/../x/./y"), p


def test_modes_and_trailing_slashes(spark):
    modes = list(range(0, 4096)) + [0o100644, 0o104755, 0o40777]
    rows = spark.createDataFrame([(m,) for m in modes], "m int").select(
        "m", octal_mode("m").alias("low"), octal_mode("m", 0o7777).alias("full")
    ).collect()
    for r in rows:
        assert r["low"] == oct(r["m"] & 0o777)
        assert r["full"] == oct(r["m"] & 0o7777)
    roots = ["/", "//", "/srv/", "/srv//", "/srv"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in roots], "r string").select(strip_trailing_slashes("r")).collect()]
    assert got == ["/", "/", "/srv", "/srv", "/srv"]
