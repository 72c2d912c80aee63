"""Comparisons of scans on a few rows with results worked out by hand."""

import datetime as dt
from storlens.plans.reports import filter_inventory

ONE, TWO = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
ENTRY = "host string, scan_date date, path string, kind string, size_bytes bigint, mtime timestamp, st_mode int"


def _scans(spark, rows, hosts="ab"):
    runs = spark.createDataFrame([(h, d) for h in hosts for d in (ONE, TWO)], "host string, scan_date date")
    return spark.createDataFrame([(h, d, p, "file", s, None, 0o100644) for h, d, p, s in rows], ENTRY), runs


def test_filter_conditions_hold_together_and_are_optional(spark):
    rows = [("ann", ".log", "/vol/p.1/a.log", ONE), ("ann", ".log", "/vol/p.10/a.log", ONE), ("bob", ".log", "/vol/p.1/b.log", ONE), ("ann", "", "/vol/p.1/c", TWO)]
    table = spark.createDataFrame(rows, "owner string, extension string, path string, scan_date date")
    paths = lambda **given: {r["path"] for r in filter_inventory(table, **given).collect()}
    assert len(paths()) == 4
    assert paths(owners=["ann"], directory="/vol/p.1/") == {"/vol/p.1/a.log", "/vol/p.1/c"}
    assert paths(extensions=[""]) == paths(from_date="2026-09-02") == {"/vol/p.1/c"}
    assert paths(to_date=ONE, owners=["bob"]) == {"/vol/p.1/b.log"}
