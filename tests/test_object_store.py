"""Bucket listings become inventory rows (made-up object listing)."""

import datetime as dt

from storlens.sources.object_store import object_inventory


def test_nearest_prefix_and_placeholders(spark):
    t = dt.datetime(2026, 9, 1)
    listing = spark.createDataFrame(
        [
            ("logs", "app/2026/a.LOG", 10, t, None),
            ("logs", "app/2026/", 0, t, None),
            ("logs", "app/x.tar.gz", 20, t, "svc"),
            ("logs", "other/b", 5, t, None),
            ("data", "c.csv", 7, t, None),
        ],
        "bucket string, key string, size_bytes bigint, last_modified timestamp, owner string",
    )
    prefixes = spark.createDataFrame([("logs", "app/"), ("logs", "app/2026"), ("data", "")], "bucket string, prefix string")
    rows = {r["path"]: r for r in object_inventory(listing, prefixes, dt.date(2026, 9, 2)).collect()}
    assert set(rows) == {"/logs/app/2026/a.LOG", "/logs/app/x.tar.gz", "/data/c.csv"}
    assert rows["/logs/app/2026/a.LOG"]["depth"] == 1
    assert rows["/logs/app/2026/a.LOG"]["extension"] == ".log"
    assert rows["/logs/app/x.tar.gz"]["depth"] == 1 and rows["/logs/app/x.tar.gz"]["owner"] == "svc"
    assert rows["/data/c.csv"]["parent_path"] == "/data"


def test_prefixes_are_plain_text_and_repeated_rows_count_once(spark):
    t = dt.datetime(2026, 9, 1)
    listing = spark.createDataFrame(
        [("logs", key, 1, t, None) for key in ("logs/2026-01/x", "logs/2026-01/x", "logs/2026/y", "LOGS/2026/z", "kept/")],
        "bucket string, key string, size_bytes bigint, last_modified timestamp, owner string",
    )
    under = lambda prefix: sorted(r["path"] for r in object_inventory(listing, spark.createDataFrame([("logs", prefix)], "bucket string, prefix string"), dt.date(2026, 9, 2)).collect())
    assert under("logs/2026") == ["/logs/logs/2026-01/x", "/logs/logs/2026/y"]
    assert under("kept") == ["/logs/kept/"]
