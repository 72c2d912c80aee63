"""Snapshot table writes: one date replaced, empty dates, restarts."""

import datetime as dt
import os

import pytest

from storlens import entrypoints as ep
from storlens.session import work_path
from storlens.sources.landed import SCHEMAS, Landed


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    return Landed.load(spark, sf0001)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_rewriting_a_date_computes_only_its_scans(spark, monkeypatch):
    folder, computed, plain = work_path(spark, "one-date-test"), [], ep.snapshot_parts
    days = [dt.datetime(2026, 9, k, tzinfo=dt.timezone.utc) for k in (1, 2)]
    rows = {
        "scan_runs": [(k, "h1", day.date(), ["/d"], day, day, "ok", 0, 4096) for k, day in enumerate(days)],
        "fs_entries": [(k, "/d", f"/d/{k}", "file", 5, day, 1000, 100, 33188, None, None, day) for k, day in enumerate(days)],
        "file_blobs": [], "accounts": [(1000, "ann")], "account_groups": [(100, "staff")],
    }
    for name, of in rows.items():
        spark.createDataFrame(of, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")

    def parts(landed, runs):
        computed.extend(r["scan_date"] for r in runs.collect())
        return plain(landed, runs=runs)

    monkeypatch.setattr(ep, "snapshot_parts", parts)
    assert sorted(r["path"] for r in ep.write_snapshot(spark, folder).collect()) == ["/d/0", "/d/1"]
    assert computed == [days[1].date()]
