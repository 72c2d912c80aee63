"""Estimates within their stated error, and the dashboard rebuild."""

import math
import os

import pytest

import storlens.entrypoints as ep
from storlens.plans import trends
from storlens.plans.dashboard import report_tables
from storlens.plans.snapshot import snapshot_rows
from storlens.reference import snapshot_prefix
from storlens.sources.landed import Landed

from .compare import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_path_estimates_within_five_percent(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(
        ((h, str(d)), n)
        for h, d, n in duck(tables).execute(
            "SELECT r.host, r.scan_date, count(DISTINCT e.path) FROM fs_entries e JOIN scan_runs r USING (scan_id) GROUP BY ALL"
        ).fetchall()
    )
    got = {(r["host"], str(r["scan_date"])): r["est_distinct_paths"] for r in ep.approx_distinct_paths(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_size_quantiles_within_rank_tolerance(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(tables)
    sizes = {}
    for h, d, s in con.execute(snapshot_prefix() + "\nSELECT host, scan_date, size_bytes FROM snapshot").fetchall():
        sizes.setdefault((h, str(d)), []).append(s)
    got = ep.approx_size_quantiles(spark, tables).collect()
    assert len(got) == len(sizes)
    for r in got:
        values = sorted(v for v in sizes[(r["host"], str(r["scan_date"]))] if v is not None)
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert r[col] in values[lo - 1 : hi], (r["host"], col)


def test_dashboard_rebuild_writes_every_report(spark, sf0001):
    out = {r["report"]: r["rows"] for r in ep.dashboard_refresh(spark, sf0001).collect()}
    landed = Landed.load(spark, sf0001)
    expected = report_tables(snapshot_rows(landed, with_hashes=False))
    assert set(expected) <= set(out)
    for name in ("count_by_extension", "usage_by_owner", "daily_scans", "storage_usage", "top_largest_files"):
        assert out[name] == expected[name].count(), name


def test_directory_growth_reads_the_stored_use(spark, sf0001):
    snapshot = snapshot_rows(Landed.load(spark, sf0001), with_hashes=False)
    growth = report_tables(snapshot)["fastest_growing_directories"]
    assert "explode" not in growth._jdf.queryExecution().optimizedPlan().toString()
    expected = trends.fastest_growing_directories(snapshot).collect()
    assert expected and sorted(growth.collect()) == sorted(expected)
