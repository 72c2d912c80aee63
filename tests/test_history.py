"""The stored history of paths: any past scan comes back, however scans were added."""

import datetime as dt
import random

import pytest

from storlens.operators.scans import effective_runs
from storlens.plans import history
from storlens.plans.snapshot import effective_entries
from storlens.session import work_path
from storlens.sources.landed import FS_ENTRIES_SCHEMA, SCAN_RUNS_SCHEMA, Landed

NOON = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)


def landed(spark, scans):
    """Tables of made-up scans: (scan_id, host, day, {path: size})."""
    day = lambda n: (NOON + dt.timedelta(days=n)).date()
    runs = [(k, host, day(n), ["/"], NOON + dt.timedelta(days=n, seconds=k), None, "ok", 1024, 4096) for k, host, n, _ in scans]
    rows = [(k, "/", path, "file", size, NOON, 0, 0, None, None, None, NOON) for k, _, _, files in scans for path, size in files.items()]
    empty = spark.createDataFrame([], "uid long")
    return Landed(spark.createDataFrame(runs, SCAN_RUNS_SCHEMA), spark.createDataFrame(rows, FS_ENTRIES_SCHEMA), empty, empty, empty)


def random_scans(seed):
    pick = random.Random(seed)
    files = lambda: {f"/f{k}": pick.choice([1, 2, None]) for k in range(6) if pick.random() < 0.7}
    return [(10 * h + n + 1, f"h{h}", n, files() if pick.random() < 0.9 else {}) for h in range(2) for n in range(5) if pick.random() < 0.85]


def versions(rows):
    return sorted(map(str, rows.collect()))


@pytest.mark.parametrize("seed", [1])
def test_any_order_of_scans_gives_the_same_history(spark, seed):
    scans = random_scans(seed)
    at_once = versions(history.extend_history(spark, landed(spark, scans), work_path(spark, "once")))
    shuffled = random.Random(seed).sample(scans, len(scans))
    table = work_path(spark, "steps")
    for part in (shuffled[:4], shuffled[4:]):
        # each step sees only its own scans, the earlier ones are no longer landed
        found = history.extend_history(spark, landed(spark, part), table)
    assert versions(found) == at_once
    assert versions(history.extend_history(spark, landed(spark, scans), table)) == at_once


def test_a_rerun_replaces_its_day(spark):
    table = work_path(spark, "rerun")
    history.extend_history(spark, landed(spark, [(1, "a", 0, {"/x": 1}), (2, "a", 1, {"/x": 1, "/y": 1}), (3, "a", 2, {"/x": 1})]), table)
    found = history.extend_history(spark, landed(spark, [(9, "a", 1, {})]), table)
    want = history.extend_history(spark, landed(spark, [(1, "a", 0, {"/x": 1}), (9, "a", 1, {}), (3, "a", 2, {"/x": 1})]), work_path(spark, "want"))
    assert versions(found) == versions(want) and found.count() == 2


def test_a_stopped_run_is_repeated(spark, monkeypatch):
    scans = [(1, "a", 0, {"/x": 1, "/y": 2}), (2, "a", 1, {"/x": 5}), (3, "a", 2, {"/y": 2}), (4, "b", 1, {"/x": 1})]
    want = versions(history.extend_history(spark, landed(spark, scans), work_path(spark, "whole")))
    write = history.replace_partitions
    for first, stop_after in ((scans[:1], 1), ([scans[0], scans[2]], 2)):
        table = work_path(spark, "stopped")
        history.extend_history(spark, landed(spark, first), table)
        calls = []

        def failing(rows, path, column, values):
            if len(calls) == stop_after:
                raise RuntimeError("stopped")
            calls.append(values)
            return write(rows, path, column, values)

        monkeypatch.setattr(history, "replace_partitions", failing)
        with pytest.raises(RuntimeError):
            history.extend_history(spark, landed(spark, scans), table)
        monkeypatch.setattr(history, "replace_partitions", write)
        assert versions(history.extend_history(spark, landed(spark, scans), table)) == want


def test_every_scan_comes_back(spark, sf0001):
    tables = Landed.load(spark, sf0001)
    table = work_path(spark, "history")
    history.extend_history(spark, tables, table)
    runs, entries = effective_entries(tables)
    entries = entries.select("scan_date", "host", "path", *history.VALUES).cache()
    for date in [r[0] for r in effective_runs(tables.scan_runs).select("scan_date").distinct().orderBy("scan_date").collect()][::4]:
        hosts = runs.filter(runs["scan_date"] == date).select("host")
        want = entries.filter(entries["scan_date"] == date).drop("scan_date")
        assert versions(history.scan_on(spark, table, date).join(hosts, "host", "left_semi")) == versions(want)
