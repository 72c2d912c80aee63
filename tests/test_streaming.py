"""Streaming jobs on small event files the tests write (made-up events)."""

import datetime as dt
import random

import pytest
from storlens.session import work_path
from storlens.sources.landed import FS_EVENTS_SCHEMA, SCHEMAS
from storlens.streaming import bursts

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def _event(eid, path, op, t, recv=None, dest=None, size=None, uid=1000, host="h1"):
    return (eid, host, path, op, dest, size, T0 if size is not None else None,
            uid if op not in ("delete",) else None, 100 if op != "delete" else None,
            33188 if op != "delete" else None, T0 + dt.timedelta(seconds=t),
            T0 + dt.timedelta(seconds=recv if recv is not None else t + 1))


def naive(v):
    """Session time zone is UTC; Spark returns naive UTC datetimes."""
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, FS_EVENTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _stream(spark, folder):
    return spark.readStream.schema(FS_EVENTS_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def _brute_force_state(rows):
    """Apply events per path in (event_time, event_id) order, resolving
    renames by processing all paths in global time order."""
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    evs = sorted(seen.values(), key=lambda r: (r[10], r[0]))
    state, updated = {}, {}
    fields = lambda r: [r[5], r[6], r[7], r[8], r[9]]
    for r in evs:
        key = (r[1], r[2])
        op = r[3]
        if op in ("create", "modify", "chmod", "chown"):
            old = state.get(key, [None] * 5)
            state[key] = [n if n is not None else o for n, o in zip(fields(r), old)]
            updated[key] = r[10]
        elif op == "delete":
            state.pop(key, None)
        elif op == "rename":
            carried = state.pop(key, [None] * 5)
            dkey = (r[1], r[4])
            old = state.get(dkey, [None] * 5)
            state[dkey] = [n if n is not None else o for n, o in zip(carried, old)]
            updated[dkey] = r[10]
    return {k: (v, updated[k]) for k, v in state.items()}


def plain_bursts(rows, gap):
    """Bursts of one host by walking its events in order."""
    found = []
    for _, _, path, op, *_, time, _ in sorted({r[0]: r for r in rows}.values(), key=lambda r: r[-2]):
        if not found or (time - found[-1][-1][0]).total_seconds() >= gap:
            found.append([])
        found[-1].append((time, path, op))
    count = lambda b, op: sum(o == op for *_, o in b)
    return sorted((naive(b[0][0]), naive(b[-1][0]), len(b), len({p for _, p, _ in b}), count(b, "delete"), count(b, "rename")) for b in found)


def test_bursts_grow_and_merge_with_late_events_and_restarts(spark):
    base = work_path(spark, "bursts-test")
    pick = random.Random(4)
    # around midnight, with exact gaps, and in an order that has nothing to do with time
    rows = [_event(k, f"/p{pick.randint(0, 9)}", pick.choice(["create", "delete", "rename"]), 86400 + pick.randint(-40, 40) * 15) for k in range(40)]
    other = [_event(100 + k, "/x", "modify", 60 * k, host="h2") for k in range(3)]
    for k, part in enumerate((rows[:15] + other[:1], rows[15:30] + rows[:5] + other[2:], rows[30:] + other[1:2])):
        _write(spark, f"{base}/in", str(k), part)
        found = bursts.change_bursts(_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/ck", gap_seconds=60).collect()
        seen = {r[0] for j in range(k + 1) for r in (rows[:15], rows[15:30], rows[30:])[j]}
        assert sorted(tuple(r)[1:] for r in found if r["host"] == "h1") == plain_bursts([r for r in rows if r[0] in seen], 60)
    assert [r["event_count"] for r in found if r["host"] == "h2"] == [1, 1, 1]


@pytest.fixture(scope="module")
def in_parts(spark):
    """Landed tables that are folders of several files each: two scans of a host and the events between them."""
    folder, day, gib = work_path(spark, "parts-test"), dt.timedelta(days=1), 1 << 30
    run = lambda k: (k, "h1", (T0 + (k - 1) * day).date(), ["/d"], T0 + (k - 1) * day, T0 + (k - 1) * day, "ok", 0, 4096)
    entry = lambda k, path, size: (k, "/d", path, "file", size, T0, 1000, 100, 33188, None, None, T0 + (k - 1) * day)
    rows = {
        "scan_runs": [run(1), run(2)],
        "fs_entries": [entry(1, "/d/a", 5), entry(2, "/d/a", gib), entry(2, "/d/b", 7)],
        "fs_events": [
            _event(1, "/d/a", "modify", 10, size=gib), _event(1, "/d/a", "modify", 10, recv=500, size=gib), _event(2, "/d/b", "create", 20, size=7),
            _event(3, "/d/t", "create", 4000, size=1), _event(4, "/d/t", "delete", 4030),
        ],
        "file_blobs": [], "accounts": [(1000, "ann")], "account_groups": [(100, "staff")],
    }
    for name, of in rows.items():
        spark.createDataFrame(of, SCHEMAS[name]).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())
