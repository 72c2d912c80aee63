import random
import re
from hashlib import sha256

import pytest

from storlens.llm.passage_dedup import COVERS, remove_passages

from .tables import documents, words


def plain_removal(rows, window):
    """Every window of every document looked up among those of smaller ids."""
    split = [(k, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for k, text in rows]
    first = {}
    for k, found in split:
        for at in range(len(found) - window + 1):
            run = tuple(found[at : at + window])
            first[run] = min(first.get(run, k), k)
    results = []
    for k, found in split:
        gone = {at + j for at in range(len(found) - window + 1) if first[tuple(found[at : at + window])] < k for j in range(window)}
        kept = " ".join(w for j, w in enumerate(found) if j not in gone)
        results.append((k, len(found), len(gone), sha256(kept.encode()).hexdigest(), kept if gone else None))
    return sorted(results)


@pytest.mark.parametrize("period", COVERS)
def test_covers_hold_every_difference(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


@pytest.mark.parametrize("window", [50, 12, 2])
def test_removes_what_comparing_all_windows_removes(spark, window):
    pick = random.Random(window)
    shared = [words(1000 * k, pick.randint(window - 1, 3 * window)) for k in range(8)]
    rows = []
    for k in range(120):
        own = lambda: words(100_000 + 500 * k + pick.randint(0, 400), pick.randint(0, 40))
        rows.append((k, " ".join(part for _ in range(pick.randint(0, 4)) for part in (own(), pick.choice(shared), own()))))
    rows += [(200 + k, rows[k][1]) for k in range(0, 60, 3)] + [(300, shared[0].replace(" ", "\n\t ")), (301, None), (302, ""), (303, "a " * 3000), (304, "a " * 200)]
    rows += [(305, " ".join(f" é{k % 7}" for k in range(400))), (306, " ".join(f" é{k % 7}" for k in range(3, 90)))]
    found = sorted(tuple(r) for r in remove_passages(documents(spark, rows), window).collect())
    assert found == plain_removal(rows, window)


def test_repeated_and_missing_ids(spark):
    text = words(0, 80)
    rows = [(4, text), (4, text), (4, words(10, 90)), (None, text), (None, words(5, 60))]
    found = sorted((r["doc_id"] or -1, r["n_words"], r["n_removed"]) for r in remove_passages(documents(spark, rows)).collect())
    assert found == [(-1, 60, 60), (-1, 80, 80), (4, 80, 0), (4, 80, 0), (4, 90, 0)]
    assert remove_passages(documents(spark, rows).limit(0)).count() == 0
