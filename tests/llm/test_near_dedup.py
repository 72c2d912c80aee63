import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storlens.llm import near_dedup
from storlens.llm.near_dedup import anchored_edits, classify, edits, order_sketch, similar
from storlens.llm.words import as_bytes, word_hashes

from .tables import documents, words


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


texts = st.lists(st.integers(1, 30), max_size=40)


@settings(max_examples=300, deadline=None)
@given(texts, texts, st.integers(0, 20))
def test_band_finds_the_edit_distance(a, b, most):
    x, y = (np.array(t, dtype=np.uint64) for t in (a, b))
    distance = plain_edits(a, b)
    assert edits(x, y, most) == min(distance, most + 1)
    assert anchored_edits(x, y) >= distance
    assert similar(x, y, 0.8) == (distance <= 0.2 * max(len(a), len(b)) + 1e-9)


def test_pairs_at_the_threshold_share_a_bucket():
    """Of pairs with nearly a fifth of their words changed, each at a place of its own, nine in ten meet."""
    draw, met = np.random.default_rng(2), 0
    for k in range(300):
        a = draw.integers(1, 1 << 60, 200).astype(np.uint64)
        b = a.copy()
        b[draw.choice(200, 39, replace=False)] = draw.integers(1, 1 << 60, 39).astype(np.uint64)
        assert similar(a, b, 0.8)
        met += bool((order_sketch(a) == order_sketch(b)).any())
    assert met >= 270


def test_classes_of_copies_and_near_copies(spark):
    text = words(0, 200).split()
    near = lambda k: " ".join("changed" if i % 40 == k % 40 else w for i, w in enumerate(text))
    rows = [(k, near(k)) for k in range(30)] + [(100 + k, near(0)) for k in range(30)]
    passage = " ".join(text[:60])
    other = [(200 + k, words(1000 * (k + 1), 200) + " " + passage) for k in range(20)]
    odd = [(300, None), (301, ""), (302, "one"), (303, "one"), (304, "two"), (305, "w " * 30_000), (305, "w " * 30_000), (None, near(3))]
    found = {(r["doc_id"], r["row_key"]): r for r in classify(documents(spark, rows + other + odd)).collect()}
    classes = {}
    for (doc_id, _), r in found.items():
        classes.setdefault(r["class_id"], set()).add(doc_id)
    assert classes.pop(129) == {k for k, _ in rows} | {None}
    assert classes == {k: {k} for k, _ in other} | {301: {300, 301}, 303: {302, 303}, 304: {304}, 305: {305}}
    assert {r["doc_id"] for r in found.values() if r["kept"]} == {129, 301, 303, 304, 305} | {k for k, _ in other}


@pytest.mark.parametrize("held", [1_000_000, 10_000])
def test_all_pairs_of_a_bucket_count(spark, monkeypatch, held):
    """Copies with scattered edits, many of them too far from the first of their buckets."""
    monkeypatch.setattr(near_dedup, "HELD_TOGETHER", held)
    draw, text = np.random.default_rng(5), words(0, 150).split()
    copies = []
    for k in range(300):
        changed = draw.random(150) < draw.uniform(0.06, 0.14)
        copies.append(" ".join(f"x{k}_{i}" if c else w for i, (w, c) in enumerate(zip(text, changed))))
    hashed = [word_hashes(as_bytes(c)) for c in copies]
    sketched = np.array([order_sketch(h) for h in hashed])
    label = np.arange(300)
    for a in range(300):
        for b in np.flatnonzero((sketched[a] == sketched).any(axis=1)):
            if label[a] != label[b] and similar(hashed[a], hashed[b], 0.8):
                label[label == label[b]] = label[a]
    expected = {frozenset(np.flatnonzero(label == k).tolist()) for k in set(label.tolist())}
    classes = {}
    for r in classify(documents(spark, list(enumerate(copies)))).collect():
        classes.setdefault(r["class_id"], set()).add(r["doc_id"])
    assert {frozenset(c) for c in classes.values()} == expected


def test_near_copies_are_compared_about_once_each(spark, monkeypatch):
    draw, text, compared = np.random.default_rng(7), words(0, 200).split(), []
    copies = [(k, " ".join(f"x{k}_{i}" if c else w for i, (w, c) in enumerate(zip(text, draw.random(200) < 0.03)))) for k in range(400)]
    plain = near_dedup.compare
    monkeypatch.setattr(near_dedup, "compare", lambda pairs, *rest: compared.append(pairs.count()) or plain(pairs, *rest))
    assert {r["class_size"] for r in classify(documents(spark, copies)).collect()} == {400}
    assert sum(compared) < 2 * len(copies)


def test_empty_table(spark):
    assert classify(documents(spark, [(1, "a")]).limit(0)).count() == 0
