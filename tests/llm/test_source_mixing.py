from collections import Counter

import pytest

from storlens.llm.source_mixing import mix, source_targets

from .tables import documents, words


def poured(sizes, weights, most):
    """Targets by the rule as stated: share by weight, cut at the limit, share the excess again."""
    targets, free, left = {}, dict(enumerate(sizes)), float(sum(sizes))
    while free:
        share = left / sum(weights[k] for k in free)
        over = [k for k, size in free.items() if share * weights[k] > most * size]
        for k in over or list(free):
            size = free.pop(k)
            targets[k] = most * size if over else share * weights[k]
            left -= targets[k] if over else 0
    return [targets[k] for k in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[100], [5, 1000, 20], [0, 10, 500, 3, 3, 80], [1, 1, 1, 1, 5000]])
def test_targets_match_step_by_step_sharing(spark, sizes):
    table = spark.createDataFrame([(f"s{k}", size) for k, size in enumerate(sizes)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(table).collect()}
    expected = poured(sizes, [k % 3 + 1 for k in range(len(sizes))], 3)
    assert [found[f"s{k}"] for k in range(len(sizes))] == pytest.approx(expected)


def corpus(spark):
    rows = [(k, words(k, 5 + k % 40), "en", None if k % 10 == 9 else f"s{k % 3 if k % 2 else 0}") for k in range(600)]
    return documents(spark, [*rows, (900, None), (901, " \n"), (5, words(5, 10), "en", "s2"), (5, words(5, 10), "en", "s2")])


def test_taken_words_meet_targets(spark):
    found = mix(corpus(spark)).collect()
    assert len(found) == 604
    taken, target = Counter(), {}
    for r in found:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))


@pytest.mark.parametrize("seed", range(4))
def test_short_documents_fill_what_long_ones_leave(spark, seed):
    lengths = [(k, 100 + k * 37 % 400) for k in range(1500)] + [(5000 + k, 20_000 + 997 * k) for k in range(30)]
    docs = documents(spark, [(k, "w " * n, "en", "b" if k % 3 else None) for k, n in lengths])
    for r in mix(docs, seed=seed).groupBy("source").agg({"taken": "sum", "target": "max"}).collect():
        assert abs(r["sum(taken)"] - r["max(target)"]) <= 100


def test_same_draw_in_any_order(spark):
    docs = corpus(spark)
    draw = lambda df: sorted((r["doc_id"], r["row_key"], r["copies"]) for r in mix(df).collect())
    assert draw(docs) == draw(docs.orderBy("text").repartition(5))


def test_empty_table(spark):
    assert mix(corpus(spark).limit(0)).count() == 0
