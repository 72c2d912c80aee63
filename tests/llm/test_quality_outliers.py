import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storlens.llm.quality_outliers import STATISTICS, consistency, count_text, determinant_estimates, judge

from .tables import documents, words


def plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    covered = {i + k for i in range(len(found) - 4) if runs[tuple(found[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é漢#|\n\t\x0b\xa0\x1c", max_size=120))
def test_counts_match_a_plain_version(text):
    assert count_text(text)[:5] == plain_counts(text)


def test_outliers_of_each_group_go(spark):
    clean = [(k, words(k * 50, 40 + k % 30) + ".", "en", "a" if k % 3 else None) for k in range(600)]
    junk = [(1000 + k, " ".join(f"{w}#$%" for w in words(k, 60).split()), "en", "a") for k in range(100)]
    odd = [(2000, None), (2001, "too short"), (2002, "again and again and again " * 40), (2003, words(7, 30_000), "en", "a"), (1, words(50, 41) + ".", "en", "a")]
    verdict = {}
    for r in judge(documents(spark, clean + junk + odd)).collect():
        verdict.setdefault(r["doc_id"], set()).add(r["kept"])
    assert {k for k, kept in verdict.items() if kept == {True}} == {k for k, *_ in clean} | {2003}


def test_few_documents_face_fixed_limits_only(spark):
    found = judge(documents(spark, [(1, "#$% " * 3 + words(1, 20)), (2, "word")])).collect()
    assert {r["doc_id"]: r["kept"] for r in found} == {1: True, 2: False}
    assert judge(documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_estimates_see_past_junk_and_match_all_of_a_normal_group(spark):
    chance, size = np.random.default_rng(5), len(STATISTICS)
    clean = chance.normal(size=(6000, size))
    junk = chance.normal(8, 0.1, size=(1200, size))
    rows = [("mixed", k, *map(float, v)) for k, v in enumerate(np.vstack([clean, junk]))] + [("few", 0, *[0.0] * size)]
    table = spark.createDataFrame(rows, "group string, place long, " + ", ".join(f"{s} double" for s in STATISTICS))
    (found,) = determinant_estimates(table).collect()
    covariance = np.linalg.inv(np.reshape(found["precision"], (size, size)))
    assert found["group"] == "mixed" and np.abs(found["centre"]).max() < 0.1
    # junk takes a sixth of the rows, so the inner three quarters reach further out than in a clean group
    assert np.abs(covariance - np.diag(np.diag(covariance))).max() < 0.1 and 0.95 < np.diag(covariance).mean() < 1.5


def test_consistency_matches_simulated_vectors():
    vectors = np.random.default_rng(1).normal(size=(200_000, 6))
    far = (vectors**2).sum(axis=1)
    inner = vectors[far <= np.quantile(far, 0.75)]
    assert abs(consistency(0.75, 6) * inner.var() - 1) < 0.01


def test_documents_of_small_groups_are_judged_by_all(spark):
    clean = [(k, words(k * 50, 40 + k % 30) + ".", "en", "a") for k in range(400)]
    rare = [(1000, words(3, 50) + ".", "xx", "b"), (1001, " ".join(f"{w}#$%" for w in words(9, 60).split()), "yy", None)]
    kept = {r["doc_id"]: r["kept"] for r in judge(documents(spark, clean + rare)).collect()}
    assert kept.pop(1001) is False and all(kept.values())
