import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from storlens.llm.target_resampling import resample

from .tables import documents, words


def plain_runs(text, longest):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(found), [" ".join(found[k : k + n]) for n in range(1, longest + 1) for k in range(len(found) - n + 1)]


def plain_scores(rows, target, longest, buckets, min_words, percent):
    """The draw as its formulas state it, one document at a time."""
    bucket = lambda run: crc32(run.encode()) % buckets
    corpus, wanted = Counter(), Counter()
    for texts, counts in ((rows.values(), corpus), (target, wanted)):
        for text in texts:
            counts.update(map(bucket, plain_runs(text, longest)[1]))
    s, t = sum(corpus.values()), sum(wanted.values())
    found = {}
    for doc_id, text in rows.items():
        n_words, runs = plain_runs(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in map(bucket, runs)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        found[doc_id] = [n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((d for d in found if found[d][0] >= min_words), key=lambda d: (-found[d][3], d))
    ranks = {d: k + 1 for k, d in enumerate(able[: len(able) * percent // 100])}
    return {d: (*values, ranks.get(d)) for d, values in found.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks_match_the_formulas(spark, longest):
    rows = {k: words(k % 40, 5 + k % 50) for k in range(200)}
    rows |= {500: None, 501: "", 502: "Ünï-CODE, İstanbul 12_3\x00é x ẞ", 503: "same words " * 5000, 504: "!?", 505: rows[30]}
    target = [words(3, 60), None, "same WORDS"]
    docs = documents(spark, list(rows.items()))
    wanted = spark.createDataFrame([(text, 1) for text in target], "text string, bucket int")
    found = resample(docs, wanted, percent=30, longest=longest, buckets=100).collect()
    expected = plain_scores(rows, target, longest, 100, 20, 30)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)


def test_draws_what_is_like_the_target(spark):
    rows = [(k, words(0 if k % 5 == 0 else 10_000 + 100 * k, 60)) for k in range(500)]
    target = spark.createDataFrame([(words(0, 60),)] * 3000, "text string")
    drawn = [r["doc_id"] for r in resample(documents(spark, rows), target).filter("rank is not null").collect()]
    assert len(drawn) == 50 and sum(k % 5 == 0 for k in drawn) > 40


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = documents(spark, [(1, words(0, 30)), (1, words(0, 30)), (None, words(5, 30)), (None, None)])
    found = resample(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).count() == 4
