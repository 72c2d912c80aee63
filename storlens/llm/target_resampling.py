"""Draws the documents of a corpus whose words look most like a target collection.

Importance resampling over hashed word runs: every run of one to ``longest``
words falls into one of ``buckets`` buckets, each bucket is worth the log ratio
of its share in the target to its share in the corpus, and a document weighs
the mean worth of its runs. Gumbel noise from a hash of the id is added to the
weights, so that taking the highest scores draws without replacement in
proportion to them, and every rerun draws the same documents.

Words come from the UTF-8 bytes: one table of 256 bytes lower-cases letters and
blanks separators, ``split`` cuts. The checksum of a run of words is continued
from that of the run without its last word. Texts are read twice and never
shuffled; tasks send one count per bucket.

Defined results: a null or empty text has no runs and weighs 0; rows that
repeat an id are scored each, ties go to the smaller id; a null id draws the
noise of an empty one and comes last among ties; an empty target makes rare
runs worth more; an empty corpus gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import identity, place_in_order

#: Letters A to Z in lower case; a to z, digits and bytes of longer characters as they are; all else blank.
LOWER_OR_BLANK = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def run_checksums(text: bytes | None, longest: int) -> tuple[int, list[int]]:
    """How many words a text has, and the CRC-32 of each run of 1 to ``longest`` words joined by a blank."""
    words = (text or b"").translate(LOWER_OR_BLANK).split()
    ends = list(map(crc32, words))
    found = ends
    if longest > 1:
        further = [b" " + word for word in words]
        for size in range(1, longest):
            ends = list(map(crc32, further[size:], ends))
            found = found + ends
    return len(words), found


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all ``texts`` (its column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            seen: Counter[int] = Counter()
            for text in batch.column(0):
                seen.update(run_checksums(text.as_py(), longest)[1])
            sums = np.fromiter(seen, np.int64, len(seen))
            np.add.at(total, sums % buckets, np.fromiter(seen.values(), np.int64, len(seen)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    parts = texts.select(F.encode("text", "UTF-8")).mapInArrow(count, "bucket long, runs long")
    total = np.zeros(buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        total[row["bucket"]] = row["runs"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = lambda s, t: (t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Score every document of ``docs`` and rank the drawn ones.

    Columns: doc_id, n_words, n_features, weight, score and rank. Of the
    documents with at least ``min_words`` words, ``percent`` percent are drawn,
    rounded down; the others have a null rank.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = []
            for text in batch.column(2):
                n_words, runs = run_checksums(text.as_py(), longest)
                worth = int(gains[np.array(runs, dtype=np.int64) % buckets].sum())
                measured.append((n_words, len(runs), worth // len(runs) if runs else 0))
            counts = np.array(measured, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, counts.T)], names)

    names = ["doc_id", "row_key", "n_words", "n_features", "weight"]
    rows = docs.select(F.col("doc_id").cast("long"), identity(docs), F.encode("text", "UTF-8"))
    weighed = rows.mapInArrow(weigh, ", ".join(f"{name} long" for name in names))
    noise_key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(noise_key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn)))))
    long_enough = F.col("n_words") >= min_words
    taken = scored.filter(long_enough).count() * percent // 100
    ranked = place_in_order(scored.filter(long_enough), F.desc("score"), F.asc_nulls_last("doc_id"), "row_key")
    rank = F.when(F.col("position") < taken, F.col("position") + 1)
    result = ranked.withColumn("rank", rank).drop("position").unionByName(scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long")))
    return result.drop("row_key")
