"""Removes passages that an earlier document of the corpus already holds.

A passage is a run of at least ``window`` words. Where two documents share one,
however it lies in them, a difference cover gives both the same starting
points: of every ``period`` positions only those of the cover are hashed, and
for any two offsets some position of the passage is in the cover of both. So a
fifth of all positions finds every shared passage (its anchors). Around
anchors that more than one text holds, whole windows are hashed to extend the
match exactly, and a window that starts in an earlier document as well goes,
with all its words.

Only the first document of equal texts is searched; the others hold nothing
new. Documents are judged on the input, so what is removed from one doesn't
save it in another. Windows are compared by 96-bit hashes. A hash that many
documents share is counted before the shuffle and joined as a plain key.

Defined results: a null text has no words; texts shorter than a window stay as
they are; "earlier" means a smaller doc_id, so rows that repeat an id leave
each other alone; null ids come last; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import text_or_empty
from .words import mixed, runs, word_hashes

#: Perfect difference sets: every offset modulo the period is the difference of two members.
COVERS = {3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27), 57: (0, 1, 6, 15, 22, 26, 45, 55)}
_SECOND = np.uint64(0xA24BAED4963EE407)


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least a third of a window, and its cover."""
    period = max((p for p in COVERS if window - p + 1 >= max(window / 3, 1)), default=1)
    return period, COVERS.get(period, (0,))


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the cover and the hashes of the words there, for texts of at least a window."""
    period, cover = cover_for(window)
    size = window - period + 1
    if len(words) < window:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    at = (np.arange(0, len(words), period)[:, None] + np.array(cover)).ravel()
    at = at[at + size <= len(words)]
    return at, runs(words, at, size)


def window_starts(at: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Where a window can start that holds one of the anchors at ``at`` among its first positions."""
    period, _ = cover_for(window)
    edges = np.zeros(n_words + 2, dtype=np.int64)
    np.add.at(edges, np.maximum(at - period + 1, 0), 1)
    np.add.at(edges, at + 1, -1)
    return np.flatnonzero(edges.cumsum()[: n_words - window + 1] > 0)


def _text_key() -> list[Column]:
    """Two hashes that tell texts apart, and the id that decides which document is earlier."""
    text = text_or_empty()
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place")
    return [F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2"), place]


def _mark(docs: DataFrame, window: int) -> DataFrame:
    """Every document with its number of words, the digest of its words joined by blanks, and its anchors."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, found = [], [], []
            for text in batch.column(4):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                digests.append(sha256(b" ".join(words)).hexdigest())
                found.append(anchors(word_hashes(np.frombuffer(text.as_py() or b"", dtype=np.uint8)), window)[1].view(np.int64))
            columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], names)

    names = ["doc_id", "key", "key2", "place", "n_words", "kept_sha256", "anchors"]
    rows = docs.select(F.col("doc_id").cast("long"), *_text_key(), F.encode("text", "UTF-8"))
    return materialize(rows.mapInArrow(mark, "doc_id long, key long, key2 long, place long, n_words long, kept_sha256 string, anchors array<long>"))


def _suspects(docs: DataFrame, marked: DataFrame, texts: DataFrame) -> DataFrame:
    """The first document of each text that shares an anchor with another text, and which of its anchors it shares."""
    held = marked.select("key", F.explode("anchors").alias("anchor")).groupBy("anchor")
    shared = materialize(held.agg(F.min("key").alias("a"), F.max("key").alias("b")).filter("a < b").select("anchor"))
    at = marked.select("key", F.posexplode("anchors").alias("nth", "anchor")).join(shared, "anchor", "left_semi")
    found = at.groupBy("key").agg(F.array_sort(F.collect_set("nth")).alias("nth"))
    first = materialize(texts.join(found, "key").select("key", "key2", "place", "nth"))
    return materialize(docs.select(*_text_key(), F.encode("text", "UTF-8").alias("text")).join(first, ["key", "key2", "place"]).drop("key2"))


def _repeated_stretches(suspects: DataFrame, window: int) -> DataFrame:
    """Of each document the windows that start in an earlier one too, as stretches of starts from ``begins`` to ``ends``."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, place, text, nth in zip(*(column.to_pylist() for column in batch.columns)):
                words = word_hashes(np.frombuffer(text, dtype=np.uint8))
                starts = window_starts(anchors(words, window)[0][nth], len(words), window)
                first, second = (runs(w, starts, window) for w in (words, mixed(words ^ _SECOND)))
                hashes = [first.view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)]
                columns = [np.full(len(starts), key), np.full(len(starts), place), *hashes, starts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "place", "hash", "hash2", "start"])

    windows = suspects.select("key", "place", "text", "nth").mapInArrow(extend, "key long, place long, hash long, hash2 int, start int")
    windows = materialize(windows)
    held = windows.groupBy("hash", "hash2").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    earlier = materialize(held.filter("first < last").drop("last"))
    gone = windows.join(earlier, ["hash", "hash2"]).filter("first < place")
    starts = gone.groupBy("key", "place").agg(F.array_sort(F.collect_set("start")).alias("starts"))
    begins = F.filter("starts", lambda s, k: (k == 0) | (F.get("starts", k - 1) < s - 1))
    ends = F.filter("starts", lambda s, k: (k == F.size("starts") - 1) | (F.get("starts", k + 1) > s + 1))
    return materialize(starts.select("key", "place", begins.alias("begins"), ends.alias("ends")))


def _cut(suspects: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """What is left of the documents with repeated stretches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, left = [], []
            for text, begins, ends in zip(*batch.columns[2:]):
                words = text.as_py().split()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, begins.values.to_numpy(), 1)
                np.add.at(edges, ends.values.to_numpy() + window, -1)
                kept = np.flatnonzero(edges.cumsum()[:-1] == 0)
                removed.append(len(words) - len(kept))
                left.append(b" ".join([words[k] for k in kept]).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(removed, pa.int64()), pa.array(left, pa.string())], names)

    names = ["key", "place", "cut", "rest"]
    joined = suspects.join(stretches, ["key", "place"]).dropDuplicates(["key", "place"])
    return joined.select("key", "place", "text", "begins", "ends").mapInArrow(cut, "key long, place long, cut long, rest string")


def remove_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Take from each document the passages of ``window`` words or more that a smaller doc_id holds.

    Columns: doc_id, n_words, n_removed, ``kept_sha256`` (digest of the words
    that stay, joined by one blank) and ``changed``, these words themselves,
    null where nothing was removed. Words are runs of other characters than
    white space. Texts that stay as they are aren't shuffled a second time.
    """
    marked = _mark(docs, window)
    texts = materialize(marked.filter(F.size("anchors") > 0).groupBy("key", "key2").agg(F.min("place").alias("place"), F.max("place").alias("last")))
    suspects = _suspects(docs, marked, texts)
    changed = materialize(_cut(suspects, _repeated_stretches(suspects, window), window))
    copied = texts.filter("place < last").select("key", "key2", F.col("place").alias("first"))
    judged = marked.drop("anchors").join(copied, ["key", "key2"], "left").join(changed, ["key", "place"], "left")
    copy = F.col("place") > F.col("first")
    rest = F.when(copy, "").otherwise(F.col("rest"))
    return judged.select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0))).alias("n_removed"),
        F.when(rest.isNull(), F.col("kept_sha256")).otherwise(F.sha2(F.encode(rest, "UTF-8"), 256)).alias("kept_sha256"),
        rest.alias("changed"),
    )
