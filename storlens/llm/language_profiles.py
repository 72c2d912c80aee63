"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three letters of a language
in order of frequency (Cavnar and Trenkle, 1994). A document gets such a
profile too, and the language whose ranks are the least out of place is
predicted. Words are taken in lower case with their edges marked; characters
other than letters only separate words.

Profiles are learned from labelled documents: ``per_language`` of each language
at most, those with the least hash, of which the whole text counts. Every
document is then predicted from its whole text.

Defined results: a text that is null or has no letter is ``und`` with score 0;
equal distances go to the language first in order; unlabelled documents teach
nothing; without labelled documents everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

UNKNOWN = "und"
#: Characters are below 2**21, so three of them fit one number.
_BITS, _EDGE = np.uint64(21), np.uint64(1)
#: Characters of a long text that are counted at a time.
PART = 1 << 20


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        character = chr(point)
        if character.isalpha():
            lower = character.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


_tables: list[np.ndarray] = []


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as numbers, ascending, and how often each occurs."""
    if not _tables:
        _tables.append(_letters())
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    grams, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    for start in range(0, len(points), PART):
        end = min(start + PART, len(points))
        letters = np.zeros(end - start + 2, dtype=np.uint64)  # with the neighbour on either side
        here = points[max(0, start - 1) : end + 1]
        first = int(start == 0)
        letters[first : first + len(here)] = _tables[0][here]
        marked = np.where(letters == 0, _EDGE, letters)
        pairs = slice(None if end == len(points) else -1)
        two = (marked[:-1] << _BITS) | marked[1:]
        three = (marked[:-2] << (_BITS + _BITS)) | two[1:]
        middle = letters[1:-1] > 0
        found = [letters[1:-1][middle], two[pairs][((letters[:-1] > 0) | (letters[1:] > 0))[pairs]], three[middle]]
        values, times = np.unique(np.concatenate(found), return_counts=True)
        if len(grams):
            merged, at = np.unique(np.concatenate((grams, values)), return_inverse=True)
            grams, counts = merged, np.bincount(at, np.concatenate((counts, times))).astype(np.int64)
        else:
            grams, counts = values, times
    return grams, counts


def _by_rank(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties in the order of the n-grams."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:size]


class Profiles:
    """The profiles of all languages, ready to compare documents with."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.size, self.names = size, sorted(ranked)
        known = np.unique(np.array([g for grams in ranked.values() for g in grams], dtype=np.uint64))
        self.grams = known
        self.ranks = np.full((len(self.names), len(known) + 1), -1, dtype=np.int64)
        for row, name in enumerate(self.names):
            self.ranks[row, np.searchsorted(known, np.array(ranked[name], dtype=np.uint64))] = np.arange(len(ranked[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and from 0 to 1 how much nearer it is than the next."""
        grams = _by_rank(*gram_counts(text), self.size)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, grams)
        at = np.where((at < len(self.grams)) & (self.grams[np.minimum(at, len(self.grams) - 1)] == grams), at, len(self.grams))
        ranks = self.ranks[:, at]
        out_of_place = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams)))).sum(axis=1)
        order = np.argsort(out_of_place, kind="stable")
        next_best = out_of_place[order[1]] if len(order) > 1 else self.size * len(grams)
        return self.names[order[0]], float(1 - out_of_place[order[0]] / max(next_best, 1))


def learn(labelled: DataFrame, size: int = 400, per_language: int = 2_000) -> Profiles:
    """Profiles from ``text`` and ``lang`` of labelled documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                grams, counts = gram_counts(text.as_py())
                columns = [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    hashed = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    chosen = hashed.select("lang", "draw").distinct().withColumn("place", place).filter(F.col("place") <= per_language)
    sample = hashed.join(materialize(chosen), ["lang", "draw"]).dropDuplicates(["lang", "draw"]).select("lang", "text")
    totals = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked: dict[str, list[int]] = {}
    top = totals.withColumn("rank", F.row_number().over(most)).filter(F.col("rank") <= size)
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        ranked.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranked, size)


def predict(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its text alone."""

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [profiles.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(name, "doc_id long, lang_pred string, score double")
