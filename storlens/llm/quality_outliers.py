"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document gets a vector of transformed text statistics. For every language
and source, the minimum covariance determinant gives the centre and spread of
the bulk of documents, whatever share of the rest is junk. Large groups are
dealt into blocks; each block searches from many random starts, and the
estimates of least determinant are refined on all documents of the group.
Documents far outside by Mahalanobis distance are rejected.

Defined results: a null text has no words and fails the fixed limits; null
languages and sources are groups of their own; groups too small to estimate
are judged with the other small ones of their language, and if these are too
few, by all documents; if all are too few, only the fixed limits count.
Repeated rows get the same verdict.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ..session import materialize
from .rows import identity
from .words import as_bytes, blanks, windows, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
#: Statistics of the vector, and the least spread assumed of each: texts of equal value don't make others suspect.
STATISTICS = {"word_length": 0.05, "symbols": 0.05, "capitals": 0.05, "marks": 0.05, "dup_lines": 0.15, "repeat_words": 0.1}


def _members(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _CAPITALS, _MARKS = _members("#*$%&|<>"), _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _members("!\"'(),-./:;=?@[\\]^_`{}~+")


def count_text(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text; ``n_repeat_words`` are words in 5-word windows found twice or more."""
    data = as_bytes(text)
    words = word_hashes(data)
    five = windows(words, 5)
    repeated = 0
    if len(five):
        order = np.argsort(five, kind="stable")
        same = five[order][1:] == five[order][:-1]
        if same.any():
            twice = np.zeros(len(five), dtype=bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            cover = np.zeros(len(words) + 1, dtype=np.int64)
            cover[: len(five)] += twice
            cover[5 : 5 + len(five)] -= twice
            repeated = int((np.cumsum(cover)[:-1] > 0).sum())
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    chars = int(((data & 0xC0) != 0x80).sum() - blanks(data).sum())
    return (len(words), chars, int(_SYMBOLS[data].sum()), len(lines) - len(set(lines)), repeated, len(lines), int(_CAPITALS[data].sum()), int(_MARKS[data].sum()))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, lang, source and the COUNTS of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([count_text(text.as_py()) for text in batch.column(4)], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *(pa.array(column) for column in found.T)], [*batch.schema.names[:4], *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), identity(docs).alias("row_key"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    return rows.mapInArrow(measure, "doc_id long, row_key long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _share(part: str, whole: str) -> Column:
    return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))


def statistics(counts: DataFrame) -> DataFrame:
    """Add the STATISTICS: mean word length on a log scale, and shares as their square roots."""
    return counts.withColumns(
        {
            "word_length": F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
            "symbols": _share("n_symbols", "word_chars"),
            "capitals": _share("n_capitals", "word_chars"),
            "marks": _share("n_marks", "word_chars"),
            "dup_lines": _share("n_dup_lines", "n_lines"),
            "repeat_words": _share("n_repeat_words", "n_words"),
        }
    )


def _groups(passed: DataFrame, least: int) -> DataFrame:
    """lang, source and the group they are judged with, by how many documents there are; '' stands for all documents."""
    pairs = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = pairs.filter(F.col("n") < least).groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("rest"))
    known = pairs.join(small, F.col("lang").eqNullSafe(F.col("of")), "left")
    name = F.to_json(F.struct("lang", "source"))
    return known.select(
        F.col("lang").alias("group_lang"),
        F.col("source").alias("group_source"),
        F.when(F.col("n") >= least, name).when(F.col("rest") >= least, F.to_json(F.struct("lang"))).otherwise("").alias("group"),
    )


def consistency(bulk: float, size: int = len(STATISTICS)) -> float:
    """What the covariance of the inner ``bulk`` of normal vectors of even ``size`` must be multiplied by to be that of all."""

    def below(x: float, k: int) -> float:
        """Share of a chi-square distribution of even degree k below x."""
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle, size) < bulk else (low, middle)
    return bulk / below(low, size + 2)


def _with_least_spread(covariance: np.ndarray) -> np.ndarray:
    return covariance + np.diag(np.square(list(STATISTICS.values())))


def search_block(vectors: np.ndarray, bulk: float, starts: int = 30, refined: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Centre, covariance and its determinant for the ``bulk`` of the vectors that has the least spread.

    Each start takes a few random vectors and then, in turns, the vectors
    closest to what it has. All starts take two turns, the best go on until
    the determinant no longer falls.
    """
    chance, inner, scale = np.random.default_rng(0), max(1, math.ceil(bulk * len(vectors))), consistency(bulk)

    def estimate(members: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        covariance = scale * np.cov(members, rowvar=False, bias=True)
        return float(np.linalg.det(_with_least_spread(covariance))), members.mean(axis=0), covariance

    def closest(found: tuple[float, np.ndarray, np.ndarray]) -> tuple[float, np.ndarray, np.ndarray]:
        away = vectors - found[1]
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(_with_least_spread(found[2])), away)
        return estimate(vectors[np.argpartition(distance, inner - 1)[:inner]])

    few = min(len(vectors), vectors.shape[1] + 1)
    tried = [closest(closest(estimate(vectors[chance.choice(len(vectors), few, replace=False)]))) for _ in range(starts)]
    best = []
    for found in sorted(tried, key=lambda f: f[0])[:refined]:
        while (better := closest(found))[0] < found[0] * (1 - 1e-9):
            found = better
        best.append(found)
    determinant, centre, covariance = min(best, key=lambda f: f[0])
    return centre, covariance, determinant


@F.pandas_udf(StructType().add("precision", ArrayType(DoubleType())).add("determinant", DoubleType()))
def _inverse(covariances: pd.Series) -> pd.DataFrame:
    """The inverse and the determinant of each covariance matrix, with the least spread added."""
    size = len(STATISTICS)
    full = [_with_least_spread(np.reshape(np.asarray(c, dtype=float), (size, size))) for c in covariances]
    return pd.DataFrame({"precision": [np.linalg.inv(c).ravel() for c in full], "determinant": [float(np.linalg.det(c)) for c in full]})


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's statistics from its group's ``centre``."""
    size = len(STATISTICS)
    away = [F.col(name) - F.col("centre")[k] for k, name in enumerate(STATISTICS)]
    terms = [F.col("precision")[i * size + j] * away[i] * away[j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


def determinant_estimates(rows: DataFrame, least: int = 100, bulk: float = 0.75, block: int = 2000, finalists: int = 3, steps: int = 2) -> DataFrame:
    """Centre and precision of the ``bulk`` of each group that has the least spread.

    ``rows`` hold ``group``, the STATISTICS and a ``place`` that tells them
    apart. Groups of fewer than ``least`` rows get no estimate. Blocks of about
    ``block`` rows propose estimates; the ``finalists`` of least determinant
    take ``steps`` turns over all rows of the group, and the best one stays.
    """
    names = list(STATISTICS)

    def propose(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        centre, covariance, determinant = search_block(members.sort_values("place")[names].to_numpy(), bulk)
        return pd.DataFrame({"group": [key[0]], "start": [key[1]], "centre": [centre], "covariance": [covariance.ravel()], "determinant": [determinant]})

    sizes = materialize(rows.groupBy("group").agg(F.count("*").alias("n")).filter(F.col("n") >= least))
    dealt = rows.join(sizes, "group").withColumn("start", F.pmod(F.xxhash64("place"), F.ceil(F.col("n") / block)))
    # dealt by both keys, so that the blocks of a large group go to many tasks
    proposed = dealt.select("group", "start", "place", *names).repartition("group", "start").groupBy("group", "start").applyInPandas(
        propose, "group string, start long, centre array<double>, covariance array<double>, determinant double"
    )
    turn = F.row_number().over(Window.partitionBy("group").orderBy("determinant", "start"))
    model = proposed.withColumn("turn", turn).filter(F.col("turn") <= finalists)
    model = materialize(model.select("group", "start", "centre", _inverse("covariance").alias("found")).select("group", "start", "centre", "found.*"))
    spread = [consistency(bulk) * F.covar_pop(*sorted((a, b))) for a in names for b in names]
    for _ in range(steps):
        measured = rows.join(model, "group").select("group", "start", *names, _distance().alias("distance"))
        limits = materialize(measured.groupBy("group", "start").agg(F.percentile_approx("distance", bulk).alias("limit")))
        inner = measured.join(limits, ["group", "start"]).filter(F.col("distance") <= F.col("limit"))
        moments = inner.groupBy("group", "start").agg(F.array(*[F.avg(x) for x in names]).alias("centre"), F.array(*spread).alias("covariance"))
        model = materialize(moments.select("group", "start", "centre", _inverse("covariance").alias("found")).select("group", "start", "centre", "found.*"))
    best = F.min_by(F.struct("centre", "precision"), F.struct("determinant", "start"))
    return model.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def judge(docs: DataFrame, least: int = 100, cutoff: float = 38.0) -> DataFrame:
    """One row per document: doc_id, row_key, the COUNTS, base_failed, distance and kept.

    ``cutoff`` is the squared distance beyond which about one in a million
    normal vectors of this size lie. Shares of short texts scatter more, so
    distances shrink by ``n_words / (n_words + 10)``. ``least`` documents are
    needed to estimate a group.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = text_counts(docs).withColumn("place", F.monotonically_increasing_id())
    rows = materialize(statistics(counted).withColumn("base_failed", failed))
    groups = materialize(_groups(rows.filter(~F.col("base_failed")), least))
    here = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    grouped = materialize(rows.join(groups, here, "left").drop("group_lang", "group_source"))
    passed = grouped.filter(~F.col("base_failed")).select("group", "place", *STATISTICS)
    members = passed.filter(F.col("group") != "")
    if not groups.filter(F.col("group") == "").isEmpty():
        members = members.unionByName(passed.withColumn("group", F.lit("")))
    model = determinant_estimates(members, least)
    distance = _distance() * F.col("n_words") / (F.col("n_words") + 10)
    measured = grouped.join(model, "group", "left").withColumn("distance", distance)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return measured.withColumn("kept", kept).select("doc_id", "row_key", *COUNTS, "base_failed", "distance", "kept")
