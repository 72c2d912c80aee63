"""Near duplicates by order min-hash and alignment of words.

Every text is cut into runs of five words, each labelled with its occurrence.
A sketch holds, for each of many hash functions, the two runs with the least
hash in the order in which they stand in the text (order min-hash, Marcais et
al. 2019), so texts meet in a bucket if they share runs in the same order.
Members of a bucket are compared with the first of them, by an edit distance
over words; linked texts form classes. A text begins with the first that it
shares most buckets with, and meets those of its other buckets only if they are
in another class by then. Where the others still
belong to several classes, as in a bucket of a common passage, all of them are
compared with each other, unless they have met in one class meanwhile. So any
two similar texts that share a bucket end in one class.

Equal texts are one text from the start, and most near copies are linked to the
first of a bucket. Of the pairs that remain, word counts rule out nearly all
before any alignment, and only links leave a task, at most one per member.

Defined results: a null text equals an empty one; texts without words only
match equal texts; texts below five words count as one run; repeated rows
belong to the same class; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import identity, text_or_empty
from .words import as_bytes, mixed, windows, word_hashes

RUN = 5
#: Numbers in a sketch; so many let over nine in ten pairs meet that have a fifth of their words changed, one here and one there.
SKETCH = 64
#: Pairs that share one copy of the text they are compared with.
COMPARED_TOGETHER = 2_000
#: Words in each of the two parts of a bucket that a task compares.
HELD_TOGETHER = 1_000_000
#: Counters that the words of a text are spread over to rule out pairs.
COUNTERS = 512


def _seeds(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def order_sketch(words: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """``size`` numbers; equal ones tell of two runs of words shared in the same order."""
    runs = windows(words, min(RUN, len(words)))
    if not len(runs):
        return np.empty(0, dtype=np.int64)
    order = np.argsort(runs, kind="stable")
    same = np.concatenate(([False], runs[order][1:] == runs[order][:-1]))
    at = np.arange(len(runs))
    occurrence = np.empty(len(runs), dtype=np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    runs = mixed(runs + occurrence)
    found = np.empty(size, dtype=np.uint64)
    seeds = _seeds(size)
    together = max(1, (1 << 20) // len(runs))
    for start in range(0, size, together):
        part = slice(start, start + together)
        hashed = (runs[None, :] ^ (runs[None, :] >> np.uint64(29))) * seeds[part, None]
        rows = np.arange(len(hashed))
        first = hashed.argmin(axis=1)
        hashed[rows, first] = np.uint64(0xFFFFFFFFFFFFFFFF)
        second = hashed.argmin(axis=1)
        found[part] = mixed(runs[np.minimum(first, second)] * np.uint64(3) + runs[np.maximum(first, second)]) ^ seeds[part]
    return found.view(np.int64)


def edits(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Word edits that turn ``a`` into ``b``, or ``most + 1`` if it takes more than ``most``.

    Only the band of the table of distances that ``most`` edits can reach is
    computed. A column of it is held as the bits of two integers, where it rises
    and where it falls (Myers, 1999; Hyyro, 2003), and moves down one row with
    every word of the shorter text.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    band = min(most, len(a))
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i + band
    every, lowest = (1 << 2 * band + 1) - 1, 1 << 2 * band
    rises, falls, distance = every >> band << band, 0, band
    corner = len(a) - band  # columns until the band's lowest row is the last one
    for column, word in enumerate(b.tolist()):
        same = places.get(word, 0) >> column & every
        level = ((((same & rises) + rises) ^ rises) | same | falls) & every
        up, down = falls | (every & ~(level | rises)), rises & level
        if column < corner:
            distance += not level & lowest
        else:
            last = lowest >> column - corner + 1
            distance += bool(up & last) - bool(down & last)
        if distance - (len(b) - max(column + 1, corner)) > most:
            return most + 1
        level >>= 1
        rises, falls = down | (every & ~(level | up)), level & up
    return min(distance, most + 1)


def single_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs that stand once in a text, ascending, and where they start."""
    runs, at, times = np.unique(windows(words, RUN), return_index=True, return_counts=True)
    return runs[times == 1], at[times == 1]


def anchored_edits(a: np.ndarray, b: np.ndarray, once: tuple[np.ndarray, np.ndarray] | None = None) -> int:
    """An alignment's edits: runs that stand once in ``a`` match, all between them is rewritten."""
    known, at = once or single_runs(a)
    runs = windows(b, RUN)
    if not len(known) or not len(runs):
        return max(len(a), len(b))
    place = np.minimum(np.searchsorted(known, runs), len(known) - 1)
    j = np.flatnonzero(known[place] == runs)
    i = at[place[j]]
    rising = (i == np.maximum.accumulate(i)) & (i == np.minimum.accumulate(i[::-1])[::-1])
    i, j = i[rising], j[rising]
    if not len(i):
        return max(len(a), len(b))
    step_i, step_j = np.diff(i), np.diff(j)
    turn = np.abs(step_i - step_j)
    apart = np.maximum(np.maximum(step_i, step_j) - RUN, turn)
    inner = np.where((turn > 0) & (np.minimum(step_i, step_j) < RUN), turn + RUN, apart)
    return int(inner.sum() + max(i[0], j[0]) + max(len(a) - i[-1], len(b) - j[-1]) - RUN)


def similar(a: np.ndarray, b: np.ndarray, least: float, once: tuple[np.ndarray, np.ndarray] | None = None) -> bool:
    """Whether at most ``1 - least`` of the longer text's words have to change."""
    longer = max(len(a), len(b))
    most = int((1 - least) * longer + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    if anchored_edits(a, b, once) <= most:
        return True
    values, counts = np.unique(np.concatenate((a, b)), return_inverse=True)
    shared = np.minimum(np.bincount(counts[: len(a)], minlength=len(values)), np.bincount(counts[len(a) :], minlength=len(values))).sum()
    return longer - shared <= most and edits(a, b, most) <= most


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, digest of the text, its number of words and sketch, for every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(as_bytes(text.as_py())) for text in batch.column(3)]
            found = [pa.array([len(w) for w in words], pa.int64()), pa.array([order_sketch(w) for w in words], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *found], ["doc_id", "row_key", "digest", "words", "sketch"])

    text = text_or_empty()
    rows = docs.select(F.col("doc_id").cast("long"), identity(docs).alias("row_key"), F.unhex(F.md5(F.encode(text, "UTF-8"))).alias("digest"), text.alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, row_key long, digest binary, words long, sketch array<long>")


def compare(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those ``pairs`` (a, b) of text numbers whose texts are similar.

    A text that many are compared with is sent once per part of them.
    """
    size = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("parts"))
    placed = pairs.join(size, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"))
    copies = size.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    left = texts.join(copies, texts["number"] == copies["a"]).select("a", "part", F.col("text").alias("text_a"))
    right = texts.join(placed, texts["number"] == placed["b"]).select("a", "part", "b", F.col("text").alias("text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words, once = None, None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if a != last:
                    last, words = a, word_hashes(as_bytes(text_a.as_py()))
                    once = single_runs(words)
                keep.append(similar(words, word_hashes(as_bytes(text_b.as_py())), least, once))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return left.join(right, ["a", "part"]).select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The least number that each linked text can reach: ``number``, ``class``.

    Every step passes the least class on to neighbours and then to what that
    class itself belongs to, so chains halve each time.
    """
    both = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    label = materialize(both.groupBy(F.col("a").alias("number")).agg(F.least(F.min("b"), F.first("a")).alias("class")))
    while True:
        near = both.join(label.withColumnRenamed("number", "b"), "b").groupBy(F.col("a").alias("number")).agg(F.min("class").alias("near"))
        least = label.join(near, "number").select("number", F.least("class", "near").alias("via"), F.col("class").alias("before"))
        onward = label.select(F.col("number").alias("via"), F.col("class").alias("further"))
        found = materialize(least.join(onward, "via", "left").select("number", F.least("via", "further").alias("class"), "before"))
        label = found.select("number", "class")
        if found.filter(F.col("class") != F.col("before")).isEmpty():
            return label


def _apart(pairs: DataFrame, label: DataFrame) -> DataFrame:
    """Those pairs whose texts are not in one class yet."""
    of = lambda side: label.select(F.col("number").alias(side), F.col("class").alias(f"class_{side}"), F.col("words").alias(f"words_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(F.col("class_a") != F.col("class_b"))


def _joined(label: DataFrame, links: DataFrame) -> DataFrame:
    """Classes after ``links`` between texts join some of them."""
    between = _apart(links, label).select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    merged = components(between).select(F.col("number").alias("class"), F.col("class").alias("into"))
    return materialize(label.join(merged, "class", "left").select("number", "words", F.coalesce("into", "class").alias("class")))


def _with_first(members: DataFrame) -> DataFrame:
    """Pairs of each member of a bucket (``bucket``, ``number``) with the first one: ``a``, ``b`` and how many buckets they are ``shared`` by."""
    first = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("number").alias("a")).filter(F.col("n") > 1)
    return members.join(first, "bucket").filter(F.col("number") != F.col("a")).groupBy("a", F.col("number").alias("b")).agg(F.count("*").alias("shared"))


def _others_apart(members: DataFrame, label: DataFrame) -> DataFrame:
    """Members but the first of each bucket, with words and class, where these hold more than one class."""
    first = members.groupBy("bucket").agg(F.min("number").alias("first"))
    others = members.join(first, "bucket").filter(F.col("number") != F.col("first")).select("bucket", "number").join(label, "number")
    classes = others.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most"), F.sum("words").alias("held"))
    return others.join(classes.filter(F.col("least") < F.col("most")).select("bucket", "held"), "bucket")


def links_among(texts: list[np.ndarray], sketched: np.ndarray, bucket: int, classes: np.ndarray, part: np.ndarray, least: float, closest: bool) -> list[tuple[int, int]]:
    """Links that join similar texts of different classes; with two parts, only pairs across them count.

    With ``closest``, each text is compared only with the one that its word
    counts are closest to; else with all whose first common bucket this is. No
    alignment takes fewer edits than the words that one text has more of, so
    pairs whose word counts differ too much need none.
    """
    size = np.array([len(words) for words in texts])
    order = np.argsort(size, kind="stable")
    size, sketched, classes, part = size[order], sketched[order], classes[order], part[order]
    counts = np.array([np.bincount((texts[k] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS) for k in order], dtype=np.int32)
    across = part.min() < part.max()
    found = []
    for a in range(len(order) - 1):
        end = np.searchsorted(size, size[a] / least + 1, side="right")
        other = classes[a + 1 : end] != classes[a]
        if across:
            other &= part[a + 1 : end] != part[a]
        near = a + 1 + np.flatnonzero(other)
        more = (np.abs(counts[near] - counts[a]).sum(axis=1) + size[near] - size[a]) / 2
        fit = more <= (1 - least) * size[near] + 1e-9
        near = near[fit][np.argsort(more[fit], kind="stable")]
        if closest:
            near = near[:1]
        else:
            near = near[sketched[a][(sketched[near] == sketched[a]).argmax(axis=1)] == bucket]
        once = single_runs(texts[order[a]]) if len(near) else None
        for b in near:
            if classes[a] != classes[b] and similar(texts[order[a]], texts[order[b]], least, once):
                found.append((int(order[a]), int(order[b])))
                classes[classes == classes[b]] = classes[a]
    return found


def compare_all(members: DataFrame, texts: DataFrame, least: float, closest: bool) -> DataFrame:
    """Links (a, b) between similar texts of each bucket, as :func:`links_among` finds them.

    A large bucket is cut into parts, and every two parts meet in a task.
    """
    parts = F.ceil(F.col("held") / HELD_TOGETHER)
    placed = members.withColumn("part", F.pmod(F.xxhash64("number"), parts)).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    met = placed.select("bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "number", "class")

    def link(group: pa.Table) -> pa.Table:
        number, part, classes = (group.column(name).to_numpy().copy() for name in ("number", "part", "class"))
        found = []
        if classes.min() < classes.max() and (group["low"][0] == group["high"][0] or part.min() < part.max()):
            words = [word_hashes(as_bytes(text.as_py())) for text in group.column("text")]
            found = links_among(words, np.array(group.column("sketch").to_pylist()), group["bucket"][0].as_py(), classes, part, least, closest)
        a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": number[a], "b": number[b]})

    return met.join(texts, "number").groupBy("bucket", "low", "high").applyInArrow(link, "a long, b long")


def classify(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: doc_id, row_key, class_id, class_size and kept.

    ``class_id`` is the largest doc_id of the class, whose document stays.
    """
    sketched = materialize(sketches(docs))
    distinct = sketched.groupBy("digest").agg(F.first("words").alias("words"), F.first("sketch").alias("sketch")).withColumn("number", F.monotonically_increasing_id())
    numbered = materialize(distinct)
    buckets = numbered.select("number", F.explode("sketch").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    members = materialize(buckets.join(shared, "bucket", "left_semi"))
    wanted = members.select("number").distinct()
    digest = F.unhex(F.md5(F.encode(text_or_empty(), "UTF-8"))).alias("digest")
    needed = materialize(numbered.join(wanted, "number", "left_semi"))
    known = needed.select("digest", "number")
    texts = materialize(docs.select(digest, text_or_empty().alias("text")).join(known, "digest").groupBy("number").agg(F.first("text").alias("text")))
    sketched_texts = texts.join(needed.select("number", "sketch"), "number")
    label = needed.select("number", "words", F.col("number").alias("class"))
    most = (1 - least) * F.greatest("words_a", "words_b") + 1e-9
    firsts = materialize(_with_first(members))
    likeliest = firsts.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a"))
    for met in (likeliest, firsts):  # most near copies join by the one text they share most with, which leaves few of the other pairs
        pairs = _apart(met.select("a", "b"), label).filter(F.abs(F.col("words_a") - F.col("words_b")) <= most).select("a", "b")
        label = _joined(label, materialize(compare(materialize(pairs), texts, least)))
    for closest in (True, False):  # most classes join by the closest texts, which saves comparing the others
        label = _joined(label, materialize(compare_all(materialize(_others_apart(members, label)), sketched_texts, least, closest)))
    classes = sketched.join(numbered.select("digest", "number"), "digest").join(label.select("number", "class"), "number", "left")
    classes = materialize(classes.select("doc_id", "row_key", F.coalesce("class", "number").alias("class")))
    size = classes.groupBy("class").agg(F.max(F.struct("doc_id", "row_key")).alias("stays"), F.count("*").alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("row_key") == F.col("stays.row_key"))
    return classes.join(size, "class").select("doc_id", "row_key", F.col("stays.doc_id").alias("class_id"), "class_size", kept.alias("kept"))
