"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis, 2006); in ascending order of the keys, any prefix of
a source is a weighted sample of it. A source whose budget exceeds its size is
taken whole as often as that fits; the rest of the budget is filled with the
documents in order up to the first that is too long, and what is then left with
further documents that fit, down to the one that comes closest to the target.

Defined results: null sources form a source of their own; documents without
words have size 0 and are never taken; repeated rows are drawn separately but
alike; the draw depends on the seed and the row alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .rows import WORD, identity, place_in_order, text_or_empty

#: Characters that text rarely needs; a high share of them marks tables, markup and noise.
SYMBOLS = "#*$%&|<>{}[]^~_=+\\"


def quality_weight(text: Column) -> Column:
    """From 0.05 to 1: lower the more of the text is made of symbols."""
    kept = F.length(F.translate(text, SYMBOLS, ""))
    share = F.when(F.length(text) > 0, 1 - kept / F.length(text)).otherwise(0.0)
    return F.greatest(F.lit(0.05), 1 - 5 * share)


def source_targets(sizes: DataFrame, epochs: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``source_start``, ``target``.

    Sources in the order of their names, nulls last, weigh as ``weights``
    says, repeating. Together they get as many words as all sources have; none
    gets more than ``epochs`` times its size, and what it can't use is shared
    again by weight among the others. In the end every source that isn't at
    its limit has the same words per unit of weight, so the limits are reached
    in the order of limit over weight and running sums find the level. The
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("ratio", F.asc_nulls_last("source"))
    until, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everyone = by_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn("turn", F.row_number().over(by_name) - 1).select(
        "source",
        "source_size",
        (F.sum("source_size").over(by_name) - F.col("source_size")).alias("source_start"),
        F.sum("source_size").over(everyone).alias("all_words"),
        F.element_at(F.lit(list(weights)), (F.col("turn") % len(weights) + 1).cast("int")).alias("weight"),
    )
    limited = ranked.withColumn("limit", F.lit(epochs) * F.col("source_size")).withColumn("ratio", F.col("limit") / F.col("weight"))
    left = F.col("all_words") - F.coalesce(F.sum("limit").over(until), F.lit(0))
    level = limited.withColumn("level", left / F.sum("weight").over(after)).withColumn("open", F.col("level") <= F.col("ratio"))
    first_open = F.min(F.when(F.col("open"), F.struct("ratio", "level"))).over(everyone)["level"]
    target = F.when(F.col("open"), first_open * F.col("weight")).otherwise(F.col("limit").cast("double"))
    return level.withColumn("target", target).select("source", "source_size", "source_start", "target")


def _join_source(df: DataFrame, by_source: DataFrame) -> DataFrame:
    """Add what is known of each row's source; a null source is one too."""
    return df.join(by_source.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")


def _fill(budgeted: DataFrame) -> DataFrame:
    """Mark with ``fits`` the documents that fill the rest of their source's budget.

    They are taken in order up to the first that is too long for what is left.
    This gap is shorter than that document; further documents close it, longer
    ones first: of each size class (from one power of two to the next) the
    first in order that can matter, which are no more words than twice the gap.
    """
    in_order = (F.col("size") > 0) & (F.col("until") <= F.col("rest"))
    gaps = budgeted.groupBy("source").agg((F.max("rest") - F.coalesce(F.max(F.when(in_order, F.col("until"))), F.lit(0))).alias("gap"))
    later = _join_source(budgeted, gaps).filter((F.col("size") > 0) & ~in_order & (F.col("size") <= F.col("gap")))
    later = later.select("source", "gap", "size", F.floor(F.log2("size")).alias("class"), F.col("position").alias("turn"))
    ordered = place_in_order(later, F.asc_nulls_last("source"), F.desc("class"), "turn", running="size")
    classes = ordered.groupBy("source", "class").agg(F.min("size_before").alias("class_start")).withColumnsRenamed({"source": "name", "class": "of"})
    near = ordered.join(classes, F.col("source").eqNullSafe(F.col("name")) & (F.col("class") == F.col("of")))
    near = near.filter(F.col("size_before") - F.col("class_start") <= F.col("gap"))
    turns = F.array_sort(F.collect_list(F.struct("position", "size", "turn")))
    start = F.struct(F.max("gap").alias("left"), F.array().cast("array<long>").alias("turns"))
    take = lambda s, d: F.struct((s["left"] - d["size"]).alias("left"), F.array_append(s["turns"], d["turn"]).alias("turns"))
    closing = near.groupBy("source").agg(turns.alias("near"), start.alias("start"))
    closing = closing.select(F.explode(F.aggregate("near", F.col("start"), lambda s, d: F.when(d["size"] <= s["left"], take(s, d)).otherwise(s))["turns"]).alias("turn"))
    joined = budgeted.join(closing, F.col("position") == F.col("turn"), "left")
    return joined.withColumn("fits", in_order | F.col("turn").isNotNull()).drop("turn")


def mix(docs: DataFrame, seed: int = 17, epochs: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each document: one row per document.

    Columns: doc_id, row_key (tells rows apart where ids repeat), source,
    size, source_size, target, copies and taken (``copies`` times ``size``).
    """
    text = text_or_empty()
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row_key")), 11) + 0.5) / F.lit(float(1 << 53))
    measured = materialize(
        docs.select("doc_id", "source", identity(docs).alias("row_key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), quality_weight(text).alias("weight"))
        .withColumn("draw", -F.log(draw) / F.col("weight"))
        .drop("weight")
    )
    targets = source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")), epochs, weights)
    ordered = place_in_order(measured, F.asc_nulls_last("source"), "draw", "doc_id", "row_key", running="size")
    joined = _join_source(ordered, targets)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgeted = materialize(
        joined.withColumn("whole", whole)
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("until", F.col("size_before") - F.col("source_start") + F.col("size"))
    )
    budgeted = materialize(_fill(budgeted))
    taken = F.when(F.col("fits"), F.col("size"))
    filled = budgeted.groupBy("source").agg(
        (F.max("rest") - F.coalesce(F.sum(taken), F.lit(0))).alias("left"), F.min(F.when(F.col("fits"), F.struct("size", "position"))).alias("least")
    )
    # one more document, alone or in place of the shortest one, if that comes closer to the target
    options = [F.struct(F.abs(F.col("left") - F.col("size") + room).alias("gap"), "position", out.alias("out")) for room, out in (
        (F.lit(0), F.lit(None).cast("long")), (F.col("least.size"), F.col("least.position")))]
    closest = F.min(F.when(options[1]["gap"] < options[0]["gap"], options[1]).otherwise(options[0]))
    others = _join_source(budgeted, filled).filter(~F.col("fits") & (F.col("size") > 0))
    last = others.groupBy("source", "left").agg(closest.alias("last")).filter("last.gap < left").select("source", "last")
    here = lambda name: F.coalesce(F.col("position") == F.col(f"last.{name}"), F.lit(False))
    chosen = (F.col("fits") & ~here("out")) | here("position")
    copies = F.when(F.col("size") > 0, F.col("whole") + chosen.cast("long")).otherwise(0).cast("int")
    return _join_source(budgeted, last).withColumn("copies", copies).select(
        "doc_id", "row_key", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
