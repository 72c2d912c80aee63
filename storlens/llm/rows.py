"""Row bookkeeping shared by the corpus operators.

Global positions without a single-task window, null-safe identities for rows
whose id may be missing or repeated, and selection of whole rows by verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col(name), F.lit(""))


def identity(df: DataFrame, columns: tuple[str, ...] = ("doc_id", "text", "lang", "source")) -> Column:
    """A hash that tells rows apart even if ids are null or repeated.

    Rows with the same hash are equal in all the given columns, nulls
    included, so every verdict that depends on those columns is the same.
    """
    parts = [c for c in columns if c in df.columns]
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in parts])
    return F.xxhash64(*parts, nulls)


def place_in_order(df: DataFrame, *order: str | Column, running: str | None = None) -> DataFrame:
    """``df`` written in global order, with its ``position`` from 0, gapless.

    Rows are range partitioned and sorted; a row's place in its partition is
    added to the number of rows in the partitions before. No task sees more
    than its range, and only one count per partition is broadcast. ``order``
    should tell all rows apart, so that no range holds more than its share.
    ``running`` names a column to sum up: ``<running>_before`` is its total
    over all rows before.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id()
    written = materialize(ranged.withColumn("_at", at)).withColumn("_block", F.shiftright("_at", 33))
    blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"_rows": F.count("*"), **({"_sum": F.sum(running)} if running else {})}
    sizes = written.groupBy("_block").agg(*[x.alias(name) for name, x in sums.items()])
    before = sizes.select("_block", *[F.coalesce(F.sum(name).over(blocks), F.lit(0)).alias(name) for name in sums])
    here = written
    if running:
        earlier = Window.partitionBy("_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        here = written.withColumn("_here", F.coalesce(F.sum(running).over(earlier), F.lit(0)))
    numbered = here.join(F.broadcast(before), "_block")
    numbered = numbered.withColumn("position", F.col("_rows") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
    if running:
        numbered = numbered.withColumn(f"{running}_before", F.col("_sum") + F.col("_here"))
    return numbered.drop("_at", "_block", "_here", *sums)


def rows_kept(docs: DataFrame, verdicts: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` (doc_id, row_key, kept; one per row) keeps.

    Rows equal in every column that :func:`identity` covers share their
    verdict; with ``once`` only one of them stays.
    """
    keys = verdicts.groupBy("doc_id", "row_key").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    keys = materialize(keys.filter("kept").select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"), "times"))
    keyed = docs.withColumn("_row", identity(docs))
    here = keyed["doc_id"].eqNullSafe(keys["_id"]) & (keyed["_row"] == keys["_key"])
    repeated = keys.filter(F.col("times") > 1)
    if not once or repeated.isEmpty():
        return keyed.join(keys, here, "left_semi").drop("_row")
    single = keyed.join(keys.filter(F.col("times") == 1), here, "left_semi")
    return single.unionByName(keyed.join(repeated, here, "left_semi").dropDuplicates(["doc_id", "_row"])).drop("_row")
