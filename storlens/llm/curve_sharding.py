"""Shards cut from a Hilbert curve through several metadata dimensions.

Each dimension is quantised into levels that hold about equally many rows, the
levels of a row name a cell of a cube, and the Hilbert curve gives cells a
single order in which neighbours stay close in every dimension. Runs of that
order become shards, so each shard covers a narrow range of every dimension
and readers that filter on any of them can skip most files by their statistics.

Defined results: nulls take the lowest level of their dimension; equal rows
follow each other; shards differ by one row at most (some are empty when there
are fewer rows than shards); other columns are carried along unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from .rows import place_in_order

ADDED = ("curve", "shard", "slot")


def _turns(dims: int) -> tuple[list[int], list[int]]:
    """Steps of the curve as a table: from orientation and corner to order and next orientation.

    An orientation is the corner where a cube is entered and the axis along
    which it is left (Hamilton, "Compact Hilbert Indices", 2006).
    """
    corners = 1 << dims
    order_of = {i ^ (i >> 1): i for i in range(corners)}

    def rotate(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & (corners - 1)

    def ones(i: int) -> int:
        return ((i + 1) & -(i + 1)).bit_length() - 1

    places, following = [], []
    for state in range(corners * dims):
        entry, axis = divmod(state, dims)
        for corner in range(corners):
            step = order_of[rotate(corner ^ entry, -(axis + 1))]
            start = 2 * ((step - 1) // 2) if step else 0
            next_entry = entry ^ rotate(start ^ (start >> 1), axis + 1)
            turn = 0 if step == 0 else ones(step - 1 if step % 2 == 0 else step) % dims
            places.append(step)
            following.append(next_entry * dims + (axis + turn + 1) % dims)
    return places, following


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell given by its level in each dimension."""
    dims = len(levels)
    places, following = _turns(dims)
    corner = [
        reduce(lambda a, b: a + b, [F.shiftleft(F.shiftright(x.cast("int"), bit).bitwiseAND(F.lit(1)), k) for k, x in enumerate(levels)])
        for bit in range(bits - 1, -1, -1)
    ]

    def step(at: Column, c: Column) -> Column:
        row = at["turn"] * F.lit(1 << dims) + c + F.lit(1)
        return F.struct(
            (F.shiftleft(at["index"], dims) + F.element_at(F.lit(places), row)).cast("long").alias("index"),
            F.element_at(F.lit(following), row).cast("int").alias("turn"),
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("turn"))
    return F.aggregate(F.array(*corner), start, step, lambda at: at["index"])


def _text_cuts(df: DataFrame, name: str, levels: int) -> list[str]:
    """Values that cut the rows, in the order of the whole text, into ``levels`` of about equal size.

    A value that fills several levels is listed once for each.
    """
    counted = df.filter(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("value")).agg(F.count("*").alias("n"))
    placed = place_in_order(counted, "value", running="n")
    rows = placed.agg(F.sum("n")).first()[0] or 1
    level = lambda at: F.least(F.floor(at * levels / rows), F.lit(levels - 1))
    ends = placed.select("value", (level(F.col("n_before") + F.col("n")) - level(F.col("n_before"))).alias("times")).filter("times > 0")
    return [row["value"] for row in ends.orderBy("value").collect() for _ in range(row["times"])]


def _level(value: Column, cuts: list) -> Column:
    """How many cut points lie below the value; 0 for null.

    The value stands in an array of one, so it is computed once and not for
    every cut point.
    """
    if not cuts:
        return F.lit(0)
    below = F.transform(F.array(value), lambda v: F.when(v.isNull(), 0).otherwise(F.size(F.filter(F.lit(cuts), lambda cut: cut < v))))
    return F.element_at(below, 1)


def shard(df: DataFrame, dims: list[str], shards: int, ties: list[str], bits: int = 5) -> DataFrame:
    """``df`` with ``curve`` (place on the curve), ``shard`` and ``slot`` (place in the shard).

    ``ties`` orders rows within a cell and should tell rows apart. All columns
    are moved once, so pass those that the shards should hold.
    """
    numbers = [name for name in dims if isinstance(df.schema[name].dataType, NumericType)]
    cuts_at = [k / (1 << bits) for k in range(1, 1 << bits)]
    found = df.agg(F.count("*").alias("n"), *[F.percentile_approx(F.col(name).cast("double"), cuts_at, 10_000).alias(name) for name in numbers]).first()
    levels = [
        _level(F.col(name).cast("double"), [float(cut) for cut in found[name] or []]) if name in numbers
        else _level(F.col(name).cast("string"), _text_cuts(df, name, 1 << bits))
        for name in dims
    ]
    own = {"position": "_own_position"} if "position" in df.columns else {}
    ties = [own.get(name, name) for name in ties]
    placed = place_in_order(df.withColumn("curve", hilbert_index(levels, bits)).withColumnsRenamed(own), "curve", *ties)
    cut = placed.withColumn("shard", F.expr(f"cast(position * {shards}L div {max(found['n'], 1)}L as int)"))
    first = F.expr(f"(shard * {found['n']}L + {shards - 1}L) div {shards}L")
    return cut.withColumn("slot", F.col("position") - first).drop("position").withColumnsRenamed({new: old for old, new in own.items()})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder, rows in the order of the curve."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
