from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from storlens.llm.curve_sharding import hilbert_index, shard, write_shards
from storlens.session import work_path


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_and_moves_one_step(spark, dims, bits):
    side = 1 << bits
    cells = spark.range(side**dims).select(*[F.expr(f"cast(id div {side**k} % {side} as int)").alias(f"x{k}") for k in range(dims)])
    names = cells.columns
    rows = cells.withColumn("at", hilbert_index([F.col(x) for x in names], bits)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(side**dims))
    assert all(sum(abs(a[x] - b[x]) for x in names) == 1 for a, b in pairwise(rows))


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = spark.range(1003).select("id", (F.col("id") % 7).cast("string").alias("source"), F.when(F.col("id") % 5 > 0, F.pow("id", F.lit(2))).alias("size"))
    found = shard(rows, ["source", "size"], 16, ["id"]).collect()
    slots = {k: sorted(r["slot"] for r in found if r["shard"] == k) for k in range(16)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sorted(len(s) for s in slots.values()) == [62] * 5 + [63] * 11


def test_texts_with_a_long_common_start_are_told_apart(spark):
    """Shards by such a text hold one value each, and a column with a working name stays as it was."""
    rows = spark.range(800).select("id", F.concat(F.lit("https://example.org/crawl-"), F.col("id") % 8).alias("source"), F.lit("own").alias("position"))
    found = shard(rows, ["source"], 8, ["id"]).collect()
    assert len({(r["shard"], r["source"]) for r in found}) == 8
    assert {r["position"] for r in found} == {"own"}


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "b")], "id long, source string")
    assert sorted(r["slot"] for r in shard(rows, ["source"], 16, ["id"]).collect()) == [0, 0, 0]
    assert shard(rows.limit(0), ["source"], 16, ["id"]).count() == 0


def test_written_shards_hold_all_columns(spark):
    rows = spark.range(100).withColumn("text", F.repeat(F.lit("t"), F.col("id").cast("int")))
    path = work_path(spark, "shards")
    write_shards(shard(rows, ["id"], 4, ["id"]), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("id", "text").collect()) == [(i, "t" * i) for i in range(100)]
