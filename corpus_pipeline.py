"""From raw documents to packed training sequences, in five stages.

Documents that break the quality rules go, then all but one of equal texts,
then all but one of near duplicates; the rest is mixed to target weights per
source, which leaves some documents out and repeats others, and packed into
sequences. Every stage reads what the one before wrote, so a restart can begin
at any of them. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storlens.llm import exact_dedup, near_dedup, quality_outliers, sequence_packing, source_mixing
from storlens.llm.queries import documents
from storlens.llm.rows import identity, rows_kept
from storlens.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the fixed limits that are no outliers in their language and source."""
    return rows_kept(docs, quality_outliers.judge(docs))


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return rows_kept(docs, exact_dedup.deduplicate(docs), once=True)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return rows_kept(docs, near_dedup.classify(docs), once=True)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    mixed = source_mixing.mix(docs).groupBy("doc_id", "row_key").agg(F.max("copies").alias("copies")).filter(F.col("copies") > 0)
    taken = mixed.select(F.col("doc_id").alias("_id"), "row_key", "copies")
    keyed = docs.withColumn("_row", identity(docs))
    joined = keyed.join(taken, keyed["doc_id"].eqNullSafe(taken["_id"]) & (keyed["_row"] == taken["row_key"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return sequence_packing.pack(docs, capacity=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
