"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``
and ``pages.parquet`` and returns a compact account of the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import (
    curve_sharding,
    exact_dedup,
    language_profiles,
    main_text,
    near_dedup,
    passage_dedup,
    private_data,
    quality_outliers,
    sequence_packing,
    source_mixing,
    target_resampling,
    vocabulary_alignment,
    web_archives,
)
from .rows import text_or_empty


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/pages.parquet")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by profiles learned from four fifths of them.

    A fifth, by a hash of the id, is held out so that accuracy can be measured.
    """
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    docs = documents(spark, tables_dir)
    profiles = language_profiles.learn(docs.filter(~held_out).select("text", "lang"))
    return language_profiles.predict(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    table = pages(spark, tables_dir)
    texts = main_text.extract(table, main_text.fit(table))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold, in the order of URL and time."""
    index = web_archives.archive(pages(spark, tables_dir))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    found = exact_dedup.deduplicate(documents(spark, tables_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_locator")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they go by."""
    judged = quality_outliers.judge(documents(spark, tables_dir))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data; counts and digest cover the usual formats."""
    found = private_data.find(documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(F.encode(private_data.listed(F.col("certain")), "UTF-8"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, private_data.KINDS), digest, private_data.listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return sequence_packing.pack(documents(spark, tables_dir), capacity=1024)


def curve_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """The shard and slot of each document on a curve through source, language and size."""
    text = F.encode(text_or_empty(), "UTF-8")
    measured = materialize(
        documents(spark, tables_dir).select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "source", "lang"
        )
    )
    placed = curve_sharding.shard(measured, ["source", "lang", "size"], shards, ["size", "doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of each document and which document stays."""
    found = near_dedup.classify(documents(spark, tables_dir))
    return found.select("doc_id", "class_id", "class_size", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = source_mixing.mix(documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def sampled_for_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like the benchmark's."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    drawn = target_resampling.resample(documents(spark, tables_dir), benchmark, longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def aligned_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual these matches are."""
    return vocabulary_alignment.align(documents(spark, tables_dir))[0]


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 50 words from documents before it."""
    return passage_dedup.remove_passages(documents(spark, tables_dir)).drop("changed")
