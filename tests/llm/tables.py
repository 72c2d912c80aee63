"""Small tables for tests; all texts, addresses and numbers in them are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, position string, kept string"


def documents(spark: SparkSession, rows: list[tuple], lang: str | None = "en", source: str | None = "a") -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, lang, source), with extra columns named like working ones."""
    full = [(*row, *(lang, source)[len(row) - 2 :]) if len(row) < 4 else row for row in rows]
    return spark.createDataFrame([(*row[:4], len(row[1] or ""), "x", "y") for row in full], DOCUMENTS).repartition(3)


def words(start: int, n: int) -> str:
    """n different words, the same for the same start."""
    return " ".join(f"w{(start + k) * 2654435761 % 1_000_003}" for k in range(n))
