"""What the files of a landed table hold, remembered from start to start.

A landing folder grows by whole files. What was learned from a file holds as
long as the file keeps its size and modification time, so each file is read
once, however often a job starts: its record says which runs have rows in it,
and gives a sum of these rows' hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .snapshots import read_or_empty

FILE = ["file_path", "file_size", "file_modification_time"]
RECORD_DDL = (
    "file_path string, file_size bigint, file_modification_time timestamp, "
    "runs array<struct<scan_id: bigint, content: decimal(38,0)>>"
)


def content_sum(df: DataFrame) -> Column:
    """A sum of row hashes: the same for the same rows in any order."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in df.columns])
    return F.sum(F.xxhash64(*df.columns, nulls).cast("decimal(38,0)"))


def rows_of_files(table: DataFrame, names: list[str]) -> DataFrame:
    """The rows that lie in these files; no other file is opened."""
    return table.filter(F.col("_metadata.file_path").isin(names))


def run_contents(table: DataFrame, location: str, records: str) -> DataFrame:
    """``file_path, scan_id, content`` for every file of ``table`` and every run in it.

    ``location`` is where the table lies. Only files without a valid record in
    ``records`` are read, and recorded in turn. A file's record is one row, so
    a stopped start leaves it whole or not at all.
    """
    spark = table.sparkSession
    file = [F.col(f"_metadata.{name}").alias(name) for name in FILE]
    # one row per file from the listing alone: the content column is not selected
    listed = spark.read.format("binaryFile").load(location).select(*file)
    new = listed.join(read_or_empty(spark, records, RECORD_DDL), FILE, "left_anti")
    names = [r["file_path"] for r in new.select("file_path").collect()]
    if names:
        per_run = rows_of_files(table, names).groupBy(*file, "scan_id").agg(content_sum(table).alias("content"))
        found = per_run.groupBy(*FILE).agg(F.collect_list(F.struct("scan_id", "content")).alias("runs"))
        found.write.mode("append").parquet(records)
    known = read_or_empty(spark, records, RECORD_DDL).join(listed, FILE, "left_semi").dropDuplicates(FILE)
    return known.select("file_path", F.inline("runs"))
