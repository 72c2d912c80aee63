"""Exact deduplication with keyed streaming state that never expires.

Each document arrives as a digest of its text, its id and a locator (the file
that holds it). A stream of arrivals keeps one entry per digest in Spark's
disk-backed state store: the document that stays, where its text lies and how
many arrived. An arrival looks up its own key only, and every run over the same
state folder continues from there, so a text seen long ago still counts. The
store is saved with the stream's progress on shared storage, so a lost executor
loses no state. Every hit is then checked byte by byte against the text of the
document that stays; texts that only share a digest are told apart.

With a state folder the texts are copied into it, as later runs check theirs
against them.

Defined results: a null text equals an empty one; of equal texts the largest
id stays (a null id is below all others); of rows repeated with that id one
stays; an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize, work_path
from .rows import identity, text_or_empty

#: Members of one group that are checked against one copy of the text that stays.
CHECKED_TOGETHER = 5_000
#: State is kept on the executors' disks, within a fixed share of memory, and saved as changes.
#: Files take only the room that they fill, as there is a store for every shuffle partition.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text in UTF-8."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def located(docs: DataFrame, run: int) -> DataFrame:
    """Texts with their id, row and the run that brings them."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"), identity(docs).alias("row_key"), F.lit(run).cast("long").alias("run")
    )


def arrivals(texts: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """What is noted of each text: id, digest, locator and the row it came in, unique within its run."""
    noted = texts.select("doc_id", digest(F.col("text")).alias("digest"), "row_key", "run", F.input_file_name().alias("locator"))
    return noted.withColumn("row", F.monotonically_increasing_id())


def update_state(arrived: DataFrame, arrivals_dir: str, state_dir: str, run: int) -> DataFrame:
    """Feed new files of ``arrivals_dir`` to the state; return the entries that they changed.

    An entry holds ``digest``, ``kept`` (the document that stays) and
    ``group_size``, over all runs. Files that an earlier, broken run left
    unread are read now. A batch that is run again overwrites its own output.
    """
    spark = arrived.sparkSession
    incoming = spark.readStream.schema(arrived.schema).parquet(arrivals_dir)
    entries = incoming.groupBy("digest").agg(F.max(F.struct("doc_id", "run", "row", "locator")).alias("kept"), F.count("*").alias("group_size"))
    changed = f"{state_dir}/changed/{run}"

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changed}/batch={number}")

    stream = entries.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/progress").foreachBatch(write)
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        started = stream.trigger(availableNow=True).start()
    finally:  # a started stream has settings of its own
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    started.awaitTermination()
    found = spark.read.parquet(changed)
    if found.select("batch").distinct().count() > 1:
        found = found.groupBy("digest").agg(F.max("kept").alias("kept"), F.max("group_size").alias("group_size"))
    return found.select("digest", "kept", "group_size")


def _stays() -> Column:
    return (F.col("run") == F.col("kept.run")) & (F.col("row") == F.col("kept.row"))


def _same_digest_other_text(texts: DataFrame, grouped: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests of which some text differs from the one that stays.

    Both texts meet by digest and part: large groups are cut into parts, each
    with its own copy of the text that stays, so none has to fit one task.
    Texts of earlier runs are read only from the runs that hold a hit.
    """
    hits = grouped.filter(F.col("group_size") > 1)
    part = F.col("group_size") / CHECKED_TOGETHER
    ids = hits.select("doc_id", "run", "digest", "group_size", _stays().alias("stays")).distinct()
    same = texts["doc_id"].eqNullSafe(ids["doc_id"]) & (texts["run"] == ids["run"])
    found = texts.select("doc_id", "run", "text").join(ids, same).select(texts["doc_id"], "text", "digest", "group_size", "stays")
    found = found.filter(digest(F.col("text")) == F.col("digest"))
    members = found.filter(~F.col("stays")).select("digest", "text", F.pmod(F.xxhash64("doc_id"), F.ceil(part)).alias("part"))
    staying = found.filter("stays").select(
        "digest", F.col("text").alias("kept_text"), F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(part) - 1)).alias("part")
    )
    return members.join(staying, ["digest", "part"]).filter(F.col("text") != F.col("kept_text")).select("digest").distinct()


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256, state_dir: str | None = None) -> DataFrame:
    """One row per document: doc_id, row_key, digest, keep_id, group_size, kept, keep_locator.

    ``digest`` may be any hash of the text; equal digests of different texts
    are resolved by grouping those documents by their full text. With a
    ``state_dir``, documents of earlier runs whose digest came again are listed
    too, as another one may stay now.
    """
    spark = docs.sparkSession
    run = time.time_ns()
    texts = new = located(docs, run)
    home = state_dir or work_path(spark, "exact-dedup")
    if state_dir:
        new.drop("run").write.parquet(f"{home}/texts/run={run}")
        texts = spark.read.schema(new.schema).option("basePath", f"{home}/texts").parquet(f"{home}/texts")
        new = texts.filter(F.col("run") == run)
    arrived = arrivals(new, digest)
    arrived.write.mode("append").parquet(f"{home}/arrivals")
    state = update_state(arrived, f"{home}/arrivals", home, run)
    grouped = spark.read.schema(arrived.schema).parquet(f"{home}/arrivals").join(state, "digest")
    clashes = materialize(_same_digest_other_text(texts, grouped, digest))
    clear = grouped.select(
        "doc_id", "row_key", "digest", F.col("kept.doc_id").alias("keep_id"), "group_size", _stays().alias("kept"), F.col("kept.locator").alias("keep_locator"),
    )
    if clashes.isEmpty():
        return clear
    alike = texts.select("doc_id", "row_key", digest(F.col("text")).alias("digest"), "text", F.input_file_name().alias("locator"))
    alike = alike.join(clashes, "digest", "left_semi")
    equal = Window.partitionBy("digest", "text")
    split = alike.select(
        "doc_id", "row_key", "digest", F.max("doc_id").over(equal).alias("keep_id"), F.count("*").over(equal).alias("group_size"),
        (F.row_number().over(equal.orderBy(F.desc_nulls_last("doc_id"))) == 1).alias("kept"),
        F.first("locator").over(equal.orderBy(F.desc_nulls_last("doc_id"))).alias("keep_locator"),
    )
    return clear.join(clashes, "digest", "left_anti").select(split.columns).unionByName(split)
