"""Session-level helpers: where durable scratch data lives and how lineage is cut.

Every job in this package uses the caller's ``SparkSession``. Intermediate
results that are reused (a materialised listing, a frontier of an iterative
join) are written as Parquet tables in the shared checkpoint folder and
read back, so that a lost executor does not force the whole scan or hash
step to run again. The folder is the one the cluster names in
``spark.checkpoint.dir``; it must be on storage every executor can reach.
The scratch tables are left for the folder's retention policy to expire.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``SparkContext.getCheckpointDir()`` first and falls back to the
    ``spark.checkpoint.dir`` setting (which a fresh context turns into its
    checkpoint folder). When neither is set, a folder in the warehouse serves,
    which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder.

    Used by entry points that need somewhere to write tables when the caller
    did not give an explicit location.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/storlens-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` once and continue from its written result.

    The rows are written as a Parquet table below the shared checkpoint
    folder and read back. That cuts the lineage (a lost executor re-reads
    the table instead of recomputing the plan), computes the plan only once
    (an uncached ``checkpoint()`` computes it twice), lets later stages read
    only the columns they use, and gives adaptive execution the real size of
    the result for its join choices.
    """
    spark = df.sparkSession
    target = work_path(spark, "stage")
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
