"""Bursts of file changes: events of a host with no quiet time between them.

What is kept between micro-batches are cells: the time line of each host cut
into pieces as long as the quiet time. Two events of one cell always belong to
one burst, so a cell is a count per path with its first and last event time,
whatever number of events it holds. Bursts are put together from the cells
when they are read; a late event that closes a gap between two bursts thus
joins them, and the order of arrival doesn't matter.

Each batch lands its events once and counts the cells that it touched again
from the landed events of their days. A batch that is replayed after a stop
writes the same counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_date
from .events import append_new_events, earliest_delivery, landed_on, run_to_end

CELL = ["host", "day", "cell"]
COUNTS = ["first_time", "last_time", "event_count", "delete_count", "rename_count"]
CELLS_DDL = (
    "host string, day date, cell bigint, path string, first_time timestamp, last_time timestamp, "
    "event_count bigint, delete_count bigint, rename_count bigint, batch_id bigint"
)


def in_cells(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Events with their cell; cells end at midnight, so that a day's events hold all of a cell."""
    cell = F.floor(F.unix_micros("event_time") / F.lit(gap_seconds * 1_000_000)).cast("bigint")
    return events.withColumns({"day": utc_date("event_time"), "cell": cell})


def count_cells(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Per cell and path: first and last event time, events, deletes and renames."""
    times = [F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")]
    ops = [F.count_if(F.col("op") == op).alias(f"{op}_count") for op in ("delete", "rename")]
    return in_cells(events, gap_seconds).groupBy(*CELL, "path").agg(*times, F.count("*").alias("event_count"), *ops)


def bursts(cells: DataFrame, gap_seconds: int) -> DataFrame:
    """Join cells whose events follow each other in less than ``gap_seconds``.

    The window sorts one row per host and cell, however many events they hold.
    """
    spans = cells.groupBy(*CELL).agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    in_order = Window.partitionBy("host").orderBy("first_time")
    quiet = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_order))
    opened = spans.withColumn("opens", F.when(quiet < gap_seconds * 1_000_000, None).otherwise(F.col("first_time")))
    dated = opened.withColumn("burst_start", F.last("opens", ignorenulls=True).over(in_order)).select(*CELL, "burst_start")
    sums = [F.sum(c).alias(c) for c in COUNTS[2:]]
    per_path = cells.join(dated, CELL).groupBy("host", "burst_start", "path").agg(F.max("last_time").alias("burst_end"), *sums)
    return per_path.groupBy("host", "burst_start").agg(F.max("burst_end").alias("burst_end"), F.count("*").alias("path_count"), *sums).select(
        "host", "burst_start", "burst_end", "event_count", "path_count", "delete_count", "rename_count"
    )


def change_bursts(events: DataFrame, sink_path: str, checkpoint: str, gap_seconds: int = 60) -> DataFrame:
    """Bursts of all events consumed so far from the stream, single events included."""
    log, cells_path = f"{sink_path}/events", f"{sink_path}/cells"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        append_new_events(df, log)
        landed = landed_on(df, log)
        if landed is None:
            return
        touched = in_cells(df, gap_seconds).select(*CELL).distinct()
        counted = count_cells(earliest_delivery(landed), gap_seconds).join(touched, CELL, "left_semi")
        counted.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(cells_path)

    run_to_end(events, checkpoint, on_batch)
    stored = events.sparkSession.read.schema(CELLS_DDL).parquet(cells_path)
    latest = stored.groupBy(*CELL, "path").agg(F.max_by(F.struct(*COUNTS), "batch_id").alias("c"))
    return bursts(latest.select(*CELL, "path", "c.*"), gap_seconds)
