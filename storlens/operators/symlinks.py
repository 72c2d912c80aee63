"""Follow symbolic links through chains of links to their final target.

A link's target text is resolved lexically against the listing of the same
scan (the file system itself is not consulted): a relative target is joined
to the link's directory, then '.' and empty parts are dropped and each '..'
removes the part before it. When the result is a listed link the chain goes
on; otherwise the chain ends with the kind of the listed entry, or
``broken`` when nothing is listed there. Coming back to a link already on
the chain ends it as a ``cycle``.

The listing is joined once to the link targets; every further hop is a join
of the (small) set of unfinished chains with the link table only, so deep
chains never rescan the listing. The Spark driver only learns whether any chain is
still unfinished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import normalize_posix, parent_path
from ..session import materialize

RESOLUTION_COLUMNS = ["scan_id", "path", "final_path", "status", "hops"]


def link_target_path(path: str = "path", link_target: str = "link_target"):
    """Absolute, lexically normalised path a link's target text names."""
    target = F.col(link_target)
    joined = F.when(F.startswith(target, F.lit("/")), target).otherwise(
        F.concat(parent_path(path), F.lit("/"), target)
    )
    return normalize_posix(joined)


def resolve_symlinks(listed: DataFrame, unrolled_hops: int = 4) -> DataFrame:
    """Resolve every ``symlink`` row of a listing.

    ``listed`` has one row per ``(scan_id, path)`` with ``kind`` and
    ``link_target``. Returns ``(scan_id, path, final_path, status, hops)``
    with status ``file``, ``dir``, ``other``, ``broken`` or ``cycle``;
    ``hops`` counts the links followed and ``final_path`` is null for a cycle.

    The first ``unrolled_hops`` hops are planned lazily in one query over the
    materialised link table; only chains longer than that cost another
    checkpoint and emptiness check per ``unrolled_hops`` hops.
    """
    links = listed.filter(F.col("kind") == "symlink").select(
        "scan_id",
        "path",
        F.when(F.col("link_target").isNotNull(), link_target_path()).alias("target"),
    )
    # only listed rows that some link points at take part in the join; the
    # link side is small, so this semi-join keeps the listing in place
    wanted = links.select("scan_id", "target").where(F.col("target").isNotNull()).distinct()
    targets = listed.select(
        "scan_id", F.col("path").alias("target"), F.col("kind").alias("target_kind")
    ).join(wanted, ["scan_id", "target"], "left_semi")
    edges = materialize(links.join(targets, ["scan_id", "target"], "left"))
    hop = edges.select(
        "scan_id",
        F.col("path").alias("cur"),
        F.col("target").alias("next"),
        F.col("target_kind").alias("next_kind"),
    )

    state = edges.select(
        "scan_id",
        F.col("path").alias("start"),
        F.col("path").alias("cur"),
        F.array(F.col("path")).alias("visited"),
        F.lit(0).alias("hops"),
    )
    finished = []
    hop_count = 0
    while True:
        step = state.join(hop, ["scan_id", "cur"]).select(
            "scan_id",
            "start",
            "visited",
            (F.col("hops") + 1).alias("hops"),
            "next",
            "next_kind",
            F.when(F.col("next").isNull() | F.col("next_kind").isNull(), F.lit("broken"))
            .when(F.col("next_kind") != "symlink", F.col("next_kind"))
            .when(F.array_contains("visited", F.col("next")), F.lit("cycle"))
            .alias("status"),
        )
        hop_count += 1
        if hop_count % unrolled_hops == 0:
            # cut the lineage every few hops; in between, hops stay lazy
            step = materialize(step)
        finished.append(
            step.filter(F.col("status").isNotNull()).select(
                "scan_id",
                F.col("start").alias("path"),
                F.when(F.col("status") != "cycle", F.col("next")).alias("final_path"),
                "status",
                F.col("hops").cast("int").alias("hops"),
            )
        )
        state = step.filter(F.col("status").isNull()).select(
            "scan_id",
            "start",
            F.col("next").alias("cur"),
            F.concat("visited", F.array(F.col("next"))).alias("visited"),
            "hops",
        )
        if hop_count % unrolled_hops == 0 and state.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out
