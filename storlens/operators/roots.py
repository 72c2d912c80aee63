"""Configured scan roots: merging them per host and checking they were reached.

Roots are typed by people: one may repeat, carry a trailing '/', sit inside
another root, or name a mount that is missing. Nesting is decided on '/'
boundaries: '/srv/data' contains '/srv/data/archive' but not '/srv/data2'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import ancestors, parent_path, strip_trailing_slashes


def normalized_roots(scan_runs: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``(*keys, root)`` with trailing '/' removed ('/' stays '/')."""
    return (
        scan_runs.select(*keys, F.explode("roots").alias("raw_root"))
        .select(*keys, strip_trailing_slashes("raw_root").alias("root"))
        .distinct()
    )


def union_roots(scan_runs: DataFrame) -> DataFrame:
    """Per host, the distinct normalised roots that have no other root of the
    host as a proper ancestor.

    Ancestors are generated from each root (at most its depth many) and
    anti-joined to the host's roots, so no pairs of roots are compared.
    """
    roots = normalized_roots(scan_runs, ["host"])
    # every proper ancestor of a root: '/' plus each prefix ending before a '/'
    proper = roots.select(
        "host",
        "root",
        F.explode(F.filter(ancestors("root"), lambda a: a != F.col("root"))).alias("ancestor"),
    )
    covered = proper.join(
        roots.select("host", F.col("root").alias("ancestor")), ["host", "ancestor"], "left_semi"
    ).select("host", "root")
    return roots.join(covered, ["host", "root"], "left_anti")


def scan_coverage(scan_runs: DataFrame, fs_entries: DataFrame) -> DataFrame:
    """Roots of ``ok`` runs that no listed row of the run reached.

    A root is reached when a row of the run has it as ``scan_root``, or a
    path equal to it or below it. Reachability is tested by generating the
    ancestors of each listed path (plus the path itself) and joining them to
    the run's roots: an equi-join, not a pairwise comparison.
    """
    ok = scan_runs.filter(F.col("status") == "ok")
    roots = normalized_roots(ok, ["scan_id", "host", "scan_date"])
    rows = fs_entries.join(ok.select("scan_id"), "scan_id", "left_semi")
    by_root = rows.select("scan_id", F.col("scan_root").alias("root"))
    by_path = rows.select("scan_id", F.col("path").alias("root"))
    # every directory above a listed path: distinct parents first, then their ancestors
    parents = rows.select("scan_id", parent_path("path").alias("dir")).distinct()
    by_parent = parents.select(
        "scan_id",
        F.explode(F.array_distinct(F.concat(ancestors("dir"), F.array("dir")))).alias("root"),
    )
    keys = roots.select("scan_id", "root")
    # inner join against the small root table first (broadcast-sized), so the
    # large reached set is filtered where it lies and never shuffled whole
    reached = (
        by_root.unionByName(by_path).unionByName(by_parent).join(keys, ["scan_id", "root"]).distinct()
    )
    return roots.join(reached, ["scan_id", "root"], "left_anti").select("scan_id", "host", "scan_date", "root")

