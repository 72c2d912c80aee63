"""Path expressions, all native Spark column expressions (no Python per row).

Paths are absolute POSIX paths kept as text. Names may hold spaces, tabs,
``%``, ``_``, dots and non-ASCII characters, so no expression here uses
``LIKE``; prefix tests compare text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: ColumnOrName) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def file_extension(path: ColumnOrName) -> Column:
    """Last suffix of the file name in lower case, with its dot, or ''.

    The suffix starts at the last '.' of the name; a dot that is the first or
    the last character of the name gives no suffix, so ``a.tar.gz`` gives
    ``.gz`` while ``.bashrc`` and ``a.`` give ''.
    """
    name = file_name(path)
    suffix = F.substring_index(name, ".", -1)
    has_suffix = (suffix != F.lit("")) & (F.length(name) > F.length(suffix) + 1)
    return F.when(has_suffix, F.lower(F.concat(F.lit("."), suffix))).when(name.isNotNull(), F.lit(""))


def part_count(path: ColumnOrName) -> Column:
    """Number of non-empty '/'-separated parts of a path ('/' has none)."""
    return F.size(F.array_remove(F.split(_col(path), "/"), ""))


def path_depth(path: ColumnOrName, root: ColumnOrName) -> Column:
    """Parts of ``path`` below ``root``: a direct child of the root is 1."""
    return (part_count(path) - part_count(root)).cast("bigint")


def parent_path(path: ColumnOrName) -> Column:
    """Containing directory: text before the last '/', or '/' if that is empty."""
    p = _col(path)
    # no regular expression: one would search anew from every '/' of each path
    before = F.substring(p, F.lit(1), F.length(p) - F.length(file_name(p)) - 1)
    parent = F.when(F.contains(p, F.lit("/")), before).otherwise(p)
    return F.when(parent == F.lit(""), F.lit("/")).otherwise(parent)


def strip_trailing_slashes(path: ColumnOrName) -> Column:
    """Remove trailing '/' characters, keeping '/' itself as '/'."""
    stripped = F.regexp_replace(_col(path), r"/+\z", "")
    return F.when(stripped == F.lit(""), F.lit("/")).otherwise(stripped)


def is_under(path: ColumnOrName, directory: ColumnOrName) -> Column:
    """True when ``path`` lies strictly below ``directory`` ('/'-boundary aware).

    ``directory`` is expected without a trailing '/', except '/' itself.
    """
    d = _col(directory)
    prefix = F.when(d == F.lit("/"), F.lit("/")).otherwise(F.concat(d, F.lit("/")))
    return F.startswith(_col(path), prefix)


def is_at_or_under(path: ColumnOrName, directory: ColumnOrName) -> Column:
    """True when ``path`` equals ``directory`` or lies below it."""
    return (_col(path) == _col(directory)) | is_under(path, directory)


def ancestors(path: ColumnOrName) -> Column:
    """Array of every ancestor directory of a path: '/', then each proper prefix
    that ends just before a '/', so '/a/b/c' gives ['/', '/a', '/a/b']."""
    p = _col(path)
    parts = F.split(p, "/")
    n = F.size(parts)
    # parts of '/a/b/c' are ['', 'a', 'b', 'c']; prefixes join parts[0..k] for k=1..n-2
    prefixes = F.transform(
        F.sequence(F.lit(2), F.greatest(n - 1, F.lit(1))),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"),
    )
    prefixes = F.filter(prefixes, lambda x: x != F.lit(""))
    prefixes = F.when(n >= 3, prefixes).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(F.lit("/")), prefixes))


def normalize_posix(path: ColumnOrName) -> Column:
    """Lexically normalise an absolute path: drop empty and '.' parts and let
    each '..' remove the part before it, never climbing above '/'."""
    parts = F.split(_col(path), "/")
    folded = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda acc, x: F.when((x == F.lit("")) | (x == F.lit(".")), acc)
        .when(
            x == F.lit(".."),
            F.when(F.size(acc) == 0, acc).otherwise(F.slice(acc, 1, F.size(acc) - 1)),
        )
        .otherwise(F.concat(acc, F.array(x))),
    )
    return F.concat(F.lit("/"), F.array_join(folded, "/"))


def top_level_dir(path: ColumnOrName) -> Column:
    """'/' followed by the first non-empty component of a path."""
    first = F.element_at(F.filter(F.split(_col(path), "/"), lambda p: p != F.lit("")), 1)
    return F.concat(F.lit("/"), F.coalesce(first, F.lit("")))
