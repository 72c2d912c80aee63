"""Content fingerprints as native expressions over a ``BinaryType`` column.

Lengths and offsets are in bytes: the content column is binary, so
``length`` and ``substring`` count bytes, never characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SAMPLE_BYTES = 4096
DEFAULT_MIN_HASH_BYTES = 1024


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(n: Column | int) -> Column:
    return n if isinstance(n, Column) else F.lit(n)


def sample_fingerprint(content: Column | str, sample_bytes: Column | int = DEFAULT_SAMPLE_BYTES) -> Column:
    """Lowercase hex MD5 of the whole content when it is at most ``2n`` bytes,
    else of its first ``n`` bytes followed by its last ``n`` bytes.

    Empty content gives the MD5 of no bytes; null content gives null.
    """
    c = _col(content)
    n = _num(sample_bytes)
    head = F.substring(c, F.lit(1), n)
    tail = F.substring(c, -n, n)
    sampled = F.when(F.length(c) <= n * 2, c).otherwise(F.concat(head, tail))
    return F.md5(sampled)


def content_digest(content: Column | str) -> Column:
    """Lowercase hex SHA-256 of the whole content."""
    return F.sha2(_col(content), 256)
