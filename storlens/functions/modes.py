"""Permission-mode expressions over the raw ``st_mode`` word."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERMISSION_BITS = 0o777  # rwx for user, group and others
SPECIAL_AND_PERMISSION_BITS = 0o7777  # plus setuid, setgid and sticky
WORLD_WRITABLE_BIT = 0o002
SETUID_BIT = 0o4000
SETGID_BIT = 0o2000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def octal_mode(st_mode: Column | str, mask: int = PERMISSION_BITS) -> Column:
    """'0o' followed by ``st_mode AND mask`` in unpadded octal ('0o644', '0o0')."""
    masked = _col(st_mode).bitwiseAND(F.lit(mask))
    return F.concat(F.lit("0o"), F.conv(masked.cast("string"), 10, 8))


def has_bit(st_mode: Column | str, bit: int) -> Column:
    return _col(st_mode).bitwiseAND(F.lit(bit)) != F.lit(0)
