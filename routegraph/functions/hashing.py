"""Deterministic hashes: export ids and key-seeded random numbers.

Both depend only on the text they are given, never on row order,
partitioning or the number of executors, so reruns and retried tasks give
the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_MAX = (1 << 63) - 1


def vertex_id(key: Column | str) -> Column:
    """Non-negative 64-bit id of a station key (xxHash64, sign bit cleared)."""
    col = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(col).bitwiseAND(F.lit(_LONG_MAX))


def hashed_uniform(salt: str, key: Column | str, seed: int = 42) -> Column:
    """Uniform number in (0, 1) drawn from the key.

    The first 8 hex digits of MD5('<seed>:<salt>:<key>') read as an unsigned
    32-bit integer, plus one half, over 2^32.  '42:u1:hub' gives
    0.5243083141976967.
    """
    col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), col)
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (top + F.lit(0.5)) / F.lit(float(1 << 32))
