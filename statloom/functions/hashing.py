"""Row-level hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.frames import quote_columns


def row_hash(columns: Sequence[str], *salts: object) -> Column:
    """Return a 64-bit hash of ``columns``. Different ``salts`` produce independent hashes."""
    names = quote_columns(columns)
    # xxhash64 skips nulls, so without the null flags (null, 1) and (1, null) would always collide.
    null_flags = F.expr(f"array({', '.join(f'isnull({name})' for name in names)})")
    return F.xxhash64(F.lit(repr(salts)), null_flags, *names)
