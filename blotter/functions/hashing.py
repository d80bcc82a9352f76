"""Repeatable per-row random numbers for sampling.

A seeded 64-bit hash of a row's values gives a number in [0, 1) that does not
depend on partitioning, task order or retries, so a sample drawn with it is
the same on every run. Rows equal in every hashed column share their number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform01(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from the seeded hash of ``cols``."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
