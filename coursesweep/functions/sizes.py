"""Byte counts shown as decimal megabytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_mb(num_bytes: Column) -> Column:
    """Bytes as decimal MB (1 MB = 1,000,000 bytes), rounded half up to one decimal.

    Computed in exact integer arithmetic, ``(bytes + 50,000) div 100,000``, then
    divided by ten, so ties such as 1,050,000 bytes give 1.1 rather than the
    binary-float artefacts of rounding ``bytes / 1e6``. Null stays null.
    """
    shifted = num_bytes + F.lit(50_000)
    tenths = (shifted - F.pmod(shifted, F.lit(100_000))) / F.lit(100_000)
    return (tenths / F.lit(10.0)).cast("double")
