"""Bounded samples of large tables, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RANGE = 1 << 31


def about(key: Column | str, wanted: int, total: Column | int) -> Column:
    """True for about four times ``wanted`` of ``total`` rows, by a hash of ``key``, or for all if they are fewer.

    Taking the first ``wanted`` of these by any order moves a bounded number of rows, however many tasks there
    are; without it every task would send as many.
    """
    total = total if isinstance(total, Column) else F.lit(total)
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_RANGE)) < F.lit(4.0 * wanted * _RANGE) / F.greatest(total, F.lit(1))
