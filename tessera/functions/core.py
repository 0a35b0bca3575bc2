"""Small shared column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column by name, quoted so that dots, brackets and spaces in names are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def uniform(seed: int | str, key: Column) -> Column:
    """A reproducible uniform number in [0, 1) that depends only on ``seed`` and ``key``.

    The first eight hex digits of md5('seed:key') over 2^32: the same in every engine, and
    independent of partitioning and row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def present(c: Column) -> Column:
    """True when a value is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def clean(c: Column) -> Column:
    """NaN as null."""
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, or null when b is 0 (no ANSI error)."""
    return F.try_divide(a, b)
