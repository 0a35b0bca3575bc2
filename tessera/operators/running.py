"""Running values along ordered groups, without a task that holds a whole group.

Rows are sorted into ranges of similar size, whatever groups they belong to. Every range works out its own part of
a group. What the earlier ranges of the same group come to is handed on to it: one row for each range at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import persist_table

#: By kind: how rows are summed up, and how the sum of earlier rows joins that of later ones.
_KINDS: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, lambda before, here: before + here),
    "max": (F.max, lambda before, here: F.greatest(before, here)),
    "bit_xor": (F.bit_xor, lambda before, here: before.bitwiseXOR(here)),
}


def in_ranges(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """The rows sorted into ranges by group and order. They are written, so that a range never changes.

    The functions below sort their rows themselves. Those that get rows from here, all or some, use these ranges and
    keep their column ``__range``, so that several can follow one another without another shuffle of that kind.
    """
    return rows if "__range" in rows.columns else persist_table(rows.repartitionByRange(*by, *order).withColumn("__range", F.spark_partition_id()), "ranges")


def _with_earlier(ranged: DataFrame, by: list[str], parts: list[Column], fold: list[Column], later: bool = False) -> DataFrame:
    """Each row with what the earlier ranges of its group come to; null in the first range of a group.

    ``parts`` sums up a range of a group, and ``fold`` sums up the parts of the ranges before it, or after it (``later``).
    """
    frame = (1, Window.unboundedFollowing) if later else (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy("__range").rowsBetween(*frame)
    carried = ranged.groupBy(*by, "__range").agg(*parts).select(
        *[F.col(c).alias(f"__by{k}") for k, c in enumerate(by)], F.col("__range").alias("__at"),
        *[c.over(earlier).alias(f"__earlier{k}") for k, c in enumerate(fold)], F.count("*").over(earlier).alias("__ranges"),
    ).where("__ranges > 0")
    same = F.col("__range") == F.col("__at")
    for k, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"__by{k}"))
    return ranged.join(carried, same, "left").drop("__at", "__ranges", *[f"__by{k}" for k in range(len(by))])


def running_totals(rows: DataFrame, by: list[str], order: list[str], totals: dict[str, tuple[str, str | Column]]) -> DataFrame:
    """Add running totals of each group in ``order``, the row itself included.

    ``totals`` names each new column with its kind (``sum``, ``max`` or ``bit_xor``) and the values, which aren't
    null except for ``max``, which passes over nulls. ``order`` should leave no ties; nulls come first.
    """
    ranged = in_ranges(rows, by, order)
    values = [F.expr(v) if isinstance(v, str) else v for _, v in totals.values()]
    kinds = [_KINDS[kind] for kind, _ in totals.values()]
    carried = _with_earlier(
        ranged, by,
        [total(v).alias(f"__part{k}") for k, ((total, _), v) in enumerate(zip(kinds, values))],
        [total(f"__part{k}") for k, (total, _) in enumerate(kinds)],
    )
    here = Window.partitionBy("__range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for k, (name, (total, join), v) in enumerate(zip(totals, kinds, values)):
        own = total(v).over(here)
        carried = carried.withColumn(name, F.coalesce(join(F.col(f"__earlier{k}"), own), own))
    return carried.select(*rows.columns, *totals)


def with_previous(rows: DataFrame, by: list[str], order: list[str], columns: list[str], name: str = "previous") -> DataFrame:
    """Add a struct of ``columns`` of the row before in its group; null in the first row of each group."""
    ranged = in_ranges(rows, by, order)
    row = F.struct(*columns)
    carried = _with_earlier(ranged, by, [F.max_by(row, F.struct(*order)).alias("__last")], [F.last("__last")])
    here = Window.partitionBy("__range", *by).orderBy(*order)
    return carried.withColumn(name, F.coalesce(F.lag(row).over(here), F.col("__earlier0"))).select(*rows.columns, name)


def with_following(rows: DataFrame, by: list[str], order: list[str], columns: list[str], name: str = "following") -> DataFrame:
    """Add a struct of ``columns`` of the row after in its group; null in the last row of each group."""
    ranged = in_ranges(rows, by, order)
    row = F.struct(*columns)
    carried = _with_earlier(ranged, by, [F.min_by(row, F.struct(*order)).alias("__first")], [F.first("__first")], later=True)
    here = Window.partitionBy("__range", *by).orderBy(*order)
    return carried.withColumn(name, F.coalesce(F.lead(row).over(here), F.col("__earlier0"))).select(*rows.columns, name)
