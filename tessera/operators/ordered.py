"""Ordering operators: global ranks, top k per group, rows at the maximum, runs and running records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position in a total order without funnelling all rows through one task.

    The rows are range-partitioned by a distributed sort; each partition numbers its own rows and
    adds the count of all earlier partitions (one small aggregate of per-partition counts).
    """
    spark = df.sparkSession
    # Partition ids must not change between the counting pass and the numbering pass, so the
    # range-partitioned rows are checkpointed to the shared folder first.
    sorted_df = checkpoint(df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id()))
    counts = sorted(sorted_df.groupBy("__pid").count().collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    off = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __off bigint")
    local = F.row_number().over(Window.partitionBy("__pid").orderBy(*order))
    return (
        sorted_df.withColumn("__local", local)
        .join(F.broadcast(off), "__pid")
        .withColumn(name, F.col("__off") + F.col("__local"))
        .drop("__pid", "__local", "__off")
    )


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order`` with their 1-based rank.

    Spark plans the ``row_number() <= k`` filter as a group limit that keeps only k rows per group
    on each partition before the shuffle, so a hot group does not move all its rows.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row holding the largest value of a column (all ties)."""
    top = df.agg(F.max(value).alias("__max"))
    return df.join(F.broadcast(top), F.col(value) == F.col("__max"), "left_semi")


def runs(df: DataFrame, by: list[str], order: list[Column], value: str) -> DataFrame:
    """Label maximal runs of equal consecutive values: adds ``__run`` (a run number per group)."""
    w = Window.partitionBy(*by).orderBy(*order)
    changed = F.coalesce(F.col(value) != F.lag(value).over(w), F.lit(True)).cast("int")
    return df.withColumn("__chg", changed).withColumn("__run", F.sum("__chg").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("__chg")


def running_min_records(df: DataFrame, by: list[str], order: list[Column], value: str) -> DataFrame:
    """Rows whose value equals the running minimum of their group (ties with an earlier low count)."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("__low", F.min(value).over(w)).where(F.col(value) == F.col("__low")).drop("__low")


def within_budget(df: DataFrame, by: list[str], order: list[Column], cost: str, budget) -> DataFrame:
    """Leading rows of each group whose running total stays within the budget; adds ``running_total``.

    A row is kept only when no row up to it has exceeded the budget, so a later small row after an
    overflow is dropped as well.
    """
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    over = (F.col("running_total") > F.lit(budget)).cast("int")
    return (
        df.withColumn("running_total", F.sum(cost).over(w))
        .withColumn("__over", F.max(over).over(w))
        .where(F.col("__over") == 0)
        .drop("__over")
    )


def take_until(df: DataFrame, by: list[str], order: list[Column], stop: Column, n: int = 1) -> DataFrame:
    """Rows of each group before its n-th stop row (the stop row excluded)."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("__stops", F.sum(stop.cast("int")).over(w)).where(F.col("__stops") < n).drop("__stops")


def round_robin(position: Column, n: int) -> Column:
    """Bucket 0..n-1 for a 1-based position, dealing in turn."""
    return F.pmod(position - 1, F.lit(n)).cast("int")
