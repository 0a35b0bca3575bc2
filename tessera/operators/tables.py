"""General table operators: projection, filters, cleaning, joins, counting, sets, ordering, pivots.

Each is a few DataFrame calls with the semantics a table user expects (nulls never match, first
occurrences win by an explicit order, ties are broken by a key), so they compose inside larger jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.core import col
from tessera.functions.quantiles import exact_quantile


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    out = df.select(*[col(c) for c in keep]) if keep else df
    return out.drop(*drop) if drop else out


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    for p in predicates:
        df = df.where(p)
    return df


def filter_contains(df: DataFrame, column: str, text: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose column contains ``text`` as a literal substring."""
    c = F.lower(col(column)) if ignore_case else col(column)
    return df.where(c.contains(text.lower() if ignore_case else text))


def filter_by_quantile(df: DataFrame, column: str, q: float = 0.9) -> DataFrame:
    """Rows at or above the exact interpolated q-quantile of a column."""
    t = exact_quantile(df, column, q)
    return df.where(col(column) >= F.lit(t))


def band(column: Column, edges: list[float], labels: list[str] | None = None) -> Column:
    """Label of the band [edge(i-1), edge(i)) a value falls in; labels has len(edges) + 1 entries."""
    labels = labels or [str(i) for i in range(len(edges) + 1)]
    out = F.when(column.isNull(), F.lit(None))
    for e, label in zip(edges, labels):
        out = out.when(column < e, F.lit(label))
    return out.otherwise(F.lit(labels[len(edges)]))


def nullify(df: DataFrame, tokens: list[str], cols: list[str] | None = None) -> DataFrame:
    """Placeholder texts (such as 'NA', 'NULL', 'not available') become null in string columns."""
    strings = [n for n, t in df.dtypes if t == "string" and (cols is None or n in cols)]
    return df.select(*[F.when(col(c).isin(tokens), None).otherwise(col(c)).alias(c) if c in strings else col(c) for c in df.columns])


def drop_missing(df: DataFrame, min_missing: int = 1) -> DataFrame:
    """Drop rows with at least ``min_missing`` null values."""
    missing = sum(col(c).isNull().cast("int") for c in df.columns)
    return df.where(missing < min_missing)


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    return df.fillna(values)


def deduplicate(df: DataFrame, keys: list[str] | None = None, order: list[Column] | None = None) -> DataFrame:
    """Whole-row distinct rows, or the first row per key in ``order``."""
    if not keys:
        return df.dropDuplicates()
    if not order:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def duplicate_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where("count > 1")


def join_on(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner", suffixes=("_x", "_y")) -> DataFrame:
    """Equi-join; other columns present on both sides get the suffixes. Null keys do not match."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [col(c).alias(c + suffixes[0]) if c in clash else col(c) for c in left.columns]
    rsel = [col(c).alias(c + suffixes[1]) if c in clash else col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), on, how)


def lookup(df: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Attach attributes by key; rows with unknown keys are dropped (the join side is chosen by size)."""
    return df.join(dim.select(key, *cols), key)


def keep_matching(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    return df.join(keys.select(*on), on, "left_semi")


def pair_by_rank(left: DataFrame, right: DataFrame, by: list[str], left_order: list[Column], right_order: list[Column]) -> DataFrame:
    """Pair the i-th row of each side within every group."""
    lw, rw = Window.partitionBy(*by).orderBy(*left_order), Window.partitionBy(*by).orderBy(*right_order)
    return left.withColumn("rank", F.row_number().over(lw)).join(right.withColumn("rank", F.row_number().over(rw)), by + ["rank"])


def value_counts(df: DataFrame, column: str, top: int | None = None) -> DataFrame:
    """Frequency per value, most frequent first (ties by value), nulls left out."""
    out = df.where(col(column).isNotNull()).groupBy(col(column).alias(column)).agg(F.count(F.lit(1)).alias("count"))
    out = out.orderBy(F.col("count").desc(), F.col(column).asc())
    return out.limit(top) if top else out


def distinct_values(df: DataFrame, column: str, order: str) -> DataFrame:
    """Distinct values with the position of their first occurrence in ``order``."""
    return df.groupBy(column).agg(F.min(order).alias("first_seen"))


def count_where(df: DataFrame, **predicates: Column) -> DataFrame:
    """Several conditional counts in one scan."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def rate_by_group(df: DataFrame, by: list[str], predicate: Column) -> DataFrame:
    return df.groupBy(*by).agg(F.avg(predicate.cast("double")).alias("rate"))


def pivot_table(df: DataFrame, index: str, column: str, value: str, values: list) -> DataFrame:
    """Long to wide over a known set of column values, zero filled."""
    return df.groupBy(index).pivot(column, values).agg(F.sum(value)).fillna(0)


def tag_counts(df: DataFrame, column: str, sep: str = ",") -> DataFrame:
    """Split a multi-valued text column on ``sep`` (trimmed) and count each value."""
    parts = F.explode(F.split(col(column), F.lit(sep))).alias("value")
    return df.select(parts).select(F.trim("value").alias("value")).where("value <> ''").groupBy("value").count()


def values_with_count(df: DataFrame, column: str, k: int | None = None, odd: bool = False) -> DataFrame:
    """Values occurring exactly k times, or an odd number of times."""
    c = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return c.where(F.pmod("count", F.lit(2)) == 1) if odd else c.where(F.col("count") == k)


def sort_rows(df: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """Sort on several keys (name, ascending), nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if asc else F.col(k).desc_nulls_last() for k, asc in keys])


def head_tail(df: DataFrame, keys: list[str], n: int = 10) -> tuple[DataFrame, DataFrame]:
    """First and last n rows in ascending key order (each a distributed top-n)."""
    return df.orderBy(*[F.col(k).asc() for k in keys]).limit(n), df.orderBy(*[F.col(k).desc() for k in keys]).limit(n)


def latest_n(df: DataFrame, by: list[str], order: list[Column], n: int) -> DataFrame:
    """The last n rows per group, numbered oldest first (pos 1..n)."""
    w = Window.partitionBy(*by).orderBy(*[o.desc() for o in order])
    top = df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
    kept = F.count(F.lit(1)).over(Window.partitionBy(*by))
    return top.withColumn("pos", (kept - F.col("__r") + 1).cast("int")).drop("__r")


def append_rows(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return append_rows(*dfs).distinct()


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.subtract(right)


def overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.intersect(right)


def groups_covering(df: DataFrame, by: list[str], column: str, required: list) -> DataFrame:
    """Groups holding every required value (relational division)."""
    hits = df.where(col(column).isin(required)).select(*by, column).distinct()
    return hits.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(set(required))).select(*by)
