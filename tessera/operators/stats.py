"""Column statistics computed in one or two passes over the data.

Every operator aggregates on the executors (partial aggregates before the shuffle) and returns a
small table; the driver only ever sees per-column scalars.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.core import col, present
from tessera.functions.quantiles import exact_quantiles
from tessera.operators.running import running_totals
from tessera.session import ship_package


def _rows(df_one_row: DataFrame, structs: list) -> DataFrame:
    """Turn one aggregated row into several rows, without leaving the JVM."""
    return df_one_row.select(F.inline(F.array(*structs)))


def profile(df: DataFrame) -> DataFrame:
    """Row count, and per column its position, SQL type name and count of non-null values."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(col(c)).alias(f"__nn{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column"),
            F.lit(dtype).alias("type"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col("__rows").alias("rows"),
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return _rows(agg, structs)


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in floating columns) and their share, per column."""
    floating = {n for n, t in df.dtypes if t in ("double", "float")}

    def missing(c):
        return col(c).isNull() | F.isnan(col(c)) if c in floating else col(c).isNull()

    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(missing(c)).alias(f"__m{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"__m{i}").alias("missing"),
            F.try_divide(F.col(f"__m{i}"), F.col("__rows")).cast("double").alias("share"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _rows(agg, structs)


def _clean_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.when(present(col(c).cast("double")), col(c).cast("double")).alias(c) for c in cols])


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per column (null and NaN skipped)."""
    clean = _clean_values(df, cols)
    q = exact_quantiles(clean, cols, [0.25, 0.5, 0.75])
    agg = clean.agg(
        *[
            x
            for i, c in enumerate(cols)
            for x in (
                F.count(col(c)).alias(f"n{i}"),
                F.avg(col(c)).alias(f"mean{i}"),
                F.stddev_samp(col(c)).alias(f"sd{i}"),
                F.min(col(c)).alias(f"min{i}"),
                F.max(col(c)).alias(f"max{i}"),
            )
        ]
    )
    dbl = "double"
    structs = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.lit(q[c][0]).cast(dbl).alias("q25"),
            F.lit(q[c][1]).cast(dbl).alias("q50"),
            F.lit(q[c][2]).cast(dbl).alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _rows(agg, structs)


def shape_moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis (the pandas definitions) per column."""
    clean = _clean_values(df, cols)
    agg = clean.agg(
        *[
            x
            for i, c in enumerate(cols)
            for x in (F.count(col(c)).alias(f"n{i}"), F.skewness(col(c)).alias(f"g1_{i}"), F.kurtosis(col(c)).alias(f"g2_{i}"))
        ]
    )
    structs = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}").cast("double")
        skew = F.when(n >= 3, F.col(f"g1_{i}") * F.sqrt(n * (n - 1)) / (n - 2))
        kurt = F.when(n >= 4, ((n + 1) * F.col(f"g2_{i}") + 6) * (n - 1) / ((n - 2) * (n - 3)))
        structs.append(F.struct(F.lit(c).alias("measure"), F.col(f"n{i}").alias("n"), skew.alias("skewness"), kurt.alias("kurtosis")))
    return _rows(agg, structs)


def normal_fit(df: DataFrame, cols: list[str]) -> DataFrame:
    """Maximum-likelihood normal parameters, before and after log(1 + x) (x > -1 only)."""
    clean = _clean_values(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        lx = F.when(col(c) > -1, F.log1p(col(c)))
        aggs += [F.avg(col(c)).alias(f"mu{i}"), F.stddev_pop(col(c)).alias(f"sd{i}"), F.avg(lx).alias(f"lmu{i}"), F.stddev_pop(lx).alias(f"lsd{i}")]
    agg = clean.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"mu{i}").alias("mu"),
            F.col(f"sd{i}").alias("sigma"),
            F.col(f"lmu{i}").alias("log_mu"),
            F.col(f"lsd{i}").alias("log_sigma"),
        )
        for i, c in enumerate(cols)
    ]
    return _rows(agg, structs)


def qq_table(df: DataFrame, cols: list[str], probs: list[float] | None = None) -> DataFrame:
    """Exact sample quantiles against standard normal quantiles at each probability."""
    probs = probs or [round(i / 100, 2) for i in range(1, 100)]
    clean = _clean_values(df, cols)
    q = exact_quantiles(clean, cols, probs)
    normal = NormalDist()
    rows = [(c, float(p), q[c][j], normal.inv_cdf(p)) for c in cols for j, p in enumerate(probs)]
    return df.sparkSession.createDataFrame(rows, "measure string, p double, sample_q double, normal_q double")


def histogram(df: DataFrame, cols: list[str], by: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over each column's range, counted per class of ``by``; empty bins give 0.

    The range comes from one aggregate; the counts from one grouped pass over the long form. The
    zero cells come from a join with the (measure, class, bin) grid, which is tiny.
    """
    clean = df.select(*[F.when(present(col(c)), col(c).cast("double")).alias(c) for c in cols], col(by).alias("__by"))
    bounds = clean.agg(*[x for i, c in enumerate(cols) for x in (F.min(col(c)).alias(f"lo{i}"), F.max(col(c)).alias(f"hi{i}"))])
    ranges = _rows(bounds, [F.struct(F.lit(c).alias("measure"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi")) for i, c in enumerate(cols)])
    long = clean.select(
        "__by",
        F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), col(c).alias("v")) for c in cols])),
    ).where(F.col("v").isNotNull())
    width = (F.col("hi") - F.col("lo")) / bins
    binned = (
        long.join(F.broadcast(ranges), "measure")
        .select(
            "measure",
            "__by",
            F.when(F.col("hi") == F.col("lo"), F.lit(1))
            .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
            .alias("bin"),
        )
        .groupBy("measure", "__by", "bin")
        .count()
    )
    classes = clean.select("__by").distinct()
    grid = (
        classes.crossJoin(F.broadcast(ranges))
        .crossJoin(F.broadcast(df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))))
        .select(
            "measure",
            "__by",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
            F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        )
    )
    b = binned.select(F.col("measure").alias("__m"), F.col("__by").alias("__b"), F.col("bin").alias("__bin"), "count")
    # class values may be null (unlabelled), so the grid is matched null-safely
    cond = (F.col("measure") == F.col("__m")) & F.col("__by").eqNullSafe(F.col("__b")) & (F.col("bin") == F.col("__bin"))
    return (
        grid.join(b, cond, "left")
        .select(
            "measure",
            F.col("__by").alias(by),
            "bin",
            "lower",
            "upper",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def pairwise_moments(df: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    """Pairwise-complete moments of every column pair: counts, sums, squares, products, least and largest values.

    Entry (i, j) is over the rows where both columns are present (neither null nor NaN) and concerns column i.
    Values are taken relative to the column's mean, so that squares don't cancel. Tasks form matrices with
    NumPy, Spark adds them up; the driver gets one number per pair and moment, whatever the number of tasks.
    """
    ship_package(df.sparkSession)
    p = len(cols)
    values = [F.when(present(col(c).cast("double")), col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)]
    means = df.select(*values).agg(*[F.avg(f"c{i}") for i in range(p)]).first()
    centred = df.select(*values).select(*[(F.col(f"c{i}") - F.lit(means[i] or 0.0)).alias(f"c{i}") for i in range(p)]).fillna(float("nan"))

    def part(batches):
        sums, low, high = np.zeros((4, p, p)), np.full((p, p), np.inf), np.full((p, p), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            there = ~np.isnan(x)
            x0, one = np.where(there, x, 0.0), there.astype(float)
            sums += [one.T @ one, x0.T @ one, (x0 * x0).T @ one, x0.T @ x0]
            for j in range(p):
                both = there & there[:, j : j + 1]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        yield pd.DataFrame({"at": np.arange(6 * p * p), "v": np.concatenate([sums.ravel(), low.ravel(), high.ravel()])})

    found = centred.mapInPandas(part, "at int, v double").groupBy("at").agg(F.sum("v").alias("sum"), F.min("v").alias("low"), F.max("v").alias("high"))
    out = np.zeros(6 * p * p)
    for r in found.collect():
        out[r["at"]] = r["sum"] if r["at"] < 4 * p * p else r["low"] if r["at"] < 5 * p * p else r["high"]
    return dict(zip(("n", "sx", "sxx", "sxy", "low", "high"), out.reshape(6, p, p)))


def _pearson(m: dict, i: int, j: int) -> tuple[int, float | None]:
    """(pairs, r) for columns i and j from pairwise moments; r is None for under two pairs or a constant column."""
    n = int(m["n"][i, j])
    if n < 2 or m["low"][i, j] == m["high"][i, j] or m["low"][j, i] == m["high"][j, i]:
        return n, None
    mx, my = m["sx"][i, j] / n, m["sx"][j, i] / n
    vx, vy = m["sxx"][i, j] - n * mx * mx, m["sxx"][j, i] - n * my * my
    if vx <= 0 or vy <= 0:
        return n, None
    return n, float(max(-1.0, min(1.0, (m["sxy"][i, j] - n * mx * my) / math.sqrt(vx * vy))))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present; null when undefined."""
    m = pairwise_moments(df, cols)
    rows = [(a, b, *_pearson(m, i, j)) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "a string, b string, pairs bigint, r double")


def select_by_correlation(df: DataFrame, features: list[str], target: str, threshold: float = 0.2) -> DataFrame:
    """Features whose |r| with the target is strictly above the threshold."""
    m = pairwise_moments(df, features + [target])
    t = len(features)
    rows = []
    for i, f in enumerate(features):
        r = _pearson(m, i, t)[1]
        rows.append((f, r, r is not None and abs(r) > threshold))
    return df.sparkSession.createDataFrame(rows, "feature string, r double, selected boolean")


def group_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """min, max, sum and mean of ``value`` per group and overall (rollup row with a null key)."""
    return df.rollup(by).agg(
        F.min(value).alias("min"), F.max(value).alias("max"), F.sum(value).alias("sum"), F.avg(value).alias("mean")
    )


def inverse_normal(p: float) -> float:
    return NormalDist().inv_cdf(p) if 0 < p < 1 else math.copysign(math.inf, p - 0.5)


def distribution_shift(df: DataFrame, cols: list[str], period: str) -> DataFrame:
    """How far the values of each period are from all earlier ones: a row per column and period except the first.

    ``distance`` is the exact Kolmogorov-Smirnov distance, the largest gap between the two shares of values up to any
    number; null if either side has no values. ``present`` and ``earlier`` count values, ``missing_share`` is that of
    the period's rows without one. Equal values are counted first, then summed along ranges of values, so neither a
    frequent value nor a long column ends up in one task. Periods become columns, so there should be hundreds at most.
    """
    periods = [r[0] for r in df.select(period).where(F.col(period).isNotNull()).distinct().orderBy(period).collect()]
    names = ["measure", "period", "present", "earlier", "missing_share", "distance"]
    kind = df.schema[period].dataType.simpleString()
    if len(periods) < 2:
        return df.sparkSession.createDataFrame([], f"measure string, period {kind}, present long, earlier long, missing_share double, distance double")
    long = df.select(period, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot([period], cols, "measure", "value")
    up_to = [F.col(period) <= F.lit(p) for p in periods]
    totals = long.groupBy("measure").agg(
        *[F.count_if(c & F.col("value").isNotNull()).alias(f"all{k}") for k, c in enumerate(up_to)], *[F.count_if(c).alias(f"rows{k}") for k, c in enumerate(up_to)])
    counts = long.where("value IS NOT NULL").groupBy("measure", "value").agg(*[F.count_if(c).alias(f"n{k}") for k, c in enumerate(up_to)])
    summed = running_totals(counts, ["measure"], ["value"], {f"sum{k}": ("sum", f"n{k}") for k in range(len(periods))})

    def within(prefix: str, k: int):
        return F.col(f"{prefix}{k}") - F.col(f"{prefix}{k - 1}")

    later = range(1, len(periods))
    gaps = [F.abs(F.try_divide(within("sum", k), within("all", k)) - F.try_divide(F.col(f"sum{k - 1}"), F.col(f"all{k - 1}"))) for k in later]
    largest = summed.join(F.broadcast(totals), "measure").groupBy("measure").agg(*[F.max(g).alias(f"gap{k}") for k, g in zip(later, gaps)])
    rows = [F.struct(F.lit(periods[k]).alias("period"), within("all", k).alias("present"), F.col(f"all{k - 1}").alias("earlier"),
                     (1 - within("all", k) / within("rows", k)).alias("missing_share"), F.col(f"gap{k}").alias("distance")) for k in later]
    return totals.join(largest, "measure", "left").select("measure", F.inline(F.array(*rows))).select(*names)
