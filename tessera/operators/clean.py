"""Cleaning and feature preparation: dedupe, impute, scale, validate, split and sample.

Statistics are fitted with one aggregate (optionally on a subset such as the training side) and
applied as literals, so the apply step is a narrow projection with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.core import col, present, uniform
from tessera.functions.quantiles import exact_quantiles
from tessera.session import checkpoint


def medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column (null and NaN skipped)."""
    q = exact_quantiles(df, cols, [0.5])
    return {c: q[c][0] for c in cols}


def impute_median(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace null and NaN by the column median learned on ``fit_on`` (default: ``df`` itself)."""
    m = medians(fit_on if fit_on is not None else df, cols)
    return df.select(
        *[
            F.when(present(col(c)), col(c)).otherwise(F.lit(m[c]).cast("double")).alias(c) if c in m else col(c)
            for c in df.columns
        ]
    )


def moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column over present values."""
    row = df.agg(
        *[x for i, c in enumerate(cols) for x in (
            F.avg(F.when(present(col(c)), col(c))).alias(f"m{i}"),
            F.stddev_pop(F.when(present(col(c)), col(c))).alias(f"s{i}"),
        )]
    ).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-score with the population deviation; a constant column becomes 0, null and NaN stay null."""
    st = moments(fit_on if fit_on is not None else df, cols)

    def z(c):
        mean, sd = st[c]
        if mean is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.when(present(col(c)), F.lit(0.0))
        return F.when(present(col(c)), (col(c) - F.lit(mean)) / F.lit(sd))

    return df.select(*[z(c).alias(c) if c in st else col(c) for c in df.columns])


def rescale(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Min-max scaling to [0, 1]; 0 when the column is constant; null and NaN stay null."""
    base = fit_on if fit_on is not None else df
    row = base.agg(
        *[x for i, c in enumerate(cols) for x in (
            F.min(F.when(present(col(c)), col(c))).alias(f"lo{i}"),
            F.max(F.when(present(col(c)), col(c))).alias(f"hi{i}"),
        )]
    ).first()

    def scaled(i, c):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return F.when(present(col(c)), F.lit(0.0))
        return F.when(present(col(c)), (col(c) - F.lit(lo)) / F.lit(hi - lo))

    index = {c: i for i, c in enumerate(cols)}
    return df.select(*[scaled(index[c], c).alias(c) if c in index else col(c) for c in df.columns])


def conform(df: DataFrame, rules: list[tuple[str, object]]) -> DataFrame:
    """Add ``reasons`` (every broken rule, in rule order) and ``ok`` (no rule broken).

    ``rules`` pairs a reason label with a boolean column that is true when the rule is broken.
    """
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(label)) for label, broken in rules]))
    return df.withColumn("reasons", reasons).withColumn("ok", F.size("reasons") == 0)


def split_sides(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``side`` ('train' or 'test') from a hash of seed and key: stable across reruns and partitionings."""
    return df.withColumn("side", F.when(uniform(seed, col(key)) < test_size, "test").otherwise("train"))


def stratified_sample(df: DataFrame, key: str, label: str, per_class: int, seed: int = 42) -> DataFrame:
    """Exactly min(per_class, class size) rows per label, those with the smallest seeded hash.

    Each class is first cut by a hash threshold sized to keep a few times ``per_class`` rows, so the
    ranking window only ever sees a small set even when one class holds most of the data.
    """
    h = df.withColumn("__u", uniform(seed, col(key)))
    sizes = {r[0]: r[1] for r in h.groupBy(label).count().collect() if r[0] is not None}
    kept = None
    for cls, n in sizes.items():
        need = min(per_class, n)
        t = min(1.0, (3 * need + 64) / n)
        while True:
            part = h.where((col(label) == F.lit(cls)) & (F.col("__u") < t))
            if t >= 1.0 or part.count() >= need:
                break
            t = min(1.0, t * 2)
        ranked = part.withColumn("__r", F.row_number().over(Window.orderBy("__u", col(key)))).where(F.col("__r") <= need)
        kept = ranked if kept is None else kept.unionByName(ranked)
    if kept is None:
        return df.limit(0)
    return kept.drop("__u", "__r")


def stratified_share(df: DataFrame, key: str, label: str, share: float = 0.1, seed: int = 42, name: str = "chosen") -> DataFrame:
    """Mark ``share`` of the rows of every class, to the nearest row: those with the smallest seeded hash.

    The hash up to which a class is chosen comes from counts. Each round splits the part of the hash range that
    holds it into 65,536 and counts the rows of all classes at once, so no class is ranked or passes through one
    task. 64-bit keys that differ have different hashes, hence the shares are exact for them. Rows whose label is
    null are a class of their own.
    """
    rows = df.withColumn("__h", F.xxhash64(F.lit(seed), col(key)))
    keyed = rows.select(col(label).alias("__class"), "__h")
    wanted = keyed.groupBy(F.col("__class").alias("__of")).agg(F.round(F.count("*") * F.lit(share)).cast("long").alias("wanted"))
    within, inside, ends = checkpoint(wanted.where("wanted > 0")), F.lit(True), []
    for bits in (48, 32, 16, 0):
        counts = keyed.join(within, F.col("__class").eqNullSafe(F.col("__of")) & inside).groupBy("__of", F.shiftright("__h", bits).alias("upto")).agg(F.count("*").alias("n"), F.first("wanted").alias("wanted"))
        counts = counts.withColumn("after", F.sum("n").over(Window.partitionBy("__of").orderBy("upto")))
        reached = checkpoint(counts.where("after >= wanted AND after - n < wanted"))
        ends.append(reached.where("after = wanted").select("__of", "upto", F.lit(bits).alias("bits")))
        within = reached.where("after > wanted").select("__of", (F.col("wanted") - F.col("after") + F.col("n")).alias("wanted"), F.col("upto").alias("part"))
        inside = F.shiftright("__h", bits) == F.col("part")
        if within.isEmpty():
            break
    marked = rows.join(reduce(DataFrame.union, ends), col(label).eqNullSafe(F.col("__of")), "left")
    chosen = F.coalesce(F.expr("shiftright(__h, bits)") <= F.col("upto"), F.lit(False))
    return marked.select(*[col(c) for c in df.columns], chosen.alias(name))
