"""Water-quality lab readings: profiling, statistics, cleaning and splitting.

Input is the ``water_samples`` table (one lab reading per sample, with a potability label).
Repeated deliveries share a ``sample_id``; NaN counts as missing throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.core import col, present
from tessera.operators import clean, stats
from tessera.session import new_path, write_table
from tessera.sources.tables import nan_as_null, read_table

MEASURES = ["ph", "Hardness", "Solids", "Chloramines", "Sulfate", "Conductivity", "Organic_carbon", "Trihalomethanes", "Turbidity"]
LABEL = "Potability"


def raw_samples(spark: SparkSession, root: str) -> DataFrame:
    """The table as delivered, repeats included."""
    return read_table(spark, root, "water_samples")


def distinct_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample_id (repeats are exact copies), NaN turned into null."""
    return nan_as_null(raw_samples(spark, root).dropDuplicates(["sample_id"]))


def profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, and per column its position, type and number of non-null values."""
    return stats.profile(raw_samples(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values and their share for every column."""
    return stats.null_counts(raw_samples(spark, root))


def describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of the nine measures and the label."""
    return stats.describe(raw_samples(spark, root), MEASURES + [LABEL])


def shape_moments(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of the measures and the label."""
    return stats.shape_moments(raw_samples(spark, root), MEASURES + [LABEL])


def normal_fit(spark: SparkSession, root: str) -> DataFrame:
    """Normal fit of each measure, raw and after log(1 + x)."""
    return stats.normal_fit(raw_samples(spark, root), MEASURES)


def qq_table(spark: SparkSession, root: str) -> DataFrame:
    """Sample quantiles of each measure against the standard normal at p = 0.01 .. 0.99."""
    return stats.qq_table(raw_samples(spark, root), MEASURES)


def histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of each measure per potability class."""
    out = stats.histogram(raw_samples(spark, root), MEASURES, LABEL, bins)
    return out.select("measure", F.col(LABEL).cast("int").alias("potability"), "bin", "lower", "upper", "count")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between every pair of measures and the label."""
    return stats.correlation_matrix(raw_samples(spark, root), MEASURES + [LABEL])


def feature_selection(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    """Measures whose |r| with potability is above the threshold."""
    return stats.select_by_correlation(raw_samples(spark, root), MEASURES, LABEL, threshold)


def site_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site (and overall, site null): samples, pH statistics over valid pH, share drinkable."""
    df = distinct_samples(spark, root)
    ph = F.when(present(F.col("ph")) & F.col("ph").between(0, 14), F.col("ph"))
    lab = F.when(F.col(LABEL).isin(0, 1), F.col(LABEL))
    return df.rollup("site").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min(ph).alias("ph_min"),
        F.max(ph).alias("ph_max"),
        F.sum(ph).alias("ph_sum"),
        F.avg(ph).alias("ph_mean"),
        F.avg(lab.cast("double")).alias("potable_share"),
    )


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per measure and month, how far the samples are from all earlier months', and how many lack the measure."""
    df = distinct_samples(spark, root).select(F.trunc("sampled_at", "month").alias("month"), *MEASURES)
    return stats.distribution_shift(df, MEASURES, "month").withColumnRenamed("period", "month")


def standardized(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored measures (population deviation) per distinct sample."""
    df = distinct_samples(spark, root).select("sample_id", *MEASURES)
    return clean.standardize(df, MEASURES)


def rescaled(spark: SparkSession, root: str) -> DataFrame:
    """Measures min-max scaled to [0, 1] per distinct sample."""
    df = distinct_samples(spark, root).select("sample_id", *MEASURES)
    return clean.rescale(df, MEASURES)


def median_imputed(spark: SparkSession, root: str) -> DataFrame:
    """Missing measures replaced by the exact median over distinct samples."""
    df = distinct_samples(spark, root).select("sample_id", *MEASURES, LABEL)
    return clean.impute_median(df, MEASURES)


def train_test_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Hash split of distinct samples; the two sides are written as separate tables."""
    sides = clean.split_sides(distinct_samples(spark, root).select("sample_id"), "sample_id", test_size, seed)
    base = new_path(spark, "water-split")
    train = write_table(sides.where(F.col("side") == "train"), f"{base}/train")
    test = write_table(sides.where(F.col("side") == "test"), f"{base}/test")
    return train.unionByName(test)


def stratified_sample(spark: SparkSession, root: str, per_class: int = 100, seed: int = 42) -> DataFrame:
    """A reproducible draw of ``per_class`` samples per potability class."""
    df = distinct_samples(spark, root).where(F.col(LABEL).isin(0, 1)).select("sample_id", LABEL)
    return clean.stratified_sample(df, "sample_id", LABEL, per_class, seed)


def label_split(spark: SparkSession, root: str, share: float = 0.1, seed: int = 42) -> DataFrame:
    """Labelled samples of which ``share`` of each class keep their label; the others get -1, as hidden."""
    df = distinct_samples(spark, root).where(F.col(LABEL).isin(0, 1)).select("sample_id", F.col(LABEL).cast("int").alias(LABEL))
    marked = clean.stratified_share(df, "sample_id", LABEL, share, seed, "kept")
    return marked.select("sample_id", LABEL, F.when(F.col("kept"), F.col(LABEL)).otherwise(-1).alias("label"))


def conform_rules() -> list:
    rules = [(f"missing_{m}", ~present(col(m))) for m in MEASURES]
    rules.append(("ph_out_of_range", present(F.col("ph")) & ((F.col("ph") < 0) | (F.col("ph") > 14))))
    rules += [(f"negative_{m}", present(col(m)) & (col(m) < 0)) for m in MEASURES if m != "ph"]
    rules.append(("missing_label", F.col(LABEL).isNull()))
    rules.append(("bad_label", F.col(LABEL).isNotNull() & ~F.col(LABEL).isin(0, 1)))
    return rules


def sample_conform(spark: SparkSession, root: str) -> DataFrame:
    """Validate every raw row; clean rows go to a clean table, the rest to quarantine with reasons."""
    checked = clean.conform(raw_samples(spark, root), conform_rules())
    base = new_path(spark, "water-conform")
    ok = write_table(checked.where("ok").drop("reasons", "ok"), f"{base}/clean")
    bad = write_table(checked.where(~F.col("ok")), f"{base}/quarantine")
    good = ok.select("sample_id", F.lit(True).alias("ok"), F.array().cast("array<string>").alias("reasons"))
    return good.unionByName(bad.select("sample_id", "ok", "reasons"))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)
# Built per measure from one template each; NaN is turned into null first, as in the jobs.

def _nan_sql(m: str) -> str:
    # compared as text: DuckDB's Parquet scan mishandles isnan() in pushed-down expressions
    return f"lower(CAST(\"{m}\" AS VARCHAR)) = 'nan'"


def _clean_sql(m: str) -> str:
    return f'CASE WHEN {_nan_sql(m)} THEN NULL ELSE "{m}" END'


_CLEAN_ROWS = "SELECT " + ", ".join(f'{_clean_sql(m)} AS "{m}"' for m in MEASURES) + f", CAST({LABEL} AS DOUBLE) AS {LABEL}, {LABEL} AS label_int, sample_id, site FROM water_samples"
_DISTINCT = f"SELECT * FROM ({_CLEAN_ROWS}) QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY sample_id) = 1"

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL{' OR isnan(\"' + c + '\")' if c in MEASURES else ''}) AS missing, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL{' OR isnan(\"' + c + '\")' if c in MEASURES else ''}) / count(*) AS share FROM water_samples"
    for c in ["sample_id", "site", "sampled_at", *MEASURES, LABEL])

DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count(\"{m}\") AS count, avg(\"{m}\") AS mean, stddev_samp(\"{m}\") AS std, min(\"{m}\") AS min, "
    f"quantile_cont(\"{m}\", 0.25) AS q25, quantile_cont(\"{m}\", 0.5) AS q50, quantile_cont(\"{m}\", 0.75) AS q75, max(\"{m}\") AS max "
    f"FROM ({_CLEAN_ROWS})" for m in [*MEASURES, LABEL])

SHAPE_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count(\"{m}\") AS n, "
    f"CASE WHEN count(\"{m}\") >= 3 AND var_pop(\"{m}\") > 0 THEN skewness(\"{m}\") END AS skewness, "
    f"CASE WHEN count(\"{m}\") >= 4 AND var_pop(\"{m}\") > 0 THEN kurtosis(\"{m}\") END AS kurtosis FROM ({_CLEAN_ROWS})"
    for m in [*MEASURES, LABEL])

NORMAL_FIT_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, avg(\"{m}\") AS mu, stddev_pop(\"{m}\") AS sigma, "
    f"avg(CASE WHEN \"{m}\" > -1 THEN ln(1 + \"{m}\") END) AS log_mu, stddev_pop(CASE WHEN \"{m}\" > -1 THEN ln(1 + \"{m}\") END) AS log_sigma "
    f"FROM ({_CLEAN_ROWS})" for m in MEASURES)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, regr_count(\"{b}\", \"{a}\") AS pairs, "
    f"CASE WHEN regr_count(\"{b}\", \"{a}\") >= 2 AND regr_sxx(\"{b}\", \"{a}\") > 0 AND regr_syy(\"{b}\", \"{a}\") > 0 "
    f"THEN greatest(-1.0, least(1.0, regr_sxy(\"{b}\", \"{a}\") / sqrt(regr_sxx(\"{b}\", \"{a}\") * regr_syy(\"{b}\", \"{a}\")))) END AS r FROM ({_CLEAN_ROWS})"
    for a in [*MEASURES, LABEL] for b in [*MEASURES, LABEL])

FEATURE_SELECTION_SQL = "SELECT a AS feature, r, coalesce(abs(r) > 0.2, false) AS selected FROM (" + " UNION ALL ".join(
    f"SELECT '{a}' AS a, CASE WHEN regr_count({LABEL}, \"{a}\") >= 2 AND regr_sxx({LABEL}, \"{a}\") > 0 AND regr_syy({LABEL}, \"{a}\") > 0 "
    f"THEN greatest(-1.0, least(1.0, regr_sxy({LABEL}, \"{a}\") / sqrt(regr_sxx({LABEL}, \"{a}\") * regr_syy({LABEL}, \"{a}\")))) END AS r FROM ({_CLEAN_ROWS})"
    for a in MEASURES) + ")"

SITE_SUMMARY_SQL = f"""
WITH d AS ({_DISTINCT}),
v AS (SELECT site, CASE WHEN ph BETWEEN 0 AND 14 THEN ph END AS ph, CASE WHEN label_int IN (0, 1) THEN label_int END AS lab FROM d)
SELECT site, count(*) AS samples, min(ph) AS ph_min, max(ph) AS ph_max, sum(ph) AS ph_sum, avg(ph) AS ph_mean, avg(lab) AS potable_share
FROM v GROUP BY ROLLUP (site)
"""

MEDIAN_IMPUTE_SQL = f"""
WITH d AS ({_DISTINCT}),
m AS (SELECT {", ".join(f'median("{x}") AS "m_{x}"' for x in MEASURES)} FROM d)
SELECT sample_id, {", ".join(f'coalesce("{x}", "m_{x}") AS "{x}"' for x in MEASURES)}, label_int AS {LABEL} FROM d, m
"""

STANDARDIZE_SQL = f"""
WITH d AS ({_DISTINCT}),
m AS (SELECT {", ".join(f'avg("{x}") AS "a_{x}", stddev_pop("{x}") AS "s_{x}"' for x in MEASURES)} FROM d)
SELECT sample_id, {", ".join(f'CASE WHEN "{x}" IS NULL THEN NULL WHEN "s_{x}" = 0 THEN 0.0 ELSE ("{x}" - "a_{x}") / "s_{x}" END AS "{x}"' for x in MEASURES)} FROM d, m
"""

RESCALE_SQL = f"""
WITH d AS ({_DISTINCT}),
m AS (SELECT {", ".join(f'min("{x}") AS "lo_{x}", max("{x}") AS "hi_{x}"' for x in MEASURES)} FROM d)
SELECT sample_id, {", ".join(f'CASE WHEN "{x}" IS NULL THEN NULL WHEN "hi_{x}" = "lo_{x}" THEN 0.0 ELSE ("{x}" - "lo_{x}") / ("hi_{x}" - "lo_{x}") END AS "{x}"' for x in MEASURES)} FROM d, m
"""

HISTOGRAM_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT '{m}' AS measure, label_int AS potability, \"{m}\" AS x FROM ({_CLEAN_ROWS})" for m in MEASURES)}),
r AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM v GROUP BY measure),
cls AS (SELECT DISTINCT {LABEL} AS potability FROM water_samples),
grid AS (SELECT r.measure, cls.potability, b.bin, lo, hi FROM r, cls, range(1, 11) b(bin)),
binned AS (SELECT v.measure, v.potability,
                  CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END AS bin, count(*) AS n
           FROM v JOIN r USING (measure) WHERE x IS NOT NULL GROUP BY ALL)
SELECT g.measure, g.potability, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 10) AS lower,
       CASE WHEN g.bin = 10 THEN hi ELSE lo + g.bin * ((hi - lo) / 10) END AS upper, coalesce(b.n, 0) AS count
FROM grid g LEFT JOIN binned b ON g.measure = b.measure AND g.potability IS NOT DISTINCT FROM b.potability AND g.bin = b.bin
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT sample_id,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS side
FROM water_samples
"""

SAMPLE_CONFORM_SQL = "SELECT sample_id, len(r) = 0 AS ok, r AS reasons FROM (SELECT sample_id, list_filter([" + ", ".join(
    [f"CASE WHEN \"{m}\" IS NULL OR {_nan_sql(m)} THEN 'missing_{m}' END" for m in MEASURES]
    + [f"CASE WHEN NOT {_nan_sql('ph')} AND (ph < 0 OR ph > 14) THEN 'ph_out_of_range' END"]
    + [f"CASE WHEN NOT {_nan_sql(m)} AND \"{m}\" < 0 THEN 'negative_{m}' END" for m in MEASURES if m != "ph"]
    + [f"CASE WHEN {LABEL} IS NULL THEN 'missing_label' END", f"CASE WHEN {LABEL} NOT IN (0, 1) THEN 'bad_label' END"]
) + "], lambda x: x IS NOT NULL) AS r FROM water_samples)"

DRIFT_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM water_samples),
v AS ({" UNION ALL ".join(f"SELECT '{m}' AS measure, CAST(date_trunc('month', sampled_at) AS DATE) AS month, CASE WHEN NOT isnan({m}) THEN {m} END AS x FROM s" for m in MEASURES)}),
months AS (SELECT month, measure, count(*) AS n, count(x) AS present FROM v GROUP BY month, measure),
m AS (SELECT *, sum(present) OVER w AS earlier FROM months WINDOW w AS (PARTITION BY measure ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT m.measure, m.month, v.x, count(*) FILTER (v.month = m.month) AS own, count(*) FILTER (v.month < m.month) AS old
      FROM m JOIN v ON v.measure = m.measure AND v.month <= m.month WHERE x IS NOT NULL AND earlier IS NOT NULL GROUP BY m.measure, m.month, v.x),
r AS (SELECT measure, month, sum(own) OVER w AS own, sum(old) OVER w AS old FROM c WINDOW w AS (PARTITION BY measure, month ORDER BY x)),
d AS (SELECT r.measure, r.month, max(abs(own / nullif(present, 0) - old / nullif(earlier, 0))) AS distance FROM r JOIN m USING (measure, month) GROUP BY ALL)
SELECT measure, month, present, CAST(earlier AS BIGINT) AS earlier, 1 - present / n AS missing_share, distance
FROM m LEFT JOIN d USING (measure, month) WHERE earlier IS NOT NULL
"""
