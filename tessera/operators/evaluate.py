"""Evaluation of predictions held in a table: confusion matrix, class report, binary and regression
metrics, log loss and clustering agreement. Each is one or two aggregates; zero cells come from a
join with the (small) grid of class pairs."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes: list[int]) -> DataFrame:
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["actual", "predicted"], "left").select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def classification_report(df: DataFrame, label: str, prediction: str, classes: list[int]) -> DataFrame:
    """Precision, recall, F1 and support per class (0 on empty denominators), accuracy, macro and weighted means."""
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col(prediction)).alias("hits")]
    for c in classes:
        aggs += [
            F.count_if((F.col(label) == c) & (F.col(prediction) == c)).alias(f"tp{c}"),
            F.count_if(F.col(prediction) == c).alias(f"pp{c}"),
            F.count_if(F.col(label) == c).alias(f"sup{c}"),
        ]
    a = df.agg(*aggs)

    def ratio(x, y):
        return F.coalesce(F.try_divide(F.col(x).cast("double"), F.col(y)), F.lit(0.0))

    cols = []
    for c in classes:
        p, r = ratio(f"tp{c}", f"pp{c}"), ratio(f"tp{c}", f"sup{c}")
        a = a.withColumn(f"p{c}", p).withColumn(f"r{c}", r)
        a = a.withColumn(f"f{c}", F.coalesce(F.try_divide(2 * F.col(f"p{c}") * F.col(f"r{c}"), F.col(f"p{c}") + F.col(f"r{c}")), F.lit(0.0)))
        cols.append(F.struct(F.lit(str(c)).alias("label"), F.col(f"p{c}").alias("precision"), F.col(f"r{c}").alias("recall"),
                             F.col(f"f{c}").alias("f1"), F.col(f"sup{c}").cast("bigint").alias("support")))
    k = len(classes)
    macro = [sum(F.col(f"{m}{c}") for c in classes) / k for m in ("p", "r", "f")]
    weighted = [F.coalesce(F.try_divide(sum(F.col(f"{m}{c}") * F.col(f"sup{c}") for c in classes), F.col("n")), F.lit(0.0)) for m in ("p", "r", "f")]
    cols.append(F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"),
                         F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("n")), F.lit(0.0)).alias("f1"), F.col("n").cast("bigint").alias("support")))
    cols.append(F.struct(F.lit("macro avg").alias("label"), macro[0].alias("precision"), macro[1].alias("recall"), macro[2].alias("f1"),
                         F.col("n").cast("bigint").alias("support")))
    cols.append(F.struct(F.lit("weighted avg").alias("label"), weighted[0].alias("precision"), weighted[1].alias("recall"),
                         weighted[2].alias("f1"), F.col("n").cast("bigint").alias("support")))
    return a.select(F.inline(F.array(*cols)))


def binary_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """accuracy, and precision, recall and F1 for class 1, each 0 on an empty denominator; with n_test."""
    a = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.col(prediction)).alias("hits"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if(F.col(prediction) == 1).alias("pp"),
        F.count_if(F.col(label) == 1).alias("ap"),
    )

    def ratio(x, y):
        return F.coalesce(F.try_divide(F.col(x).cast("double"), F.col(y)), F.lit(0.0))

    a = a.withColumn("accuracy", ratio("hits", "n")).withColumn("precision", ratio("tp", "pp")).withColumn("recall", ratio("tp", "ap"))
    a = a.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    return a.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col("n").cast("bigint").alias("n_test"))
        for m in ("accuracy", "precision", "recall", "f1")
    ])))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    ok = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    e2 = (F.col(label) - F.col(prediction)) ** 2
    return ok.agg(F.count(F.lit(1)).alias("n"), F.avg(e2).alias("mse")).select("n", "mse", F.sqrt("mse").alias("rmse"))


def log_loss(df: DataFrame, label: str, probability: str, weight: str | None = None, eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p))
    w = F.col(weight) if weight else F.lit(1.0)
    return df.agg(F.count(F.lit(1)).alias("n"), (F.sum(loss * w) / F.sum(w)).alias("log_loss"))


def _entropy(counts, n):
    return -sum((c / n) * math.log(c / n) for c in counts if c > 0)


def cluster_agreement_from_cells(cells: list[tuple[int, int, int]]) -> dict[str, float]:
    """Homogeneity, completeness, V-measure, ARI and AMI from contingency cells (cluster, label, count)."""
    n = sum(c for _, _, c in cells)
    by_k, by_l = {}, {}
    for k, l, c in cells:
        by_k[k] = by_k.get(k, 0) + c
        by_l[l] = by_l.get(l, 0) + c
    h_l, h_k = _entropy(by_l.values(), n), _entropy(by_k.values(), n)
    mi = sum((c / n) * math.log(c * n / (by_k[k] * by_l[l])) for k, l, c in cells if c > 0)
    homogeneity = 1.0 if h_l == 0 else 1 - (h_l - mi) / h_l
    completeness = 1.0 if h_k == 0 else 1 - (h_k - mi) / h_k
    v = 0.0 if homogeneity + completeness == 0 else 2 * homogeneity * completeness / (homogeneity + completeness)

    def comb2(x):
        return x * (x - 1) / 2

    s_cells = sum(comb2(c) for _, _, c in cells)
    s_k, s_l = sum(comb2(x) for x in by_k.values()), sum(comb2(x) for x in by_l.values())
    expected = s_k * s_l / comb2(n) if n > 1 else 0.0
    max_idx = (s_k + s_l) / 2
    ari = 1.0 if max_idx == expected else (s_cells - expected) / (max_idx - expected)
    emi = _expected_mutual_information(list(by_k.values()), list(by_l.values()), n)
    denom = (h_k + h_l) / 2 - emi
    ami = 1.0 if abs(denom) < 1e-15 else (mi - emi) / denom
    return {"homogeneity": homogeneity, "completeness": completeness, "v_measure": v, "ari": ari, "ami": ami}


def _expected_mutual_information(a: list[int], b: list[int], n: int) -> float:
    """Expected mutual information of two labelings under the hypergeometric model.

    Each cell's sum starts at the likeliest count and goes on to both sides by the ratio of neighbouring
    probabilities, until what is left can't change a double.
    """
    lg, total = math.lgamma, 0.0
    for (ai, times_a), (bj, times_b) in itertools.product(Counter(a).items(), Counter(b).items()):
        low, high = max(0, ai + bj - n), min(ai, bj)
        mode = min(max((ai + 1) * (bj + 1) // (n + 2), low), high)
        top = math.exp(
            lg(ai + 1) + lg(bj + 1) + lg(n - ai + 1) + lg(n - bj + 1) - lg(n + 1) - lg(mode + 1)
            - lg(ai - mode + 1) - lg(bj - mode + 1) - lg(n - ai - bj + mode + 1)
        )
        cell = 0.0
        for step in (1, -1):
            count, p = mode, top
            while low <= count <= high and p * n > 1e-25:
                if count and (step == 1 or count != mode):
                    cell += p * count / n * math.log(n * count / (ai * bj))
                if step == 1:
                    p *= (ai - count) * (bj - count) / ((count + 1) * (n - ai - bj + count + 1))
                else:
                    p *= count * (n - ai - bj + count) / ((ai - count + 1) * (bj - count + 1))
                count += step
        total += cell * times_a * times_b
    return total


def adjusted_rand(cells: list[tuple[int, int, int]]) -> float:
    return cluster_agreement_from_cells(cells)["ari"]
