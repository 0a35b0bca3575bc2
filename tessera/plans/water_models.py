"""Water potability models: the end-to-end forest pipeline and its scoring service, classic
classifiers and regressions, clustering and its evaluation, and semi-supervised training.

Shared preparation: distinct samples (repeats removed, NaN as null); a hash split on sample_id
(20% test, seed 42); medians learned on the training side fill missing measures on both sides;
where distances matter, measures are standardised by training mean and population deviation.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.core import present, uniform
from tessera.operators import clean, evaluate, kmeans, learners, linalg, neighbors
from tessera.plans.water import LABEL, MEASURES, distinct_samples
from tessera.session import checkpoint, new_path, persist_table, scratch_dir, write_table

SEED = 42
TEST_SIZE = 0.2


# ---------------------------------------------------------------- preparation

def labelled_sides(spark: SparkSession, root: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Distinct labelled samples with their side ('train' or 'test')."""
    df = distinct_samples(spark, root).where(F.col(LABEL).isNotNull()).select("sample_id", *MEASURES, LABEL)
    return clean.split_sides(df, "sample_id", test_size, seed)


def imputed_sides(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples with missing measures filled by the training-side medians."""
    sides = labelled_sides(spark, root)
    return clean.impute_median(sides, MEASURES, fit_on=sides.where(F.col("side") == "train"))


def scaled_sides(spark: SparkSession, root: str) -> DataFrame:
    """Imputed samples standardised by training mean and population deviation."""
    imp = imputed_sides(spark, root)
    return clean.standardize(imp, MEASURES, fit_on=imp.where(F.col("side") == "train"))


def complete_standardized(spark: SparkSession, root: str, labelled_only: bool = False) -> DataFrame:
    """Distinct samples with all nine measures present, standardised over those samples; column v."""
    df = distinct_samples(spark, root)
    ok = F.lit(True)
    for m in MEASURES:
        ok = ok & present(F.col(m))
    df = df.where(ok)
    if labelled_only:
        df = df.where(F.col(LABEL).isNotNull())
    z = clean.standardize(df.select("sample_id", *MEASURES, LABEL), MEASURES)
    return z.select("sample_id", LABEL, linalg.as_vector(MEASURES).alias("v"))


def _assembled(df: DataFrame, cols=MEASURES) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)


def _p1(df: DataFrame) -> DataFrame:
    return df.withColumn("p1", vector_to_array("probability")[1])


# ---------------------------------------------------------------- pipeline and service

def _model_home(spark: SparkSession, root: str) -> str:
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return f"{scratch_dir(spark)}/potability-{tag}"


def train_pipeline(spark: SparkSession, root: str, out: str | None = None, trees: int = 100, seed: int = SEED,
                   max_depth: int = 4, min_per_leaf: int = 1) -> tuple[DataFrame, str]:
    """Split, impute on training medians, fit a forest, evaluate, save model and metrics.

    Writes raw and imputed splits, the model and a metrics JSON document under ``out``; returns the
    metric rows and the model path.
    """
    out = out or new_path(spark, "potability-run")
    sides = persist_table(labelled_sides(spark, root), "potability-sides")
    write_table(sides.where(F.col("side") == "train"), f"{out}/raw/train")
    write_table(sides.where(F.col("side") == "test"), f"{out}/raw/test")
    train_raw = sides.where(F.col("side") == "train")
    med = clean.medians(train_raw, MEASURES)
    fill = {m: med[m] for m in MEASURES if med[m] is not None}
    train = write_table(train_raw.fillna(fill), f"{out}/processed/train")
    test = write_table(sides.where(F.col("side") == "test").fillna(fill), f"{out}/processed/test")
    forest = RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=trees, maxDepth=max_depth,
                                    minInstancesPerNode=min_per_leaf, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=MEASURES, outputCol="features", handleInvalid="keep"), forest]).fit(train)
    model_path = f"{out}/model"
    model.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    pred = reloaded.transform(test).select(F.col(LABEL).alias("label"), F.col("prediction").cast("int").alias("prediction"))
    metrics = persist_table(evaluate.binary_metrics(pred, "label", "prediction"), "potability-metrics")
    doc = {r["metric"]: r["value"] for r in metrics.collect()}
    spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/metrics")
    return metrics, model_path


def potability_training(spark: SparkSession, root: str) -> DataFrame:
    """Train and evaluate the potability forest; metrics over the test side."""
    metrics, model_path = train_pipeline(spark, root, out=_model_home(spark, root))
    return metrics


def saved_model(spark: SparkSession, root: str) -> PipelineModel:
    """The forest saved by the training job for these tables (trained first when absent)."""
    home = _model_home(spark, root)
    path = f"{home}/model"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        train_pipeline(spark, root, out=home)
    return PipelineModel.load(path)


def score_requests(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Validate each request, predict with the model and answer with the service's message.

    Every row goes through the model in one narrow pass (the assembler keeps missing values), and
    the answer of an invalid request is then blanked, so this also works on a stream.
    """
    valid = F.lit(True)
    for m in MEASURES:
        valid = valid & present(F.col(m))
    req = requests.select("sample_id", *[F.col(m).cast("double") for m in MEASURES]).withColumn("valid", valid)
    scored = model.transform(req).withColumn("prediction", F.when(F.col("valid"), F.col("prediction").cast("int")))
    msg = F.when(F.col("prediction") == 1, "Water is Consumable").when(F.col("prediction") == 0, "Water is not Consumable")
    return scored.select("sample_id", "valid", "prediction", msg.alias("message"))


def potability_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Answer every distinct sample as a prediction request with the saved forest."""
    return score_requests(distinct_samples(spark, root), saved_model(spark, root))


# ---------------------------------------------------------------- classifiers

def tree_classifier(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    """Gini decision tree of the given depth; predictions for the test side."""
    imp = _assembled(imputed_sides(spark, root))
    model = DecisionTreeClassifier(labelCol=LABEL, maxDepth=min(max_depth, 30), impurity="gini", seed=SEED).fit(imp.where(F.col("side") == "train"))
    pred = model.transform(imp.where(F.col("side") == "test"))
    return pred.select("sample_id", F.lit(max_depth).alias("max_depth"), F.col("prediction").cast("int").alias("prediction"))


def _knn_inputs(spark, root):
    z = persist_table(scaled_sides(spark, root), "water-scaled")
    return z.where(F.col("side") == "train"), z.where(F.col("side") == "test")


def knn_classify(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Majority label of the k nearest training samples (ties to the smaller label)."""
    train, test = _knn_inputs(spark, root)
    nb = neighbors.knn_join(test, train, "sample_id", "sample_id", MEASURES, LABEL, k)
    votes = nb.groupBy("sample_id").agg(F.count_if(F.col("plabel") == 1).cast("int").alias("votes_1"),
                                        F.count_if(F.col("plabel") == 0).cast("int").alias("votes_0"))
    return votes.select("sample_id", "votes_1", F.when(F.col("votes_1") > F.col("votes_0"), 1).otherwise(0).alias("prediction"))


def weighted_knn_classify(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Distance-weighted votes, weight exp(-d), of the k nearest training samples."""
    train, test = _knn_inputs(spark, root)
    nb = neighbors.knn_join(test, train, "sample_id", "sample_id", MEASURES, LABEL, k)
    w = nb.groupBy("sample_id").agg(
        F.sum(F.when(F.col("plabel") == 0, F.exp(-F.col("distance"))).otherwise(0.0)).alias("weight_0"),
        F.sum(F.when(F.col("plabel") == 1, F.exp(-F.col("distance"))).otherwise(0.0)).alias("weight_1"),
    )
    return w.withColumn("prediction", F.when(F.col("weight_1") > F.col("weight_0"), 1).otherwise(0))


def radius_classify(spark: SparkSession, root: str, eps: float = 0.5) -> DataFrame:
    """Majority label among training samples within ``eps``; -1 when none is that close."""
    train, test = _knn_inputs(spark, root)
    counts = neighbors.radius_counts(test, train, "sample_id", "sample_id", MEASURES, LABEL, eps)
    per = counts.groupBy("sample_id").agg(
        F.sum("n").alias("in_range"),
        F.max_by("plabel", F.struct(F.col("n"), -F.col("plabel"))).alias("prediction"),
    )
    return test.select("sample_id").join(per, "sample_id", "left").select(
        "sample_id", F.coalesce("in_range", F.lit(0)).cast("bigint").alias("in_range"),
        F.coalesce("prediction", F.lit(-1)).cast("int").alias("prediction"))


def logistic_model(penalty: str = "l2", strength: float = 1.0, n: int = 1, weight: str | None = None) -> LogisticRegression:
    """Penalised logistic regression; ``strength`` is the inverse penalty C of the usual formulation."""
    kw = {"weightCol": weight} if weight else {}
    return LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=1.0 / (strength * max(n, 1)),
                              elasticNetParam=1.0 if penalty == "l1" else 0.0, standardization=False, maxIter=200, tol=1e-8, **kw)


def logistic_regression(spark: SparkSession, root: str, penalty: str = "l2", strength: float = 1.0) -> DataFrame:
    """Class-1 probabilities for the test side from a penalised logistic fit on the training side."""
    imp = _assembled(imputed_sides(spark, root))
    train = imp.where(F.col("side") == "train")
    model = logistic_model(penalty, strength, train.count()).fit(train)
    pred = _p1(model.transform(imp.where(F.col("side") == "test")))
    return pred.select("sample_id", F.col("p1").alias("probability"), F.when(F.col("p1") >= 0.5, 1).otherwise(0).alias("prediction"))


def mlp_classifier(spark: SparkSession, root: str, hidden: list[int] | None = None) -> DataFrame:
    """Feed-forward network (sigmoid hidden layers, softmax output) with test-side probabilities."""
    hidden = hidden or [16, 8]
    z = _assembled(scaled_sides(spark, root))
    train = checkpoint(z.where(F.col("side") == "train").withColumn("held", uniform(SEED + 1, F.col("sample_id")) < 0.25))
    network = lambda steps: MultilayerPerceptronClassifier(labelCol=LABEL, layers=[len(MEASURES), *hidden, 2], seed=SEED, maxIter=steps)
    right = F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))
    scores = {steps: network(steps).fit(train.where("NOT held")).transform(train.where("held")).agg(right).first()[0] or 0.0 for steps in (10, 30, 100, 300)}
    # fewer steps unless more are worth it beyond the noise of the held-out part
    noise = 1 / max(train.where("held").count(), 1) ** 0.5 / 2
    model = network(min(steps for steps in scores if scores[steps] >= max(scores.values()) - noise)).fit(train)
    pred = model.transform(z.where(F.col("side") == "test")).withColumn("pa", vector_to_array("probability"))
    return pred.select("sample_id", F.col("pa")[0].alias("p0"), F.col("pa")[1].alias("p1"),
                       F.when(F.col("pa")[1] > F.col("pa")[0], 1).otherwise(0).alias("prediction"))


def perceptron(spark: SparkSession, root: str, patience: int = 10, rate: float = 1.0) -> DataFrame:
    """Perceptron on standardised Solids and Chloramines, y = +1 for drinkable; weights and error rate."""
    return train_perceptron(perceptron_inputs(spark, root), patience, rate)


def perceptron_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labelled samples with Solids and Chloramines present, standardised, as x1 and x2."""
    df = distinct_samples(spark, root).where(F.col(LABEL).isNotNull() & present(F.col("Solids")) & present(F.col("Chloramines")))
    z = clean.standardize(df.select("sample_id", "Solids", "Chloramines", LABEL), ["Solids", "Chloramines"])
    return z.select("sample_id", F.col("Solids").alias("x1"), F.col("Chloramines").alias("x2"),
                    F.when(F.col(LABEL) == 1, 1.0).otherwise(-1.0).alias("y"))


def train_perceptron(x: DataFrame, patience: int = 10, rate: float = 1.0) -> DataFrame:
    w, b = learners.perceptron(x.select(F.array("x1", "x2").alias("v"), "y"), "v", "y", rate, patience)
    w1, w2 = map(float, w)
    pred = F.when(F.lit(w1) * F.col("x1") + F.lit(w2) * F.col("x2") + F.lit(b) > 0, 1.0).otherwise(-1.0)
    err = x.agg(F.avg((pred != F.col("y")).cast("double")).alias("error_rate"))
    return err.select(F.lit(w1).alias("w1"), F.lit(w2).alias("w2"), F.lit(b).alias("b"), "error_rate")


def decision_grid(spark: SparkSession, root: str, w1: float = 1.0, w2: float = -0.5, b: float = 0.1, step: float = 0.05) -> DataFrame:
    """A linear rule evaluated on a mesh from min - 1 to max + 1 of the two standardised measures."""
    x = perceptron_inputs(spark, root)
    r = x.agg(F.min("x1"), F.max("x1"), F.min("x2"), F.max("x2")).first()

    def axis(lo, hi, name):
        n = int(np.ceil(((hi + 1) - (lo - 1)) / step - 1e-12))
        ax = spark.range(n).select((F.lit(lo - 1) + F.col("id") * F.lit(step)).alias(name))
        return ax.where(F.col(name) < F.lit(hi + 1))

    grid = axis(r[0], r[1], "x1").crossJoin(axis(r[2], r[3], "x2"))
    return grid.select("x1", "x2", F.when(F.lit(w1) * F.col("x1") + F.lit(w2) * F.col("x2") + F.lit(b) > 0, 1).otherwise(-1).alias("prediction"))


def autoencoder(spark: SparkSession, root: str, hidden: list[int] | None = None, corruption: float = 0.3, rounds: int = 12) -> DataFrame:
    """Denoising autoencoder over rescaled measures: each sample's code and reconstruction error."""
    hidden = hidden or [4]
    imp = clean.impute_median(distinct_samples(spark, root).select("sample_id", *MEASURES), MEASURES)
    scaled = clean.rescale(imp, MEASURES).select("sample_id", linalg.as_vector(MEASURES).alias("v"))
    data = persist_table(scaled, "water-ae-input")
    params = learners.autoencoder_init(hidden, len(MEASURES))
    params = learners.averaged_rounds(data, "v", None, params, learners.autoencoder_local(len(hidden), corruption), rounds)
    bc = spark.sparkContext.broadcast(params)
    n_layers = len(hidden)

    def encode(batches):
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf["v"].to_numpy())
            acts, rec = learners.autoencoder_forward(bc.value, X, n_layers)
            narrow = min(range(1, len(acts)), key=lambda i: acts[i].shape[1])
            yield pd.DataFrame({"sample_id": pdf["sample_id"], "code": list(acts[narrow]), "error": ((rec - X) ** 2).mean(1)})

    return data.mapInPandas(encode, "sample_id long, code array<double>, error double")


# ---------------------------------------------------------------- regressions

REGRESSORS = [m for m in MEASURES if m != "Trihalomethanes"]


def complete_samples(spark: SparkSession, root: str) -> DataFrame:
    df = distinct_samples(spark, root)
    ok = F.lit(True)
    for m in MEASURES:
        ok = ok & present(F.col(m))
    return df.where(ok).select("sample_id", *MEASURES, LABEL)


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of trihalomethanes on the other measures, with n and r2."""
    fit = linalg.least_squares(complete_samples(spark, root), REGRESSORS, "Trihalomethanes")
    rows = [("intercept", fit["intercept"])] + list(zip(REGRESSORS, fit["coef"])) + [("n", float(fit["n"])), ("r2", fit["r2"])]
    return spark.createDataFrame(rows, "term string, coefficient double")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE and RMSE of the least-squares fit on the rows it used."""
    df = complete_samples(spark, root)
    fit = linalg.least_squares(df, REGRESSORS, "Trihalomethanes")
    if fit["intercept"] is None:
        pred = F.lit(None).cast("double")
    else:
        pred = F.lit(fit["intercept"]) + sum(F.lit(c) * F.col(f) for f, c in zip(REGRESSORS, fit["coef"]))
    return evaluate.regression_metrics(df.withColumn("prediction", pred), "Trihalomethanes", "prediction")


def lasso(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """L1-penalised line fit of trihalomethanes on chloramines (closed form for one feature)."""
    df = distinct_samples(spark, root).where(present(F.col("Chloramines")) & present(F.col("Trihalomethanes")))
    a = df.agg(F.count(F.lit(1)).alias("n"), F.avg("Chloramines").alias("mx"), F.avg("Trihalomethanes").alias("my"),
               F.var_pop("Chloramines").alias("sxx"), F.covar_pop("Chloramines", "Trihalomethanes").alias("sxy"))
    b1 = F.when(F.col("sxx") > 0, F.signum("sxy") * F.greatest(F.abs("sxy") - F.lit(alpha), F.lit(0.0)) / F.col("sxx")).otherwise(0.0)
    return a.select("n", (F.col("my") - b1 * F.col("mx")).alias("b0"), b1.alias("b1"))


def gradient_descent(spark: SparkSession, root: str, rate: float = 0.69908, eps: float = 1e-7, max_iter: int = 10000) -> DataFrame:
    """Full-batch gradient descent of a line fit; every step's coefficients and cost.

    Every step depends only on n and the sums of x, y, x^2, xy and y^2, which one aggregate gives.
    """
    df = distinct_samples(spark, root).where(present(F.col("Chloramines")) & present(F.col("Trihalomethanes")))
    z = clean.standardize(df.select("Chloramines", "Trihalomethanes"), ["Chloramines"])
    s = z.agg(F.count(F.lit(1)).alias("n"), F.sum("Chloramines").alias("sx"), F.sum("Trihalomethanes").alias("sy"),
              F.sum(F.col("Chloramines") ** 2).alias("sxx"), F.sum(F.col("Chloramines") * F.col("Trihalomethanes")).alias("sxy"),
              F.sum(F.col("Trihalomethanes") ** 2).alias("syy")).first()
    n, sx, sy, sxx, sxy, syy = (float(s[k] or 0) for k in ("n", "sx", "sy", "sxx", "sxy", "syy"))

    def cost(b0, b1):
        sse = n * b0 * b0 + b1 * b1 * sxx + syy + 2 * b0 * b1 * sx - 2 * b0 * sy - 2 * b1 * sxy
        return sse / (2 * n)

    b0 = b1 = 0.0
    rows = [(0, b0, b1, cost(b0, b1))]
    for step in range(1, max_iter + 1):
        me = (n * b0 + b1 * sx - sy) / n
        mex = (b0 * sx + b1 * sxx - sxy) / n
        b0, b1 = b0 - rate * me, b1 - rate * mex
        c = cost(b0, b1)
        rows.append((step, b0, b1, c))
        if abs(rows[-2][3] - c) < eps:
            break
    return spark.createDataFrame(rows, "step int, b0 double, b1 double, cost double")


def tree_regression(spark: SparkSession, root: str, max_depth: int = 2) -> DataFrame:
    """Regression tree for trihalomethanes; each sample's prediction and leaf (1..leaves)."""
    df = _assembled(complete_samples(spark, root), REGRESSORS)
    model = DecisionTreeRegressor(labelCol="Trihalomethanes", maxDepth=max_depth, leafCol="leaf_idx", seed=SEED).fit(df)
    pred = model.transform(df)
    return pred.select("sample_id", (F.col("leaf_idx").cast("int") + 1).alias("leaf"), "prediction")


def forest_regression(spark: SparkSession, root: str, trees: int = 100, max_depth: int = 3) -> DataFrame:
    """Feature importances of a 100-tree depth-3 forest for trihalomethanes."""
    df = _assembled(complete_samples(spark, root), REGRESSORS)
    model = RandomForestRegressor(labelCol="Trihalomethanes", numTrees=trees, maxDepth=max_depth,
                                  featureSubsetStrategy="all", seed=SEED).fit(df)
    imp = model.featureImportances.toArray()
    total = imp.sum() or 1.0
    return spark.createDataFrame([(f, float(v / total)) for f, v in zip(REGRESSORS, imp)], "feature string, importance double")


def kernel_regression(spark: SparkSession, root: str, gamma: float = 0.1, epsilon: float = 0.1, landmarks: int = 64,
                      rounds: int = 8) -> DataFrame:
    """RBF support-vector regression approximated with Nystrom features and averaged subgradient steps."""
    df = complete_samples(spark, root)
    z = clean.standardize(df, REGRESSORS + ["Trihalomethanes"])
    v = z.select("sample_id", linalg.as_vector(REGRESSORS).alias("v"), F.col("Trihalomethanes").alias("y"))
    lm = np.array([r["v"] for r in v.withColumn("__u", uniform(SEED, F.col("sample_id"))).orderBy("__u").limit(landmarks).collect()])
    phi = persist_table(linalg.rbf_features(v, "v", lm, gamma), "water-svr-phi")
    dim = len(phi.first()["phi"])
    p = learners.averaged_rounds(phi, "phi", "y", {"w": np.zeros(dim), "b": np.zeros(1)}, learners.svr_local(epsilon), rounds)
    w, b = p["w"], float(p["b"][0])
    m, sd = clean.moments(df, ["Trihalomethanes"])["Trihalomethanes"]
    pred = sum(F.col("phi")[i] * F.lit(float(w[i])) for i in range(dim)) + F.lit(b)
    return phi.select("sample_id", (pred * F.lit(sd) + F.lit(m)).alias("prediction"))


# ---------------------------------------------------------------- clustering

def kmeans_best(spark: SparkSession, root: str, k: int = 10, restarts: int = 10, seed: int = SEED) -> DataFrame:
    """k-means with several random starts; the start with the lowest inertia is kept."""
    data = persist_table(complete_standardized(spark, root), "water-complete")
    starts = kmeans.random_starts(data, "sample_id", "v", k, [seed + r for r in range(restarts)])
    fits = kmeans.lloyd(data, "v", {str(s): c for s, c in starts.items()})
    costs = kmeans.final_cost(data, "v", {n: f["centres"] for n, f in fits.items()})
    best = min(costs, key=lambda n: (costs[n]["inertia"], int(n)))
    out = kmeans.assign(data, "v", fits[best]["centres"])
    return out.select("sample_id", F.col("cluster").cast("int"), F.lit(float(costs[best]["inertia"])).alias("inertia"))


def kmeans_from_seeds(spark: SparkSession, root: str, k: int = 3, max_iter: int | None = 100) -> DataFrame:
    """Lloyd k-means from the k samples with the smallest ids until no centre moves, or for ``max_iter`` rounds."""
    data = persist_table(complete_standardized(spark, root), "water-complete")
    seeds = np.array([r["v"] for r in data.orderBy("sample_id").limit(k).collect()])
    fit = kmeans.lloyd(data, "v", {"seeds": seeds}, max_iter=max_iter)["seeds"]
    out = kmeans.assign(data, "v", fit["centres"])
    return out.select("sample_id", F.col("cluster").cast("int"), F.lit(int(fit["rounds"])).alias("rounds"))


def elbow_curve(spark: SparkSession, root: str, ks=range(1, 20), restarts: int = 10, seed: int = SEED) -> DataFrame:
    """Mean distance to the nearest centre for each k (best of the random starts by inertia).

    All (k, start) configurations run together: one distributed pass per Lloyd iteration.
    """
    data = persist_table(complete_standardized(spark, root), "water-complete")
    starts = kmeans.random_starts(data, "sample_id", "v", max(ks), [seed + r for r in range(restarts)])
    configs = {f"{k}:{s}": c[:k] for k in ks for s, c in starts.items()}
    fits = kmeans.lloyd(data, "v", configs)
    costs = kmeans.final_cost(data, "v", {n: f["centres"] for n, f in fits.items()})
    rows = []
    for k in ks:
        names = [n for n in costs if n.split(":")[0] == str(k)]
        best = min(names, key=lambda n: (costs[n]["inertia"], int(n.split(":")[1])))
        rows.append((k, costs[best]["mean_distance"]))
    return spark.createDataFrame(rows, "k int, mean_distance double")


def cluster_agreement(clusters: DataFrame, label: str = LABEL, cluster: str = "cluster") -> DataFrame:
    """Homogeneity, completeness, V-measure, ARI and AMI of clusters against labels (one row)."""
    cells = [(r[0], r[1], r[2]) for r in clusters.where(F.col(label).isNotNull()).groupBy(cluster, label).count().collect()]
    scores = evaluate.cluster_agreement_from_cells(cells)
    return clusters.sparkSession.createDataFrame([tuple(scores[k] for k in ("homogeneity", "completeness", "v_measure", "ari", "ami"))],
                                                 "homogeneity double, completeness double, v_measure double, ari double, ami double")


def water_cluster_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement between the seeded k-means clusters and potability."""
    cl = kmeans_from_seeds(spark, root)
    labels = complete_standardized(spark, root).select("sample_id", LABEL)
    return cluster_agreement(cl.join(labels, "sample_id"))


def silhouette(spark: SparkSession, root: str, sample: int = 300, seed: int = SEED) -> DataFrame:
    """Mean Euclidean silhouette over a seeded uniform sample of the seeded k-means clustering."""
    cl = kmeans_from_seeds(spark, root)
    data = complete_standardized(spark, root).join(cl, "sample_id")
    drawn = data.withColumn("__u", uniform(seed, F.col("sample_id"))).orderBy("__u", "sample_id").limit(sample).drop("__u")
    drawn = persist_table(drawn, "water-silhouette-sample")
    a = drawn.select(F.col("sample_id").alias("i"), F.col("cluster").alias("ci"), F.col("v").alias("vi"))
    b = drawn.select(F.col("sample_id").alias("j"), F.col("cluster").alias("cj"), F.col("v").alias("vj"))
    dist = F.sqrt(F.aggregate(F.zip_with("vi", "vj", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, t: acc + t))
    # the cross join is bounded by the sample size (the sample is the feature), not by the data
    pairs = a.crossJoin(b).where(F.col("i") != F.col("j")).select("i", "ci", "cj", dist.alias("d"))
    mean_d = pairs.groupBy("i", "ci", "cj").agg(F.avg("d").alias("md"))
    per = mean_d.groupBy("i", "ci").agg(
        F.max(F.when(F.col("ci") == F.col("cj"), F.col("md"))).alias("a"),
        F.min(F.when(F.col("ci") != F.col("cj"), F.col("md"))).alias("b"),
    )
    s = F.when(F.col("a").isNull() | F.col("b").isNull(), 0.0).otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    everyone = drawn.select(F.col("sample_id").alias("i")).join(per.select("i", s.alias("s")), "i", "left")
    return everyone.agg(F.count(F.lit(1)).alias("sampled"), F.avg(F.coalesce("s", F.lit(0.0))).alias("silhouette"))


def shuffle_split_scores(spark: SparkSession, root: str, splits: int = 10, test_size: float = 0.4, k: int = 10, seed: int = SEED) -> DataFrame:
    """Adjusted Rand index of k-means clusters against potability on repeated random holdouts."""
    data = complete_standardized(spark, root, labelled_only=True)
    for s in range(1, splits + 1):
        data = data.withColumn(f"fit{s}", uniform(seed + s, F.col("sample_id")) >= test_size)
    data = persist_table(data, "water-shuffle-split")
    configs, members = {}, {}
    for s in range(1, splits + 1):
        name = str(s)
        members[name] = f"fit{s}"
        init = data.where(F.col(f"fit{s}")).withColumn("__u", uniform(seed * 1000 + s, F.col("sample_id"))).orderBy("__u", "sample_id").limit(k)
        configs[name] = np.array([r["v"] for r in init.collect()])
    fits = kmeans.lloyd(data, "v", configs, member_cols=members)
    cells = kmeans.held_out_cells(data, "v", LABEL, {name: fit["centres"] for name, fit in fits.items()}, members)
    rows = [(int(name), evaluate.adjusted_rand(found)) for name, found in cells.items()]
    rows.append((None, float(np.mean([r[1] for r in rows]))))
    return spark.createDataFrame(rows, "split int, score double")


def pca(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Projections on the first two principal components of the centred (unscaled) complete samples."""
    df = complete_samples(spark, root).select("sample_id", linalg.as_vector(MEASURES).alias("v"))
    n, s, g = linalg.gram(df, "v")
    mean, cov = linalg.covariance(n, s, g)
    comps = linalg.principal_components(cov, k)
    return linalg.project(df, "v", mean, comps, ["pc1", "pc2"][:k]).select("sample_id", "pc1", "pc2")


def kernel_pca(spark: SparkSession, root: str, gamma: float = 15.0, landmarks: int = 100, k: int = 2) -> DataFrame:
    """Projections on leading RBF-kernel components, approximated with landmark (Nystrom) features."""
    data = complete_standardized(spark, root).select("sample_id", "v")
    lm = np.array([r["v"] for r in data.withColumn("__u", uniform(SEED, F.col("sample_id"))).orderBy("__u").limit(landmarks).collect()])
    phi = persist_table(linalg.rbf_features(data, "v", lm, gamma), "water-kpca-phi")
    n, s, g = linalg.gram(phi, "phi")
    mean, cov = linalg.covariance(n, s, g)
    comps = linalg.principal_components(cov, k)
    names = [f"kpc{i + 1}" for i in range(comps.shape[1])]
    return linalg.project(phi, "phi", mean, comps, names).select("sample_id", *names)


# ---------------------------------------------------------------- semi-supervised

def semi_supervised_input(spark: SparkSession, root: str, per_class: int = 100, seed: int = SEED) -> DataFrame:
    """Training side, imputed, with labels kept only for a seeded draw of per_class samples per class."""
    imp = imputed_sides(spark, root)
    train = imp.where(F.col("side") == "train")
    drawn = clean.stratified_sample(train.select("sample_id", LABEL), "sample_id", LABEL, per_class, seed).select("sample_id").withColumn("__given", F.lit(True))
    out = train.join(drawn, "sample_id", "left").withColumn("given", F.coalesce("__given", F.lit(False))).drop("__given")
    return persist_table(out.withColumn("y", F.when(F.col("given"), F.col(LABEL))), "water-semi")


def self_train(data: DataFrame, estimator_factory, threshold: float = 0.8, inclusive: bool = False, max_iter: int = 10) -> DataFrame:
    """Adopt confident predictions as labels for good, refit, stop when nothing qualifies.

    ``estimator_factory`` gets the number of rows of each fit. ``data`` has sample_id, features, y (null when unlabelled). Returns sample_id, source, label, round.
    """
    state = checkpoint(data.select("sample_id", "features", F.col("y").cast("double").alias("y"),
                                   F.when(F.col("y").isNotNull(), F.lit(0)).alias("round")))
    for it in range(1, max_iter + 1):
        known = state.where(F.col("y").isNotNull())
        model = estimator_factory(known.count()).setLabelCol("y").fit(known)
        scored = model.transform(state.where(F.col("y").isNull())).withColumn("pmax", F.array_max(vector_to_array("probability")))
        ok = F.col("pmax") >= threshold if inclusive else F.col("pmax") > threshold
        adopted = scored.where(ok).select("sample_id", F.col("prediction").alias("new_y"))
        if adopted.count() == 0:
            break
        state = checkpoint(state.join(adopted, "sample_id", "left").select(
            "sample_id", "features", F.coalesce("y", "new_y").alias("y"),
            F.when(F.col("round").isNotNull(), F.col("round")).when(F.col("new_y").isNotNull(), F.lit(it)).alias("round")))
    return state.select(
        "sample_id",
        F.when(F.col("round") == 0, "given").when(F.col("round").isNotNull(), "adopted").otherwise("none").alias("source"),
        F.col("y").cast("int").alias("label"), F.col("round").cast("int").alias("round"))


def _tree5(rows: int):
    return DecisionTreeClassifier(featuresCol="features", maxDepth=5, seed=SEED)


def self_training(spark: SparkSession, root: str, threshold: float = 0.8, inclusive: bool = False, max_iter: int = 10) -> DataFrame:
    """Self-training of the depth-5 tree from 100 labels per class on the training side."""
    data = _assembled(semi_supervised_input(spark, root))
    return self_train(data, _tree5, threshold, inclusive, max_iter)


def relabel_train(data: DataFrame, test: DataFrame, factory, threshold: float = 0.5, rounds: int = 10) -> DataFrame:
    """Each round relabels every unlabelled row from the previous model's P(1); returns test probabilities."""
    labelled = data.where(F.col("y").isNotNull())
    model = factory(labelled.count()).setLabelCol("y").fit(labelled.withColumn("y", F.col("y").cast("double")))
    for _ in range(rounds - 1):
        relabelled = _p1(model.transform(data.where(F.col("y").isNull()))).withColumn("y", F.when(F.col("p1") >= threshold, 1.0).otherwise(0.0))
        full = checkpoint(labelled.withColumn("y", F.col("y").cast("double")).select("features", "y").unionByName(relabelled.select("features", "y")))
        model = factory(full.count()).setLabelCol("y").fit(full)
    pred = _p1(model.transform(test))
    return pred.select("sample_id", F.col("p1").alias("probability"), F.when(F.col("p1") >= 0.5, 1).otherwise(0).alias("prediction"))


def _test_side(spark, root) -> DataFrame:
    return _assembled(imputed_sides(spark, root).where(F.col("side") == "test"))


def relabel_training(spark: SparkSession, root: str, threshold: float = 0.5, rounds: int = 10) -> DataFrame:
    """Semi-supervised logistic regression that relabels every unlabelled sample each round."""
    data = _assembled(semi_supervised_input(spark, root))
    return relabel_train(data, _test_side(spark, root), lambda n: logistic_model(n=n), threshold, rounds)


def pessimistic_train(data: DataFrame, test: DataFrame, factory, step: float = 0.5, tolerance: float = 0.01) -> DataFrame:
    """Contrastive pessimistic likelihood training (after Loog 2016), as alternating steps.

    The contrast is with the model fitted on labelled rows alone. Unlabelled rows carry soft labels q. Each
    round fits a model on them, then moves every q against the gain in log-likelihood that class 1 has over
    class 0 compared with the labelled-only model, so that the labels leave the least to be gained. Steps
    shrink with the rounds, and training ends when labels move by less than ``tolerance`` on average.
    """
    labelled = data.where(F.col("y").isNotNull()).select("features", F.col("y").cast("double").alias("y"), F.lit(1.0).alias("w"))
    rows = data.count()
    fit = lambda df, n: factory(n).setLabelCol("y").setWeightCol("w").fit(df)
    log_odds = lambda p: F.log(F.greatest(p, F.lit(1e-12))) - F.log(F.greatest(1 - p, F.lit(1e-12)))
    alone = fit(labelled, labelled.count())
    soft = _p1(alone.transform(data.where(F.col("y").isNull()).select("sample_id", "features")))
    soft = checkpoint(soft.select("sample_id", "features", log_odds(F.col("p1")).alias("alone"), F.col("p1").alias("q")))
    model, rounds, moved = alone, 0, 1.0
    while moved >= tolerance and not soft.isEmpty():
        rounds += 1
        both = soft.select("features", F.explode(F.array(F.struct(F.lit(1.0).alias("y"), F.col("q").alias("w")), F.struct(F.lit(0.0).alias("y"), (1 - F.col("q")).alias("w")))).alias("l"))
        model = fit(labelled.unionByName(both.select("features", "l.y", "l.w").where("w > 0")), rows)
        gain = log_odds(F.col("p1")) - F.col("alone")
        new = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("q") - step / rounds * gain))
        scored = checkpoint(_p1(model.transform(soft)).select("sample_id", "features", "alone", new.alias("q"), F.abs(new - F.col("q")).alias("moved")))
        moved = scored.agg(F.avg("moved")).first()[0]
        soft = scored.drop("moved")
    pred = _p1(model.transform(test))
    return pred.select("sample_id", F.col("p1").alias("probability"), F.when(F.col("p1") >= 0.5, 1).otherwise(0).alias("prediction"))


def pessimistic_training(spark: SparkSession, root: str) -> DataFrame:
    """Pessimistic semi-supervised logistic regression; test-side probabilities."""
    data = _assembled(semi_supervised_input(spark, root))
    return pessimistic_train(data, _test_side(spark, root), lambda n: logistic_model(n=n))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Holdout accuracy of shallow and deep trees and of supervised and semi-supervised logistic models."""
    imp = _assembled(imputed_sides(spark, root))
    train, test = imp.where(F.col("side") == "train"), imp.where(F.col("side") == "test")
    n_test = test.count()
    semi = _assembled(semi_supervised_input(spark, root))

    def acc(pred: DataFrame) -> float:
        r = pred.agg(F.avg((F.col("prediction").cast("int") == F.col(LABEL)).cast("double"))).first()[0]
        return float(r or 0.0)

    rows = []
    for depth in (1, 30):
        m = DecisionTreeClassifier(labelCol=LABEL, maxDepth=depth, seed=SEED).fit(train)
        rows.append((f"tree_depth_{depth}", acc(m.transform(test))))
    given = semi.where(F.col("y").isNotNull()).withColumn("y", F.col("y").cast("double"))
    sup = logistic_model(n=given.count()).setLabelCol("y").fit(given)
    rows.append(("logistic_supervised", acc(sup.transform(test))))
    st = self_train(semi, lambda n: logistic_model(n=n))
    st_train = semi.join(st.where(F.col("label").isNotNull()).select("sample_id", F.col("label").cast("double").alias("y2")), "sample_id")
    st_model = logistic_model(n=st_train.count()).setLabelCol("y2").fit(st_train)
    rows.append(("logistic_self_trained", acc(st_model.transform(test))))
    rl = relabel_train(semi, test, lambda n: logistic_model(n=n)).join(test.select("sample_id", LABEL), "sample_id")
    rows.append(("logistic_relabel", acc(rl)))
    return spark.createDataFrame([(c, a, n_test) for c, a in rows], "candidate string, accuracy double, n_test bigint")
