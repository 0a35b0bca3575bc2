from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import ordered


def test_global_row_number_matches_single_window(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 1013).alias("v"), F.col("id")).repartition(9)
    got = ordered.global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("id").asc())))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_within_budget_stops_at_first_overflow(spark):
    df = spark.createDataFrame([(1, 1, 4.0), (1, 2, 5.0), (1, 3, 3.0), (1, 4, 1.0), (2, 1, 20.0)], "k int, t int, c double")
    kept = {(r.k, r.t): r.running_total for r in ordered.within_budget(df, ["k"], [F.col("t")], "c", 10.0).collect()}
    assert kept == {(1, 1): 4.0, (1, 2): 9.0}


def test_take_until_nth_stop(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "stop"), (1, 3, "b"), (1, 4, "stop"), (2, 1, "c")], "k int, t int, kind string")
    first = {(r.k, r.t) for r in ordered.take_until(df, ["k"], [F.col("t")], F.col("kind") == "stop", 1).collect()}
    second = {(r.k, r.t) for r in ordered.take_until(df, ["k"], [F.col("t")], F.col("kind") == "stop", 2).collect()}
    assert first == {(1, 1), (2, 1)}
    assert second == {(1, 1), (1, 2), (1, 3), (2, 1)}


def test_runs_and_records(spark):
    df = spark.createDataFrame([(1, t, v) for t, v in enumerate([3, 3, 3, 1, 1, 2, 0, 0])], "k int, t int, v int")
    runs = ordered.runs(df, ["k"], [F.col("t")], "v").groupBy("__run").agg(F.count("*").alias("n")).orderBy("__run")
    assert [r.n for r in runs.collect()] == [3, 2, 1, 2]
    lows = [r.t for r in ordered.running_min_records(df, ["k"], [F.col("t")], "v").orderBy("t").collect()]
    assert lows == [0, 1, 2, 3, 4, 6, 7]
