import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F


def _stage(spark, df, key, folder, parts):
    n = df.count()
    w = df.withColumn("__part", F.floor((F.row_number().over(Window.orderBy(key)) - 1) * parts / n))
    for p in range(parts):
        w.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{p}")
        (single,) = glob.glob(f"{folder}/tmp-{p}/*.parquet")
        shutil.copyfile(single, f"{folder}/part-{p}.parquet")


def _release(staged, src, p):
    target = f"{src}/part-{p}.parquet"
    shutil.copyfile(f"{staged}/part-{p}.parquet", target)
    os.utime(target, (1_700_000_000 + 60 * p, 1_700_000_000 + 60 * p))


def test_moderation_by_hand(spark, tmp_path):
    """Made-up comments: 'bad' speaks for trolling, unknown words leave it to the larger class."""
    from tessera.streaming import moderation

    rows = [(1, "bad bad", 1), (2, "good day", 0), (3, "good night", 0), (4, "BAD", None), (5, "unheard", None), (6, "", None)]
    root = str(tmp_path / "tables")
    spark.createDataFrame(rows, "comment_id long, comment string, is_troll int").write.parquet(f"{root}/comments.parquet")
    assert sorted(map(tuple, moderation.comment_moderation_stream(spark, root).collect())) == [(4, 1), (5, 0), (6, 0)]
