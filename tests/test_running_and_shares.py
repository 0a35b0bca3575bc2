"""Running values across ranges, exact shares of classes, and the jobs built on them."""

import random

from pyspark.sql import functions as F

from tessera.operators import clean, running
from tessera.plans import films, water


def _rows():
    """One group with most of the rows, small groups and a null group."""
    rng = random.Random(1)
    rows = [("hot", k, rng.randrange(100)) for k in range(900)] + [(g, k, rng.randrange(100)) for g in "abc" for k in range(5)] + [(None, k, 7) for k in range(30)]
    rng.shuffle(rows)
    return rows


def _groups(rows):
    groups = {}
    for g, k, v in sorted(rows, key=lambda r: r[1]):
        groups.setdefault(g, []).append((k, v))
    return groups


def test_running_totals_cross_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many ranges as partitions
    try:
        rows = _rows()
        df = spark.createDataFrame(rows, "g string, k long, v long").repartition(5)
        got = running.running_totals(df, ["g"], ["k"], {"n": ("sum", F.lit(1)), "most": ("max", "v"), "mark": ("bit_xor", "v")})
        want = []
        for g, members in _groups(rows).items():
            mark = 0
            for n, (k, v) in enumerate(members, 1):
                mark ^= v
                want.append((g, k, v, n, max(x for _, x in members[:n]), mark))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
        before = running.with_previous(df, ["g"], ["k"], ["v"]).select("g", "k", "previous.v")
        want = [(g, k, members[n - 1][1] if n else None) for g, members in _groups(rows).items() for n, (k, _) in enumerate(members)]
        assert sorted(map(tuple, before.collect()), key=repr) == sorted(want, key=repr)
        after = running.with_following(df, ["g"], ["k"], ["v"]).select("g", "k", "following.v")
        want = [(g, k, members[n + 1][1] if n + 1 < len(members) else None) for g, members in _groups(rows).items() for n, (k, _) in enumerate(members)]
        assert sorted(map(tuple, after.collect()), key=repr) == sorted(want, key=repr)
        ranges = running.in_ranges(df, ["g"], ["k"]).groupBy("__range").count().collect()
        assert len(ranges) > 4 and max(r["count"] for r in ranges) < 400
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_share_of_each_class(spark):
    """99% of the rows in one class; the choice depends on the seed only."""
    df = spark.range(30_000).select("id", F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 3001 == 1, None).otherwise("usual").alias("c"))
    chosen = {}
    for seed, data in ((1, df), (1, df.repartition(7)), (2, df)):
        got = clean.stratified_share(data, "id", "c", 0.1, seed)
        assert got.count() == 30_000
        now = {r.id for r in got.where("chosen").collect()}
        sizes = {r.c: (r.n, r.k) for r in got.groupBy("c").agg(F.count("*").alias("n"), F.count_if("chosen").alias("k")).collect()}
        assert all(abs(k - 0.1 * n) < 1 for n, k in sizes.values()) and len(sizes) == 3
        assert chosen.setdefault(seed, now) == now
    assert chosen[1] != chosen[2]
    assert clean.stratified_share(df.limit(0), "id", "c").count() == 0


def test_label_split_hides_the_rest(spark, odd):
    rows = water.label_split(spark, odd).collect()
    assert len({r.sample_id for r in rows}) == len(rows)
    for y in (0, 1):
        labels = [r.label for r in rows if r.Potability == y]
        assert set(labels) <= {y, -1} and abs(labels.count(y) - 0.1 * len(labels)) < 1


def test_films_with_two_directors_count_for_both(spark, tmp_path):
    root = str(tmp_path)
    crew = '[{"job":"Director","name":"A"},{"job":"Director","name":"B"},{"job":"Director","name":"A"},{"job":"Writer","name":"C"},{"job":"Director","name":null}]'
    spark.createDataFrame([(1, 8.0), (2, 0.0)], "film_id long, vote_average double").write.parquet(f"{root}/films.parquet")
    rows = [(1, crew), (1, crew), (2, '[{"job":"Director","name":"B"}]'), (3, crew), (4, "not json")]
    spark.createDataFrame(rows, "film_id long, crew string").write.parquet(f"{root}/film_credits.parquet")
    assert sorted(map(tuple, films.director_ratings(spark, root).collect())) == [("A", 1, 8.0), ("B", 2, 4.0)]
