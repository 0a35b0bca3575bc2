"""The co-star graph of the credits: vertices are cast names, edges join names billed in the same film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.plans.films import CAST, credits, parse_list


def appearances(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (film_id, name) pairs from the cast lists."""
    c = credits(spark, root)
    names = F.array_distinct(F.transform(parse_list(F.col("cast"), CAST), lambda x: x["name"]))
    return c.select("film_id", F.explode(names).alias("name")).where(F.col("name").isNotNull())


def costar_edges(app: DataFrame) -> DataFrame:
    """Distinct unordered co-star pairs (src < dst)."""
    a = app.select("film_id", F.col("name").alias("src"))
    b = app.select("film_id", F.col("name").alias("dst"))
    return a.join(b, "film_id").where(F.col("src") < F.col("dst")).select("src", "dst").distinct()


def costar_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cast name: films and number of distinct co-stars."""
    app = appearances(spark, root)
    films = app.groupBy("name").agg(F.count_distinct("film_id").alias("films"))
    e = costar_edges(app)
    deg = e.select(F.col("src").alias("name")).unionAll(e.select(F.col("dst").alias("name"))).groupBy("name").agg(F.count(F.lit(1)).alias("costars"))
    return films.join(deg, "name", "left").select("name", "films", F.coalesce("costars", F.lit(0)).cast("bigint").alias("costars"))


def costar_levels(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Breadth-first level of every name from the best-connected star (most films; ties by name)."""
    app = appearances(spark, root)
    if start is None:
        top = app.groupBy("name").agg(F.count_distinct("film_id").alias("n")).orderBy(F.col("n").desc(), F.col("name").asc()).first()
        if top is None:
            return spark.createDataFrame([], "name string, level int")
        start = top["name"]
    levels = graph.bfs_levels(costar_edges(app), start)
    return levels.select(F.col("node").alias("name"), "level")


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

COSTAR_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT film_id, "cast" FROM film_credits WHERE json_valid("cast") AND json_type("cast") = 'ARRAY'),
a AS (SELECT DISTINCT film_id, unnest(CAST(json_extract_string("cast", '$[*].name') AS VARCHAR[])) AS name FROM c),
e AS (SELECT DISTINCT x.name AS src, y.name AS dst FROM a x JOIN a y ON x.film_id = y.film_id AND x.name < y.name),
deg AS (SELECT name, count(*) AS costars FROM (SELECT src AS name FROM e UNION ALL SELECT dst FROM e) GROUP BY name)
SELECT a.name, count(DISTINCT film_id) AS films, coalesce(max(deg.costars), 0) AS costars
FROM a LEFT JOIN deg USING (name) WHERE a.name IS NOT NULL GROUP BY a.name
"""
