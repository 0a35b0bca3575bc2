"""Film catalogue jobs: the content recommender's input, charts, lookups and similar-film lists.

Inputs are ``films`` (one row per film; genres and keywords as JSON text) and ``film_credits``
(cast and crew as JSON text; repeated rows are exact copies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.quantiles import exact_quantile
from tessera.operators import ordered, similarity, text
from tessera.session import new_path, persist_table
from tessera.sources.tables import read_table

NAMED = "array<struct<id:bigint,name:string>>"
CAST = "array<struct<cast_id:bigint,character:string,name:string,order:int>>"
CREW = "array<struct<department:string,job:string,name:string>>"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def films(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "films")


def credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits, one row per film id (repeated deliveries are copies)."""
    return read_table(spark, root, "film_credits").dropDuplicates(["film_id"])


def parse_list(c: Column, schema: str) -> Column:
    """Parse JSON text holding a list of records; null unless the whole text is one valid JSON list.

    The parser stops after the first value, so the text is put into a list of its own: whatever follows the
    value then makes the outer list invalid or longer than one.
    """
    whole = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{schema}>")
    return F.when(F.ltrim(c).startswith("[") & (F.size(whole) == 1), whole[0])


def release_year(c: Column) -> Column:
    """Year of a yyyy-MM-dd date that is a real calendar date; null otherwise."""
    return F.when(c.rlike(DATE_PATTERN), F.year(F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))))


def catalog_join(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue inner-joined to its credits by film id, both titles kept; written as a table."""
    f = films(spark, root).select("film_id", F.col("title").alias("title_x"), "overview", "genres", "keywords",
                                  "vote_average", "vote_count", "popularity")
    c = credits(spark, root).select("film_id", F.col("title").alias("title_y"), "cast", "crew")
    joined = f.join(c, "film_id").select("film_id", "title_x", "title_y", "overview", "genres", "keywords",
                                          "vote_average", "vote_count", "popularity", "cast", "crew")
    return persist_table(joined, "film-catalog")


def weighted_chart(spark: SparkSession, root: str, q: float = 0.9) -> DataFrame:
    """Vote-weighted rating ``v/(v+m)*R + m/(v+m)*C`` for films with at least the q-quantile of votes."""
    f = films(spark, root)
    c = f.agg(F.avg("vote_average")).first()[0]
    m = exact_quantile(f, "vote_count", q)
    if m is None:
        return spark.createDataFrame([], "film_id bigint, title string, vote_count bigint, vote_average double, score double, rank int, m double, c double")
    v, r = F.col("vote_count").cast("double"), F.col("vote_average")
    scored = f.where(F.col("vote_count") >= F.lit(m)).select(
        "film_id", "title", "vote_count", "vote_average",
        F.round(v / (v + F.lit(m)) * r + F.lit(m) / (v + F.lit(m)) * F.lit(c), 12).alias("score"),
    )
    ranked = ordered.global_row_number(scored, [F.col("score").desc(), F.col("film_id").asc()])
    return ranked.select("film_id", "title", "vote_count", "vote_average", "score", F.col("rank").cast("int"),
                         F.lit(float(m)).alias("m"), F.lit(float(c)).alias("c"))


def overview_neighbors(spark: SparkSession, root: str, k: int = 10, stopwords: list[str] | None = None) -> DataFrame:
    """The k most similar other films by TF-IDF cosine of their overviews."""
    w = text.tfidf(films(spark, root).select("film_id", "overview"), "film_id", "overview", stopwords)
    return similarity.top_neighbors(w, "film_id", k)


def _soup(df: DataFrame) -> DataFrame:
    def squash(names: Column) -> Column:
        return F.transform(names, lambda n: F.regexp_replace(F.lower(n), " ", ""))

    kw = F.coalesce(F.slice(F.transform(parse_list(F.col("keywords"), NAMED), lambda x: x["name"]), 1, 3), F.array())
    cast = F.coalesce(F.slice(F.transform(parse_list(F.col("cast"), CAST), lambda x: x["name"]), 1, 3), F.array())
    director = F.get(F.filter(parse_list(F.col("crew"), CREW), lambda x: x["job"] == "Director"), 0)["name"]
    genres = F.coalesce(F.transform(parse_list(F.col("genres"), NAMED), lambda x: x["name"]), F.array())
    parts = F.concat(squash(kw), squash(cast), F.coalesce(squash(F.array(director)), F.array()), squash(genres))
    return df.select("film_id", F.array_join(parts, " ").alias("soup"))


def metadata_neighbors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most similar other films by raw-count cosine of keywords, cast, director and genres."""
    soup = _soup(catalog_join(spark, root))
    w = text.count_vectors(soup, "film_id", "soup")
    return similarity.top_neighbors(w, "film_id", k)


def credit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Director, three leading cast names and cast and crew sizes per film."""
    c = credits(spark, root)
    cast = parse_list(F.col("cast"), CAST)
    crew = parse_list(F.col("crew"), CREW)
    ok = cast.isNotNull() & crew.isNotNull()
    return c.select(
        "film_id",
        F.when(ok, F.get(F.filter(crew, lambda x: x["job"] == "Director"), 0)["name"]).alias("director"),
        F.when(ok, F.slice(F.transform(cast, lambda x: x["name"]), 1, 3)).alias("top_cast"),
        F.when(ok, F.size(cast)).alias("cast_size"),
        F.when(ok, F.size(crew)).alias("crew_size"),
    )


def distinct_directors(spark: SparkSession, root: str) -> DataFrame:
    """Every director with the first film they directed and their number of films."""
    c = credits(spark, root)
    d = c.select("film_id", F.explode(F.filter(parse_list(F.col("crew"), CREW), lambda x: x["job"] == "Director")).alias("x"))
    return d.groupBy(F.col("x.name").alias("director")).agg(
        F.min("film_id").alias("first_film_id"), F.count_distinct("film_id").alias("films")
    )


def director_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Number and mean rating of each director's films; a film counts for all of its directors."""
    names = F.transform(F.filter(parse_list(F.col("crew"), CREW), lambda x: x["job"] == "Director"), lambda x: x["name"])
    directed = credits(spark, root).select("film_id", F.explode(F.array_distinct(names)).alias("director")).where("director IS NOT NULL")
    rated = directed.join(films(spark, root).select("film_id", "vote_average"), "film_id")
    return rated.groupBy("director").agg(F.count("*").alias("films"), F.avg("vote_average").alias("mean_rating"))


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of films carrying each genre."""
    g = films(spark, root).select(
        "film_id", F.explode(F.array_distinct(F.transform(parse_list(F.col("genres"), NAMED), lambda x: x["name"]))).alias("genre")
    )
    return g.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count(F.lit(1)).alias("films"))


def year_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean vote average per release year, years ranked from the highest mean."""
    y = films(spark, root).select(release_year(F.col("release_date")).alias("year"), "vote_average").where("year is not null")
    per = y.groupBy("year").agg(F.count(F.lit(1)).alias("films"), F.avg("vote_average").alias("mean_rating"))
    # one row per year: a small table, so a single ordered window is cheap
    return per.withColumn("rank", F.row_number().over(_total_order(F.col("mean_rating").desc(), F.col("year").asc()))).select(
        F.col("year").cast("int"), "films", "mean_rating", F.col("rank").cast("int"))


def _total_order(*cols):
    from pyspark.sql import Window

    return Window.orderBy(*cols)


def top_revenue_per_year(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k highest-grossing films of each release year (revenue 0 means unknown)."""
    f = films(spark, root).select(release_year(F.col("release_date")).alias("year"), "film_id", "title", "revenue")
    f = f.where(F.col("year").isNotNull() & (F.col("revenue") > 0))
    top = ordered.top_k(f, ["year"], [F.col("revenue").desc(), F.col("film_id").asc()], k)
    return top.select(F.col("year").cast("int"), F.col("rank").cast("int"), "film_id", "title", "revenue")


def highest_rated(spark: SparkSession, root: str, min_votes: int = 1) -> DataFrame:
    """Every film holding the highest vote average among films with enough votes."""
    f = films(spark, root).where(F.col("vote_count") >= min_votes).select("film_id", "title", "vote_average", "vote_count")
    return ordered.rows_at_max(f, "vote_average")


def title_search(spark: SparkSession, root: str, needle: str = "nox") -> DataFrame:
    """Films whose title contains the text, ignoring case (a literal substring)."""
    f = films(spark, root)
    return f.where(F.lower("title").contains(needle.lower())).select("film_id", "title")


def language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Films per original language, ranked by count (ties by code point)."""
    per = films(spark, root).where(F.col("original_language").isNotNull()).groupBy("original_language").agg(
        F.count(F.lit(1)).alias("films"))
    # one row per language: small, so one ordered window
    return per.withColumn("rank", F.row_number().over(_total_order(F.col("films").desc(), F.col("original_language").asc())).cast("int"))


def popularity_quantile(spark: SparkSession, root: str, q: float = 0.9) -> DataFrame:
    """Films at or above the q-quantile of popularity, with the threshold."""
    f = films(spark, root)
    t = exact_quantile(f, "popularity", q)
    return f.where(F.col("popularity") >= F.lit(t)).select("film_id", "title", "popularity", F.lit(t).cast("double").alias("threshold"))


def json_fields(spark: SparkSession, root: str, old: str = "Science Fiction", new: str = "Sci-Fi") -> DataFrame:
    """First genre, keyword count, and genres with one genre name rewritten."""
    f = films(spark, root)
    g = parse_list(F.col("genres"), NAMED)
    fields = parse_list(F.col("genres"), "array<map<string, variant>>")
    renamed = F.parse_json(F.to_json(F.array(F.lit(new))))

    def rename(record):
        is_old = lambda key, value: (key == "name") & (F.try_variant_get(value, "$", "string") == old)
        return F.transform_values(record, lambda key, value: F.when(is_old(key, value), F.variant_get(renamed, "$[0]", "variant")).otherwise(value))

    return f.select(
        "film_id",
        F.get(g, 0)["name"].alias("first_genre"),
        F.size(parse_list(F.col("keywords"), NAMED)).alias("keyword_count"),
        F.coalesce(F.to_json(F.transform(fields, rename), {"ignoreNullFields": "false"}), F.col("genres")).alias("genres_out"),
    )


def rank_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Within each year, the i-th most popular film next to the i-th highest rated."""
    f = films(spark, root).select(release_year(F.col("release_date")).alias("year"), "film_id", "popularity", "vote_average")
    f = f.where(F.col("year").isNotNull())
    from pyspark.sql import Window

    by_pop = f.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(F.col("popularity").desc(), "film_id")))
    by_rat = f.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(F.col("vote_average").desc(), "film_id")))
    return by_pop.select("year", "rank", F.col("film_id").alias("by_popularity")).join(
        by_rat.select("year", "rank", F.col("film_id").alias("by_rating")), ["year", "rank"]
    ).select(F.col("year").cast("int"), F.col("rank").cast("int"), "by_popularity", "by_rating")


NULL_MARKER = "\u0000null\u0000"


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as gzip-compressed CSV with a header (no index column).

    Quotes are escaped by doubling, fields with separators, quotes or line breaks are quoted, a
    null is written as an empty field and an empty string as a quoted empty field.
    """
    (df.write.mode(mode).option("header", True).option("compression", "gzip").option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``export_csv`` back with an explicit schema (multi-line fields allowed)."""
    # An unquoted empty field is null and a quoted empty field is an empty string: the reader maps
    # unquoted empties to the null marker below, which no real field holds.
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", NULL_MARKER).option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))


def catalog_export(spark: SparkSession, root: str, path: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Export the catalogue as gzip CSV and read it back with the catalogue's schema."""
    f = films(spark, root)
    target = path or new_path(spark, "film-export")
    export_csv(f, target, mode)
    return read_csv(spark, target, f.schema)


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)
# Each constant states what the job of the same name returns, over the tables registered as views.

_YEAR_SQL = ("CASE WHEN regexp_full_match(release_date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL "
             "THEN CAST(substr(release_date, 1, 4) AS INTEGER) END")

WEIGHTED_CHART_SQL = """
WITH s AS (SELECT avg(vote_average) AS c, quantile_cont(vote_count, 0.9) AS m FROM films),
scored AS (
  SELECT film_id, title, vote_count, vote_average,
         round(vote_count / (vote_count + m) * vote_average + m / (vote_count + m) * c, 12) AS score, m, c
  FROM films, s WHERE vote_count >= m)
SELECT film_id, title, vote_count, vote_average, score,
       CAST(row_number() OVER (ORDER BY score DESC, film_id) AS INTEGER) AS rank, m, c
FROM scored
"""

CATALOG_JOIN_SQL = """
SELECT f.film_id, f.title AS title_x, c.title AS title_y, f.overview, f.genres, f.keywords,
       f.vote_average, f.vote_count, f.popularity, c."cast", c.crew
FROM films f JOIN (SELECT DISTINCT film_id, title, "cast", crew FROM film_credits) c USING (film_id)
"""

DIRECTOR_RATINGS_SQL = """
WITH c AS (SELECT DISTINCT film_id, crew FROM film_credits WHERE json_valid(crew) AND json_type(crew) = 'ARRAY'),
e AS (SELECT film_id, unnest(CAST(json_extract(crew, '$[*]') AS JSON[])) AS x FROM c),
d AS (SELECT DISTINCT film_id, json_extract_string(x, '$.name') AS director FROM e WHERE json_extract_string(x, '$.job') = 'Director')
SELECT director, count(*) AS films, avg(vote_average) AS mean_rating
FROM d JOIN films USING (film_id) WHERE director IS NOT NULL GROUP BY director
"""

GENRE_COUNTS_SQL = """
SELECT genre, count(DISTINCT film_id) AS films FROM (
  SELECT film_id, unnest(CAST(json_extract_string(genres, '$[*].name') AS VARCHAR[])) AS genre
  FROM films WHERE json_valid(genres) AND json_type(genres) = 'ARRAY')
WHERE genre IS NOT NULL GROUP BY genre
"""

YEAR_MEAN_RATING_SQL = f"""
WITH y AS (SELECT {_YEAR_SQL} AS year, vote_average FROM films),
per AS (SELECT year, count(*) AS films, avg(vote_average) AS mean_rating FROM y WHERE year IS NOT NULL GROUP BY year)
SELECT year, films, mean_rating, CAST(row_number() OVER (ORDER BY mean_rating DESC, year) AS INTEGER) AS rank FROM per
"""

TOP_REVENUE_PER_YEAR_SQL = f"""
WITH y AS (SELECT {_YEAR_SQL} AS year, film_id, title, revenue FROM films WHERE revenue > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, film_id) AS rank FROM y WHERE year IS NOT NULL)
SELECT year, CAST(rank AS INTEGER) AS rank, film_id, title, revenue FROM r WHERE rank <= 3
"""

HIGHEST_RATED_SQL = """
SELECT film_id, title, vote_average, vote_count FROM films
WHERE vote_count >= 1 AND vote_average = (SELECT max(vote_average) FROM films WHERE vote_count >= 1)
"""

TITLE_SEARCH_SQL = "SELECT film_id, title FROM films WHERE contains(lower(title), 'nox')"

LANGUAGE_COUNTS_SQL = """
SELECT original_language, count(*) AS films,
       CAST(row_number() OVER (ORDER BY count(*) DESC, original_language) AS INTEGER) AS rank
FROM films WHERE original_language IS NOT NULL GROUP BY original_language
"""

POPULARITY_QUANTILE_SQL = """
WITH t AS (SELECT quantile_cont(popularity, 0.9) AS threshold FROM films)
SELECT film_id, title, popularity, threshold FROM films, t WHERE popularity >= threshold
"""

RANK_PAIRS_SQL = f"""
WITH y AS (SELECT {_YEAR_SQL} AS year, film_id, popularity, vote_average FROM films),
p AS (SELECT year, row_number() OVER (PARTITION BY year ORDER BY popularity DESC, film_id) AS rank, film_id FROM y WHERE year IS NOT NULL),
r AS (SELECT year, row_number() OVER (PARTITION BY year ORDER BY vote_average DESC, film_id) AS rank, film_id FROM y WHERE year IS NOT NULL)
SELECT p.year, CAST(p.rank AS INTEGER) AS rank, p.film_id AS by_popularity, r.film_id AS by_rating
FROM p JOIN r USING (year, rank)
"""

_CREW_OK = "json_valid(crew) AND json_type(crew) = 'ARRAY' AND json_valid(\"cast\") AND json_type(\"cast\") = 'ARRAY'"

CREDIT_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT film_id, "cast", crew FROM film_credits)
SELECT film_id,
  CASE WHEN {_CREW_OK} THEN list_filter(from_json(crew, '[{{"job":"VARCHAR","name":"VARCHAR"}}]'), lambda x: x.job = 'Director')[1].name END AS director,
  CASE WHEN {_CREW_OK} THEN list_slice(CAST(json_extract_string("cast", '$[*].name') AS VARCHAR[]), 1, 3) END AS top_cast,
  CASE WHEN {_CREW_OK} THEN CAST(json_array_length("cast") AS INTEGER) END AS cast_size,
  CASE WHEN {_CREW_OK} THEN CAST(json_array_length(crew) AS INTEGER) END AS crew_size
FROM c
"""

DISTINCT_DIRECTORS_SQL = """
WITH c AS (SELECT DISTINCT film_id, crew FROM film_credits WHERE json_valid(crew) AND json_type(crew) = 'ARRAY'),
d AS (SELECT film_id, unnest(from_json(crew, '[{"job":"VARCHAR","name":"VARCHAR"}]')) AS x FROM c)
SELECT x.name AS director, min(film_id) AS first_film_id, count(DISTINCT film_id) AS films
FROM d WHERE x.job = 'Director' GROUP BY x.name
"""

OVERVIEW_NEIGHBORS_SQL = """
WITH terms AS (
  SELECT film_id, unnest(regexp_extract_all(lower(coalesce(overview, '')), '[\\p{L}\\p{N}_]{2,}')) AS term FROM films),
tf AS (SELECT film_id, term, count(*) AS tf FROM terms GROUP BY film_id, term),
n AS (SELECT count(*) AS n FROM films),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT film_id, term, tf * (ln((1 + n) / (1 + df)) + 1) AS w FROM tf JOIN df USING (term), n),
nw AS (SELECT film_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY film_id)) AS w FROM w),
pairs AS (
  SELECT a.film_id, b.film_id AS neighbor_id, round(sum(a.w * b.w), 12) AS score
  FROM nw a JOIN nw b ON a.term = b.term AND a.film_id <> b.film_id GROUP BY a.film_id, b.film_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY score DESC, neighbor_id) AS rank FROM pairs WHERE score > 0)
SELECT film_id, CAST(rank AS INTEGER) AS rank, neighbor_id, score FROM ranked WHERE rank <= 10
"""
