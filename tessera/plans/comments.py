"""User comments for troll detection: normalisation, tokens, bags of words, TF-IDF, a naive Bayes
classifier with its evaluation, posting-time parts and character statistics.

``comments.posted`` is text ``yyyyMMddHHmmss`` followed by ``Z`` (UTC); ``is_troll`` is null for
unlabelled comments. The holdout for evaluation is the labelled comments whose id is divisible by 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluate, ordered, text
from tessera.sources.tables import read_table

POSTED_PATTERN = r"^\d{14}Z$"
TEST_STOPWORDS = ["the", "a", "an", "of", "and", "to", "in", "is", "it"]


def comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments")


def posted_at(posted: Column) -> Column:
    """The posting instant, or null unless the text is exactly 14 digits of a real UTC time and 'Z'."""
    return F.when(posted.rlike(POSTED_PATTERN), F.try_to_timestamp(posted, F.lit("yyyyMMddHHmmssX")))


def normalization(spark: SparkSession, root: str, ascii_only: bool = True) -> DataFrame:
    """Comments rewritten with e-mails, URLs, punctuation runs, stretched words and emoticons as markers."""
    return comments(spark, root).select("comment_id", text.normalize_comment(F.col("comment"), ascii_only).alias("normalized"))


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each comment's tokens in order: runs of word characters and % * & #."""
    return comments(spark, root).select("comment_id", text.tokens_of(F.col("comment")).alias("tokens"))


def stopwords_removed(spark: SparkSession, root: str, words: list[str] | None = None, case_sensitive: bool = True) -> DataFrame:
    """Tokens with listed stop words removed, order and repeats kept."""
    words = TEST_STOPWORDS if words is None else words
    return comments(spark, root).select(
        "comment_id", text.remove_words(text.tokens_of(F.col("comment")), words, case_sensitive).alias("tokens")
    )


def term_counts(spark: SparkSession, root: str, vocabulary: list[str] | None = None) -> DataFrame:
    """Lower-cased terms of two or more word characters with their counts, per comment."""
    return text.term_counts(comments(spark, root), "comment_id", "comment", vocabulary)


def tfidf(spark: SparkSession, root: str, stopwords: list[str] | None = None) -> DataFrame:
    """Smoothed TF-IDF weights, unit length per comment."""
    return text.tfidf(comments(spark, root), "comment_id", "comment", stopwords)


def _is_holdout(c: Column) -> Column:
    return F.pmod(c, F.lit(5)) == 0


def fit_naive_bayes(counts: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes with add-one smoothing, fitted on labelled comments.

    ``counts`` has (comment_id, term, count), ``labels`` (comment_id, y) of the comments to learn from. Returns the
    log probabilities of each term and, as one row, those of the two classes; a class without comments has minus
    infinity. Fitting is a sum of counts by term and class: no model leaves the cluster.
    """
    priors = labels.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 0).alias("n0"), F.count_if(F.col("y") == 1).alias("n1"))
    share = lambda n: F.when(F.col(n) > 0, F.log(F.try_divide(n, "n"))).otherwise(float("-inf"))
    per_term = counts.join(labels, "comment_id").groupBy("term").agg(
        F.sum(F.when(F.col("y") == 0, F.col("count")).otherwise(0)).alias("c0"),
        F.sum(F.when(F.col("y") == 1, F.col("count")).otherwise(0)).alias("c1"),
    )
    totals = per_term.agg(F.count(F.lit(1)).alias("v"), F.sum("c0").alias("t0"), F.sum("c1").alias("t1")).first()
    v, t0, t1 = totals["v"], totals["t0"] or 0, totals["t1"] or 0
    terms = per_term.select(
        "term",
        F.log((F.col("c0") + 1) / F.lit(float(t0 + v))).alias("lp0"),
        F.log((F.col("c1") + 1) / F.lit(float(t1 + v))).alias("lp1"),
    )
    return terms, priors.select(share("n0").alias("prior0"), share("n1").alias("prior1"))


def score_naive_bayes(counts: DataFrame, ids: DataFrame, terms: DataFrame, priors: DataFrame) -> DataFrame:
    """Scores and prediction of each comment in ``ids``; terms the model doesn't know count for nothing."""
    p = priors.first()
    sums = counts.join(ids, "comment_id").join(terms, "term").groupBy("comment_id").agg(
        F.sum(F.col("count") * F.col("lp0")).alias("s0"), F.sum(F.col("count") * F.col("lp1")).alias("s1")
    )
    out = ids.join(sums, "comment_id", "left").select(
        "comment_id",
        (F.lit(p["prior0"]) + F.coalesce("s0", F.lit(0.0))).alias("score_0"),
        (F.lit(p["prior1"]) + F.coalesce("s1", F.lit(0.0))).alias("score_1"),
    )
    return out.withColumn("prediction", F.when(F.col("score_1") > F.col("score_0"), 1).otherwise(0))


def naive_bayes(df: DataFrame) -> DataFrame:
    """Learn from the labelled comments outside the holdout and score all others."""
    counts = text.term_counts(df, "comment_id", "comment")
    labels = df.select("comment_id", F.col("is_troll").alias("y"))
    is_train = F.col("y").isNotNull() & ~_is_holdout(F.col("comment_id"))
    return score_naive_bayes(counts, labels.where(~is_train).select("comment_id"), *fit_naive_bayes(counts, labels.where(is_train)))


def troll_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes troll scores and predictions for every comment not used in training."""
    return naive_bayes(comments(spark, root))


def _holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    c = comments(spark, root)
    pred = naive_bayes(c)
    hold = c.where(F.col("is_troll").isNotNull() & _is_holdout(F.col("comment_id"))).select("comment_id", F.col("is_troll").alias("actual"))
    return hold.join(pred, "comment_id").select("actual", "prediction")


def troll_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of the classifier on the labelled holdout, zero cells included."""
    return evaluate.confusion_matrix(_holdout_predictions(spark, root), "actual", "prediction", [0, 1])


def troll_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro and weighted averages."""
    return evaluate.classification_report(_holdout_predictions(spark, root), "actual", "prediction", [0, 1])


def time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Posting time with its UTC year, AM or PM and part of day."""
    c = comments(spark, root)
    ts = posted_at(F.col("posted"))
    hour = F.when(ts.isNotNull(), F.substring("posted", 9, 2).cast("int"))
    return c.select(
        "comment_id",
        ts.alias("posted_at"),
        F.when(ts.isNotNull(), F.substring("posted", 1, 4).cast("int")).alias("year"),
        F.when(hour < 12, "AM").when(hour >= 12, "PM").alias("am_pm"),
        F.when(hour < 12, "morning").when(hour < 18, "afternoon").when(hour >= 18, "evening").alias("part_of_day"),
    )


def anniversaries(spark: SparkSession, root: str, month: int = 4, day: int = 1) -> DataFrame:
    """Comments posted on the given month and day (UTC) of any year."""
    c = comments(spark, root)
    ts = posted_at(F.col("posted"))
    return c.where(ts.isNotNull() & (F.substring("posted", 5, 4) == f"{month:02d}{day:02d}")).select("comment_id", ts.alias("posted_at"))


def review_queue(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Unlabelled comments dealt to n reviewers in turn, in posting order (invalid times last)."""
    c = comments(spark, root).where(F.col("is_troll").isNull()).select("comment_id", posted_at(F.col("posted")).alias("posted_at"))
    ranked = ordered.global_row_number(c, [F.col("posted_at").asc_nulls_last(), F.col("comment_id").asc()], "position")
    return ranked.select("comment_id", "position", ordered.round_robin(F.col("position"), n).alias("reviewer"))


def _code_points(s: Column) -> Column:
    return F.regexp_extract_all(s, F.lit("(?s)."), 0)


def character_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per comment: count of every lower-cased character, vowels, spaces and runs of digits.

    The character map is built per row with array functions, so no shuffle is needed.
    """
    c = comments(spark, root).select("comment_id", F.lower(F.coalesce("comment", F.lit(""))).alias("t"))
    chars = _code_points(F.col("t"))
    freq = F.map_from_entries(
        F.transform(F.array_distinct(chars), lambda ch: F.struct(ch.alias("key"), F.size(F.filter(chars, lambda x: x == ch)).cast("bigint").alias("value")))
    )
    return c.select(
        "comment_id",
        freq.alias("chars"),
        F.regexp_count("t", F.lit("[aeiou]")).cast("bigint").alias("vowels"),
        F.regexp_count("t", F.lit(" ")).cast("bigint").alias("spaces"),
        F.regexp_count("t", F.lit("[0-9]+")).cast("bigint").alias("digit_runs"),
    )


def anagrams(spark: SparkSession, root: str) -> DataFrame:
    """For every vocabulary word, the other words made of the same characters (both directions)."""
    vocab = text.term_counts(comments(spark, root), "comment_id", "comment").select("term").distinct()
    keyed = vocab.select(F.col("term").alias("word"), F.array_join(F.array_sort(_code_points(F.col("term"))), "").alias("key"))
    other = keyed.select(F.col("word").alias("anagram"), "key")
    return keyed.join(other, "key").where(F.col("word") != F.col("anagram")).select("word", "anagram")


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

_TERMS_SQL = "regexp_extract_all(lower(comment), '[\\p{L}\\p{N}_]{2,}')"
_POSTED_SQL = ("CASE WHEN regexp_full_match(posted, '\\d{14}Z') THEN try_strptime(substr(posted, 1, 14), '%Y%m%d%H%M%S') END")

TOKENS_SQL = "SELECT comment_id, regexp_extract_all(comment, '[\\p{L}\\p{N}_%*&#]+') AS tokens FROM comments"

STOPWORDS_SQL = """
SELECT comment_id, list_filter(regexp_extract_all(comment, '[\\p{L}\\p{N}_%*&#]+'),
       lambda t: NOT list_contains(['the', 'a', 'an', 'of', 'and', 'to', 'in', 'is', 'it'], t)) AS tokens FROM comments
"""

TERM_COUNTS_SQL = f"""
SELECT comment_id, term, count(*) AS count FROM (SELECT comment_id, unnest({_TERMS_SQL}) AS term FROM comments)
GROUP BY comment_id, term
"""

TFIDF_SQL = f"""
WITH tf AS ({TERM_COUNTS_SQL}),
n AS (SELECT count(*) AS n FROM comments),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT comment_id, term, count * (ln((1 + n) / (1 + df)) + 1) AS w FROM tf JOIN df USING (term), n)
SELECT comment_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY comment_id)) AS weight FROM w
"""

NAIVE_BAYES_SQL = f"""
WITH tf AS ({TERM_COUNTS_SQL}),
lab AS (SELECT comment_id, is_troll AS y, is_troll IS NOT NULL AND comment_id % 5 <> 0 AS train FROM comments),
tr AS (SELECT tf.*, lab.y FROM tf JOIN lab USING (comment_id) WHERE lab.train),
pt AS (SELECT term, sum(CASE WHEN y = 0 THEN count ELSE 0 END) AS c0, sum(CASE WHEN y = 1 THEN count ELSE 0 END) AS c1 FROM tr GROUP BY term),
tot AS (SELECT count(*) AS v, sum(c0) AS t0, sum(c1) AS t1 FROM pt),
pri AS (SELECT ln(count(*) FILTER (WHERE y = 0) / count(*)) AS p0, ln(count(*) FILTER (WHERE y = 1) / count(*)) AS p1 FROM lab WHERE train),
lp AS (SELECT term, ln((c0 + 1) / (t0 + v)) AS lp0, ln((c1 + 1) / (t1 + v)) AS lp1 FROM pt, tot),
s AS (SELECT comment_id, sum(count * lp0) AS s0, sum(count * lp1) AS s1 FROM tf JOIN lp USING (term) GROUP BY comment_id),
scored AS (SELECT lab.comment_id, p0 + coalesce(s0, 0) AS score_0, p1 + coalesce(s1, 0) AS score_1
           FROM lab LEFT JOIN s USING (comment_id), pri WHERE NOT lab.train)
SELECT comment_id, score_0, score_1, CASE WHEN score_1 > score_0 THEN 1 ELSE 0 END AS prediction FROM scored
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({NAIVE_BAYES_SQL}),
h AS (SELECT c.is_troll AS actual, p.prediction FROM comments c JOIN p USING (comment_id) WHERE c.is_troll IS NOT NULL AND c.comment_id % 5 = 0)
SELECT g.actual, g.predicted, count(h.actual) AS count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)
LEFT JOIN h ON h.actual = g.actual AND h.prediction = g.predicted GROUP BY g.actual, g.predicted
"""

TIME_PARTS_SQL = f"""
WITH t AS (SELECT comment_id, {_POSTED_SQL} AS ts FROM comments)
SELECT comment_id, CAST(ts AS TIMESTAMPTZ) AS posted_at, CAST(year(ts) AS INTEGER) AS year,
       CASE WHEN hour(ts) < 12 THEN 'AM' WHEN ts IS NOT NULL THEN 'PM' END AS am_pm,
       CASE WHEN hour(ts) < 12 THEN 'morning' WHEN hour(ts) < 18 THEN 'afternoon' WHEN ts IS NOT NULL THEN 'evening' END AS part_of_day
FROM t
"""

ANNIVERSARIES_SQL = f"""
WITH t AS (SELECT comment_id, {_POSTED_SQL} AS ts FROM comments)
SELECT comment_id, CAST(ts AS TIMESTAMPTZ) AS posted_at FROM t WHERE month(ts) = 4 AND day(ts) = 1
"""

REVIEW_QUEUE_SQL = f"""
WITH t AS (SELECT comment_id, {_POSTED_SQL} AS ts FROM comments WHERE is_troll IS NULL),
r AS (SELECT comment_id, row_number() OVER (ORDER BY ts ASC NULLS LAST, comment_id) AS position FROM t)
SELECT comment_id, position, CAST((position - 1) % 5 AS INTEGER) AS reviewer FROM r
"""

ANAGRAMS_SQL = f"""
WITH v AS (SELECT DISTINCT unnest({_TERMS_SQL}) AS word FROM comments),
k AS (SELECT word, array_to_string(list_sort(string_split(word, '')), '') AS key FROM v)
SELECT a.word, b.word AS anagram FROM k a JOIN k b ON a.key = b.key AND a.word <> b.word
"""
