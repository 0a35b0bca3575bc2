"""The poll: voter registration from sign-up requests, ballot counting and the audit of every ballot.

Usernames are compared exactly (case, spaces and accents matter). A ballot's choice is valid only
when it is exactly '1' (Party A) or '2' (Party B). Each registered voter's first valid ballot by
``ballot_id`` counts; invalid ballots do not use up the vote. Repeated deliveries share a ballot_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_path, persist_table
from tessera.sources.tables import read_table

OPTIONS = {"1": "Party A", "2": "Party B"}


def options_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(OPTIONS.items()), "choice string, option string")


def register_new(requests: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Newly registered usernames: the first request of each name not already registered.

    The voter id is a SHA-256 digest of the username, so reruns and retries give the same id.
    """
    first = requests.groupBy("username").agg(F.min_by(F.struct("request_id", "requested_at"), "request_id").alias("r"))
    if registry is not None:
        first = first.join(registry.select("username"), "username", "left_anti")
    return first.select(
        "username", "r.request_id", F.col("r.requested_at").alias("registered_at"), F.sha2(F.col("username"), 256).alias("voter_id")
    )


def voter_registration(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """Register new voters and append them to the registry table; existing rows stay unchanged.

    The new rows are written once to their own table first, so the rows returned are exactly the
    rows appended, even though the registry changes underneath the anti-join.
    """
    signups = read_table(spark, root, "voter_signups")
    registry = spark.read.parquet(registry_path) if registry_path else None
    new = persist_table(register_new(signups, registry), "voter-new")
    new.write.mode("append").parquet(registry_path or new_path(spark, "voter-registry"))
    return new


def voter_duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Names requested more than once, spellings differing in case or surrounding spaces grouped."""
    s = read_table(spark, root, "voter_signups")
    norm = F.lower(F.regexp_replace("username", r"(?U)^\s+|\s+$", ""))
    return (
        s.groupBy(norm.alias("norm_name"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("username").alias("spellings"),
            F.min("request_id").alias("first_request_id"),
            F.max("request_id").alias("last_request_id"),
        )
        .where(F.col("requests") >= 2)
    )


def classify_ballots(signups: DataFrame, ballots: DataFrame) -> DataFrame:
    """Each distinct ballot with its class: unregistered, invalid, refused or counted."""
    registered = signups.select("username").distinct().withColumn("__reg", F.lit(True))
    b = ballots.dropDuplicates(["ballot_id"]).join(registered, "username", "left")
    valid = F.col("choice").isin(list(OPTIONS))
    first_valid = (
        b.where(F.col("__reg") & valid)
        .groupBy("username")
        .agg(F.min("ballot_id").alias("__first"))
    )
    return b.join(first_valid, "username", "left").select(
        "ballot_id", "username", "choice", "cast_at",
        F.when(F.col("__reg").isNull(), "unregistered")
        .when(~F.coalesce(valid, F.lit(False)), "invalid")
        .when(F.col("ballot_id") == F.col("__first"), "counted")
        .otherwise("refused")
        .alias("status"),
    )


def tally(signups: DataFrame, ballots: DataFrame) -> DataFrame:
    """Votes per option, options without votes shown as 0."""
    counted = classify_ballots(signups, ballots).where(F.col("status") == "counted")
    votes = counted.groupBy("choice").agg(F.count(F.lit(1)).alias("votes"))
    return options_table(signups.sparkSession).join(votes, "choice", "left").select(
        "option", F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes")
    )


def ballot_tally(spark: SparkSession, root: str) -> DataFrame:
    """The poll result."""
    return tally(read_table(spark, root, "voter_signups"), read_table(spark, root, "ballots"))


def ballot_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row accounting for every ballot: rows, distinct ballots, repeats and each class.

    Ballots are read once: each carries its number of copies, and each name the sums of its ballots.
    """
    signups, ballots = read_table(spark, root, "voter_signups"), read_table(spark, root, "ballots")
    distinct = ballots.groupBy("ballot_id").agg(F.count("*").alias("rows"), F.first("username").alias("username"), F.first("choice").alias("choice"))
    names = distinct.groupBy("username").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("ballots"), F.count_if(F.col("choice").isin(list(OPTIONS))).alias("valid"))
    names = names.join(signups.select("username").distinct().withColumn("known", F.lit(True)), "username", "left")
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)
    of_known = lambda value: F.when(F.col("known"), value).otherwise(0)
    return names.agg(
        total("rows", "rows"), total("ballots", "ballots"), total(F.col("rows") - F.col("ballots"), "repeats"),
        total(F.when(F.col("known").isNull(), F.col("ballots")), "unregistered"),
        total(of_known(F.col("ballots") - F.col("valid")), "invalid"),
        total(of_known(F.greatest(F.col("valid") - 1, F.lit(0))), "refused"),
        total(of_known(F.least(F.col("valid"), F.lit(1))), "counted"))


def poll_name_sets(spark: SparkSession, root: str) -> DataFrame:
    """Who signed up, who balloted and whose vote counted, one row per name seen anywhere."""
    signups, ballots = read_table(spark, root, "voter_signups"), read_table(spark, root, "ballots")
    s = signups.select("username").distinct().withColumn("signed_up", F.lit(True))
    b = ballots.select("username").distinct().withColumn("balloted", F.lit(True))
    c = classify_ballots(signups, ballots).where(F.col("status") == "counted").select("username").distinct().withColumn("counted", F.lit(True))
    return s.join(b, "username", "full").join(c, "username", "left").select(
        "username", *[F.coalesce(F.col(x), F.lit(False)).alias(x) for x in ("signed_up", "balloted", "counted")]
    )


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

_CLASSIFIED_SQL = """
WITH reg AS (SELECT DISTINCT username FROM voter_signups),
b AS (SELECT DISTINCT ballot_id, username, choice FROM ballots),
j AS (SELECT b.*, reg.username IS NOT NULL AS registered FROM b LEFT JOIN reg USING (username)),
f AS (SELECT username, min(ballot_id) AS first_id FROM j WHERE registered AND choice IN ('1', '2') GROUP BY username),
c AS (SELECT j.*, CASE WHEN NOT registered THEN 'unregistered'
                       WHEN choice IS NULL OR choice NOT IN ('1', '2') THEN 'invalid'
                       WHEN ballot_id = f.first_id THEN 'counted' ELSE 'refused' END AS status
      FROM j LEFT JOIN f USING (username))
"""

BALLOT_TALLY_SQL = _CLASSIFIED_SQL + """
SELECT o.option, CAST(count(c.ballot_id) AS BIGINT) AS votes
FROM (VALUES ('1', 'Party A'), ('2', 'Party B')) o(choice, option)
LEFT JOIN c ON c.choice = o.choice AND c.status = 'counted' GROUP BY o.option
"""

BALLOT_AUDIT_SQL = _CLASSIFIED_SQL + """
SELECT (SELECT count(*) FROM ballots) AS rows, count(*) AS ballots, (SELECT count(*) FROM ballots) - count(*) AS repeats,
       count(*) FILTER (WHERE status = 'unregistered') AS unregistered, count(*) FILTER (WHERE status = 'invalid') AS invalid,
       count(*) FILTER (WHERE status = 'refused') AS refused, count(*) FILTER (WHERE status = 'counted') AS counted
FROM c
"""

POLL_NAME_SETS_SQL = _CLASSIFIED_SQL + """
, names AS (SELECT username FROM voter_signups UNION SELECT username FROM ballots)
SELECT n.username,
       n.username IN (SELECT username FROM voter_signups) AS signed_up,
       n.username IN (SELECT username FROM ballots) AS balloted,
       n.username IN (SELECT username FROM c WHERE status = 'counted') AS counted
FROM names n
"""

VOTER_DUPLICATE_REQUESTS_SQL = """
SELECT lower(regexp_replace(username, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')) AS norm_name, count(*) AS requests,
       count(DISTINCT username) AS spellings, min(request_id) AS first_request_id, max(request_id) AS last_request_id
FROM voter_signups GROUP BY norm_name HAVING count(*) >= 2
"""

VOTER_REGISTRATION_SQL = """
SELECT username, arg_min(request_id, request_id) AS request_id, arg_min(requested_at, request_id) AS registered_at,
       sha256(username) AS voter_id
FROM voter_signups GROUP BY username
"""
