"""Flagging arriving comments with a saved naive Bayes classifier.

The classifier is two tables that never change while the stream runs. Every batch of comments is scored with them
and written to a folder named for the batch; a batch that is run again after a restart replaces its own folder, so
no comment is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.plans.comments import comments, fit_naive_bayes, score_naive_bayes
from tessera.session import new_path
from tessera.streaming.source import run_available, table_path, table_stream


def save_classifier(labelled: DataFrame, path: str) -> str:
    """Learn from the comments whose ``is_troll`` is 0 or 1 and save the classifier at ``path``."""
    known = labelled.where(F.col("is_troll").isin(0, 1))
    counts = text.term_counts(known, "comment_id", "comment")
    terms, priors = fit_naive_bayes(counts, known.select("comment_id", F.col("is_troll").alias("y")))
    terms.write.parquet(f"{path}/terms")
    priors.write.parquet(f"{path}/priors")
    return path


def start(spark: SparkSession, source: str, classifier: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Score the unlabelled comments that arrive at ``source`` with the saved classifier."""
    terms, priors = spark.read.parquet(f"{classifier}/terms"), spark.read.parquet(f"{classifier}/priors")

    def flag(batch: DataFrame, batch_id: int) -> None:
        counts = text.term_counts(batch, "comment_id", "comment")
        scored = score_naive_bayes(counts, batch.select("comment_id"), terms, priors)
        scored.select("comment_id", "prediction").write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    arriving = table_stream(spark, source, max_files_per_trigger).where("is_troll IS NULL").select("comment_id", "comment")
    return arriving.writeStream.foreachBatch(flag).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def flagged(spark: SparkSession, output: str) -> DataFrame:
    """All comments scored so far."""
    return spark.read.schema("comment_id long, prediction int").option("recursiveFileLookup", True).parquet(output)


def comment_moderation_stream(spark: SparkSession, root: str) -> DataFrame:
    """Save a classifier of the labelled comments, stream the unlabelled ones past it, and return what it says."""
    base = new_path(spark, "moderation")
    save_classifier(comments(spark, root), f"{base}/classifier")
    run_available(start(spark, table_path(root, "comments"), f"{base}/classifier", f"{base}/flagged", f"{base}/checkpoint"))
    return flagged(spark, f"{base}/flagged")
