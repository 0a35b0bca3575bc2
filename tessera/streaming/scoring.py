"""Streaming potability scoring with the saved forest: the same answers as batch scoring.

Repeated samples are dropped with checkpointed streaming deduplication on sample_id, so a copy that
arrives in a later batch gives no second row; results are appended to a durable Parquet table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tessera.plans.water_models import saved_model, score_requests
from tessera.session import new_path
from tessera.sources.tables import nan_as_null
from tessera.streaming.source import run_available, table_path, table_stream


def start(spark: SparkSession, source: str, model: PipelineModel, output: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    samples = nan_as_null(table_stream(spark, source, max_files_per_trigger).dropDuplicates(["sample_id"]))
    return (score_requests(samples, model).writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())


def water_potability_stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the sample table as a stream with the saved forest; the durable results read back."""
    base = new_path(spark, "potability-stream")
    run_available(start(spark, table_path(root, "water_samples"), saved_model(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")
