"""The bot's reply log: answer each arriving input by rule and append input and reply to a durable,
checkpointed Parquet log (exactly once across restarts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bot import answer
from tessera.session import new_path
from tessera.streaming.source import run_available, table_path, table_stream


def start(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None, rules=None):
    turns = table_stream(spark, source, max_files_per_trigger)
    replies = answer(turns, rules=rules).select("turn_id", "user_input", "reply")
    return (replies.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def read_log(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).dropDuplicates(["turn_id"]).select("turn_id", "user_input", "reply")


def bot_reply_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the reply stream over the chat turns and return the log."""
    base = new_path(spark, "bot-log")
    run_available(start(spark, table_path(root, "bot_turns"), f"{base}/log", f"{base}/checkpoint"))
    return read_log(spark, f"{base}/log").select("turn_id", "user_input", F.col("reply"))
