"""Bank account operations: ordered replay with refused overdrafts, record lows and capped deposits.

``account_ops`` arrives in ``op_id`` order; late rows apply when they arrive (op_id order, not
op_ts). Kinds are compared trimmed and lower-cased; amounts are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators import ordered, replay
from tessera.sources.tables import read_table


def ledger_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct operation with whether it applied and the balance after it."""
    return replay.replay_ledger(read_table(spark, root, "account_ops"))


def record_lows(spark: SparkSession, root: str) -> DataFrame:
    """Operations at which the account's balance reached a new or equal running low."""
    led = ledger_replay(spark, root)
    lows = ordered.running_min_records(led, ["account_no"], [F.col("op_id")], "balance_after")
    return lows.select("op_id", "account_no", "balance_after")


def deposits_within_cap(spark: SparkSession, root: str, cap: str = "10000.00") -> DataFrame:
    """Per account, the leading applied deposits whose running total stays within the cap."""
    ops = read_table(spark, root, "account_ops").dropDuplicates(["op_id"])
    led = ledger_replay(spark, root).where("applied").select("op_id")
    deposits = ops.join(led, "op_id", "left_semi").where(F.lower(F.trim("kind")) == "deposit").select("op_id", "account_no", "amount")
    kept = ordered.within_budget(deposits, ["account_no"], [F.col("op_id")], "amount", F.lit(cap).cast("decimal(18,2)"))
    return kept.select("op_id", "account_no", "amount", F.col("running_total").cast("decimal(18,2)"))


def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Opening and closing balance of each account and month, and how many operations applied or were refused.

    The replay decides what applies; an operation counts in the month of its own date, however late it came.
    """
    ops = read_table(spark, root, "account_ops").dropDuplicates(["op_id"]).select("op_id", "kind", "amount", F.trunc("op_ts", "month").alias("month"))
    done = ledger_replay(spark, root).select("op_id", "account_no", "applied").join(ops, "op_id")
    signed = F.when(F.lower(F.trim("kind")) == "withdraw", -F.col("amount")).otherwise(F.col("amount"))
    months = done.groupBy("account_no", "month").agg(
        F.coalesce(F.sum(F.when(F.col("applied"), signed)), F.lit(0)).cast("decimal(18,2)").alias("change"),
        F.count_if("applied").alias("applied"), F.count_if(~F.col("applied")).alias("refused"))
    closing = F.sum("change").over(Window.partitionBy("account_no").orderBy("month")).cast("decimal(18,2)")
    return months.withColumn("closing_balance", closing).select(
        "account_no", "month", (F.col("closing_balance") - F.col("change")).cast("decimal(18,2)").alias("opening_balance"), "closing_balance", "applied", "refused")
