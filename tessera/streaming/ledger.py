"""Account balances maintained from the stream of operations, refusing overdrafts.

Operations are grouped by account into checkpointed state (balance, whether the account was
opened, counts and the last applied op_id). A row whose op_id is not above the last one seen is a
redelivery and is skipped, so restarts and repeats never apply an operation twice. The source must
deliver operations in op_id order (a file source takes files in modification-time order). Each batch
appends the changed balances to a durable log; the current balances are the latest row per account.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.operators.replay import ledger_step
from tessera.session import new_path, ship_package
from tessera.streaming.source import run_available, table_path, table_stream

OUT_SCHEMA = "account_no long, balance decimal(18,2), applied long, refused long, last_op long"
STATE_SCHEMA = "balance string, opened boolean, applied long, refused long, last_op long"


def _update(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    (acct,) = key
    if state.exists:
        bal, opened, applied, refused, last = state.get
        balance = Decimal(bal)
    else:
        balance, opened, applied, refused, last = Decimal("0.00"), False, 0, 0, -1
    batch = pd.concat(list(pdfs), ignore_index=True).sort_values("op_id").drop_duplicates("op_id")
    for op_id, kind, amount in zip(batch["op_id"], batch["kind"], batch["amount"]):
        if op_id <= last:
            continue
        ok, balance, opened = ledger_step(balance, opened, kind, amount)
        applied, refused, last = applied + int(ok), refused + int(not ok), int(op_id)
    state.update((str(balance), bool(opened), int(applied), int(refused), int(last)))
    yield pd.DataFrame({"account_no": [acct], "balance": [balance], "applied": [applied], "refused": [refused], "last_op": [last]})


def balances_stream(ops: DataFrame) -> DataFrame:
    """Changed balances per micro-batch (append mode) from a stream of account operations."""
    ship_package(ops.sparkSession)
    return ops.select("op_id", "account_no", "kind", "amount").groupBy("account_no").applyInPandasWithState(
        _update, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def current_balances(log: DataFrame) -> DataFrame:
    """Latest balance of every account from the change log."""
    latest = log.groupBy("account_no").agg(F.max_by(F.struct("balance", "applied", "refused"), "last_op").alias("x"))
    return latest.select("account_no", "x.balance", "x.applied", "x.refused")


def start(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None):
    ops = table_stream(spark, source, max_files_per_trigger)
    return (balances_stream(ops).writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())


def account_balances_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the balance stream over the operations table and return the final balances."""
    base = new_path(spark, "balances-stream")
    run_available(start(spark, table_path(root, "account_ops"), f"{base}/log", f"{base}/checkpoint"))
    return current_balances(spark.read.parquet(f"{base}/log"))
