"""Ordered replay of per-key event logs whose outcome depends on the state so far.

A refused withdrawal changes nothing, so a balance is not a window sum. Such rules are replayed in order. Rows are hash-partitioned by key
and sorted by (key, order) on the executors; ``mapInPandas`` then streams each partition's Arrow
batches through the rule, carrying only the current key's state from one batch to the next. Memory
stays bounded by the batch size even when one key holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

ZERO = Decimal("0.00")


def sorted_by_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    ship_package(df.sparkSession)
    return df.repartition(key).sortWithinPartitions(key, *order)


def ledger_step(balance: Decimal, opened: bool, kind: str, amount) -> tuple[bool, Decimal, bool]:
    """Apply one operation: returns (applied, new balance, opened)."""
    kind = (kind or "").strip().lower()
    if amount is None or (isinstance(amount, float) and amount != amount):
        return False, balance, opened
    amount = Decimal(amount)
    if amount < 0:
        return False, balance, opened
    if kind == "open":
        if opened:
            return False, balance, opened
        return True, balance + amount, True
    if kind == "deposit":
        return True, balance + amount, opened
    if kind == "withdraw":
        if balance < amount:
            return False, balance, opened
        return True, balance - amount, opened
    return False, balance, opened


def _ledger_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, balance, opened = None, ZERO, False
    for pdf in batches:
        out_applied, out_balance = [], []
        for acct, kind, amount in zip(pdf["account_no"], pdf["kind"], pdf["amount"]):
            if acct != current:
                current, balance, opened = acct, ZERO, False
            applied, balance, opened = ledger_step(balance, opened, kind, amount)
            out_applied.append(applied)
            out_balance.append(balance)
        yield pd.DataFrame({
            "op_id": pdf["op_id"], "account_no": pdf["account_no"],
            "applied": out_applied, "balance_after": out_balance,
        })


def replay_ledger(ops: DataFrame) -> DataFrame:
    """Outcome and resulting balance of every distinct operation, replayed per account in op_id order."""
    distinct = ops.dropDuplicates(["op_id"]).select("op_id", "account_no", "kind", "amount")
    ordered = sorted_by_key(distinct, "account_no", ["op_id"])
    return ordered.mapInPandas(_ledger_batches, "op_id bigint, account_no bigint, applied boolean, balance_after decimal(18,2)")
