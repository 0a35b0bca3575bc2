"""Ordered replays (ledger, address book) against straightforward Python replays, and their streams."""

import glob
import os
import random
import shutil
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import replay
from tessera.plans import accounts, contacts
from tessera.sources.tables import read_table


def _python_ledger(rows):
    out, state = {}, {}
    for op_id, acct, kind, amount in sorted({r[0]: r for r in rows}.values()):
        bal, opened = state.get(acct, (Decimal("0.00"), False))
        ok, bal, opened = replay.ledger_step(bal, opened, kind, amount)
        state[acct] = (bal, opened)
        out[op_id] = (acct, ok, bal)
    return out


def test_ledger_golden(spark):
    ops = spark.createDataFrame(
        [(1, 7, "open", Decimal("1000.00")), (2, 7, " Deposit", Decimal("1000.00")), (3, 7, "withdraw", Decimal("500.00")),
         (4, 7, "withdraw", Decimal("5000.00")), (5, 7, "open", Decimal("1.00")), (6, 7, "transfer", Decimal("1.00")),
         (7, 7, "deposit", None), (8, 7, "deposit", Decimal("-3.00")), (9, 7, "withdraw", Decimal("1500.00"))],
        "op_id long, account_no long, kind string, amount decimal(12,2)")
    got = {r["op_id"]: (r["applied"], r["balance_after"]) for r in replay.replay_ledger(ops).collect()}
    assert got[2] == (True, Decimal("2000.00")) and got[3] == (True, Decimal("1500.00"))
    assert got[4] == (False, Decimal("1500.00")) and got[5][0] is False and got[6][0] is False
    assert got[7][0] is False and got[8][0] is False and got[9] == (True, Decimal("0.00"))


def test_ledger_matches_python_replay_on_odd_rows(spark, odd):
    ops = read_table(spark, odd, "account_ops")
    want = _python_ledger([(r["op_id"], r["account_no"], r["kind"], r["amount"]) for r in ops.collect()])
    got = {r["op_id"]: (r["account_no"], r["applied"], r["balance_after"]) for r in accounts.ledger_replay(spark, odd).collect()}
    assert got == want


def _python_book(edits):
    book = {}
    for e in sorted(edits, key=lambda r: r["edit_id"]):
        a, n, v = e["action"], e["name"], e["value"]
        if a == "add":
            d = e["details"] or {}
            book[n] = {"address": d["address"] if d else None, "email": d["email"] if d else None,
                       "phone": d["phone"] if d else None, "last": e["edit_id"]}
        elif a in ("modify_address", "modify_email", "modify_phone") and n in book:
            book[n][a.split("_", 1)[1]] = v
            book[n]["last"] = e["edit_id"]
        elif a == "modify_name" and n in book and v is not None:
            moved = book.pop(n)
            moved["last"] = e["edit_id"]
            book[v] = moved
        elif a == "delete":
            book.pop(n, None)
    return {n: (c["address"], c["email"], c["phone"], c["last"]) for n, c in book.items()}


def test_contact_book_matches_python_replay(spark, odd, sf):
    for root in (odd, sf):
        edits = read_table(spark, root, "contact_edits").collect()
        got = {r["name"]: (r["address"], r["email"], r["phone"], r["last_edit_id"])
               for r in contacts.contact_book_snapshot(spark, root).collect()}
        assert got == _python_book(edits)


def _python_history(edits):
    """Replay edit by edit and note when each version of a contact begins and ends."""
    book, versions = {}, {}

    def end(name, e):
        if name in book:
            versions[book.pop(name)][0] = e["edit_id"], e["edited_at"]

    def begin(name, e, fields):
        end(name, e)
        versions[e["edit_id"]] = [(None, None), e["edited_at"], name, fields]
        book[name] = e["edit_id"]

    for e in sorted(edits, key=lambda r: r["edit_id"]):
        action, name, value = e["action"], e["name"], e["value"]
        fields = dict(versions[book[name]][3]) if name in book else None
        if action == "add":
            begin(name, e, {f: e["details"] and e["details"][f] for f in ("address", "email", "phone")})
        elif action == "delete":
            end(name, e)
        elif fields and action in ("modify_address", "modify_email", "modify_phone"):
            begin(name, e, fields | {action.split("_")[1]: value})
        elif fields and action == "modify_name" and value is not None:
            end(name, e)
            begin(value, e, fields)
    return sorted(((k, to[0], since, to[1], name, *fields.values()) for k, (to, since, name, fields) in versions.items()), key=lambda r: r[0])


def _edits(spark, seed, size, names, renames):
    """A made-up log over few names, so that renames meet names in use, free names and each other."""
    rng = random.Random(seed)
    rows = []
    for k in range(size):
        action = "modify_name" if rng.random() < renames else rng.choice(["add", "delete", "modify_email", "modify_phone", "modify_address", "call"])
        value = rng.choice([*names, None]) if action == "modify_name" else rng.choice(["x", "", None, str(k)])
        details = (f"s{k}", None, f"p{k}") if action == "add" and k % 5 else None
        rows.append((k, datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=rng.randrange(900)), action, rng.choice(names), value, details))
    return spark.createDataFrame(rows, "edit_id long, edited_at timestamp, action string, name string, value string, details struct<address: string, email: string, phone: string>")


@pytest.mark.parametrize("seed, size, names, renames", [(1, 900, "abcdefgh", 0.8), (2, 600, "ab", 0.5), (3, 900, "abcdefghijklmnopqrstuvwxyz", 0.95), (4, 0, "a", 0)])
def test_history_of_entangled_renames(spark, tmp_path, seed, size, names, renames):
    edits = _edits(spark, seed, size, names, renames)
    edits.write.parquet(f"{tmp_path}/contact_edits.parquet")
    assert sorted(map(tuple, contacts.contact_history(spark, str(tmp_path)).collect())) == _python_history(edits.collect())


def test_history_gives_the_snapshot(spark, odd):
    edits = read_table(spark, odd, "contact_edits").collect()
    history = contacts.contact_history(spark, odd)
    assert sorted(map(tuple, history.collect()), key=repr) == sorted(_python_history(edits), key=repr)
    now = history.where("to_edit_id IS NULL").selectExpr("name", "address", "email", "phone", "from_edit_id")
    assert sorted(map(tuple, now.collect()), key=repr) == sorted(map(tuple, contacts.contact_book_snapshot(spark, odd).collect()), key=repr)


def test_a_snapshot_continues_an_earlier_one(spark):
    edits = _edits(spark, 5, 400, "abcdef", 0.5)
    first = contacts.apply_changes(edits.where("edit_id < 200"))
    got = contacts.apply_changes(edits.where("edit_id >= 200"), first)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, contacts.apply_changes(edits).collect()), key=repr)


def test_contact_cards_formatting(spark):
    # made-up contact for the test
    snap = spark.createDataFrame([("  ana-maria   o'neil ", "Ana.M@Example.ORG")], "name string, email string")
    r = contacts.cards(snap).first()
    assert r["display_name"] == "Ana-Maria O'Neil" and r["initials"] == "AO"
    assert r["email_user"] == "Ana.M" and r["provider"] == "example.org"


def _split_into_files(df, key, folder, parts):
    """Write a table as several single Parquet files in key order, one per future micro-batch."""
    n = df.count()
    w = df.withColumn("__part", F.floor((F.row_number().over(Window.orderBy(key)) - 1) * parts / n))
    for p in range(parts):
        w.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{p:03d}")
        (single,) = glob.glob(f"{folder}/tmp-{p:03d}/*.parquet")
        shutil.copyfile(single, f"{folder}/part-{p:03d}.parquet")


def _release(staged, src, p):
    """Drop part p into the stream source; modification times keep the parts in order."""
    target = f"{src}/part-{p:03d}.parquet"
    shutil.copyfile(f"{staged}/part-{p:03d}.parquet", target)
    os.utime(target, (1_700_000_000 + 60 * p, 1_700_000_000 + 60 * p))
