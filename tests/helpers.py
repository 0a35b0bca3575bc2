"""Comparison helpers shared by the tests."""

import math
import os

import duckdb

TABLES = ["water_samples", "films", "film_credits", "viewers", "ratings", "voter_signups", "ballots", "chat_frames",
          "bot_turns", "comments", "account_ops", "contact_edits", "documents", "pages", "embeddings", "events", "customer"]


def duck(root: str):
    """A DuckDB connection with the tables of ``root`` loaded as tables (not views over Parquet)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = f"{root}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "quantize"):
        return float(v)
    return v


def rows_of(df):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
