"""The live poll tally: ballots arrive as a stream and each registered voter's first valid ballot
is appended to a durable vote log.

A stream-static join keeps ballots of registered names; per-voter checkpointed state remembers
whether the voter has voted and the last ballot_id seen, so redelivered ballots and restarts never
count twice. The tally is a second, batch query over the vote log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.plans.poll import OPTIONS, options_table
from tessera.session import new_path, ship_package
from tessera.sources.tables import read_table
from tessera.streaming.source import run_available, table_path, table_stream

VOTE_SCHEMA = "ballot_id long, username string, choice string"
STATE_SCHEMA = "voted boolean, last_ballot long"


def _vote(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    (user,) = key
    voted, last = state.get if state.exists else (False, -1)
    batch = pd.concat(list(pdfs), ignore_index=True).sort_values("ballot_id").drop_duplicates("ballot_id")
    out = []
    for bid, choice in zip(batch["ballot_id"], batch["choice"]):
        if bid <= last:
            continue
        last = int(bid)
        if not voted and choice in OPTIONS:
            voted = True
            out.append((int(bid), user, choice))
    state.update((bool(voted), int(last)))
    yield pd.DataFrame(out, columns=["ballot_id", "username", "choice"])


def counted_votes(ballots: DataFrame, signups: DataFrame) -> DataFrame:
    """Stream of counted votes from a ballot stream and the static sign-up table."""
    ship_package(ballots.sparkSession)
    registered = signups.select("username").distinct()
    b = ballots.join(registered, "username").select("ballot_id", "username", "choice")
    return b.groupBy("username").applyInPandasWithState(_vote, VOTE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def tally_from_log(log: DataFrame) -> DataFrame:
    votes = log.groupBy("choice").agg(F.count(F.lit(1)).alias("votes"))
    return options_table(log.sparkSession).join(votes, "choice", "left").select(
        "option", F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"))


def start(spark: SparkSession, ballots_source: str, signups: DataFrame, output: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    ballots = table_stream(spark, ballots_source, max_files_per_trigger)
    return (counted_votes(ballots, signups).writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())


def live_ballot_tally(spark: SparkSession, root: str) -> DataFrame:
    """Run the vote stream over the ballots table and tally the vote log."""
    base = new_path(spark, "live-tally")
    run_available(start(spark, table_path(root, "ballots"), read_table(spark, root, "voter_signups"), f"{base}/votes", f"{base}/checkpoint"))
    return tally_from_log(spark.read.parquet(f"{base}/votes"))
