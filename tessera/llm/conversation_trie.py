"""The trie of conversation beginnings: which conversations start alike, and what sharing these turns would save.

A node stands for a sequence of first turns, and for all conversations that start with it. Nodes are told apart by
128-bit marks of their turns, so texts are read once and never moved.

Subtree totals come from parallel tree contraction. Rounds alternate between raking and compressing: a leaf hands its
total to its parent and goes; in a chain of nodes with one child, every node that comes before both neighbours in a
random order goes, and its parent takes the child over. So a very long conversation needs few rounds, just as a node
with very many children does. Then the rounds are undone, last one first, which gives the nodes of the chains their
totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import running_totals
from tessera.session import new_path, persist_table, ship_package


def turn_marks(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """A narrow row for each turn: ``conv_id``, ``turn``, ``tie``, two marks ``a`` and ``b``, and ``size`` in code points.

    Null roles and texts count as empty. ``tie`` orders turns of equal number by role and the beginning of the text.
    Turns without a conversation are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    return turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.struct(role, F.substring(text, 1, 40)).alias("tie"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"), F.char_length(text).cast("long").alias("size"))


def _members(marks: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and number of first turns: the marks of those turns and of one turn less."""
    order = ["turn", "tie", "a", "b"]
    placed = running_totals(marks.select("conv_id", *order, "size"), ["conv_id"], order, {"depth": ("sum", F.lit(1))})
    own = placed.select("conv_id", "depth", "size", F.xxhash64("depth", "a", "b").alias("x"), F.xxhash64("b", "depth", "a").alias("y"))
    own = running_totals(own, ["conv_id"], ["depth"], {"a": ("bit_xor", "x"), "b": ("bit_xor", "y")})
    own = own.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "size")
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    return own.union(conversations.select("conv_id", zero, zero, zero, none, none, zero))


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversation ids of every node (``a``, ``b``).

    Ids are joined to pieces in parallel. Only the pieces of one node are read in order, one at a time.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in ("a", "b"))
            starts = np.flatnonzero(np.concatenate([[len(a) > 0], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
            ids = pa.ListArray.from_arrays(pa.array([*starts, len(a)], pa.int32()), batch.column("conv_id").cast(pa.string()))
            firsts = [batch.column(c).take(pa.array(starts)) for c in ("a", "b", "conv_id")]
            yield pa.RecordBatch.from_arrays([*firsts, pc.binary_join(ids, ",")], ["a", "b", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            out = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256(ids.encode())
            yield _batch(out)
        yield _batch([(*node, digest.hexdigest())] if node else [])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        a, b, text = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], ["a", "b", "ends_sha256"])

    order = ["a", "b", "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pieces, "a long, b long, first long, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digests, "a long, b long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node, the node included, by tree contraction.

    ``nodes`` has an id of two numbers (``a``, ``b``), that of the parent (``up_a``, ``up_b``; null at a root) and the
    values. Returns ``a``, ``b`` and the sums.
    """
    spark, ids = nodes.sparkSession, ["a", "b"]
    # A node keeps the number of its children and the exclusive or of their ids: with one child left, that is its id.
    children = nodes.where("up_a IS NOT NULL").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("open"), F.bit_xor("a").alias("kid_a"), F.bit_xor("b").alias("kid_b"))
    # `above` holds what compressed nodes between this one and its parent have handed on.
    live = nodes.join(children, ids, "left").fillna(0, ["open", "kid_a", "kid_b"]).select(*ids, "up_a", "up_b", "open", "kid_a", "kid_b", *values, *[F.lit(0).cast("long").alias(f"above_{v}") for v in values])
    live = persist_table(live, "trie-live")
    out, rounds = new_path(spark, "trie-totals"), []
    totals = nodes.select(*ids, *[F.col(v).cast("long").alias(v) for v in values]).schema

    def order(a: Column | str, b: Column | str) -> Column:
        return F.coalesce(F.xxhash64(F.lit(len(rounds)), a, b), F.lit(0).cast("long"))

    while not live.isEmpty():
        leaves = live.where("open = 0")
        leaves.select(*ids, *values).write.parquet(f"{out}/raked={len(rounds)}")
        given = leaves.where("up_a IS NOT NULL").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
            F.count("*").alias("n"), F.bit_xor("a").alias("x_a"), F.bit_xor("b").alias("x_b"), *[F.sum(F.col(v) + F.col(f"above_{v}")).alias(f"more_{v}") for v in values])
        rest = live.where("open > 0").join(given, ids, "left").fillna(0, ["n", "x_a", "x_b", *[f"more_{v}" for v in values]])
        rest = persist_table(rest.select(
            *ids, "up_a", "up_b", (F.col("open") - F.col("n")).alias("open"), F.col("kid_a").bitwiseXOR(F.col("x_a")).alias("kid_a"), F.col("kid_b").bitwiseXOR(F.col("x_b")).alias("kid_b"),
            *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values], *[f"above_{v}" for v in values]), "trie-raked")
        mine = order("a", "b")
        goes = (F.col("open") == 1) & F.col("up_a").isNotNull() & (mine > order("kid_a", "kid_b")) & (mine > order("up_a", "up_b"))
        chain = rest.where(goes)
        # The only child of a node that goes hears of its new parent, and the parent of its new child.
        absent = F.lit(None).cast("long")
        news = chain.select(F.col("kid_a").alias("a"), F.col("kid_b").alias("b"), F.col("up_a").alias("new_a"), F.col("up_b").alias("new_b"), F.col("a").alias("old_a"), F.col("b").alias("old_b"),
                            F.lit(0).cast("long").alias("x_a"), F.lit(0).cast("long").alias("x_b"), *[(F.col(v) + F.col(f"above_{v}")).alias(f"more_{v}") for v in values], *[F.col(v).alias(f"own_{v}") for v in values])
        news = news.union(chain.select("up_a", "up_b", absent, absent, absent, absent, F.col("a").bitwiseXOR(F.col("kid_a")), F.col("b").bitwiseXOR(F.col("kid_b")), *[F.lit(0).cast("long") for _ in range(2 * len(values))]))
        news = news.groupBy(*ids).agg(*[F.max(c).alias(c) for c in ("new_a", "new_b", "old_a", "old_b")], F.bit_xor("x_a").alias("x_a"), F.bit_xor("x_b").alias("x_b"),
                                      *[F.sum(f"{k}_{v}").alias(f"{k}_{v}") for k in ("more", "own") for v in values])
        told = persist_table(rest.where(~goes).join(news, ids, "left").fillna(0, ["x_a", "x_b", *[f"{k}_{v}" for k in ("more", "own") for v in values]]), "trie-compressed")
        # A node that went has its own sum, that of the compressed nodes down to its child, and that of the child.
        rounds.append(told.where("old_a IS NOT NULL").select(F.col("old_a").alias("a"), F.col("old_b").alias("b"), F.col("a").alias("kid_a"), F.col("b").alias("kid_b"), *[(F.col(f"own_{v}") + F.col(f"above_{v}")).alias(f"own_{v}") for v in values]))
        live = told.select(*ids, F.coalesce("new_a", "up_a").alias("up_a"), F.coalesce("new_b", "up_b").alias("up_b"), "open", F.col("kid_a").bitwiseXOR(F.col("x_a")).alias("kid_a"), F.col("kid_b").bitwiseXOR(F.col("x_b")).alias("kid_b"),
                           *values, *[(F.col(f"above_{v}") + F.col(f"more_{v}")).alias(f"above_{v}") for v in values])
    paths: list[str] = []
    for k in reversed(range(len(rounds))):
        if paths:  # nodes compressed in this round hang above nodes that went later
            later = spark.read.schema(totals).parquet(*paths).select(F.col("a").alias("kid_a"), F.col("b").alias("kid_b"), *values)
            undone = rounds[k].join(later, ["kid_a", "kid_b"]).select(*ids, *[(F.col(v) + F.col(f"own_{v}")).alias(v) for v in values])
            undone.write.parquet(f"{out}/expanded={k}")
            paths.append(f"{out}/expanded={k}")
        paths.append(f"{out}/raked={k}")
    return spark.read.schema(totals).parquet(*paths) if paths else spark.createDataFrame([], totals)


def prefix_trie(marks: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of turns (see :func:`turn_marks`), the textless root included.

    ``conversations`` lists every ``conv_id``; those without turns belong to the root only. Turns are ordered by
    ``turn`` (null first) and ``tie``; repeated rows are turns of their own. Without conversations there are no nodes.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start with the node's turns, ``depth`` the number
    of these turns, and ``parent_conv_id`` the ``conv_id`` of the node with one turn less. ``n_leaves`` and
    ``saved_tokens`` are totals of the subtree: nodes without children, and code points of each node's last text
    times its conversations but one. ``ends_sha256`` is the hash of the ascending, comma-joined ids of the
    conversations that end at the node.
    """
    ship_package(marks.sparkSession)
    every = marks.select("conv_id") if conversations is None else conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).union(marks.select("conv_id"))
    members = persist_table(_members(marks, every.distinct()), "trie-members")
    last = members.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.a", "end.b")
    nodes = members.groupBy("a", "b").agg(F.min("depth").alias("depth"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("size").alias("size"))
    kids = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = persist_table(nodes.join(kids, ["a", "b"], "left").fillna(0, ["n_children"]), "trie-nodes")
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")
    totals = subtree_totals(nodes.select("a", "b", "up_a", "up_b", leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    parents = nodes.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(totals, ["a", "b"]).join(_hashed_ids(last), ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
