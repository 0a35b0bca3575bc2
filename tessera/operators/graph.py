"""Graph and tree operators as frontier loops and pointer jumping over edge tables.

Every round is a join and an aggregate; lineage is cut with reliable checkpoints, so a long loop
neither grows its plan nor loses work when an executor goes away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import global_row_number
from tessera.session import checkpoint, new_path, persist_table


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge (src, dst), without self loops or repeats."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def directed_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Outgoing and incoming edges and the summed outgoing weight of every node, 0 where there are none.

    ``nodes`` has each ``node`` once, ``edges`` each (``src``, ``dst``) once with its ``weight``.
    """
    one, none = F.lit(1), F.lit(0)
    ends = edges.select(F.col("src").alias("node"), one.alias("o"), none.alias("i"), F.col("weight").alias("w")).union(
        edges.select("dst", none, one, none))
    sums = ends.groupBy("node").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"), F.sum("w").alias("out_weight"))
    return nodes.join(sums, "node", "left").fillna(0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (``a``, ``b``, of one type): ``node`` and ``component``.

    ``component`` is the smallest node reachable. Each round maps a node to the first of itself and its
    neighbours, by value and by hash in turns, and goes on with the edges between the mapped nodes. Stars end
    in one round, chains in logarithmically many. Minima are combined before each shuffle, so a node with very
    many edges is no hot spot. Rows with nulls and self-loops add nothing.
    """
    left = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = persist_table(left, "edges")
    maps = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        rank, own = (F.col("b"), F.col("a")) if len(maps) % 2 == 0 else (F.xxhash64("b", F.lit(len(maps))), F.xxhash64("a", F.lit(len(maps))))
        near = both.groupBy("a").agg(F.min(F.struct(rank.alias("h"), F.col("b").alias("to"))).alias("m"))
        to = F.least("m", F.struct(own.alias("h"), F.col("a").alias("to")))["to"]
        step = persist_table(near.select(F.col("a").alias("node"), to.alias("to")), "contraction")
        maps.append(step)
        moved = left.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        moved = moved.join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
        left = persist_table(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not maps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def through(later: DataFrame, earlier: DataFrame) -> DataFrame:
        ends = later.select(F.col("node").alias("to"), F.col("to").alias("end"))
        return earlier.join(ends, "to", "left").select("node", F.coalesce("end", "to").alias("to"))

    labels = persist_table(reduce(through, reversed(maps)), "labels")
    least = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(least, "to").select("node", "component")


def bfs_levels(edges: DataFrame, root) -> DataFrame:
    """Breadth-first level of every node reachable from ``root`` (the root has level 1).

    A neighbour of one level lies on it, on the one before or on the next, so each round looks at two levels
    only. Every level is written once.
    """
    spark = edges.sparkSession
    und = checkpoint(undirected(edges))
    schema = "node " + dict(und.dtypes)["src"] + ", level int"
    out = new_path(spark, "levels")
    level, before = 1, spark.createDataFrame([], schema)
    frontier = spark.createDataFrame([(root, 1)], schema)
    while not frontier.isEmpty():
        frontier.write.parquet(f"{out}/round={level}")
        frontier = spark.read.schema(schema).parquet(f"{out}/round={level}")
        level += 1
        near = frontier.join(und, frontier["node"] == und["src"]).select(F.col("dst").alias("node")).distinct()
        found = near.join(frontier, "node", "left_anti").join(before, "node", "left_anti").withColumn("level", F.lit(level))
        before, frontier = frontier, checkpoint(found)
    return spark.read.schema(schema).parquet(*[f"{out}/round={k}" for k in range(1, level)])


def tree_paths(nodes: DataFrame) -> DataFrame:
    """Root and root-to-node path ('L'/'R' per step) of every node, by pointer jumping.

    ``nodes`` has (node, parent, side) with side 'L' or 'R'; a node whose parent is absent is a root.
    Each round doubles the distance covered, so depth d needs about log2(d) rounds.
    """
    known = nodes.select(F.col("node").alias("parent")).withColumn("__p", F.lit(True))
    state = checkpoint(nodes.join(known, "parent", "left").select(
        "node",
        F.when(F.col("__p"), F.col("parent")).alias("up"),
        F.when(F.col("__p").isNull(), F.col("node")).alias("root"),
        F.when(F.col("__p"), F.col("side")).otherwise(F.lit("")).alias("path"),
    ))
    while not state.where(F.col("up").isNotNull()).isEmpty():
        t = state.select(F.col("node").alias("up"), F.col("up").alias("t_up"), F.col("root").alias("t_root"), F.col("path").alias("t_path"))
        j = state.join(t, "up", "left")
        moving = F.col("up").isNotNull()
        state = checkpoint(j.select(
            "node",
            F.when(moving & F.col("t_root").isNull(), F.col("t_up")).alias("up"),
            F.when(moving, F.col("t_root")).otherwise(F.col("root")).alias("root"),
            F.when(moving, F.concat(F.col("t_path"), F.col("path"))).otherwise(F.col("path")).alias("path"),
        ))
    return state.select("node", "root", "path")


def tree_orders(nodes: DataFrame) -> DataFrame:
    """Pre-order, in-order and post-order positions of every node within its binary tree (1-based).

    Each order is a sort key built from the path: left and right steps get digits that place a
    node before, between or after its subtrees. Positions come from one global distributed sort
    per order, made relative to the first position of each tree, so one huge tree is still sorted
    in parallel.
    """
    keys = tree_paths(nodes).select(
        "node", "root",
        F.translate("path", "LR", "01").alias("pre_k"),
        F.concat(F.translate("path", "LR", "02"), F.lit("1")).alias("in_k"),
        F.concat(F.translate("path", "LR", "01"), F.lit("2")).alias("post_k"),
    )
    out = checkpoint(keys)
    for k, name in (("pre_k", "pre"), ("in_k", "in_order"), ("post_k", "post")):
        g = global_row_number(out.select("node", "root", k), [F.col("root"), F.col(k)], "__g")
        start = g.groupBy("root").agg(F.min("__g").alias("__s"))
        pos = g.join(start, "root").select("node", (F.col("__g") - F.col("__s") + 1).alias(name))
        out = checkpoint(out.join(pos, "node"))
    return out.select("node", "root", "pre", "in_order", "post")


def topological_layers(edges: DataFrame) -> DataFrame:
    """Kahn's algorithm in rounds: layer r holds the nodes left without incoming edges after r-1
    rounds of removal. Nodes never freed lie on or behind a cycle (layer null, in_cycle true).

    Every node keeps the number of its incoming edges, from which each round takes those of the nodes it frees.
    Only this table is written again; the edges stay as they are.
    """
    spark = edges.sparkSession
    e = checkpoint(edges.select("src", "dst").distinct())
    incoming = e.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("open"))
    nodes = e.select(F.col("src").alias("node")).union(e.select("dst")).distinct()
    waiting = checkpoint(nodes.join(incoming, "node", "left").select("node", F.coalesce("open", F.lit(0)).alias("open")))
    out, layer = new_path(spark, "topological-layers"), 0
    while True:
        layer += 1
        path = f"{out}/round={layer}"
        waiting.where("open = 0").select("node", F.lit(layer).alias("layer")).write.parquet(path)
        free = spark.read.schema(f"node {dict(nodes.dtypes)['node']}, layer int").parquet(path)
        if free.isEmpty():
            break
        freed = e.join(free, e["src"] == free["node"]).groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("n"))
        waiting = checkpoint(waiting.where("open > 0").join(freed, "node", "left").select("node", (F.col("open") - F.coalesce("n", F.lit(0))).alias("open")))
    placed = spark.read.schema(free.schema).parquet(*[f"{out}/round={k}" for k in range(1, layer + 1)])
    stuck = waiting.select("node", F.lit(None).cast("int").alias("layer"))
    return placed.union(stuck).withColumn("in_cycle", F.col("layer").isNull())
