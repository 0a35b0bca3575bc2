"""Exact similarity join of documents on word shingles, with signature trees.

Two documents link when the Jaccard similarity of their sets of distinct shingles reaches a threshold.

1. The space of hashes is cut into more parts than two linked sets of that size can have differences. So
   linked sets agree on all hashes of some parts, even among the fullest ones, which other sets hardly share.
   Sets that share such a part form *groves*; no link leaves one.
2. Each grove's sets are dealt to signature trees of bounded size. The nodes of all levels hold a range of set
   sizes and a bitmap that combines the tokens below them with OR.
3. Every pair of a grove's trees is traversed together from the roots; pairs of nodes whose sizes or bitmaps can't
   give the overlap that the threshold needs are dropped. Sets that remain are compared exactly.

Equal sets are one node of the search, whatever their number.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sketches import Members, unsigned
from tessera.llm.words import mix, runs, shingle_hashes, slices, text_buffers, word_hashes
from tessera.operators.graph import connected_components
from tessera.session import persist_table, ship_package
from tessera.sources.tables import read_table

#: A grove's sets are dealt to trees of about this many hashes, which bounds a task's memory.
TREE_HASHES = 2_000_000
#: Bits of a token bitmap.
BITMAP_BITS = 4096


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text of the column ``text``."""
    raw, offsets = text_buffers(batch.column("text"))
    for first, last in runs(offsets):
        words, _, bounds = word_hashes(raw, offsets[first : last + 1])
        hashes, ends = shingle_hashes(words, bounds, size)
        for i in range(last - first):
            yield first + i, np.unique(hashes[ends[i] : ends[i + 1]])


def _set_id(hashes: np.ndarray) -> int:
    """Equal sets have equal ids."""
    return int(mix(np.array([mix(hashes).sum() + np.uint64(len(hashes))], np.uint64)).view(np.int64)[0])


def _profiles(texts: DataFrame, size: int) -> DataFrame:
    """Per document its number of shingles and an id of the set."""

    def profile(batches):
        for batch in slices(batches):
            counts, ids = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i, s in _sets(batch, size):
                if len(s):
                    counts[i], ids[i] = len(s), _set_id(s)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(counts), pa.array(ids)], ["doc", "n", "set_id"])

    return texts.mapInArrow(profile, "doc long, n long, set_id long")


class _Parts:
    """Cuts sets into parts of the hash space, of which linked sets have one in common."""

    def __init__(self, share: Fraction):
        self.share = share
        # size classes grow by half, or more where the threshold lets sizes differ more
        self.bounds = [1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(max(self.bounds[-1] + 1, -(-self.bounds[-1] * 3 // 2), -(-self.bounds[-1] * share.denominator // share.numerator)))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Keys of some parts; two linked sets share at least one."""
        n, share = len(hashes), self.share
        own = bisect_right(self.bounds, n) - 1
        # the class of a pair's smaller set decides the parts; partners have up to n / share hashes, or are smaller
        keys = [self._heaviest(hashes, own, _most_differences(n, int(n / share), share))]
        if own and -(-n * share.numerator // share.denominator) < self.bounds[own]:
            keys.append(self._heaviest(hashes, own - 1, _most_differences(n, self.bounds[own] - 1, share)))
        return np.concatenate(keys)

    def _heaviest(self, hashes: np.ndarray, k: int, differences: int) -> np.ndarray:
        """Keys of the fullest parts, one more than there can be differences, so that one of them agrees.

        Parts as full as the last of them come too. Then of the two sets' choices, the one that reaches less
        far down lies within the other wherever they agree.
        """
        top = self.bounds[k + 1] - 1
        parts = _most_differences(top, int(top / self.share), self.share) * 5 // 4 + 2
        part = (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(part, minlength=parts)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.zeros(parts, np.uint64)
        sums[part[first]] = np.add.reduceat(mix(hashes), first)
        at = np.flatnonzero(counts >= np.partition(counts, parts - 1 - differences)[parts - 1 - differences])
        return mix(sums[at] + mix(at.astype(np.uint64) * np.uint64(64) + np.uint64(k)))


def _most_differences(a: int, b: int, share: Fraction) -> int:
    """How many hashes only one of two linked sets of up to ``a`` and ``b`` hashes can hold."""
    return (a + b) * (share.denominator - share.numerator) // (share.denominator + share.numerator)


def _groves(texts: DataFrame, size: int, share: Fraction) -> DataFrame:
    """Groups of different sets that agree on a part: ``set_id``, ``grove``."""
    parts = _Parts(share)

    def post(keep=None):
        def rows(batches):
            for batch in slices(batches):
                keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for _, s in _sets(batch, size):
                    if len(s):
                        found = parts.keys(s)
                        found = found if keep is None else found[keep(found)]
                        keys.append(found)
                        ids.append(np.full(len(found), _set_id(s)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["part", "set_id"])

        return texts.select("text").mapInArrow(rows, "part long, set_id long")

    shared = post().groupBy("part").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")).where("a <> z")
    shared = persist_table(shared.select("part", "a"), "shared-parts")
    edges = post(Members(shared, "part", 24)).join(shared, "part").where("a <> set_id").select("a", F.col("set_id").alias("b"))
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("grove"))


class _Tree:
    """Sets in an order that puts similar ones side by side, below levels of nodes with FAN children each.

    A node holds the range of the sizes below it, their token bitmaps combined with OR, and the most hashes that a set
    has beyond one for each of its bits. ``levels`` begins with the nodes right above the sets and ends with the root.
    """

    FAN = 16

    def __init__(self, sets: dict[int, np.ndarray]):
        ids = sorted(sets, key=lambda k: (len(sets[k]).bit_length(), int(sets[k][0]), len(sets[k]), k))
        self.ids = np.array(ids, np.int64)
        self.sets = [sets[k] for k in ids]
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        bits = np.zeros((len(ids), BITMAP_BITS), bool)
        for row, s in zip(bits, self.sets):
            row[(s & np.uint64(BITMAP_BITS - 1)).astype(np.int64)] = True
        self.bits = np.packbits(bits, axis=1).view(np.uint64)
        node = self.bits, self.sizes, self.sizes, self.sizes - bits.sum(axis=1)
        self.levels: list[tuple[np.ndarray, ...]] = []
        while not self.levels or len(node[0]) > 1:
            first = np.arange(0, len(node[0]), self.FAN)
            combine = np.bitwise_or, np.minimum, np.maximum, np.maximum
            node = tuple(how.reduceat(part, first, axis=0) for how, part in zip(combine, node))
            self.levels.append(node)

    def near(self, nodes: np.ndarray, bits: np.ndarray, n: int, share: Fraction) -> np.ndarray:
        """Sets below those of the ``nodes`` that can hold one similar to a set of ``n`` hashes with these token bits."""
        any_, low, high, _ = (part[nodes] for part in self.levels[0])
        # a bit that the node lacks stands for a hash that no set below it has
        most = n - np.bitwise_count(bits & ~any_).sum(axis=1, dtype=np.int64)
        fit = (share.numerator * low <= share.denominator * n) & (share.numerator * n <= share.denominator * high) & (most >= _least(n, low, share))
        at = (nodes[fit, None] * self.FAN + np.arange(self.FAN)).reshape(-1)
        return at[at < len(self.ids)]


def _node_pairs(left: _Tree, right: _Tree, share: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lowest nodes that can hold links, found by going down both trees together.

    Of the hashes that two sets share, each has its bit in both bitmaps. So there are no more of them than common
    bits and the hashes beyond one a bit. A pair of nodes whose sizes or common bits can't give the overlap that the
    threshold asks for is dropped with all that is below it. Within one tree each pair comes once.
    """
    i = j = np.zeros(1, np.int64)
    for k in range(max(len(left.levels), len(right.levels)) - 1, -1, -1):
        kept = []
        for first in range(0, len(i), 4_096):
            a, b = i[first : first + 4_096], j[first : first + 4_096]
            (a_bits, a_low, a_high, a_more), (b_bits, b_low, b_high, b_more) = ([part[at] for part in tree.levels[min(k, len(tree.levels) - 1)]] for tree, at in ((left, a), (right, b)))
            most = np.bitwise_count(a_bits & b_bits).sum(axis=1, dtype=np.int64) + np.minimum(a_more, b_more)
            sizes = (share.numerator * a_low <= share.denominator * b_high) & (share.numerator * b_low <= share.denominator * a_high)
            kept.append(first + np.flatnonzero(sizes & (most >= _least(a_low, b_low, share))))
        i, j = (at[np.concatenate(kept)] for at in (i, j))
        if k:
            # a tree that is lower than the other stays at its root for a while
            wide = [_Tree.FAN if k < len(tree.levels) else 1 for tree in (left, right)]
            i = i[:, None, None] * wide[0] + np.arange(wide[0])[:, None]
            j = j[:, None, None] * wide[1] + np.arange(wide[1])
            i, j = (x.reshape(-1) for x in np.broadcast_arrays(i, j))
            ends = [len(tree.levels[min(k, len(tree.levels)) - 1][0]) for tree in (left, right)]
            real = (i < ends[0]) & (j < ends[1]) & ((i <= j) | (left is not right))
            i, j = i[real], j[real]
    return i, j


def _least(a, b, share: Fraction):
    """The overlap that sets of sizes a and b need: the least i with i / (a + b - i) >= share."""
    return -(-(share.numerator * (a + b)) // (share.numerator + share.denominator))


def _links(left: _Tree, right: _Tree, share: Fraction) -> Iterator[tuple[int, int]]:
    """Links that connect the sets of two trees (or of one) just as all their links do."""
    same = left is right
    shift = 0 if same else len(left.ids)
    root = np.arange(len(left.ids) if same else shift + len(right.ids))
    of, partner = _node_pairs(left, right, share)
    order = np.argsort(of, kind="stable")
    partner, starts = partner[order], np.searchsorted(of[order], np.arange(len(left.levels[0][0]) + 1))
    for i, own in enumerate(left.sets):
        n, bits, node = len(own), left.bits[i], i // _Tree.FAN
        near = right.near(partner[starts[node] : starts[node + 1]], bits, n, share)
        near = near[root[near + shift] != root[i]]
        if not len(near):
            continue
        least = _least(n, right.sizes[near], share)
        most = np.minimum(
            n - np.bitwise_count(bits & ~right.bits[near]).sum(axis=1, dtype=np.int64),
            right.sizes[near] - np.bitwise_count(~bits & right.bits[near]).sum(axis=1, dtype=np.int64),
        )
        for j, need in zip(near[most >= least], least[most >= least]):
            if root[j + shift] != root[i]:
                other = right.sets[j]
                if int((own[np.minimum(np.searchsorted(own, other), n - 1)] == other).sum()) >= need:
                    yield int(left.ids[i]), int(right.ids[j])
                    root[root == root[j + shift]] = root[i]


def _grove_links(texts: DataFrame, members: DataFrame, size: int, share: Fraction) -> DataFrame:
    """Links between different sets, enough to connect what all links connect: ``a``, ``b`` (set ids)."""
    trees = members.groupBy("grove").agg(F.ceil(F.sum("n") / TREE_HASHES).cast("int").alias("trees"))
    wanted = persist_table(members.join(trees, "grove").select("doc", "set_id", "grove", "trees"), "grove-members")
    known = Members(wanted, "doc")

    def load(batches):
        for batch in slices(batches):
            batch = batch.filter(pa.array(known(unsigned(batch.column("doc")))))
            found = [(i, _set_id(s), s.tobytes()) for i, s in _sets(batch, size) if len(s)]
            rows, ids, hashes = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], ["doc", "set_id", "hashes"]
            )

    def compare(table: pa.Table) -> pa.Table:
        trees: dict[int, dict[int, np.ndarray]] = {}
        for tree, k, s in zip(table["tree"].to_pylist(), table["set_id"].to_pylist(), table["hashes"]):
            trees.setdefault(tree, {})[k] = np.frombuffer(s.as_buffer(), np.uint64)
        built = [_Tree(sets) for _, sets in sorted(trees.items())]
        pair = table["i"][0].as_py() != table["j"][0].as_py()
        found = list(_links(built[0], built[-1], share)) if len(built) == 1 + pair else []
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    sets = texts.where("doc IS NOT NULL").mapInArrow(load, "doc long, set_id long, hashes binary").join(wanted, ["doc", "set_id"])
    tree = F.pmod(F.xxhash64("set_id"), F.col("trees")).cast("int")
    dealt = sets.withColumn("tree", tree).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    dealt = dealt.select("grove", F.least("tree", "other").alias("i"), F.greatest("tree", "other").alias("j"), "tree", "set_id", "hashes")
    return dealt.groupBy("grove", "i", "j").applyInArrow(compare, "a long, b long")


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle similarity: ``doc_id``, ``n_shingles``, ``component_id``.

    Documents link when 100 * intersection >= ``percent`` * union of their sets of distinct ``size``-word
    shingles (a text with fewer words is one shingle). ``component_id`` is the smallest id reachable by
    links. Null, empty and blank texts have no shingles and stand alone. Repeated rows come back as often
    as they came. Documents without an id link with equal texts only. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    share = Fraction(percent, 100)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    profiles = persist_table(_profiles(texts, size), "profiles")
    sets = profiles.where("n > 0").groupBy("set_id").agg(F.min("doc").alias("doc"), F.min("n").alias("n"), F.count("*").alias("copies"))
    sets = persist_table(sets, "sets")
    groves = _groves(texts, size, share)
    found = connected_components(_grove_links(texts, groves.join(sets, "set_id"), size, share))
    joined = found.join(sets, found["node"] == sets["set_id"]).select("set_id", "component", "doc")
    least = joined.groupBy("component").agg(F.min("doc").alias("component_id"))
    classes = joined.join(least, "component").select("set_id", "component_id")
    alone = sets.where("copies > 1").join(classes, "set_id", "left_anti").select("set_id", F.col("doc").alias("component_id"))
    classes = persist_table(classes.union(alone), "classes")
    out = profiles.where("n > 0").join(classes, "set_id", "left").select("doc", "n", "component_id").union(profiles.where("n = 0").select("doc", "n", F.lit(None).cast("long")))
    return out.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))


def document_shingle_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of copies and near copies: four-word shingles, similarity of 0.85."""
    return similar_classes(read_table(spark, root, "documents"), size=4, percent=85)
