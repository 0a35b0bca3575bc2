"""Documents that hold benchmark passages, also reworded ones, found by latent semantic retrieval.

1. All documents give the weights (TF-IDF) of the terms that occur in the benchmark.
2. A randomised singular value decomposition, summed over the passages of all documents and over all benchmark
   items, gives a latent space in which terms used together lie close.
3. Every document is searched whole, in overlapping passages, for items with a high cosine in that space.
4. Candidates go where too few of the item's words stand around the passage. The others count if the longest common subsequence of words covers most of the item, or half of it and
   the item's answer stands there as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import TERMS, runs, slices, text_buffers, word_hashes
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: Items searched for in one pass over the documents, which bounds what is broadcast.
BLOCK_ITEMS = 256
#: Parts that the sums over all passages are added up in, so that no task adds up all of them.
SUM_PARTS = 16
#: The most frequent terms, which are multiplied as columns of a matrix; the others are added up one by one.
COMMON_TERMS = 256
#: A passage is two steps of so many words long; the next begins a step later.
STEP = 20
#: Range of a term's weight. Within it, the words that are left of a changed passage count for something, however
#: many documents hold them and however rare those are that it lost.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 2.0
#: Cosine of a candidate, and the share of the lightest item's squared weight that a passage must carry.
MIN_COSINE, MIN_WEIGHT = 0.35, 0.2
#: Share of an item's words in common order that counts alone, and with the answer.
COPIED, REWORDED = 0.8, 0.5


def _terms(texts: list[str | None]) -> list[np.ndarray]:
    raw, offsets = text_buffers(pc.utf8_lower(pa.array(texts, pa.large_string())))
    hashes, _, bounds = word_hashes(raw, offsets, TERMS)
    return [hashes[a:b] for a, b in zip(bounds, bounds[1:])]


def _answer(text: str | None) -> str:
    """The last sentence of an item that has no answer of its own."""
    sentences = [s for s in (text or "").replace("?", ".").replace("!", ".").split(".") if s.strip()]
    return sentences[-1] if sentences else ""


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a machine word of ``a`` at a time."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    open_places = every
    for x in b.tolist():
        hit = open_places & places.get(x, 0)
        open_places = ((open_places + hit) | (open_places - hit)) & every
    return len(a) - open_places.bit_count()


def _sums(table: np.ndarray, numbers: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Sums of the rows ``numbers`` of a table by group; ``group`` ascends."""
    out = np.zeros((groups, table.shape[1]), table.dtype)
    if len(group):
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        counts = np.diff(np.concatenate([first, [len(group)]]))
        first = first[np.argsort(-counts, kind="stable")]
        left = np.cumsum(np.bincount(counts)[::-1])[::-1]  # groups of at least so many rows
        sums = table[numbers[first]]
        for k in range(1, len(left) - 1):
            sums[: left[k + 1]] += table[numbers[first[: left[k + 1]] + k]]
        out[group[first]] = sums
    return out


class _Items:
    """A block of benchmark items: their words, vocabulary and, once fitted, their places in the latent space."""

    def __init__(self, rows: list[tuple[int, str, str | None]]):
        self.words = _terms([text for _, text, _ in rows])
        self.answers = _terms([answer or _answer(text) for _, text, answer in rows])
        keep = [i for i, w in enumerate(self.words) if len(w)]
        self.ids = [rows[i][0] for i in keep]
        self.words, self.answers = [self.words[i] for i in keep], [self.answers[i] for i in keep]
        self.sorted_words = [np.unique(w) for w in self.words]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.words]))
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self.vocabulary >> np.uint64(48)] = True
        self.sizes = np.array([len(w) for w in self.words])
        #: Steps that an item can touch, wherever it begins in the first.
        self.spans = -(-self.sizes // STEP) + 1
        self._count_words()
        self._index_answers()

    def _count_words(self) -> None:
        """A row for the first, second, ... occurrence of each term: the items that hold it as often."""
        size = len(self.vocabulary)
        counts = np.zeros((size, len(self.words)), np.int64)
        for i, words in enumerate(self.words):
            counts[:, i] = np.bincount(self.known(words)[1], minlength=size)
        self.depth = counts.max(axis=1, initial=0)
        self.rows_before = np.cumsum(self.depth) - self.depth
        nth = np.arange(self.depth.sum()) - np.repeat(self.rows_before, self.depth)
        self.holders = (np.repeat(counts, self.depth, axis=0) > nth[:, None]).astype(np.uint8)

    def _index_answers(self) -> None:
        """The first two words of all answers, ordered by the first."""
        some = sorted((int(a[0]), int(a[1]) if len(a) > 1 else 0, len(a) > 1, i) for i, a in enumerate(self.answers) if len(a))
        self.openings = [np.array(c, t) for c, t in zip(zip(*some), (np.uint64, np.uint64, bool, np.int64))] if some else None

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that the vocabulary has, and their numbers in it."""
        at = np.flatnonzero(self._maybe[hashes >> np.uint64(48)])
        number = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        same = self.vocabulary[number] == hashes[at]
        return at[same], number[same]

    def weigh(self, documents: np.ndarray, total: int) -> None:
        self.common = np.argsort(-documents, kind="stable")[:COMMON_TERMS]
        self.weights = np.clip(np.log((total + 2) / (documents + 1)), LEAST_WEIGHT, MOST_WEIGHT).astype(np.float32)
        self.least = min(float((self.weights[self.known(w)[1]] ** 2).sum()) for w in self.words)

    def embed(self, basis: np.ndarray, numbers: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
        """Weighted sums of the basis rows of words by group; ``group`` ascends."""
        return _sums(basis * self.weights[:, None], numbers, group, groups)

    def rows(self, basis: np.ndarray) -> np.ndarray:
        """All items in the space of ``basis``."""
        numbers = [self.known(w)[1] for w in self.words]
        return self.embed(basis, np.concatenate(numbers), np.repeat(np.arange(len(numbers)), [len(n) for n in numbers]), len(numbers))


    def held(self, hashes: np.ndarray, bounds: np.ndarray, numbers: np.ndarray, step: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(step, item) wherever an item that begins in the step can have enough words in common with the text.

        The words in common order are at most those held, so no item that stands within its own length is missed.
        """
        steps, size = int(ends[-1]), len(self.vocabulary)
        key = step * size + numbers
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) > 0])) if len(key) else order
        nth = np.empty(len(key), np.int64)
        nth[order] = np.arange(len(key)) - np.repeat(first, np.diff(np.concatenate([first, [len(key)]])))
        use = nth < self.depth[numbers]
        counts = _sums(self.holders, self.rows_before[numbers[use]] + nth[use], step[use], steps)
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        total = counts.astype(np.uint16)
        for k in range(1, min(int(self.spans.max()), steps)):
            total[:-k] += counts[k:] * ((text[k:] == text[:-k])[:, None] & (self.spans > k))
        at, item = np.nonzero(total >= np.ceil(REWORDED * self.sizes).astype(np.uint16))
        answered = np.zeros((steps, len(self.words)), bool)
        if self.openings:
            one, two, longer, owner = self.openings
            low = np.searchsorted(one, hashes)
            hit = np.flatnonzero(one[np.minimum(low, len(one) - 1)] == hashes)
            many = np.searchsorted(one, hashes[hit], side="right") - low[hit]
            place = np.repeat(hit, many)
            entry = np.repeat(low[hit] - np.cumsum(many) + many, many) + np.arange(len(place))
            good = ~longer[entry] | (hashes[np.minimum(place + 1, len(hashes) - 1)] == two[entry])
            place, entry = place[good], entry[good]
            of = np.searchsorted(bounds, place, side="right") - 1
            answered[ends[of] + (place - bounds[of]) // STEP, owner[entry]] = True
        keep = total[at, item] >= COPIED * self.sizes[item]
        reach = self.spans[item]
        for k in range(-int(self.spans.max()), 2 * int(self.spans.max()) + 1):
            keep |= (-reach <= k) & (k <= 2 * reach) & answered[np.clip(at + k, 0, steps - 1), item]
        return at[keep], item[keep]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _steps(raw: np.ndarray, offsets: np.ndarray, items: _Items) -> tuple:
    """Words of texts, cut into steps: hashes, word bounds, known words' numbers and steps, and steps' bounds."""
    hashes, _, bounds = word_hashes(raw, offsets, TERMS)
    counts = -(-np.diff(bounds) // STEP)
    ends = np.concatenate([[0], np.cumsum(counts)])
    at, numbers = items.known(hashes)
    text = np.searchsorted(bounds, at, side="right") - 1
    return hashes, bounds, numbers, ends[text] + (at - bounds[text]) // STEP, ends


def _document_counts(texts: DataFrame, items: _Items) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    size = len(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in slices(batches):
            raw, offsets = text_buffers(pc.utf8_lower(batch.column("text")))
            for first, last in runs(offsets):
                hashes, _, bounds = word_hashes(raw, offsets[first : last + 1], TERMS)
                at, numbers = items.known(hashes)
                seen = np.unique((np.searchsorted(bounds, at, side="right") - 1) * size + numbers)
                total += np.bincount(seen % size, minlength=size)
        yield pa.RecordBatch.from_pydict({"term": np.arange(size, dtype=np.int32), "n": total})

    out = np.zeros(size, np.int64)
    for row in texts.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


def _latent_basis(texts: DataFrame, items: _Items) -> np.ndarray:
    """The leading right singular vectors of the passages of all documents and of the items, a row per term.

    Items weigh as much as all passages together, so that the space tells them apart. One pass over the documents
    multiplies x'x, summed over all rows x, by random directions; the vectors follow from that product (Nystrom).
    """
    size = len(items.vocabulary)
    start = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(len(items.ids) + 8, size)), np.float32))[0]
    cuts = np.linspace(0, size, SUM_PARTS + 1).astype(int)

    column = np.full(size, -1)
    column[items.common] = np.arange(len(items.common))
    weighted = start * items.weights[:, None]

    def product(numbers: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
        """Sum of x' (x start) over rows x of unit length, given by the numbers of their words."""
        squares = np.bincount(group, items.weights[numbers] ** 2, minlength=groups)
        often = column[numbers] >= 0
        width = len(items.common)
        table = np.bincount(group[often] * width + column[numbers[often]], minlength=groups * width).reshape(groups, width).astype(np.float32)
        numbers, group = numbers[~often], group[~often]
        rows = table @ weighted[items.common] + _sums(weighted, numbers, group, groups)
        rows /= np.maximum(squares, 1e-12).astype(np.float32)[:, None]
        out = np.zeros(start.shape, np.float32)
        out[items.common] = table.T @ rows
        if len(numbers):
            order = np.argsort(numbers, kind="stable")
            first = np.flatnonzero(np.concatenate([[True], np.diff(numbers[order]) > 0]))
            out[numbers[order][first]] = np.add.reduceat(rows[group[order]], first, axis=0)
        return out * items.weights[:, None]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, passages = np.zeros(start.shape), 0
        for batch in slices(batches):
            raw, offsets = text_buffers(pc.utf8_lower(batch.column("text")))
            for first, last in runs(offsets):
                _, _, numbers, step, ends = _steps(raw, offsets[first : last + 1], items)
                groups = int(ends[-1]) // 2 + 1
                total, passages = total + product(numbers, step // 2, groups), passages + groups
        if passages:
            sums = [total[a:b].astype(np.float32).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_pydict({"part": np.arange(SUM_PARTS, dtype=np.int32), "sums": pa.array(sums, pa.binary()), "n": np.full(SUM_PARTS, passages)})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                of = totals.setdefault(row["part"], [0.0, 0])
                of[0], of[1] = of[0] + np.frombuffer(row["sums"], np.float32).astype(np.float64), of[1] + row["n"]
        yield pa.RecordBatch.from_pydict({"part": pa.array(totals, pa.int32()), "sums": pa.array([t.tobytes() for t, _ in totals.values()], pa.binary()),
                                          "n": pa.array([n for _, n in totals.values()], pa.int64())})

    numbers = [items.known(w)[1] for w in items.words]
    found = product(np.concatenate(numbers), np.repeat(np.arange(len(numbers)), [len(n) for n in numbers]), len(numbers)).astype(np.float64)
    kind = "part int, sums binary, n long"
    for row in texts.select("text").mapInArrow(add, kind).repartition(SUM_PARTS, "part").mapInArrow(add_up, kind).collect():
        found[cuts[row["part"]] : cuts[row["part"] + 1]] += np.frombuffer(row["sums"]).reshape(-1, found.shape[1]) / row["n"]
    middle, turn = np.linalg.eigh((start.T @ found + found.T @ start) / 2)
    some = middle > middle.max() * 1e-6
    vectors, lengths, _ = np.linalg.svd(found @ turn[:, some] / np.sqrt(middle[some]), full_matrices=False)
    return vectors[:, lengths**2 > lengths.max() ** 2 * 1e-6].astype(np.float32)


def _search(texts: DataFrame, items: _Items, basis: np.ndarray) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((items, basis, _unit(items.rows(basis))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, basis, places = shared.value
        for batch in slices(batches):
            raw, offsets = text_buffers(pc.utf8_lower(batch.column("text")))
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for first, last in runs(offsets):
                hashes, bounds, numbers, step, ends = _steps(raw, offsets[first : last + 1], items)
                steps = int(ends[-1])
                if not len(numbers):
                    continue
                mass = np.bincount(step, items.weights[numbers] ** 2, minlength=steps + 1)
                begins = np.zeros(steps + 2, bool)
                begins[ends] = True
                follows = ~begins[1 : steps + 1]  # the next step belongs to the same text
                passage = np.flatnonzero(mass[:-1] + mass[1:] * follows >= MIN_WEIGHT * items.least)
                if not len(passage):
                    continue
                wanted = np.zeros(steps + 1, bool)
                wanted[passage] = True
                wanted[passage[follows[passage]] + 1] = True
                dense = np.cumsum(wanted) - 1
                use = wanted[step]
                rows = items.embed(basis, numbers[use], dense[step[use]], int(wanted.sum()) + 1)
                both = rows[dense[passage]] + rows[dense[passage] + 1] * follows[passage, None]
                cosines = _unit(both) @ places.T
                best = np.zeros((steps, len(items.words)), np.float32)
                best[passage] = cosines
                if best.max() < MIN_COSINE:
                    continue
                begin, owner = items.held(hashes, bounds, numbers, step, ends)
                # an item that begins in a step is a candidate through any passage that it touches
                close = np.max([best[np.clip(begin + k, 0, steps - 1), owner] * (k <= items.spans[owner]) for k in range(-1, int(items.spans.max()) + 1)], axis=0)
                for start, item, cosine in zip(*(x[close >= MIN_COSINE].tolist() for x in (begin, owner, close))):
                    text = int(np.searchsorted(ends, start, side="right")) - 1
                    words, own = hashes[bounds[text] : bounds[text + 1]], items.words[item]
                    at = (start - int(ends[text])) * STEP
                    near = words[max(0, at - len(own)) : at + 2 * STEP + len(own)]
                    known = items.sorted_words[item]
                    some = near[known[np.minimum(np.searchsorted(known, near), len(known) - 1)] == near]
                    if len(some) < REWORDED * len(own):
                        continue
                    share = common_subsequence(own, some) / len(own)
                    if share >= COPIED or share >= REWORDED and _holds(near, items.answers[item]):
                        key = (first + text, item)
                        found[key] = max(found.get(key, (0.0, 0.0)), (share, cosine))
            keys = sorted(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([k for k, _ in keys], pa.int64())), pa.array([items.ids[i] for _, i in keys], pa.int64()),
                 pa.array([found[k][0] for k in keys], pa.float64()), pa.array([found[k][1] for k in keys], pa.float64())],
                ["doc_id", "item_id", "common_share", "cosine"],
            )

    return texts.withColumnRenamed("doc", "doc_id").mapInArrow(read, "doc_id long, item_id long, common_share double, cosine double")


def _holds(words: np.ndarray, answer: np.ndarray) -> bool:
    if not 0 < len(answer) <= len(words):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(answer)) == answer).all(axis=1).any())


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Documents with benchmark passages: ``doc_id``, ``item_id``, ``common_share`` of the item, ``cosine``.

    A row for each pair found. ``answer_col`` names the items' answers; without one the last sentence stands
    for it. Null and empty texts hold and match nothing. Repeated documents come back each; other columns are
    ignored. A benchmark of more than BLOCK_ITEMS items is searched for block by block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None)
    rows = benchmark.select(F.col(item_col).cast("long").alias("i"), F.col(item_text_col).alias("t"), answer.cast("string").alias("a")).where("t IS NOT NULL").distinct().orderBy("i", "t").toLocalIterator()
    found = spark.createDataFrame([], "doc_id long, item_id long, common_share double, cosine double")
    total = None
    while block := list(islice(rows, BLOCK_ITEMS)):
        items = _Items([tuple(r) for r in block])
        if not items.ids:
            continue
        if total is None:
            total = texts.count()
        items.weigh(_document_counts(texts, items), total)
        found = found.union(_search(texts, items, _latent_basis(texts, items)))
    return found


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
