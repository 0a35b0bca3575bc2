"""Text quality without hand labels: heuristic labellers vote, a model weighs them, and a scorer learns from it.

1. Each labeller votes low or high for a text, or abstains. Their votes make up one of a few patterns.
2. Expectation-maximisation over the counts of all patterns estimates how often each labeller is right, and so
   how likely a text of each pattern is good.
3. These posterior labels train a linear scorer over hashed features, which then scores every text. It also
   judges texts on which the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.sampling import about
from tessera.llm.words import mix, runs, slices, text_buffers, word_hashes
from tessera.session import persist_table, ship_package
from tessera.sources.tables import read_table

#: Texts of each label that the scorer is trained on, at most.
SAMPLE_TEXTS = 2_000
FEATURE_BITS = 14
#: Score from which a text is kept.
KEEP_AT = 0.5

#: Classes of bytes: letters by case, digits, spaces and line ends; every other ASCII sign is its own class.
_CLASS = np.array([0 if b >= 128 or chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 if b == 32 else 4 if b < 32 else b for b in range(256)], np.uint64)
_IN = lambda signs: np.isin(np.arange(256), list(signs.encode()))
_UPPER, _LETTER = _CLASS == 1, (_CLASS < 2)
_SIGNS, _ENDS = _IN("#$%&*|{}<>\\^~=_@"), _IN(".!?")

LABELLERS = ("signs", "capitals", "repeats", "sentences", "word_length", "bare_words", "sign_runs", "length")


def _votes(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of votes for each text: 0 abstains, 1 is low and 2 high, in the order of LABELLERS."""
    data, ends = raw[offsets[0] : offsets[-1]], offsets - offsets[0]

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask[data])])[ends])

    hashes, starts, bounds = word_hashes(raw, offsets)
    words = np.diff(bounds)
    again = np.zeros(len(hashes) + 1, np.int64)
    for lag in (1, 2):
        same = np.flatnonzero(hashes[lag:] == hashes[:-lag]) + lag
        again[same[same - lag >= bounds[np.searchsorted(bounds, same, side="right") - 1]]] = 1
    repeats = np.diff(np.concatenate([[0], np.cumsum(again)])[bounds])
    spelled = np.concatenate([[0], np.cumsum(_LETTER[data] | (_CLASS[data] == 2))])
    limits = np.append(starts - offsets[0], len(data))
    bare = np.diff(np.concatenate([[0], np.cumsum(spelled[limits[1:]] == spelled[limits[:-1]])])[bounds])
    inked, letters = count(_CLASS > 4) + count(_CLASS < 3), count(_LETTER)
    share = lambda a, b: a / np.maximum(b, 1)

    def vote(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.where(words == 0, 0, np.where(low, 1, np.where(high, 2, 0)))

    signs, capitals, repeated, blank = share(count(_SIGNS), inked), share(count(_UPPER), letters), share(repeats, words), share(bare, words)
    doubled = np.diff(np.concatenate([[0], np.cumsum((data == np.append(data[1:], 0)) & (_CLASS[data] > 4))])[ends])
    doubled = share(doubled, words)
    sentence, length = share(words, count(_ENDS)), share(letters, words)
    return np.stack([
        vote(signs > 0.03, signs < 0.01),
        vote(capitals > 0.3, (capitals > 0.002) & (capitals < 0.12)),
        vote(repeated > 0.15, repeated < 0.05),
        vote((sentence > 60) | (sentence < 2), (sentence > 3) & (sentence < 40)),
        vote((length < 2.5) | (length > 14), (length > 3.5) & (length < 11)),
        vote(blank > 0.1, blank < 0.02),
        vote(doubled > 0.1, doubled < 0.02),
        np.where(words < 3, 1, 0),
    ], axis=1)


def weigh(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Posterior chance of each pattern of votes to be good, and each labeller's chances of a vote by label.

    ``patterns`` has a row of votes (0, 1 or 2) for each pattern, ``counts`` how many texts show it. Starts from
    the majority and ends when no posterior moves by ``tolerance``.
    """
    low, high = (patterns == 1).sum(axis=1), (patterns == 2).sum(axis=1)
    good = (high + 0.5) / (low + high + 1)
    onehot = (patterns[:, :, None] == np.arange(3)).astype(float)
    while True:
        weights = np.stack([(1 - good) * counts, good * counts])
        chances = (np.einsum("yp,pjv->yjv", weights, onehot) + 1) / (weights.sum(axis=1)[:, None, None] + 3)
        prior = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
        logs = np.log(prior) + np.einsum("pjv,yjv->py", onehot, np.log(chances))
        new = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
        if np.abs(new - good).max() < tolerance:
            return new, chances
        good = new


def _features(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of texts in groups: ids and each text's bounds. Groups are triples of byte classes, words,
    and whether a word repeats one of the two before it."""
    top = np.uint64(64 - FEATURE_BITS)
    data, ends = raw[offsets[0] : offsets[-1]], offsets - offsets[0]
    kinds = np.concatenate([_CLASS[data], np.zeros(2, np.uint64)])
    triples = (kinds[:-2] * np.uint64(1 << 16)) + (kinds[1:-1] * np.uint64(1 << 8)) + kinds[2:]
    yield ((triples + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) >> top, ends
    hashes, _, bounds = word_hashes(raw, offsets)
    yield mix(hashes) >> top, bounds
    before = np.concatenate([np.zeros(2, np.uint64), hashes])
    again = (hashes == before[1:-1]).astype(np.uint64) + np.uint64(2) * (hashes == before[:-2]).astype(np.uint64)
    yield mix(again + np.uint64(77)) >> top, bounds


def _scores(weights: np.ndarray, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum over the groups of the mean weight of a text's features."""
    total = np.full(len(offsets) - 1, weights[-1])
    for ids, bounds in _features(raw, offsets):
        sums = np.concatenate([[0.0], np.cumsum(weights[ids.astype(np.int64)])])[bounds]
        total += np.diff(sums) / np.maximum(np.diff(bounds), 1)
    return total


def _fit(texts: pa.Array, labels: np.ndarray, steps: int = 300, rate: float = 2.0, penalty: float = 1e-6) -> np.ndarray:
    """Weights of a logistic model by gradient steps scaled to each feature; the last one is the constant."""
    raw, offsets = text_buffers(texts)
    size = (1 << FEATURE_BITS) + 1
    cells, rows, values = [], [], []
    for first, last in runs(offsets):
        for ids, bounds in _features(raw, offsets[first : last + 1]):
            counts = np.diff(bounds)
            row = np.repeat(np.arange(last - first), counts)
            pair, times = np.unique(row * size + ids[bounds[0] : bounds[-1]].astype(np.int64), return_counts=True)
            cells.append(pair % size)
            rows.append(pair // size + first)
            values.append(times / counts[pair // size])
    n = len(labels)
    cells, rows, values = np.concatenate([*cells, np.full(n, size - 1)]), np.concatenate([*rows, np.arange(n)]), np.concatenate([*values, np.ones(n)])
    share = np.where(labels > 0.5, 0.5 / max((labels > 0.5).sum(), 1), 0.5 / max((labels <= 0.5).sum(), 1))
    weights, seen = np.zeros(size), np.full(size, 1e-8)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.bincount(rows, weights[cells] * values, minlength=n)))
        slope = np.bincount(cells, ((guess - labels) * share)[rows] * values, minlength=size) + penalty * weights
        seen += slope**2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every text: ``doc_id``, ``quality`` (0 to 1), ``keep``, and ``posterior``, what the labellers alone say.

    Texts that are null, empty or blank have quality 0 and aren't kept. Repeated rows come back each; other
    columns are ignored. If all labels are alike, there is nothing to learn and ``quality`` is the posterior.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    base = 3 ** np.arange(len(LABELLERS))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, offsets = text_buffers(batch.column("text"))
            votes = [_votes(raw, offsets[a : b + 1]) @ base for a, b in runs(offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.concatenate(votes).astype(np.int32))], ["doc", "pattern"])

    voted = persist_table(texts.mapInArrow(vote, "doc long, pattern int"), "votes")
    counted = voted.groupBy("pattern").count().collect()  # 3 ** 8 patterns at most
    codes = np.array([r["pattern"] for r in counted], np.int64)
    patterns = codes[:, None] // base % 3
    good = weigh(patterns, np.array([r["count"] for r in counted], float))[0] if len(counted) else np.zeros(0)
    posterior = dict(zip(codes.tolist(), good.tolist()))

    label = spark.createDataFrame([(int(k), float(v)) for k, v in posterior.items()], "pattern int, posterior double")
    of_label = {side: sum(r["count"] for r in counted if r["pattern"] and (posterior[r["pattern"]] > 0.5) == side) for side in (True, False)}
    rows = F.when(F.col("posterior") > 0.5, of_label[True]).otherwise(of_label[False])
    sure = voted.where("pattern > 0").join(F.broadcast(label), "pattern").where("abs(posterior - 0.5) > 0.4").where(about("doc", SAMPLE_TEXTS, rows))
    place = F.row_number().over(Window.partitionBy(F.col("posterior") > 0.5).orderBy(F.xxhash64("doc"), "pattern"))
    chosen = sure.select("doc", "posterior", place.alias("place")).where(F.col("place") <= SAMPLE_TEXTS).groupBy("doc").agg(F.min("posterior").alias("posterior"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema([("text", pa.string()), ("posterior", pa.float64())])).combine_chunks()
        labels = table["posterior"].to_numpy().round()
        if len(set(labels)) == 2:
            yield pa.RecordBatch.from_pydict({"weights": pa.array([_fit(table["text"].combine_chunks().cast(pa.large_string()), labels).tobytes()], pa.binary())})

    # written first, so that all documents are read by many tasks and only the sample by one
    sample = persist_table(texts.join(F.broadcast(chosen), "doc").select("text", "posterior"), "labelled-sample")
    fitted = sample.coalesce(1).mapInArrow(fit, "weights binary").collect()
    shared = spark.sparkContext.broadcast((np.frombuffer(fitted[0]["weights"]) if fitted else None, posterior))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, posterior = shared.value
        for batch in slices(batches):
            raw, offsets = text_buffers(batch.column("text"))
            alone, quality = np.zeros(len(batch)), np.zeros(len(batch))
            for a, b in runs(offsets):
                votes = _votes(raw, offsets[a : b + 1]) @ base
                alone[a:b] = [posterior[v] if v else 0.0 for v in votes.tolist()]
                learned = alone[a:b] if weights is None else 1 / (1 + np.exp(-_scores(weights, raw, offsets[a : b + 1])))
                quality[a:b] = np.where(votes == 0, 0.0, learned)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(quality), pa.array(quality >= KEEP_AT), pa.array(alone)], ["doc_id", "quality", "keep", "posterior"])

    return texts.mapInArrow(score, "doc_id long, quality double, keep boolean, posterior double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(read_table(spark, root, "documents"))
