"""Removal of personal data, and of the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. Other terms can reveal
them as well: a name that is always close to one address tells whose it is. How much a term reveals comes
from counts over the whole corpus. An entity e seen in n(e) of N documents carries log(N / n(e)) of
information; a term t, near e in n(t, e) of the n(t) documents that hold it, leaves log(n(t) / n(t, e)) of it
open. The share revealed is what decides whether the term is generalised or removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sketches import Members
from tessera.llm.words import TERMS, mix, runs, slices, text_buffers, word_hashes
from tessera.session import persist_table, ship_package
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Terms to either side of an entity that count as near it.
WINDOW = 8
#: Different surroundings in which a term must stand near an entity; copies of one text count once.
MIN_CONTEXTS = 3
#: Terms to either side of an entity that tell copies of one text from a signature or header in different texts.
WIDE = 100
#: Share of an entity's information from which a term is generalised, and from which it is removed.
GENERALISE_AT, REMOVE_AT = 0.75, 0.9

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of all personal data in order, in code points, end exclusive."""
    found = []
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                last = m.end()
                found.append((start, 0, last))
    if _DIGIT.search(text):
        found += [(*m.span()[:1], 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdecimal() for c in m[0]) <= 15]
    return sorted(found)


def _hashes(terms: list[str]) -> np.ndarray:
    """The hashes that ``word_hashes`` gives these terms."""
    raw, offsets = text_buffers(pa.array(terms, pa.large_string()))
    return word_hashes(raw, offsets, TERMS)[0]


def _mentions(texts: DataFrame) -> DataFrame:
    """A row for each document, entity and near term, with one of the entity's surroundings there.

    ``around`` is the word on either side. ``wide`` is the least hash of all word pairs in the wider text, which
    near copies mostly share and different texts mostly don't, even if both hold the same signature.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            entities, terms, around, wide = [], [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = personal_data(text)
                if not spans:
                    continue
                words = [(m.start(), m[0]) for m in _TERM.finditer(text)]
                starts = np.array([at for at, _ in words])
                covered = np.zeros(len(words), bool)
                edges = [np.searchsorted(starts, (a, b)) for a, _, b in spans]
                for first, last in edges:
                    covered[first:last] = True
                hashes = _hashes([w for _, w in words])
                pairs = mix(hashes[:-1]) + hashes[1:]
                near: dict[tuple[str, str], tuple[str, int]] = {}
                for (a, kind, b), (first, last) in zip(spans, edges):
                    entity = f"{kind}:{text[a:b].lower()}" if kind < 2 else f"{kind}:{re.sub('[^0-9]', '', text[a:b])}"
                    sides = [*range(max(0, first - WINDOW), first), *range(last, min(len(words), last + WINDOW))]
                    context = " ".join(words[i][1] for i in sides if first - 1 <= i <= last)
                    least = int(mix(pairs[max(0, first - WIDE) : last + WIDE]).min(initial=np.uint64(2**64 - 1)).view(np.int64))
                    for i in sides:
                        if not covered[i]:
                            near.setdefault((entity, words[i][1]), (context, least))
                entities += [f"e{e}" for e, _ in near]
                terms += [t for _, t in near]
                around += [context for context, _ in near.values()]
                wide += [least for _, least in near.values()]
            yield pa.RecordBatch.from_pydict({"entity": pa.array(entities, pa.string()), "term": pa.array(_hashes(terms).view(np.int64)), "around": pa.array(around, pa.string()), "wide": pa.array(wide, pa.int64())})

    return texts.mapInArrow(read, "entity string, term long, around string, wide long").select(F.xxhash64("entity").alias("entity"), "term", F.xxhash64("around").alias("around"), "wide")


def _terms_in(texts: DataFrame, members: Members, each: bool) -> DataFrame:
    """Which of some terms the texts hold: by document (``each``), or the number of documents by term."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, offsets = text_buffers(batch.column("text"))
            rows, terms = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, last in runs(offsets):
                hashes, _, bounds = word_hashes(raw, offsets[first : last + 1], TERMS)
                hit = np.flatnonzero(members(hashes))
                pairs = np.unique(np.stack([np.searchsorted(bounds, hit, side="right") - 1 + first, hashes[hit].view(np.int64)], axis=1), axis=0)
                rows.append(pairs[:, 0])
                terms.append(pairs[:, 1])
            rows, terms = np.concatenate(rows), np.concatenate(terms)
            if each:
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(rows)), pa.array(terms)], ["doc", "term"])
            else:
                terms, counts = np.unique(terms, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], ["term", "n"])

    return texts.mapInArrow(read, "doc long, term long" if each else "term long, n long")


def revealing_terms(texts: DataFrame) -> DataFrame:
    """Terms of the corpus that reveal an entity: ``term`` (a hash), ``revealed`` (the largest share), ``remove``."""
    mentions = persist_table(_mentions(texts), "mentions")
    near = mentions.groupBy("entity", "term").agg(F.count("*").alias("both"), F.greatest(F.countDistinct("around"), F.countDistinct("wide")).alias("contexts"))
    near = near.where(F.col("contexts") >= MIN_CONTEXTS)
    held = mentions.groupBy("entity", "term").count().groupBy("entity").agg(F.max("count").alias("n"))
    near = persist_table(near.join(held, "entity"), "near-terms")
    counts = _terms_in(texts, Members(near, "term"), each=False).groupBy("term").agg(F.sum("n").alias("docs"))
    total = texts.count()
    open_part = F.log(F.greatest(F.col("docs") / F.col("both"), F.lit(1.0))) / F.log(F.greatest(total / F.col("n"), F.lit(1.0 + 1e-9)))
    found = near.join(counts, "term").groupBy("term").agg(F.max(1 - open_part).alias("revealed"))
    return found.where(F.col("revealed") >= GENERALISE_AT).withColumn("remove", F.col("revealed") >= REMOVE_AT)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rewrite: bool = True) -> DataFrame:
    """Find personal data and revealing terms in all texts; with ``rewrite`` also take them out.

    Returns all rows and columns and ``spans``, an array of (kind, start, end) in code points in order, kind
    being one of KINDS, ``generalise`` or ``remove``. A column of the name ``spans`` is replaced. With
    ``rewrite``, personal data becomes its kind in brackets, a generalised term ``[TERM]``, and a removed one
    goes. Null texts stay null and have no spans.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    risky = persist_table(revealing_terms(texts), "revealing-terms")
    held = _terms_in(texts, Members(risky, "term"), each=True).join(risky, "term")
    held = held.groupBy("doc").agg(F.collect_set(F.struct("term", "remove")).alias("__terms"))
    held = persist_table(held.withColumnRenamed("doc", "__doc"), "documents-with-revealing-terms")
    kept = docs.drop("spans")
    names = kept.columns
    joined = kept.join(held, kept[id_col].cast("long").eqNullSafe(held["__doc"]), "left").drop("__doc")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            spans, texts = [], []
            for value, terms in zip(batch.column(text_col), batch.column("__terms")):
                text = value.as_py() or ""
                found = [(a, k, b) for a, k, b in personal_data(text)]
                if terms.is_valid:
                    action = {t["term"]: 5 if t["remove"] else 4 for t in terms.as_py()}
                    words = list(_TERM.finditer(text))
                    hashes = _hashes([m[0] for m in words]).view(np.int64).tolist()
                    base = iter([*found, (len(text), 0, len(text))])
                    a, _, b = next(base)
                    for m, h in zip(words, hashes):
                        while b <= m.start() and a < len(text):
                            a, _, b = next(base)
                        if h in action and m.end() <= a:
                            found.append((m.start(), action[h], m.end()))
                    found.sort()
                spans.append([{"kind": _NAMES[k], "start": a, "end": b} for a, k, b in found])
                texts.append(_without(text, found) if value.is_valid else None)
            columns = [pa.array(texts, pa.string()) if rewrite and c == text_col else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, _SPANS)], [*names, "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return joined.mapInArrow(read, f"{fields}, spans array<struct<kind: string, start: long, end: long>>")


_NAMES = (*KINDS, "generalise", "remove")
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, last = [], 0
    for a, kind, b in spans:
        if a >= last:
            out += [text[last:a], "" if kind == 5 else "[TERM]" if kind == 4 else f"[{KINDS[kind].upper()}]"]
        last = max(last, b)
    return "".join([*out, text[last:]])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and revealing terms of all documents: numbers by kind, all spans, and a checksum of those found by pattern."""
    found = sanitise(read_table(spark, root, "documents").select("doc_id", "text"), rewrite=False)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of(*KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
