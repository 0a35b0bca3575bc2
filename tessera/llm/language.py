"""Language identification by compression: a text belongs to the language whose sample helps most to compress it.

For each language a raw-content Zstandard dictionary holds a bounded sample of labelled text. A text is
compressed block by block with every dictionary; the smallest total names the language, and the margin to
the runner-up says how sure that is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.sampling import about
from tessera.llm.words import slices
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: Size of a language's dictionary, and how many labelled documents it may be drawn from.
DICTIONARY_BYTES = 112_640
SAMPLE_DOCUMENTS = 400
#: Texts are compressed in blocks, so that a long text doesn't come to serve as its own dictionary.
BLOCK_BYTES = 2_048
LEVEL = 9
#: Texts whose two best languages differ by a smaller share of the compressed size are rejected.
MIN_MARGIN = 0.005

_LETTERS = re.compile(r"[^\W\d_]+")


def letters_of(text: str | None) -> bytes:
    """Lower-case words of letters only, one space apart."""
    words = _LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, words)):  # number signs such as fractions
        words = [w for w in ("".join(filter(str.isalpha, w)) for w in words) if w]
    return " ".join(words).encode()


def learn_dictionaries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language from documents with a text and a label, the most common language first.

    Up to SAMPLE_DOCUMENTS documents a language, chosen by a hash of their id, are cut into pieces of equal
    shares; the driver gets DICTIONARY_BYTES a language at most.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("h")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    shares = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]) if counts else F.create_map(F.lit(""), F.lit(0))
    chosen = labelled.select("lang", "h").where(about("h", SAMPLE_DOCUMENTS, shares[F.col("lang")])).withColumn("place", place).where(F.col("place") <= SAMPLE_DOCUMENTS)
    texts = labelled.join(F.broadcast(chosen.select("lang", "h").distinct()), ["lang", "h"])

    def join(table: pa.Table) -> pa.Table:
        parts = [p for p in map(letters_of, table.sort_by("h")["text"].to_pylist()) if p]
        share = max(DICTIONARY_BYTES // max(len(parts), 1), 256)
        spare = max(0, DICTIONARY_BYTES - sum(min(len(p), share) for p in parts))
        taken = []
        for p in parts:  # what short documents leave free goes to long ones
            more = min(spare, max(0, len(p) - share))
            spare -= more
            taken.append(p[: share + more])
        return pa.table({"lang": table["lang"][:1], "sample": pa.array([b" ".join(taken)[:DICTIONARY_BYTES]], pa.binary())})

    found = {r["lang"]: bytes(r["sample"]) for r in texts.groupBy("lang").applyInArrow(join, "lang string, sample binary").collect()}
    return {k: found[k] for k in sorted(found, key=lambda k: (-counts[k], k)) if found[k]}


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, sample in dictionaries.items():
        data = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        out[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)
    return out


def _verdict(text: bytes, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language of the smallest total (the first of equals) and its margin as a share of the runner-up's."""
    blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in compressors.items()}
    best = min(sizes, key=sizes.get)
    others = [size for lang, size in sizes.items() if lang != best]
    return best, 1 - sizes[best] / min(others) if others else 1.0


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                       names: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to all rows; columns of these names are replaced.

    Other ``names`` can be given for them; case doesn't tell names apart.

    A text that is null or has no letter is ``und`` with score 0 and rejected, as all are when
    ``dictionaries`` is empty. Others get the best language, and are rejected if the margin is narrow.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in {n.lower() for n in names}])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(shared.value)
        for batch in slices(batches, text_col):
            found = []
            for text in batch.column(text_col):
                letters = letters_of(text.as_py())
                found.append(_verdict(letters, compressors) if letters and compressors else ("und", 0.0))
            more = [pa.array([x for x, _ in found], pa.string()), pa.array([min(1.0, 10 * m) for _, m in found], pa.float64()), pa.array([m < MIN_MARGIN for _, m in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(label, f"{fields}, `{names[0]}` string, `{names[1]}` double, `{names[2]}` boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = learn_dictionaries(docs.where(~held))
    found = identify_languages(docs.select("doc_id", "text", held.alias("held_out")), known)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
