"""Document corpus and web pages: checksums, corpus counts, readable page text, mail attachments and
file-tree inventories.

Markup and mail parsing use Python's standard ``html.parser`` and ``email`` inside Arrow-batched
pandas functions; everything else is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import markup
from tessera.session import persist_table, ship_package
from tessera.sources.tables import read_table


def checksums(spark: SparkSession, root: str) -> DataFrame:
    """MD5 of each document's UTF-8 text and how many documents share it."""
    d = read_table(spark, root, "documents").select("doc_id", F.md5("text").alias("md5"))
    copies = d.where(F.col("md5").isNotNull()).groupBy("md5").agg(F.count(F.lit(1)).alias("copies"))
    return d.join(copies, "md5", "left").select("doc_id", "md5", "copies")


def corpus_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, words and characters of the corpus per language (null language is its own group)."""
    t = F.coalesce(F.col("text"), F.lit(""))
    lines = F.regexp_count(t, F.lit("\n")) + F.when((F.length(t) > 0) & ~t.endswith("\n"), 1).otherwise(0)
    words = F.regexp_count(t, F.lit(r"(?U)\S+"))
    d = read_table(spark, root, "documents")
    return d.groupBy("lang").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum(lines).cast("bigint").alias("lines"),
        F.sum(words).cast("bigint").alias("words"),
        F.sum(F.length(t)).cast("bigint").alias("chars"),
    )


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Readable text of every page: no markup, scripts, styles, templates or comments."""
    ship_package(spark)
    p = read_table(spark, root, "pages")
    return p.select("page_id", markup.page_text_udf()(F.col("html")).alias("text"))


def page_class_text(spark: SparkSession, root: str, css_class: str = "ad") -> DataFrame:
    """Text of the first element of each page carrying ``css_class``; null when there is none."""
    ship_package(spark)
    p = read_table(spark, root, "pages")
    return p.select("page_id", markup.class_text_udf(css_class)(F.col("html")).alias("text"))


def _mail_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from tessera.functions.markup import parse_mail

    for pdf in batches:
        rows = []
        for msg_id, raw in zip(pdf["message_id"], pdf["raw"]):
            rows.extend((msg_id, *r) for r in parse_mail(raw))
        yield pd.DataFrame(rows, columns=["message_id", "sender", "subject", "filename", "content_type", "size"])


def mail_attachments(messages: DataFrame) -> DataFrame:
    """One row per attachment of each stored multipart message (message_id, raw): sender, subject,
    file name, content type and decoded size in bytes."""
    ship_package(messages.sparkSession)
    return messages.select("message_id", "raw").mapInPandas(
        _mail_rows, "message_id bigint, sender string, subject string, filename string, content_type string, size bigint"
    )


def _visible(name: str) -> bool:
    return not name.startswith((".", "_"))


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The entries of local folders (``root``, ``folder``), in bounded pieces."""
    import os
    from itertools import islice

    columns = ["path", "folder", "name", "bytes", "is_folder"]
    for pdf in batches:
        for root, folder in zip(pdf["root"], pdf["folder"]):
            with os.scandir(os.path.join(root, folder)) as entries:
                while piece := list(islice(entries, 10_000)):
                    yield pd.DataFrame([(f"{folder}/{e.name}" if folder else e.name, folder, e.name, e.stat().st_size, e.is_dir())
                                        for e in piece if e.is_dir() or _visible(e.name)], columns=columns)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively) as (path relative to root, folder, name, bytes).

    Listing is file-system metadata only (no contents are read); unlike a ``binaryFile`` scan it also sees empty
    files. Hidden files (names starting with '.' or '_') are skipped. Tasks list the folders of a shared file
    system, level by level, so that only names of folders pass through the driver. Other stores are listed through
    the Hadoop file system API.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    if fs.getUri().getScheme() == "file" and fs.getFileStatus(base).isDirectory():
        return _list_shared(spark, base.toUri().getPath())
    prefix = fs.makeQualified(base).toString().rstrip("/") + "/"
    it = fs.listFiles(base, True)
    rows = []
    while it.hasNext():
        st = it.next()
        full = st.getPath().toString()
        rel = full[len(prefix):] if full.startswith(prefix) else st.getPath().getName()
        name = st.getPath().getName()
        if not _visible(name):
            continue
        folder = rel.rsplit("/", 1)[0] if "/" in rel else ""
        rows.append((rel, folder, name, int(st.getLen())))
    return spark.createDataFrame(rows, "path string, folder string, name string, bytes bigint")


def _list_shared(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    levels, folders = [], [""]
    while folders:
        asked = spark.createDataFrame([(root, f) for f in folders], "root string, folder string").repartition(min(len(folders), 1_000), "folder")
        level = persist_table(asked.mapInPandas(_list_folders, "path string, folder string, name string, bytes bigint, is_folder boolean"), "listed-files")
        levels.append(level.where("NOT is_folder").drop("is_folder"))
        folders = [r["path"] for r in level.where("is_folder").select("path").toLocalIterator()]
    return reduce(DataFrame.union, levels)


def inventory(files: DataFrame, name_contains: str | None = None) -> DataFrame:
    """Files and bytes per folder, plus one row with folder null for the whole tree."""
    if name_contains:
        files = files.where(F.col("name").contains(name_contains))
    per = files.groupBy("folder").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").cast("bigint").alias("bytes"))
    total = files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    return per.unionByName(total.select(F.lit(None).cast("string").alias("folder"), "files", "bytes"))


CATEGORIES = {"txt": "documents", "md": "documents", "html": "web", "htm": "web", "csv": "data"}


def categorize(files: DataFrame, mapping: dict[str, str] | None = None, fallback: str = "other") -> DataFrame:
    """Category of each file from its lower-cased suffix (text after the last dot), with a fallback."""
    mapping = mapping or CATEGORIES
    suffix = F.when(F.col("name").contains("."), F.lower(F.regexp_extract("name", r"\.([^.]*)$", 1)))
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return files.select("path", "name", F.coalesce(F.element_at(lookup, suffix), F.lit(fallback)).alias("category"))


def _copy_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import os
    import shutil

    for pdf in batches:
        done = []
        for src, dst in zip(pdf["src"], pdf["dst"]):
            os.makedirs(os.path.dirname(dst), exist_ok=True)
            shutil.copyfile(src, dst)
            done.append(True)
        yield pd.DataFrame({"path": pdf["path"], "copied": done})


def copy_by_category(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Copy every file under ``root`` into ``target/<category>/`` keeping its name; sources untouched.

    The copies run inside tasks, in parallel across files.
    """
    ship_package(spark)
    cat = categorize(list_files(spark, root))
    base, tgt = root.rstrip("/"), target.rstrip("/")
    plan = cat.select(
        "path", "category",
        F.concat(F.lit(base + "/"), F.col("path")).alias("src"),
        F.concat(F.lit(tgt + "/"), F.col("category"), F.lit("/"), F.col("name")).alias("dst"),
    )
    spread = plan.select("path", "src", "dst").repartition(spark.sparkContext.defaultParallelism * 4, "path")  # a folder's files lie together
    copied = spread.mapInPandas(_copy_rows, "path string, copied boolean")
    return cat.join(copied.where("copied"), "path", "left_semi").select("path", "category")


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

CHECKSUMS_SQL = """
WITH d AS (SELECT doc_id, md5(text) AS md5 FROM documents)
SELECT doc_id, md5, CASE WHEN md5 IS NOT NULL THEN count(*) OVER (PARTITION BY md5) END AS copies FROM d
"""

CORPUS_COUNTS_SQL = """
WITH t AS (SELECT lang, coalesce(text, '') AS t FROM documents)
SELECT lang, count(*) AS docs,
       CAST(sum(length(t) - length(replace(t, chr(10), '')) + CASE WHEN length(t) > 0 AND NOT ends_with(t, chr(10)) THEN 1 ELSE 0 END) AS BIGINT) AS lines,
       CAST(sum(len(regexp_extract_all(t, '[^\\s]+'))) AS BIGINT) AS words,
       CAST(sum(length(t)) AS BIGINT) AS chars
FROM t GROUP BY lang
"""
