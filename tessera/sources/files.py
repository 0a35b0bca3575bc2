"""Delimited text and JSON: typed reads, messy reads, and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", header: bool = True,
             multiline: bool = False) -> DataFrame:
    """Typed delimited text; quotes escaped by doubling."""
    return (spark.read.option("header", header).option("sep", sep).option("escape", '"').option("multiLine", multiline)
            .schema(schema).csv(path))


def read_messy_csv(spark: SparkSession, path: str, names: list[str], na_tokens=("", "NA", "NULL", "#NA", "not available"),
                   sep: str = ",", header_line: str | None = None) -> DataFrame:
    """Delimited text read as strings, placeholder tokens as null. Cast with ``try_cast``.

    With ``header_line``, the first field of the header, each file's rows up to and including its first row that
    begins with it are dropped; later rows of that content are data. A file without such a row is kept whole.
    """
    raw = spark.read.option("sep", sep).option("escape", '"').schema(", ".join(f"`{n}` string" for n in names)).csv(path)
    if header_line is not None:
        place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
        raw = raw.select("*", F.col("_metadata.file_path").alias("__file"), place.alias("__at"))
        header = raw.where(F.trim(F.col(f"`{names[0]}`")) == header_line).groupBy("__file").agg(F.min("__at").alias("__header"))
        raw = raw.join(header, "__file", "left").where("__header IS NULL OR __at > __header")
    return raw.select(*[F.when(F.trim(F.col(f"`{n}`")).isin(list(na_tokens)), None).otherwise(F.col(f"`{n}`")).alias(n) for n in names])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None, header: bool = True) -> None:
    w = df.write.mode(mode).option("header", header).option("escape", '"')
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False) -> DataFrame:
    """JSON documents (``multiline``) or JSON Lines, with an explicit schema when given."""
    r = spark.read.option("multiLine", multiline)
    return (r.schema(schema) if schema else r).json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)
