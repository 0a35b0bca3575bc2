"""Loading the raw tables a job receives: one Parquet file (or folder) per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def nan_as_null(df: DataFrame, cols=None) -> DataFrame:
    """Turn NaN into null in floating columns, so that aggregates skip it as missing."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    targets = [c for c in (cols or fields) if isinstance(fields[c], (DoubleType, FloatType))]
    return df.select(
        *[
            F.nanvl(F.col(f"`{c}`"), F.lit(None).cast(fields[c])).alias(c) if c in targets else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
