"""Column transforms with the semantics of array-programming and string libraries, as Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(c: Column) -> Column:
    """Lower-case, then upper-case every letter that starts the text or follows a non-letter."""
    chars = F.split(F.lower(c), "")
    return F.array_join(F.transform(chars, lambda ch, i: F.when((i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(ch)).otherwise(ch)), "")


def centre(c: Column, width: int, fill: str = " ") -> Column:
    """Centre text in ``width`` characters, the extra fill character on the right."""
    pad = F.greatest(F.lit(width) - F.length(c), F.lit(0))
    left = F.floor(pad / 2).cast("int")
    return F.concat(F.repeat(F.lit(fill), left), c, F.repeat(F.lit(fill), pad - left))


def split_part(c: Column, sep: str, index: int) -> Column:
    """The index-th (1-based) part of a text split on a literal separator, null when absent."""
    return F.get(F.split(c, _literal_regex(sep)), index - 1)


def _literal_regex(s: str) -> str:
    import re

    return re.escape(s)


def numeric_range(spark, start: float, stop: float, step: float | None = None, num: int | None = None,
                  endpoint: bool = True, log: bool = False):
    """A one-column table of a stepped (stop excluded) or evenly spaced (``num`` values) range."""
    if num is not None:
        n = num
        delta = (stop - start) / ((num - 1) if endpoint else num) if num > 1 else 0.0
    else:
        n = max(0, int(-(-(stop - start) // step)))
        delta = step
    v = F.lit(float(start)) + F.col("id") * F.lit(float(delta))
    return spark.range(n).select((F.pow(F.lit(10.0), v) if log else v).alias("value"))


def vector_op(left: Column, right: Column, op: str) -> Column:
    """Element-wise +, -, *, / or ** of two array columns (null where division is undefined)."""
    ops = {
        "+": lambda a, b: a + b,
        "-": lambda a, b: a - b,
        "*": lambda a, b: a * b,
        "/": lambda a, b: F.try_divide(a, b),
        "**": lambda a, b: F.pow(a, b),
    }
    return F.zip_with(left, right, ops[op])


def remove_first(arr: Column, value) -> Column:
    """The array without the first element equal to ``value`` (unchanged when absent)."""
    pos = F.array_position(arr, value)
    return F.when(pos == 0, arr).otherwise(F.concat(F.slice(arr, 1, pos - 1), F.slice(arr, pos + 1, F.size(arr))))


def find(arr: Column, value) -> Column:
    """0-based position of the first match, -1 when absent."""
    return F.array_position(arr, value) - 1


def rotate(arr: Column, k: int) -> Column:
    """Rotate an array left by k positions."""
    n = F.size(arr)
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.get(arr, F.pmod(i + k, n)))


def reshape_transpose(arr: Column, rows: int, cols: int) -> Column:
    """Row-major rows x cols array, transposed and flattened (null unless it has rows*cols values)."""
    idx = F.sequence(F.lit(0), F.lit(rows * cols - 1))
    moved = F.transform(idx, lambda i: F.element_at(arr, (i % rows) * cols + F.floor(i / rows).cast("int") + 1))
    return F.when(F.size(arr) == rows * cols, moved)


def json_field(c: Column, path: str) -> Column:
    """A nested JSON field by path ('$.a.b[0]'), as text."""
    return F.get_json_object(c, path)
