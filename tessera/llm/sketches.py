"""A fixed-size sketch of which keys a table holds, small enough to broadcast.

Its size is a parameter and doesn't grow with the table. A fuller sketch lets more keys through that the
table doesn't hold, so callers use it to spare work before a join, never in place of one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.words import mix

_CHUNK = 1 << 12


class Members:
    """Tells which unsigned 64-bit values may be in a column of longs; those in it always pass."""

    def __init__(self, keys: DataFrame, key: str, bits: int = 22):
        self.bits = bits
        at = lambda column: self._cells(unsigned(column.drop_null()))

        def mark(batches):
            seen = np.zeros(1 << bits, bool)
            for batch in batches:
                seen[at(batch.column(key))] = True
            parts = np.packbits(seen).reshape(-1, _CHUNK)
            keep = np.flatnonzero(parts.any(axis=1))
            yield pa.RecordBatch.from_pydict({"part": pa.array(keep, pa.int32()), "bits": pa.array([parts[k].tobytes() for k in keep], pa.binary())})

        def unite(batches):
            parts: dict[int, np.ndarray] = {}
            for batch in batches:
                for k, part in zip(batch.column("part").to_pylist(), batch.column("bits").to_pylist()):
                    parts[k] = parts.get(k, 0) | np.frombuffer(part, np.uint8)
            yield pa.RecordBatch.from_pydict({"part": pa.array(list(parts), pa.int32()), "bits": pa.array([p.tobytes() for p in parts.values()], pa.binary())})

        seen = np.zeros(((1 << bits) // 8 // _CHUNK, _CHUNK), np.uint8)
        kind = "part int, bits binary"
        for row in keys.select(key).mapInArrow(mark, kind).repartition("part").mapInArrow(unite, kind).collect():
            seen[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        self._seen = keys.sparkSession.sparkContext.broadcast(seen.reshape(-1))

    def _cells(self, values: np.ndarray) -> np.ndarray:
        return (mix(values) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        at = self._cells(values)
        return ((self._seen.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool)


def unsigned(column: pa.Array) -> np.ndarray:
    """The values of a column of longs, read as unsigned."""
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
