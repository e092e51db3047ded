"""Exchange many small hashed keys as arrays instead of rows.

Text operators make millions of short keys.  Each task sorts its keys, cuts
them into ranges and sends one row of packed arrays per range; the receiver of
a range works on numpy arrays.  Spark still shuffles, spills and recovers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit unsigned integers one to one, so that any bits of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def range_count(spark: SparkSession) -> int:
    """Four ranges for each shuffle partition, the setting that sizes shuffles, so that partitions come out even."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(ranges: int, key: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Rows sorted by ``key`` (uint64), dealt into equal ranges of it: columns part, key and the values."""
    cuts = np.searchsorted((key >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
    held = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
    columns = {"part": pa.array(held, pa.int64())}
    for name, column in {"key": key, **values}.items():
        columns[name] = pa.array([column[cuts[i] : cuts[i + 1]].tobytes() for i in held], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def unpack(table: pa.Table, name: str, dtype) -> np.ndarray:
    """One column of a range's packed rows as a single array."""
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)
