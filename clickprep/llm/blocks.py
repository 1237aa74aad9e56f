"""Blocks of documents and packed messages between them.

Corpus-wide questions ("is this window of words found elsewhere?") are asked per block of
documents rather than per window: a block sends arrays of 64-bit hashes, sorted by hash
range, and gets arrays back. That keeps the shuffled volume near eight bytes per hash and
leaves Spark to partition, shuffle and spill a moderate number of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20

# One message: the block or hash range it goes to, the block it came from, and its arrays.
MESSAGE = "target int, sender int, hashes binary, details binary"
_MESSAGE_TYPE = pa.schema([("target", pa.int32()), ("sender", pa.int32()),
                           ("hashes", pa.binary()), ("details", pa.binary())])


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES, least_bytes: int = 0) -> int:
    """Blocks for all of ``docs``: one per ``block_bytes`` of text, at least one per shuffle partition.

    With ``least_bytes``, blocks smaller than that are not made just to fill all partitions.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if least_bytes:
        partitions = max(1, min(partitions, total // least_bytes))
    return max(partitions, -(-total // block_bytes))


def block_of(columns: list[str], blocks: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(blocks)).cast("int")


def hash_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal parts of the 64-bit space each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def messages(targets: np.ndarray, sender: int, hashes: np.ndarray, details: np.ndarray | None = None) -> pa.RecordBatch:
    """One message per target, holding its hashes and details in the given order."""
    order = np.argsort(targets, kind="stable")
    targets, hashes = targets[order], hashes[order]
    details = None if details is None else details[order]
    cuts = np.flatnonzero(np.r_[True, targets[1:] != targets[:-1]]) if len(targets) else np.zeros(0, dtype=np.int64)
    ends = np.r_[cuts[1:], len(targets)]
    return pa.RecordBatch.from_arrays([
        pa.array(targets[cuts], pa.int32()),
        pa.array(np.full(len(cuts), sender), pa.int32()),
        pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        pa.array([b"" if details is None else details[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
    ], schema=_MESSAGE_TYPE)


def unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """All values of a column of packed arrays, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def senders(table: pa.Table) -> np.ndarray:
    """The sending block of every hash in a table of messages."""
    sizes = [len(x) // 8 for x in table["hashes"].to_pylist()]
    return np.repeat(table["sender"].to_numpy(), sizes)


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is among ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values
