"""Packs the tokens of documents into training sequences of several permitted lengths.

Each partition packs its own documents, so nothing is shuffled and no key can become hot. A
task holds a bounded number of tokens; each such lot wastes at most a few sequences at its end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickprep.llm.alignment import SPLIT_PATTERN
from clickprep.llm.bpe import read_ranks

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
SEPARATOR = 1
# Tokens packed together.
LOT_TOKENS = 1 << 23


def attention_cost(length: int) -> float:
    """Relative work for one sequence: linear layers, and attention that grows with the square."""
    return length * (1 + length / 16384)


class _Sizes:
    """A multiset of whole numbers that finds its nearest member with one bit operation."""

    def __init__(self, top: int) -> None:
        self.items: list[list[int]] = [[] for _ in range(top + 1)]
        self.bits = 0

    def add(self, size: int, item: int) -> None:
        self.items[size].append(item)
        self.bits |= 1 << size

    def take(self, size: int) -> int:
        item = self.items[size].pop()
        if not self.items[size]:
            self.bits ^= 1 << size
        return item

    def at_least(self, size: int) -> int:
        """The smallest member of ``size`` or more, or -1."""
        above = self.bits >> size
        return size + (above & -above).bit_length() - 1 if above else -1


def _filled(room: int, waiting: np.ndarray, bits: int) -> int:
    """How much of ``room`` the waiting pieces could fill, always taking the largest that fits."""
    used, taken = 0, {}
    while room > 0 and (below := bits & ((1 << (room + 1)) - 1)):
        size = below.bit_length() - 1
        if size == 0:
            break
        taken[size] = taken.get(size, 0) + 1
        if taken[size] >= waiting[size]:
            bits ^= 1 << size
        room -= size
        used += size
    return used


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...], cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of each piece, its position there, and the length of each bin.

    Pieces go from large to small into the open bin they fill best. When none has room, a
    bin of the length with the least cost per expected content is opened, counting what
    the waiting pieces could still add. At the end each bin shrinks to the smallest
    permitted length that holds its contents.
    """
    lengths = tuple(sorted(lengths))
    top = lengths[-1]
    waiting = np.bincount(sizes, minlength=top + 1)
    bits = sum(1 << int(s) for s in np.flatnonzero(waiting))
    open_bins, content = _Sizes(top), []
    bins, positions = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for piece in np.argsort(-sizes, kind="stable"):
        size = int(sizes[piece])
        waiting[size] -= 1
        if not waiting[size]:
            bits ^= 1 << size
        room = open_bins.at_least(size)
        if room < 0:
            fits = [n for n in lengths if n >= size]
            room = min(fits, key=lambda n: cost(n) / (size + _filled(n - size, waiting, bits)))
            number = len(content)
            content.append(0)
        else:
            number = open_bins.take(room)
        bins[piece], positions[piece] = number, content[number]
        content[number] += size
        if room > size:
            open_bins.add(room - size, number)
    return bins, positions, np.array(lengths)[np.searchsorted(lengths, content)]


@lru_cache(maxsize=1)
def _tokenizer(file_name: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(SparkFiles.get(file_name)), special_tokens={})


def _pack_lot(ids: pa.Array, tokens: np.ndarray, counts: np.ndarray, first: int, lengths: tuple[int, ...], cost: Callable[[int], float]) -> tuple[int, Iterator[list[pa.Array]]]:
    """The number of sequences for some documents, and their pieces in order, a few at a time."""
    most = max(lengths) - SEPARATOR
    pieces = np.maximum(1, -(-counts // most))
    doc = np.repeat(np.arange(len(counts)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
    sizes = np.minimum(most, counts[doc] - start)
    bins, positions, bin_length = best_fit(sizes + SEPARATOR, lengths, cost)
    order, begins = np.lexsort((positions, bins)), (np.cumsum(counts) - counts)[doc] + start

    def rows() -> Iterator[list[pa.Array]]:
        for at in range(0, len(order), 1000):
            some = order[at:at + 1000]
            flat = np.concatenate([tokens[a:a + n] for a, n in zip(begins[some], sizes[some])])
            yield [pa.array(first + bins[some]), pa.array(bin_length[bins[some]]), pa.array(positions[some]), ids.take(pa.array(doc[some])), pa.array(start[some]),
                   pa.array(sizes[some]), pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes[some])], pa.int32()), pa.array(flat, pa.int32()))]

    return len(bin_length), rows()


def _pack(names: list[str], file_name: str, lengths: tuple[int, ...], cost: Callable[[int], float], lot_tokens: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ids, tokens, counts, held = TaskContext.get().partitionId() << 33, [], [], [], 0
        for batch in chain(batches, [None]):
            for at in range(0, len(batch) if batch else 0, 500):
                part = batch.slice(at, 500)
                found = [_tokenizer(file_name).encode_ordinary(text or "") for text in part.column(1).to_pylist()]
                ids.append(part.column(0))
                counts.append(np.array([len(f) for f in found], dtype=np.int64))
                tokens.append(np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(counts[-1].sum())))
                held += len(tokens[-1])
                if held < lot_tokens:
                    continue
                used, rows = _pack_lot(pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(counts), first, lengths, cost)
                yield from (pa.RecordBatch.from_arrays(row, names=names) for row in rows)
                first, ids, tokens, counts, held = first + used, [], [], [], 0
        if ids:
            _, rows = _pack_lot(pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(counts), first, lengths, cost)
            yield from (pa.RecordBatch.from_arrays(row, names=names) for row in rows)

    return pack


def pack_documents(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", lengths: tuple[int, ...] = SEQUENCE_LENGTHS,
                   cost: Callable[[int], float] = attention_cost, lot_tokens: int = LOT_TOKENS) -> DataFrame:
    """Assigns the tokens of all documents to sequences of the permitted ``lengths``.

    ``rank_file`` lists the byte-level vocabulary. Returns one row per piece: its
    ``sequence_id`` and ``sequence_length``, its ``position`` there, the document, the place of
    its first token and the ``tokens``. Each piece is followed by one separator. A document
    longer than the longest sequence is cut into full pieces and a rest; every token is placed
    exactly once. A null or empty text takes its separator only. Repeated ids are packed as
    separate documents.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    long = T.LongType()
    schema = T.StructType([
        T.StructField("sequence_id", long), T.StructField("sequence_length", long), T.StructField("position", long), T.StructField(doc_id, docs.schema[doc_id].dataType),
        T.StructField("first_token", long), T.StructField("n_tokens", long), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    return docs.select(doc_id, text).mapInArrow(_pack(schema.fieldNames(), rank_file.rstrip("/").rsplit("/", 1)[-1], lengths, cost, lot_tokens), schema)
