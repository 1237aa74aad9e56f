"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and how often.

``align_tokens`` encodes each text by a byte-level vocabulary and by a piece vocabulary, and
links the tokens whose byte ranges overlap. ``count_links`` counts every linked pair of ids
over all documents, by external counting:

* a block of documents sorts its links by pair and keeps them as a compressed run of
  (pair, document, times) in the shared folder;
* the distinct pairs of each run, with their counts, are dealt out by the second id, so that
  a pair found in every document costs one entry a block;
* a heap merges the runs of one part by second id. Once an id's pairs are counted, its
  highest count is known too, and both flow back to the runs they came from;
* each block adds them up over its documents.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickprep.llm.words import text_slices
from clickprep.session import new_run_dir

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# Text aligned at once, links in one block of documents, and run bytes for each part of the pairs.
SLICE_BYTES = 1 << 20
BLOCK_LINKS = 1 << 20
PART_BYTES = 32 << 20

# Contractions, and words, numbers or signs with the space before them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """``encode`` turns texts into ids; ``tokens`` holds the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: pa.Array


def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary in the JSON form; texts are encoded with a space before them.

    The file writes printable bytes as themselves and the others as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {token["content"] for token in described["added_tokens"] if token["special"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in special}
    coder = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Vocabulary(lambda texts: [coder.encode_ordinary(" " + text) for text in texts], pa.array(tokens, pa.binary()))


def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model, which sets a space before each text itself."""
    coder = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
    tokens = [bytes([int(p[3:-1], 16)]) if coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Vocabulary(lambda texts: coder.encode(texts, num_threads=1), pa.array(tokens, pa.binary()))


class _Encoded(NamedTuple):
    """Ids of several texts in a row, the byte each token ends at, and each text's range of tokens."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def _encode(vocabulary: Vocabulary, texts: list[str]) -> tuple[_Encoded, memoryview]:
    found = vocabulary.encode(texts)
    bounds = np.r_[0, np.cumsum([len(ids) for ids in found], dtype=np.int64)]
    ids = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(bounds[-1]))
    data = vocabulary.tokens.cast(pa.large_binary()).take(pa.array(ids))
    ends = np.frombuffer(data.buffers()[1], dtype=np.int64)[1:len(ids) + 1]
    return _Encoded(ids, ends, bounds), memoryview(data.buffers()[2] or b"").cast("B")


def _only(encoded: _Encoded, keep: np.ndarray) -> _Encoded:
    """Without the tokens of texts that are not kept."""
    sizes = np.diff(encoded.bounds)
    stay = np.repeat(keep, sizes)
    lengths = np.diff(encoded.ends, prepend=0)[stay]
    return _Encoded(encoded.ids[stay], np.cumsum(lengths), np.r_[0, np.cumsum(sizes * keep)])


class Aligner:
    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self.a, self.b = a, b
        self.size = max(len(a.tokens), len(b.tokens))
        self.names = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.size)], pa.large_string())

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Token counts, groups and links of each text; see ``align_tokens``."""
        texts = [text or "" for text in texts]
        raw = [b" " + text.encode() if text else b"" for text in texts]
        # An empty text is encoded as a lone space, and left out with those that come back changed.
        (a, a_data), (b, b_data) = _encode(self.a, texts), _encode(self.b, texts)
        a_bytes, b_bytes = np.r_[0, a.ends][a.bounds], np.r_[0, b.ends][b.bounds]
        keep = np.array([len(r) > 0 and a_data[a_bytes[i]:a_bytes[i + 1]] == r and b_data[b_bytes[i]:b_bytes[i + 1]] == r
                         for i, r in enumerate(raw)], dtype=bool)
        a, b = _only(a, keep), _only(b, keep)
        text_ends = np.r_[0, np.cumsum(np.array([len(r) for r in raw], dtype=np.int64) * keep)]

        # Between two neighbouring ends of either side lies the overlap of exactly one pair.
        ends = np.sort(np.r_[a.ends, b.ends], kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        a_at, b_at = np.searchsorted(a.ends, ends), np.searchsorted(b.ends, ends)
        shared = (a.ends[a_at] == ends) & (b.ends[b_at] == ends)
        bounds = np.searchsorted(ends, text_ends, side="right")
        links = lambda ids: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        return {
            "n_a": pa.array(np.diff(a.bounds)), "n_b": pa.array(np.diff(b.bounds)),
            "n_groups": pa.array(np.diff(np.r_[0, np.cumsum(shared)][bounds])), "n_links": pa.array(np.diff(bounds)),
            "groups": self._groups(a, b, ends[shared], text_ends[1:]), "links_a": links(a.ids[a_at]), "links_b": links(b.ids[b_at]),
        }

    def _groups(self, a: _Encoded, b: _Encoded, cuts: np.ndarray, text_ends: np.ndarray) -> pa.Array:
        """Each text's groups as text. Every id is written with the mark that follows it."""
        a_group, b_group = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)
        b_before = np.searchsorted(b.ends, np.r_[0, cuts], side="right")
        a_before = np.searchsorted(a.ends, cuts, side="right")
        written = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
        written[np.arange(len(a.ids)) + b_before[a_group]] = a.ids + self.size * (cuts[a_group] == a.ends)
        last = np.where(np.isin(b.ends, text_ends), 3, 2)
        written[np.arange(len(b.ids)) + a_before[b_group]] = b.ids + self.size * np.where(cuts[b_group] == b.ends, last, 0)
        text = self.names.take(pa.array(written))
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[a.bounds + b.bounds]
        return pa.StringArray.from_buffers(len(text_ends), pa.py_buffer(offsets.astype(np.int32)), text.buffers()[2] or pa.py_buffer(b""))


@lru_cache(maxsize=1)
def _aligner(byte_name: str, piece_name: str) -> Aligner:
    return Aligner(byte_vocabulary(SparkFiles.get(byte_name)), piece_vocabulary(SparkFiles.get(piece_name)))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Links the tokens of two vocabularies, a and b, in every text.

    Adds the numbers of tokens, groups and links as ``n_a, n_b, n_groups, n_links``. Tokens
    between two byte offsets at which tokens of both sides end form a group; ``groups`` writes
    them as ``a1,a2|b1;a3|b2,b3``. ``links_a`` and ``links_b`` hold the two ids of each link.
    Null and empty texts, and texts whose tokens do not spell a space and the text again, have
    no tokens. Columns of ``docs`` named like a result are replaced.
    """
    context = docs.sparkSession.sparkContext
    for path in (byte_file, piece_file):
        context.addFile(path)
    files = [path.rstrip("/").rsplit("/", 1)[-1] for path in (byte_file, piece_file)]
    docs = docs.drop(*COUNT_COLUMNS, "groups", "links_a", "links_b")
    names = docs.columns

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(text), SLICE_BYTES):
                part = batch.slice(texts.first_row, len(texts))
                found = _aligner(*files).align(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, *found.values()], names=[*names, *found])

    ids = T.ArrayType(T.IntegerType())
    return docs.mapInArrow(align, T.StructType([
        *docs.schema.fields, *[T.StructField(c, T.LongType()) for c in COUNT_COLUMNS],
        T.StructField("groups", T.StringType()), T.StructField("links_a", ids), T.StructField("links_b", ids)]))


def _press(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join([np.array([len(a) for a in arrays], dtype=np.int64).tobytes(), *[a.tobytes() for a in arrays]]), 1)


def _unpress(data: bytes, *types) -> list[np.ndarray]:
    data = zstandard.decompress(data)
    out, at = [], 8 * len(types)
    for size, kind in zip(np.frombuffer(data, dtype=np.int64, count=len(types)), types):
        out.append(np.frombuffer(data, dtype=kind, count=size, offset=at))
        at += out[-1].nbytes
    return out


_RUN = (np.int64, np.int64, np.int32, np.int32, np.int32)


def _run(codes: np.ndarray, places: np.ndarray) -> bytes:
    """The distinct pairs in order, their counts and numbers of documents; then those documents, with their counts."""
    order = np.argsort(codes, kind="stable")
    codes, places = codes[order], places[order]
    new_pair = np.r_[True, codes[1:] != codes[:-1]]
    entries = np.flatnonzero(new_pair | np.r_[True, places[1:] != places[:-1]])
    pairs = np.flatnonzero(new_pair)
    return _press(codes[pairs], np.diff(np.r_[pairs, len(codes)]), np.diff(np.r_[np.searchsorted(entries, pairs), len(entries)]).astype(np.int32),
                  places[entries], np.diff(np.r_[entries, len(codes)]).astype(np.int32))


def _write_runs(names: list[str], a: str, b: str, block_links: int):
    """Rows without their links but with a block and a place in it; the first row of a block carries its run."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            column = batch.column(a)
            bounds = np.r_[0, np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))]
            codes = batch.column(b).flatten().to_numpy().astype(np.int64) << 32 | column.flatten().to_numpy()
            row = 0
            while row < len(batch):
                end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_links, side="right")) - 1)
                places = np.repeat(np.arange(end - row, dtype=np.int32), np.diff(bounds[row:end + 1]))
                run = _run(codes[bounds[row]:bounds[end]], places) if len(places) else None
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in names], pa.array(np.full(len(part), block)), pa.array(np.arange(len(part), dtype=np.int32)),
                     pa.array([run] + [None] * (len(part) - 1), pa.binary())], names=[*names, "_block", "_place", "_run"])
                row, block = end, block + 1

    return write


def _deal(parts: int):
    """The pairs of each run and their counts, dealt out by the second id of the pair."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, run in zip(batch.column("_block").to_pylist(), batch.column("_run").to_pylist()):
                pairs, counts = _unpress(run, *_RUN)[:2]
                part = (pairs >> 32) % parts
                found = np.unique(part)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(found, pa.int32()), "block": pa.array(np.full(len(found), block)),
                    "run": pa.array([_press(pairs[part == p], counts[part == p]) for p in found], pa.binary())})

    return deal


def _merge(table: pa.Table) -> pa.Table:
    """Counts the pairs of several runs, second id by second id, and answers each run.

    An answer holds the total of each of the run's pairs, negative unless it is the highest of its second id.
    """
    runs = [_unpress(run, np.int64, np.int64) for run in table["run"].to_pylist()]
    ids = [pairs >> 32 for pairs, _ in runs]
    cuts = [np.r_[np.flatnonzero(np.r_[True, i[1:] != i[:-1]]), len(i)].tolist() for i in ids]
    answers = [np.empty_like(pairs) for pairs, _ in runs]
    heap = [(int(i[0]), run, 0) for run, i in enumerate(ids)]
    heapq.heapify(heap)
    while heap:
        second, pieces = heap[0][0], []
        while heap and heap[0][0] == second:
            _, run, step = heap[0]
            start, end = cuts[run][step:step + 2]
            pieces.append((run, start, end))
            if end < len(ids[run]):
                heapq.heapreplace(heap, (int(ids[run][end]), run, step + 1))
            else:
                heapq.heappop(heap)
        pairs, which = np.unique(np.concatenate([runs[run][0][start:end] for run, start, end in pieces]), return_inverse=True)
        totals = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(totals, which, np.concatenate([runs[run][1][start:end] for run, start, end in pieces]))
        told, at = np.where(totals == totals.max(), totals, -totals)[which], 0
        for run, start, end in pieces:
            answers[run][start:end] = told[at:at + end - start]
            at += end - start
    return pa.table({"block": table["block"], "part": table["part"], "answer": pa.array([_press(a) for a in answers], pa.binary())})


def _add_up(parts: int):
    """Sums the answers to a block over the links of each of its documents."""
    def add_up(runs: pa.Table, answers: pa.Table) -> pa.Table:
        pairs, _, documents, places, times = _unpress(runs["_run"][0].as_py(), *_RUN)
        answers = answers.sort_by("part")["answer"].to_pylist()
        told = np.empty_like(pairs)
        told[np.argsort((pairs >> 32) % parts, kind="stable")] = np.concatenate([_unpress(a, np.int64)[0] for a in answers])
        told = np.repeat(told, documents)
        best, total = np.zeros((2, int(places.max()) + 1), dtype=np.int64)
        np.add.at(total, places, np.abs(told) * times)
        np.add.at(best, places, (told > 0) * times.astype(np.int64))
        rows = np.flatnonzero(total)
        return pa.table({"_block": np.full(len(rows), runs["_block"][0].as_py()), "_place": pa.array(rows, pa.int32()),
                         "n_best": best[rows], "count_sum": total[rows]})

    return add_up


def count_links(linked: DataFrame, a: str = "links_a", b: str = "links_b", block_links: int = BLOCK_LINKS) -> DataFrame:
    """Adds how often the linked pairs of each row occur in all rows, and drops the links.

    ``count_sum`` adds up, over the links of a row, how many links hold the same pair of ids.
    ``n_best`` counts the links whose pair is the most frequent of its second id, ties included.
    Rows without links get zeros. Repeated rows stay apart. The rows are written to the shared
    folder once, so that a lost executor repeats no encoding. A task holds the pairs of one
    part of the second ids: an entry for each pair and block, whatever a pair's frequency.
    """
    linked, spark = linked.drop("n_best", "count_sum"), linked.sparkSession
    names = [c for c in linked.columns if c not in (a, b)]
    schema = T.StructType([*linked.select(*names).schema.fields, T.StructField("_block", T.LongType()),
                           T.StructField("_place", T.IntegerType()), T.StructField("_run", T.BinaryType())])
    folder = new_run_dir(spark, "token_links")
    linked.mapInArrow(_write_runs(names, a, b, block_links), schema).write.parquet(folder)
    rows = spark.read.schema(schema).parquet(folder)
    runs = rows.select("_block", "_run").where("_run is not null")
    size = runs.agg(F.sum(F.octet_length("_run"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    answers = (runs.mapInArrow(_deal(parts), "part int, block long, run binary")
               .groupBy("part").applyInArrow(_merge, "block long, part int, answer binary"))
    sums = (runs.groupBy("_block").cogroup(answers.groupBy("block"))
            .applyInArrow(_add_up(parts), "_block long, _place int, n_best long, count_sum long"))
    return (rows.select(*names, "_block", "_place").join(sums, ["_block", "_place"], "left")
            .select(*names, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]))
