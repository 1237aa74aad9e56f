"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into pre-tokens with numpy. A pre-token that is itself in the vocabulary is
resolved by a minimal perfect hash, all of a slice at once. Only the rest is merged pair by
pair, each distinct one once: a heap holds the possible merges over a linked list of parts.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickprep.llm.words import hash_ranges, mix, text_slices

# Distinct merged pre-tokens that a Python worker remembers.
REMEMBERED = 200_000
# Text encoded at once: splitting takes some 80 bytes for each byte of it.
_SLICE_BYTES = 1 << 19

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
# White space by its Unicode property, as the split pattern's \s means it.
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    initials = np.array([unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)])
    kinds[initials == "L"] = _LETTER
    kinds[initials == "N"] = _NUMBER
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of valid UTF-8, and the byte each begins at."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.r_[data, np.zeros(3, dtype=np.uint8)].astype(np.uint32)
    lead = padded[at]
    points = lead.copy()
    for size, low, keep in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        rows = np.flatnonzero((lead >= low) & (lead < {2: 0xE0, 3: 0xF0, 4: 0x100}[size]))
        value = lead[rows] & keep
        for step in range(1, size):
            value = value << 6 | padded[at[rows] + step] & 0x3F
        points[rows] = value
    return points, at


def split(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which pre-tokens begin: contractions, and words, numbers, signs or white space.

    One space before a run of letters, numbers or signs belongs to it; the last white space
    before such a run stands apart if it is another character.
    """
    points, at = _code_points(data)
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kinds = _kinds()[points]
    text_start = np.zeros(n + 1, dtype=bool)
    text_start[np.searchsorted(at, offsets)] = True
    run = text_start[:-1].copy()
    run[0] = True
    run[1:] |= kinds[1:] != kinds[:-1]
    solid = run & (kinds != _SPACE)
    # The white space before a solid run: a plain space joins it, anything else is cut off.
    after_space = np.flatnonzero(solid & ~text_start[:-1])
    after_space = after_space[kinds[after_space - 1] == _SPACE]
    run[after_space - 1] = True
    joined = after_space[points[after_space - 1] == 32]
    run[joined] = False
    # Contractions: an apostrophe that begins a pre-token, followed by certain letters.
    quotes = np.flatnonzero(run & (points == 39))
    quotes = quotes[quotes + 1 < n]
    quotes = quotes[~text_start[quotes + 1]]
    one, two = points[quotes + 1], np.r_[points, 0][quotes + 2]
    two = np.where(text_start[np.minimum(quotes + 2, n)], 0, two)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    for found, size in ((quotes[short], 2), (quotes[long], 3)):
        run[found + 1] = False
        ends = found + size
        ends = ends[ends < n]
        # Letters that follow go on as a new pre-token; anything else began one anyway.
        run[ends[kinds[ends] == _LETTER]] = True
    return at[run]


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys: ``n`` keys take the places 0 to n - 1.

    Keys are put into small groups. Groups are placed from large to small, each with the
    first seed that sends all its keys to free places.
    """

    def __init__(self, keys: np.ndarray, per_group: int = 4) -> None:
        self.size, self.groups = len(keys), max(1, len(keys) // per_group)
        self.seeds = np.zeros(self.groups, dtype=np.uint64)
        self.keys = np.zeros(self.size, dtype=np.uint64)
        self.order = np.zeros(self.size, dtype=np.int64)
        group = (keys % np.uint64(self.groups)).astype(np.int64)
        by_group = np.argsort(group, kind="stable")
        counts = np.bincount(group, minlength=self.groups)
        starts = np.cumsum(counts) - counts
        taken = np.zeros(self.size, dtype=bool)
        tries = np.arange(1, 4097, dtype=np.uint64)
        for g in np.argsort(-counts, kind="stable"):
            if not counts[g]:
                break
            members = by_group[starts[g]:starts[g] + counts[g]]
            base = np.uint64(0)
            while True:
                places = self._places(keys[members][None, :], (tries + base)[:, None])
                free = ~taken[places].any(axis=1)
                if counts[g] > 1:
                    ordered = np.sort(places, axis=1)
                    free &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if free.any():
                    found = int(np.argmax(free))
                    break
                base += np.uint64(len(tries))
            self.seeds[g] = tries[found] + base
            taken[places[found]] = True
            self.keys[places[found]] = keys[members]
            self.order[places[found]] = members

    def _places(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys + seeds * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key in the list it was built from, or -1."""
        places = self._places(keys, self.seeds[(keys % np.uint64(self.groups)).astype(np.int64)])
        return np.where(self.keys[places] == keys, self.order[places], -1)


class Encoder:
    """Encodes and decodes by a table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        tokens = list(ranks)
        sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        ends = np.cumsum(sizes)
        keys = hash_ranges(np.frombuffer(b"".join(tokens), dtype=np.uint8), ends - sizes, ends)
        self.whole = PerfectHash(keys)
        self.ids = np.array([ranks[t] for t in tokens], dtype=np.int32)
        self.tokens = np.full(max(ranks.values()) + 1, None, dtype=object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.merged: dict[int, np.ndarray] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Joins neighbouring parts, always the pair with the lowest rank, the leftmost first."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            # Stale if a part has been merged since: then its parts no longer meet here.
            if middle <= i or middle >= stop or end[middle] != stop:
                continue
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if before[i] >= 0 and (rank := ranks.get(piece[before[i]:stop])) is not None:
                heapq.heappush(heap, (rank, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:end[i]]])
            i = end[i]
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of some texts, one after the other, and where each text begins and ends."""
        starts = split(data, offsets)
        ends = np.r_[starts[1:], len(data)][:len(starts)]
        keys = hash_ranges(data, starts, ends)
        known = self.whole.find(keys)
        missing = np.flatnonzero(known < 0)
        distinct, first, number = np.unique(keys[missing], return_index=True, return_inverse=True)
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        raw, merged = data.tobytes(), []
        for key, place in zip(distinct.tolist(), missing[first].tolist()):
            if (ids := self.merged.get(key)) is None:
                ids = self.merged[key] = np.array(self.merge(raw[starts[place]:ends[place]]), dtype=np.int32)
            merged.append(ids)
        sizes = np.array([len(m) for m in merged], dtype=np.int64)
        counts = np.ones(len(starts), dtype=np.int64)
        counts[missing] = sizes[number]
        token_ends = np.cumsum(counts)
        out = np.empty(int(token_ends[-1]) if len(starts) else 0, dtype=np.int32)
        hit = known >= 0
        out[(token_ends - counts)[hit]] = self.ids[known[hit]]
        if len(missing):
            flat, begins = np.concatenate(merged), np.cumsum(sizes) - sizes
            many = counts[missing]
            within = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
            out[np.repeat((token_ends - counts)[missing], many) + within] = flat[np.repeat(begins[number], many) + within]
        return out, np.r_[0, token_ends][np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids])


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token's bytes in base 64, and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def _encoder(file_name: str) -> Encoder:
    return Encoder(read_ranks(SparkFiles.get(file_name)))


def _share(docs: DataFrame, rank_file: str) -> str:
    """Sends the rank file to all executors; returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of each whole text, without special tokens.

    ``rank_file`` lists the vocabulary as ranks. A null text has no tokens. A column of
    ``docs`` named ``ids`` is replaced.
    """
    docs, name = docs.drop("ids"), _share(docs, rank_file)
    names = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(text), _SLICE_BYTES):
                ids, bounds = _encoder(name).encode(texts.data, texts.offsets)
                part = batch.slice(texts.first_row, len(texts))
                ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], ids], names=[*names, "ids"])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(tokens: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that each row's token ids stand for; null ids give no bytes."""
    tokens, name = tokens.drop("decoded"), _share(tokens, rank_file)
    names = tokens.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            values, bounds = column.values.to_numpy(), column.offsets.to_numpy()
            ends = np.where(np.asarray(column.is_valid()), bounds[1:], bounds[:-1])
            decoded = [_encoder(name).decode(values[a:b]) for a, b in zip(bounds[:-1], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*names, "decoded"])

    return tokens.mapInArrow(decode, T.StructType([*tokens.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests(tokens: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of its decoded bytes."""
    return tokens.select(
        doc_id, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
