"""Removes passages that an earlier document already has, by doubling window lengths.

A passage of ``window_words`` words can only be repeated if every shorter window in it is.
So windows of half the length are compared first, and only those that turn up more than
once are extended to the full length and compared again; all others are settled. For the
half length each full window is represented by the half window with the smallest hash,
which equal full windows share, so that only about every fourth window is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickprep.llm import blocks as B
from clickprep.llm.words import Texts, Words, find_words, hash_ranges, text_slices, window_hashes, window_starts

WINDOW_WORDS = 13
RESULT_COLUMNS = ("n_words", "n_removed")

# Half windows that a task gathers before it sends them.
_SEND_AT = 4 << 20
_NO_ID = np.iinfo(np.int64).max


def _half_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the smallest hash among its half windows."""
    half = (length + 1) // 2
    halves = window_hashes(hashes, half)
    n = max(0, len(hashes) - length + 1)
    least = halves[:n].copy()
    for step in range(1, length - half + 1):
        np.minimum(least, halves[step:step + n], out=least)
    return least


def _send_halves(length: int, blocks: int):
    """Sends each half window to its hash range, with the block of the document it stands in.

    A half window found twice in what one task has gathered is known to be repeated. Its
    blocks are told directly, and its hash range gets it once, however common it is.
    """

    def flush(hashes: list[np.ndarray], homes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, home = np.concatenate(hashes), np.concatenate(homes)
        order = np.argsort(found, kind="stable")
        found, home = found[order], home[order]
        first = np.r_[True, found[1:] != found[:-1]]
        times = np.diff(np.r_[np.flatnonzero(first), len(found)])
        repeated = np.repeat(times > 1, times)
        single = ~repeated
        yield B.messages(B.hash_range(found[single], blocks), 0, found[single], home[single].astype(np.int32))
        known = found[first & repeated]
        yield B.messages(B.hash_range(known, blocks), 0, known, np.full(len(known), -1, dtype=np.int32))
        told = home[repeated] * 1
        yield B.messages(told.astype(np.int32), 1, found[repeated])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, homes, gathered = [], [], 0
        for batch in batches:
            home = batch.column("block").to_numpy()
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                keys = _half_keys(hash_ranges(texts.data, words.starts, words.ends), length)
                inside = window_starts(words.bounds, length)
                of = home[texts.first_row + words.text_of()[:len(keys)]][inside]
                keys = keys[inside]
                if len(keys):
                    new = np.r_[True, (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])]
                    hashes.append(keys[new])
                    homes.append(of[new])
                    gathered += int(new.sum())
            if gathered >= _SEND_AT:
                yield from flush(hashes, homes)
                hashes, homes, gathered = [], [], 0
        if gathered:
            yield from flush(hashes, homes)

    return send


def _confirm_halves(table: pa.Table) -> pa.Table:
    """Tells each block which of its half windows other documents have as well."""
    told = np.asarray(table["sender"]) == 1
    asked = table.filter(pa.array(~told))
    hashes, homes = B.unpack(asked["hashes"], np.uint64), B.unpack(asked["details"], np.int32)
    order = np.argsort(hashes, kind="stable")
    hashes, homes = hashes[order], homes[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, dtype=np.int64)
    times = np.diff(np.r_[starts, len(hashes)])
    known = np.minimum.reduceat(homes, starts) < 0 if len(starts) else np.zeros(0, dtype=bool)
    repeated = np.repeat((times > 1) | known, times) & (homes >= 0)
    answer = B.messages(homes[repeated], 1, hashes[repeated])
    return pa.Table.from_batches([answer, *table.filter(pa.array(told)).cast(answer.schema).to_batches()])


def _windows(texts: Texts, length: int) -> tuple[Words, np.ndarray, np.ndarray]:
    words = find_words(texts)
    return words, hash_ranges(texts.data, words.starts, words.ends), window_starts(words.bounds, length)


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)


def _earliest(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, each with the smallest id that has it."""
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, dtype=np.int64)
    return hashes[starts], np.minimum.reduceat(ids, starts) if len(starts) else ids


def _send_windows(length: int, blocks: int):
    """Extends the half windows that are repeated, and sends each full window with its earliest document."""

    def send(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        halves = np.unique(B.unpack(answers["hashes"], np.uint64))
        ids, hashes, owners = _ids(docs), [], []
        if docs.num_rows and len(halves):
            for texts in text_slices(docs["text"].combine_chunks()):
                words, word_hashes, inside = _windows(texts, length)
                alive = inside & B.contains(halves, _half_keys(word_hashes, length))
                hashes.append(window_hashes(word_hashes, length)[alive])
                owners.append(ids[texts.first_row + words.text_of()[:len(alive)]][alive])
        if not hashes:
            return pa.Table.from_batches([B.messages(np.zeros(0, np.int32), 0, np.zeros(0, np.uint64))])
        found, first = _earliest(np.concatenate(hashes), np.concatenate(owners))
        return pa.Table.from_batches([B.messages(B.hash_range(found, blocks), key[0].as_py(), found, first)])

    return send


def _confirm_windows(table: pa.Table) -> pa.Table:
    """Tells each block which of its windows stand in an earlier document of another block."""
    hashes, ids, homes = B.unpack(table["hashes"], np.uint64), B.unpack(table["details"], np.int64), B.senders(table)
    distinct, first = _earliest(hashes, ids)
    late = ids > first[np.searchsorted(distinct, hashes)]
    return pa.Table.from_batches([B.messages(homes[late].astype(np.int32), 0, hashes[late])])


def _cut(texts: Texts, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the white space after each."""
    keep = np.ones(len(texts.data) + 1, dtype=np.int8)
    following = np.minimum(np.r_[words.starts[1:], len(texts.data)], texts.offsets[1:][words.text_of()]) if len(words.starts) else words.ends
    change = np.zeros(len(texts.data) + 1, dtype=np.int8)
    change[words.starts[removed]] -= 1
    np.add.at(change, following[removed], 1)
    keep = (keep + np.cumsum(change, dtype=np.int8)).astype(bool)[:-1]
    kept = np.r_[0, np.cumsum(keep)][texts.offsets]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(kept.astype(np.int64).tobytes()), pa.py_buffer(texts.data[keep].tobytes())]
    ).cast(pa.large_string()).cast(pa.string())


def _remove(length: int, text: str, names: list[str]):
    def remove(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        elsewhere = np.unique(B.unpack(answers["hashes"], np.uint64))
        ids, kept, counts, cut = _ids(docs), [], [], []
        parts, hashes, owners = [], [], []
        for texts in text_slices(docs["text"].combine_chunks()) if docs.num_rows else ():
            words, word_hashes, inside = _windows(texts, length)
            windows = window_hashes(word_hashes, length)
            owner = ids[texts.first_row + words.text_of()[:len(windows)]]
            parts.append((texts, words, windows, inside, owner))
            hashes.append(windows[inside])
            owners.append(owner[inside])
        distinct, first = _earliest(np.concatenate(hashes), np.concatenate(owners)) if hashes else (None, None)
        for texts, words, windows, inside, owner in parts:
            repeated = inside & B.contains(elsewhere, windows)
            if len(distinct):
                at = np.minimum(np.searchsorted(distinct, windows), len(distinct) - 1)
                repeated |= inside & (owner > first[at])
            change = np.zeros(len(words.starts) + 1, dtype=np.int64)
            change[:len(windows)] += repeated
            change[length:length + len(windows)] -= repeated[:max(0, len(change) - length)]
            removed = np.cumsum(change)[:-1] > 0
            kept.append(_cut(texts, words, removed))
            counts.append(words.counts)
            cut.append(np.diff(np.r_[0, np.cumsum(removed)][words.bounds]))
        columns = {name: docs["text" if name == text else f"_{name}"] for name in names}
        columns[text] = pa.chunked_array(kept, pa.string())
        columns["n_words"] = pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]), pa.int64())
        columns["n_removed"] = pa.array(np.concatenate([*cut, np.zeros(0, np.int64)]), pa.int64())
        return pa.table(columns)

    return remove


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             window_words: int = WINDOW_WORDS, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """Removes each word covered by a window of words that also starts in an earlier document.

    A window is ``window_words`` consecutive words of one document, and earlier means a
    smaller ``doc_id``. Windows are judged on the texts as given, not on what is left.
    Returns all columns of ``docs`` with the text shortened (other white space stays), the
    number of words before (``n_words``) and of those removed (``n_removed``); columns of
    ``docs`` with these two names are replaced.

    A null text has no words and becomes empty. Documents without an id come after all
    others. Rows with the same id never remove anything from each other. Windows are equal
    when their 64-bit hashes are.
    """
    docs = docs.drop(*RESULT_COLUMNS)
    names = docs.columns
    blocks = B.block_count(docs, text, block_bytes)
    block = B.block_of([doc_id, text], blocks).alias("block")
    # Both steps that need the texts take the same columns, so that Spark shuffles them once.
    texts = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("id"), block,
                        *[F.col(c).alias(f"_{c}") for c in names if c != text])

    halves = (texts.select("text", "block").mapInArrow(_send_halves(window_words, blocks), B.MESSAGE)
              .groupBy("target").applyInArrow(_confirm_halves, B.MESSAGE))
    windows = (texts.groupBy("block").cogroup(halves.groupBy("target"))
               .applyInArrow(_send_windows(window_words, blocks), B.MESSAGE)
               .groupBy("target").applyInArrow(_confirm_windows, B.MESSAGE))
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == text else f.dataType) for f in docs.schema]
                          + [T.StructField(c, T.LongType()) for c in RESULT_COLUMNS])
    return (texts.groupBy("block").cogroup(windows.groupBy("target"))
            .applyInArrow(_remove(window_words, text, names), schema))
