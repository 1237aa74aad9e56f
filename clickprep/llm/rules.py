"""Quality rules as a cascade: the rule that rejects most per second of work runs first.

Counts that every document needs are taken in one vectorised pass. The remaining rules
only look at documents that no earlier rule has rejected, in an order found on a sample:
it holds what each rule costs and what share it rejects. The order changes the time a run
takes, never its result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickprep.llm.words import Texts, Words, find_words, hash_ranges, mix, text_slices, window_hashes, window_starts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SAMPLE_ROWS = 2000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (*COUNT_COLUMNS, "base_failed", "kept")

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, often = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often, again


def count_words(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """The counts of ``COUNT_COLUMNS`` for each text."""
    lead = (texts.data & 0xC0) != 0x80
    text_of = words.text_of()
    inside = np.zeros(len(texts.data) + 1, dtype=np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    in_word = np.cumsum(inside, dtype=np.int8)[:-1] > 0

    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.r_[texts.offsets[:-1], breaks + 1])
    starts = starts[starts < len(texts.data)]
    line_text = np.searchsorted(texts.offsets, starts, side="right") - 1
    ends = np.minimum(np.r_[starts[1:], len(texts.data)], texts.offsets[1:][line_text])
    ends = ends - ((ends > starts) & (texts.data[np.maximum(ends, 1) - 1] == 10))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, line_text = starts[filled], ends[filled], line_text[filled]
    _, again = _repeats(mix(hash_ranges(texts.data, starts, ends) + line_text.astype(np.uint64)))

    keys = window_hashes(hash_ranges(texts.data, words.starts, words.ends), REPEAT_WINDOW)
    places = np.flatnonzero(window_starts(words.bounds, REPEAT_WINDOW))
    often, _ = _repeats(mix(keys[places] + text_of[places].astype(np.uint64)))
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    change[places[often]] += 1
    change[places[often] + REPEAT_WINDOW] -= 1
    covered = np.cumsum(change)[:-1] > 0
    n = len(texts)
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": _per_text(lead & in_word, texts.offsets),
        "n_symbols": _per_text(_SYMBOLS[texts.data], texts.offsets),
        "n_dup_lines": np.bincount(line_text[again], minlength=n).astype(np.int64),
        "n_repeat_words": _per_text(covered, words.bounds),
    }


class Rule(NamedTuple):
    """``rejects(texts, counts)`` flags the texts to reject, for texts with at least one word."""

    name: str
    rejects: Callable[[Texts, dict[str, np.ndarray]], np.ndarray]


def _shouting(texts: Texts, counts: dict[str, np.ndarray]) -> np.ndarray:
    upper = _per_text((texts.data >= 65) & (texts.data <= 90), texts.offsets)
    lower = _per_text((texts.data >= 97) & (texts.data <= 122), texts.offsets)
    return upper > lower


def _listing(texts: Texts, counts: dict[str, np.ndarray]) -> np.ndarray:
    return 5 * _per_text(texts.data == ord("|"), texts.offsets) > counts["n_words"]


def _exclaiming(texts: Texts, counts: dict[str, np.ndarray]) -> np.ndarray:
    return 3 * _per_text(texts.data == ord("!"), texts.offsets) > counts["n_words"]


def _few_words_repeat(texts: Texts, counts: dict[str, np.ndarray]) -> np.ndarray:
    """Most words equal the word before."""
    words = find_words(texts)
    hashes = hash_ranges(texts.data, words.starts, words.ends)
    same = np.r_[False, hashes[1:] == hashes[:-1]][:len(hashes)]
    return 2 * _per_text(same, words.bounds) > counts["n_words"]


RULES = (
    Rule("symbols", lambda texts, counts: 5 * counts["n_symbols"] > counts["n_words"]),
    Rule("word_length", lambda texts, counts: (counts["word_chars"] < 2 * counts["n_words"]) | (counts["word_chars"] > 25 * counts["n_words"])),
    Rule("duplicate_lines", lambda texts, counts: 3 * counts["n_dup_lines"] > _per_text(texts.data == 10, texts.offsets) + 1),
    Rule("shouting", _shouting),
    Rule("listing", _listing),
    Rule("exclaiming", _exclaiming),
    Rule("stutter", _few_words_repeat),
)


def _take(texts: Texts, rows: np.ndarray) -> Texts:
    """Only the given texts."""
    sizes = np.diff(texts.offsets)
    keep = np.zeros(len(texts), dtype=bool)
    keep[rows] = True
    return Texts(texts.first_row, texts.data[np.repeat(keep, sizes)], np.r_[0, np.cumsum(sizes[rows])])


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def _judge(names: list[str], text: str, rules: tuple[Rule, ...]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(text)):
                counts = count_words(texts, find_words(texts))
                failed = _base_failed(counts)
                kept = np.zeros(len(texts), dtype=bool)
                left = np.flatnonzero(~failed)
                for rule in rules:
                    if not len(left):
                        break
                    left = left[~rule.rejects(_take(texts, left), {k: v[left] for k, v in counts.items()})]
                kept[left] = True
                part = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + [pa.array(counts[c]) for c in COUNT_COLUMNS]
                    + [pa.array(failed), pa.array(kept)],
                    names=[*names, *RESULT_COLUMNS])

    return judge


def _measure(text: str, rules: tuple[Rule, ...]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(text)):
                counts = count_words(texts, find_words(texts))
                left = np.flatnonzero(~_base_failed(counts))
                texts = _take(texts, left)
                counts = {k: v[left] for k, v in counts.items()}
                seconds, rejected = [], []
                for rule in rules:
                    began = time.perf_counter()
                    rejected.append(int(rule.rejects(texts, counts).sum()) if len(left) else 0)
                    seconds.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_pydict({"rule": [r.name for r in rules], "seconds": seconds, "rejected": rejected})

    return measure


def order_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by documents rejected per second of work, on at most ``sample_rows`` documents."""
    seen = (docs.select(text).limit(sample_rows).mapInArrow(_measure(text, rules), "rule string, seconds double, rejected long")
            .groupBy("rule").agg((F.sum("rejected") / (F.sum("seconds") + 1e-9)).alias("gain")).collect())
    gain = {r["rule"]: r["gain"] for r in seen}
    return tuple(sorted(rules, key=lambda rule: -gain.get(rule.name, 0.0)))


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Adds word counts and a verdict to every document.

    ``base_failed`` marks texts with fewer than 10 words, or with more than a fifth of the
    words in five-word windows that the text repeats. ``kept`` is false for these and for
    texts that a rule of the cascade rejects. A null text has no words. Columns of ``docs``
    named like a result are replaced.
    """
    docs = docs.drop(*RESULT_COLUMNS)
    schema = T.StructType([*docs.schema.fields, *[T.StructField(c, T.LongType()) for c in COUNT_COLUMNS],
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])
    return docs.mapInArrow(_judge(docs.columns, text, order_rules(docs, text, rules, sample_rows)), schema)
