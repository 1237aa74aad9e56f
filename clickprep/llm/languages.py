"""Language identification that also finds the parts of a text written in different languages.

A model counts the letter sequences of every language. A word's script leaves only the
languages written in it; its letter sequences give each of those a score. The labels of all
words of a text are then chosen together by the Viterbi algorithm: changing the language
between two words costs a fixed penalty, so that single odd words do not split a sentence.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickprep.llm.words import Texts, text_slices

UNKNOWN = "und"
SWITCH_PENALTY = 12.0
# A language is written in every script that has at least this share of its letters.
LEAST_SCRIPT_SHARE = 0.02
# Letter sequences share this many counts per language.
SEQUENCES = 1 << 16
SMOOTHING = 0.5
# Scripts without spaces between words are cut into pieces of this many letters.
WORD_LETTERS = 24
_SLICE_BYTES = 1 << 20
_FOREIGN = -1e4

# Unicode ranges of scripts; letters elsewhere count as one more script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)], "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F)], "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)], "Bengali": [(0x980, 0x9FF)], "Gurmukhi": [(0xA00, 0xA7F)], "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)], "Tamil": [(0xB80, 0xBFF)], "Telugu": [(0xC00, 0xC7F)], "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)], "Sinhala": [(0xD80, 0xDFF)], "Thai": [(0xE00, 0xE7F)], "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)], "Myanmar": [(0x1000, 0x109F)], "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)], "Ethiopic": [(0x1200, 0x139F)], "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Script (0 if not a letter) and lower-case form of each code point."""
    size = 0x323B1
    letter = np.array([unicodedata.category(chr(c))[0] == "L" for c in range(size)])
    script = np.full(size, len(SCRIPTS) + 1, dtype=np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first:last + 1] = number
    lower = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(size)], dtype=np.uint64)
    return script * letter, lower


class WordLetters(NamedTuple):
    """The words of some texts: where each begins and ends in its text, their scripts and sequences.

    ``sequences`` has one number for each letter, from the two letters before it and itself,
    and ``last`` one for each word's end; ``first_letter`` says where a word's letters begin.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    scripts: np.ndarray
    sequences: np.ndarray
    last: np.ndarray
    first_letter: np.ndarray


def _mix(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    value = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xD6E8FEB86659FD93) + c
    return ((value ^ value >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64) % SEQUENCES


def read_letters(texts: Texts) -> WordLetters:
    points = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    text_starts = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)][texts.offsets]
    script_of, lower_of = _letters()
    points = np.minimum(points, len(script_of) - 1)
    scripts = script_of[points]
    at = np.flatnonzero(scripts)
    scripts, low = scripts[at], lower_of[points[at]]
    new_text = np.zeros(len(points) + 1, dtype=bool)
    new_text[text_starts] = True
    begins = np.r_[True, (np.diff(at) > 1) | (scripts[1:] != scripts[:-1])][:len(at)] | new_text[at]
    first = np.flatnonzero(begins)
    within = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
    begins |= within % WORD_LETTERS == 0
    first = np.flatnonzero(begins)
    one = np.where(within > 0, np.r_[np.uint64(0), low][:len(low)], np.uint64(1))
    two = np.where(within > 1, np.r_[np.zeros(2, dtype=np.uint64), low][:len(low)], np.uint64(1))
    end = np.r_[first[1:], len(at)][:len(first)] - 1
    starts = at[first]
    bounds = np.searchsorted(starts, text_starts)
    base = np.repeat(text_starts[:-1], np.diff(bounds))
    return WordLetters(starts - base, at[end] + 1 - base, bounds, scripts[first], _mix(two, one, low),
                       _mix(one[end], low[end], np.uint64(2)), first)


def _count(text: str, lang: str):
    """Per language, how often each letter sequence occurs; behind them, the letters of each script."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, totals = SEQUENCES + len(SCRIPTS) + 2, defaultdict(int)
        for batch in batches:
            for texts in text_slices(batch.column(text), _SLICE_BYTES):
                words = read_letters(texts)
                told = batch.column(lang).slice(texts.first_row, len(texts)).dictionary_encode()
                text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
                word_lang = told.indices.to_numpy()[text_of].astype(np.int64) * size
                letters = np.diff(np.r_[words.first_letter, len(words.sequences)])
                found = np.bincount(np.r_[np.repeat(word_lang, letters) + words.sequences, word_lang + words.last], minlength=size * len(told.dictionary))
                found += np.bincount(word_lang + SEQUENCES + words.scripts, weights=letters, minlength=len(found)).astype(np.int64)
                for name, counts in zip(told.dictionary.to_pylist(), found.reshape(-1, size)):
                    totals[name] = totals[name] + counts
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(used), pa.string()), "sequence": pa.array(used, pa.int32()), "n": counts[used]})

    return count


class Model(NamedTuple):
    """``weights[sequence, language]`` are log probabilities; ``written[script, language]`` tells which scripts a language uses."""

    languages: list[str]
    weights: np.ndarray
    written: np.ndarray


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Counts the letter sequences of all labelled texts; rows without a language or text are left out.

    The model takes a quarter of a megabyte for each language, whatever the number of texts.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = (known.mapInArrow(_count("text", "lang"), "lang string, sequence int, n long")
              .groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toArrow())
    names, columns = np.unique(np.array(counts["lang"].to_pylist(), dtype=object), return_inverse=True)
    table = np.zeros((SEQUENCES + len(SCRIPTS) + 2, len(names)))
    table[counts["sequence"].to_numpy(), columns] = counts["n"].to_numpy()
    sequences, scripts = table[:SEQUENCES] + SMOOTHING, table[SEQUENCES:]
    return Model(names.tolist(), np.log(sequences / sequences.sum(axis=0)).astype(np.float32),
                 scripts >= LEAST_SCRIPT_SHARE * scripts.sum(axis=0))


def score_words(model: Model, words: WordLetters) -> np.ndarray:
    """A score for each word and language; languages not written in the word's script are far behind."""
    if not len(words.starts):
        return np.zeros((0, len(model.languages)), dtype=np.float32)
    scores = np.add.reduceat(model.weights[words.sequences], words.first_letter, axis=0) + model.weights[words.last]
    possible = model.written[words.scripts]
    none = ~possible.any(axis=1)
    scores[~possible] = _FOREIGN
    scores[none] = 0
    return scores


def _settled(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each text that has only one, else -1.

    A text stays in its best language if no run of words gains half a penalty in another: then
    ``k`` parts in other languages gain less than the ``k - 1`` changes between them cost.
    """
    filled = np.flatnonzero(np.diff(bounds))
    found = np.full(len(bounds) - 1, -1)
    if not len(filled):
        return found
    starts, sizes = bounds[:-1][filled], np.diff(bounds)[filled]
    best = np.add.reduceat(scores.astype(np.float64), starts, axis=0).argmax(axis=1)
    own = scores[np.arange(len(scores)), np.repeat(best, sizes)]
    # Steps are cut at a full penalty down, which only makes runs look better. Every text
    # lies below the one before, so that the running minimum begins anew with it.
    level = np.repeat(np.arange(len(filled)) * -2 * penalty * len(scores), sizes)
    settled = np.ones(len(filled), dtype=bool)
    for language in scores.T:
        gain = np.maximum(language - own, -penalty).astype(np.float64)
        after = np.cumsum(gain) + level
        least = np.minimum.accumulate(after - gain)
        settled &= np.maximum.reduceat(after - least, starts) < penalty / 2
    found[filled] = np.where(settled, best, -1)
    return found


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of every word: the labels with the highest sum of scores, less a penalty for each change.

    All texts advance together, word by word. Among equal sums a text stays in its language.
    """
    labels = np.repeat(_settled(scores, bounds, penalty), np.diff(bounds))
    sizes = np.diff(bounds)
    open_texts = np.flatnonzero((sizes > 0) & (labels[np.minimum(bounds[:-1], len(labels) - 1)] < 0)) if len(labels) else np.zeros(0, dtype=np.int64)
    if not len(open_texts):
        return labels
    open_texts = open_texts[np.argsort(-sizes[open_texts], kind="stable")]
    starts, sizes = bounds[:-1][open_texts], sizes[open_texts]
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    stays, leaders = np.ones(scores.shape, dtype=bool), np.zeros(len(scores), dtype=np.int32)
    sums = scores[starts].astype(np.float64)
    for step in range(1, sizes[0]):
        n = active[step]
        words, reached = starts[:n] + step, sums[:n]
        leader = reached.argmax(axis=1)
        change = reached[np.arange(n), leader][:, None] - penalty
        stays[words], leaders[words] = reached >= change, leader
        np.maximum(reached, change, out=reached)
        reached += scores[words]
    current = sums.argmax(axis=1)
    for step in range(sizes[0] - 1, -1, -1):
        n = active[step]
        words = starts[:n] + step
        labels[words] = current[:n]
        current[:n] = np.where(stays[words, current[:n]], current[:n], leaders[words])
    return labels


SPANS = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _judge(model: Model, words: list[WordLetters], scores: np.ndarray, penalty: float) -> list[pa.Array]:
    """Language, its share of the letters, and spans of each text."""
    bounds = np.r_[0, np.cumsum(np.concatenate([np.diff(w.bounds) for w in words]))]
    starts, ends = [np.concatenate([getattr(w, side) for w in words]) for side in ("starts", "ends")]
    labels, n, size = label_words(scores, bounds, penalty), len(bounds) - 1, len(model.languages)
    text_of = np.repeat(np.arange(n), np.diff(bounds))
    letters = np.bincount(text_of * size + labels, weights=ends - starts, minlength=n * size).reshape(n, size)
    total = letters.sum(axis=1)
    best = letters.argmax(axis=1)
    share = np.where(total > 0, letters[np.arange(n), best] / np.maximum(total, 1), 0.0)
    names = pa.array([*model.languages, UNKNOWN])
    first = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])][:len(labels)])
    last = np.r_[first[1:], len(labels)][:len(first)] - 1
    spans = pa.StructArray.from_arrays([names.take(pa.array(labels[first])), pa.array(starts[first], pa.int32()), pa.array(ends[last], pa.int32())],
                                       ["lang", "start", "end"])
    return [names.take(pa.array(np.where(total > 0, best, size))), pa.array(share),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds), pa.int32()), spans)]


def identify_languages(docs: DataFrame, model: Model, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``lang_spans`` to every document.

    ``lang_pred`` is the language of most letters and ``score`` their share; the first by name
    wins a tie. ``lang_spans`` lists the parts of the text by language, as ``(lang, start,
    end)`` in characters. A null text, one without letters, and any text under a model without
    languages get ``und``, a score of 0 and no spans. Columns of ``docs`` named like a result
    are replaced.
    """
    results = ("lang_pred", "score", "lang_spans")
    docs = docs.drop(*results)
    names, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not len(batch):
                continue
            if model.languages:
                words, scores = [], []
                for texts in text_slices(batch.column(text), _SLICE_BYTES):
                    read = read_letters(texts)
                    scores.append(score_words(model, read))
                    words.append(read._replace(sequences=None, last=None, first_letter=None))
                found = _judge(model, words, np.concatenate(scores), penalty)
            else:
                found = [pa.array([UNKNOWN] * len(batch)), pa.array([0.0] * len(batch)), pa.array([[]] * len(batch), pa.list_(pa.struct(
                    [("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*names, *results])

    return docs.mapInArrow(identify, T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("lang_spans", SPANS)]))
