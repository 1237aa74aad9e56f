"""A quality classifier by the perplexity of a character model trained on trusted documents.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing over four
characters. Its counts live in tables, not in memory: each block of documents lists its
distinct n-grams, joins fetch their probabilities, and the block scores its documents. The
texts travel to their blocks compressed. Trusted documents that the model has not seen set
the thresholds: one for the whole text, one for its least likely letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickprep.llm import blocks as B
from clickprep.llm.words import text_slices
from clickprep.operators.components import saved

ORDER = 4
BLOCK_BYTES = 16 << 20
# Every block lists its distinct n-grams, so many small blocks would list the same ones again and again.
LEAST_BLOCK_BYTES = 4 << 20
# A task compresses this many bytes of text at a time.
PACK_BYTES = 32 << 20
# A document is kept up to this quantile of the trusted documents in its language.
QUANTILE = 0.995
# A short text says little about itself, so this much over the root of its length is taken off its mean surprise.
LEEWAY = 4.0
# Few documents say little about the end of their distribution. The threshold rises by their
# standard deviation times this over the root of their number.
MARGIN = 8.0
# One in so many trusted documents is held out from training.
HELD_OUT = 4
# Least likely letters of a text that are judged by themselves: this share of all letters, and at least so many.
RARE_SHARE, RARE_LEAST = 0.002, 3

# First bytes of letters in UTF-8: A to Z, a to z, and characters from U+00C0 on but for the
# blocks of punctuation and symbols (E2), full-width forms (EF) and pictographs (F0 and above).
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(0xC3, 0xE2), *range(0xE3, 0xEF)]] = True

# Characters of an n-gram take 16 bits each, the last one the lowest; rarer ones share codes.
_BITS = 16


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, and where each text's characters begin.

    Places before the first character count as a mark of their own.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.r_[data, np.zeros(3, dtype=np.uint8)].astype(np.uint64)
    code = padded[at]
    for step in range(1, 4):
        more = (data[at] >= (0xC0, 0xE0, 0xF0)[step - 1])
        code = np.where(more, code * np.uint64(61) + padded[np.minimum(at + step, len(data))], code)
    code = code % np.uint64(65_521) + np.uint64(1)
    bounds = np.searchsorted(at, offsets)
    gram = code.copy()
    for step in range(1, ORDER):
        earlier = np.r_[np.zeros(min(step, len(code)), dtype=np.uint64), code[:-step]][:len(code)]
        for k in range(step):
            first = bounds[:-1] + k
            earlier[first[first < bounds[1:]]] = 0
        gram |= earlier << np.uint64(_BITS * step)
    return gram.view(np.int64), bounds


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses the documents of a task that go to the same block into one value, so that few bytes move."""
    def pieces(docs: pa.Table) -> pa.RecordBatch:
        docs = docs.take(np.argsort(docs["block"].to_numpy(), kind="stable"))
        blocks, starts = np.unique(docs["block"].to_numpy(), return_index=True)
        docs, packed = docs.drop_columns("block").combine_chunks(), []
        for start, end in zip(starts, [*starts[1:], docs.num_rows]):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(docs.slice(start, end - start))
            packed.append(out.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(packed, pa.binary())], names=["block", "docs"])

    held, size = [], 0
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            held.append(batch.slice(texts.first_row, len(texts)))
            size += len(texts.data)
            if size > PACK_BYTES:
                yield pieces(pa.Table.from_batches(held))
                held, size = [], 0
    if held:
        yield pieces(pa.Table.from_batches(held))


def _unpack(block: pa.Table) -> list[pa.RecordBatch]:
    """The documents of a block; its many small pieces become one batch."""
    parts = [pa.ipc.open_stream(docs.as_buffer()).read_all() for docs in block["docs"]] if block.num_rows else []
    return pa.concat_tables(parts).combine_chunks().to_batches() if parts else []


def _list_grams(block: pa.Table, trusted: pa.Table) -> pa.Table:
    """Distinct n-grams of a block, each with its count in the block's trusted documents."""
    grams, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    good = trusted["id"].combine_chunks() if trusted.num_rows else pa.array([], pa.int64())
    for part in _unpack(block):
        known = pc.is_in(part.column("id"), value_set=good).to_numpy(zero_copy_only=False)
        for texts in text_slices(part.column("text")):
            found, bounds = _grams(texts.data, texts.offsets)
            weight = np.repeat(known[texts.first_row:texts.first_row + len(texts)], np.diff(bounds))
            order = np.argsort(found)
            found, weight = found[order], weight[order]
            starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
            grams.append(found[starts])
            counts.append(np.add.reduceat(weight, starts, dtype=np.int64) if len(starts) else counts[0])
    distinct, number = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(number, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)
    home = (block if block.num_rows else trusted)["block"][0].as_py()
    return pa.table({"block": pa.array(np.full(len(distinct), home, dtype=np.int32)), "gram": distinct, "count": total})


_SCORES = pa.schema([("id", pa.int64()), ("lang", pa.string()), ("surprise", pa.float64()), ("rarest", pa.float64()), ("size", pa.int64())])


def _rarest(surprise: np.ndarray) -> float:
    """Mean surprise of the least likely letters of a text; missing ones count as certain."""
    number = max(RARE_LEAST, int(len(surprise) * RARE_SHARE))
    if len(surprise) > number:
        surprise = np.partition(surprise, len(surprise) - number)[-number:]
    return float(surprise.sum()) / number


def _score(block: pa.Table, answers: pa.Table) -> pa.Table:
    order = np.argsort(answers["gram"].to_numpy()) if answers.num_rows else np.zeros(0, dtype=np.int64)
    grams, chances = (answers[c].to_numpy()[order] for c in ("gram", "log_p")) if answers.num_rows else (order, order)
    scored = []
    for part in _unpack(block):
        for texts in text_slices(part.column("text")):
            found, bounds = _grams(texts.data, texts.offsets)
            surprise = -chances[np.searchsorted(grams, found)] if len(found) else np.zeros(0)
            sums, sizes = np.r_[0.0, np.cumsum(surprise)], np.diff(bounds)
            mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, sizes)
            letters = _LETTERS[texts.data[(texts.data & 0xC0) != 0x80]]
            ends, surprise = np.r_[0, np.cumsum(letters)][bounds], surprise[letters]
            rarest = np.array([_rarest(surprise[a:b]) for a, b in zip(ends[:-1], ends[1:])], dtype=np.float64)
            rows = part.slice(texts.first_row, len(texts))
            scored.append(pa.RecordBatch.from_arrays([rows.column("id"), rows.column("lang"), pa.array(mean), pa.array(rarest), pa.array(sizes.astype(np.int64))], schema=_SCORES))
    return pa.Table.from_batches(scored, _SCORES)


def _discounts(grams: DataFrame) -> Column:
    """How much modified Kneser-Ney smoothing takes off a count: three sizes, from the counts of counts."""
    n1, n2, n3, n4 = (n or 0 for n in grams.agg(*[F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    sizes = [k - (k + 1) * y * more / n if n else k * 0.5 for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    one, two, many = (F.lit(float(min(max(size, 0.1), k))) for k, size in enumerate(sizes, 1))
    return F.when(F.col("count") == 0, 0.0).when(F.col("count") == 1, one).when(F.col("count") == 2, two).otherwise(many)


def kneser_ney(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """``(gram, p)``: the probability of each n-gram's last character after the others.

    ``grams`` hold ``(gram, count)``; those with a count of zero are scored as well. Lower
    orders count in how many different n-grams a shorter one ends.
    """
    if order == 0:
        return grams.select("gram", F.lit(1.0 / 65_536).alias("p"))
    grams = saved(grams)
    suffix = F.col("gram").bitwiseAND(F.lit((1 << _BITS * (order - 1)) - 1))
    shorter = grams.groupBy(suffix.alias("gram")).agg(F.sum((F.col("count") > 0).cast("long")).alias("count"))
    lower = kneser_ney(shorter, order - 1)
    taken = _discounts(grams)
    context = F.shiftrightunsigned("gram", _BITS).alias("context")
    contexts = (grams.where("count > 0").groupBy(context)
                .agg(F.sum("count").alias("total"), F.sum(taken).alias("freed")))
    joined = (grams.select("gram", "count", context, suffix.alias("suffix"))
              .join(contexts, "context", "left").join(lower.withColumnRenamed("gram", "suffix"), "suffix"))
    seen = (F.col("count") - taken + F.col("freed") * F.col("p")) / F.col("total")
    return joined.select("gram", F.coalesce(seen, "p").alias("p"))


def _limit(score: Column, held_out: Column, quantile: float, margin: float) -> Column:
    """The ``quantile`` of the held-out trusted documents, or of all trusted ones where none is held out."""
    def of(values: Column) -> Column:
        return (F.percentile_approx(values, quantile, 10_000)
                + F.stddev_pop(values) * margin / F.sqrt(F.count(values)))

    return F.coalesce(of(F.when(held_out, score)), of(score))


def judge_by_perplexity(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                        quantile: float = QUANTILE, leeway: float = LEEWAY, margin: float = MARGIN) -> DataFrame:
    """Scores all documents by a model of the trusted ones and says which to keep.

    ``trusted`` lists ids of documents known to be good. Most of them train the model; those
    held out set two thresholds for their language, each at the ``quantile`` of their scores:
    one for the ``perplexity``, one for ``rarest``, the mean surprise of the least likely
    letters, which tells a fluent text with a few words that trusted ones never use. A document is
    kept if it exceeds neither. Where a language has no trusted document, all are kept. Returns
    the id, language, both scores, each with its threshold, and ``kept`` for each row. A null or
    empty text has a perplexity of 1; ids may repeat or be null.
    """
    blocks = B.block_count(docs, text, BLOCK_BYTES, LEAST_BLOCK_BYTES)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    home = F.when(F.col("id").isNotNull(), B.block_of(["id"], blocks)).otherwise(B.block_of(["text"], blocks))
    packed = texts.withColumn("block", home).mapInArrow(_pack, "block int, docs binary").groupBy("block")
    good = trusted.select(F.col(doc_id).cast("long").alias("id")).where("id is not null").distinct()
    held_out = F.pmod(F.hash("id"), F.lit(HELD_OUT)) == 0
    taught = good.where(~held_out).withColumn("block", B.block_of(["id"], blocks)).groupBy("block")
    asked = saved(packed.cogroup(taught).applyInArrow(_list_grams, "block int, gram long, count long"))
    model = kneser_ney(asked.groupBy("gram").agg(F.sum("count").alias("count"))).select("gram", F.log("p").alias("log_p"))
    answers = asked.select("block", "gram").join(model, "gram")
    scored = saved(packed.cogroup(answers.groupBy("block")).applyInArrow(_score, "id long, lang string, surprise double, rarest double, size long"))
    allowed = leeway / F.sqrt(F.greatest("size", F.lit(1)))
    limits = (scored.join(good, "id", "left_semi").groupBy(F.col("lang").alias("of"))
              .agg(_limit(F.col("surprise") - allowed, held_out, quantile, margin).alias("limit"),
                   _limit(F.col("rarest"), held_out, quantile, margin).alias("rarest_threshold")))
    fits = (F.col("surprise") - allowed <= F.col("limit")) & (F.col("rarest") <= F.col("rarest_threshold"))
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(doc_id), F.col("lang").alias(lang), F.exp("surprise").alias("perplexity"),
                    F.exp(F.col("limit") + allowed).alias("threshold"), "rarest", "rarest_threshold",
                    F.coalesce(fits, F.lit(True)).alias("kept")))
