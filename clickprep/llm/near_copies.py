"""Near-duplicate documents by order-sensitive MinHash and banded alignment.

A sketch of a document is the pair of its five-word shingles with the smallest hashes, in
the order in which they stand in the text. Texts that differ by a few edits share most
sketches, texts with the same words in another order do not. Documents that share a sketch
are candidates; aligning their shingles decides.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickprep.llm.words import find_words, hash_ranges, mix, text_slices, window_hashes
from clickprep.operators.components import connected_components, saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A pair at a similarity of 0.8 shares one sketch with a probability of about 0.64, and at
# least one of ten with more than 0.9999.
SKETCHES = 10
# Documents with a common sketch are compared in parts of this size.
PART_ROWS = 256

_SEEDS = mix(np.arange(1, 129, dtype=np.uint64))


def _occurrences(keys: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each."""
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]] if len(keys) else np.zeros(0, dtype=bool)
    starts = np.flatnonzero(new)
    out = np.empty(len(keys), dtype=np.uint64)
    out[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(np.r_[starts, len(keys)]))
    return out


def _sketches(shingles: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` order-sensitive sketches for each text; ``bounds`` delimit its shingles, at least one."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    labelled = mix(shingles + mix(_occurrences(mix(shingles + text.astype(np.uint64)))))
    out = np.empty((len(bounds) - 1, count), dtype=np.uint64)
    for k in range(count):
        hashes = mix(labelled ^ _SEEDS[k])
        places = []
        for _ in range(2):
            least = np.minimum.reduceat(hashes, bounds[:-1])
            found = np.flatnonzero(hashes == least[text])
            places.append(found[np.searchsorted(found, bounds[:-1])])
            hashes[found] = np.iinfo(np.uint64).max
        first, second = np.minimum(*places), np.maximum(*places)
        out[:, k] = mix(shingles[first] * np.uint64(3) + mix(shingles[second]) + _SEEDS[k])
    return out


def _features(sketches: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                hashes = hash_ranges(texts.data, words.starts, words.ends)
                sizes = np.maximum(0, words.counts - SHINGLE_WORDS + 1)
                rows = np.flatnonzero(sizes)
                made = np.zeros((len(texts), sketches), dtype=np.uint64)
                if len(rows):
                    places = np.repeat(words.bounds[:-1][rows], sizes[rows])
                    bounds = np.r_[0, np.cumsum(sizes[rows])]
                    places += np.arange(len(places)) - np.repeat(bounds[:-1], sizes[rows])
                    made[rows] = _sketches(window_hashes(hashes, SHINGLE_WORDS)[places], bounds, sketches)
                # Equal word sequences have equal sums over words and places.
                totals = []
                place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], words.counts)
                for seed in (np.uint64(1), np.uint64(2)):
                    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes + mix(place.astype(np.uint64) * np.uint64(4) + seed)))]
                    totals.append(mix(sums[words.bounds[1:]] - sums[words.bounds[:-1]] + words.counts.astype(np.uint64)).astype(np.int64))
                short, cuts = hashes.astype(np.uint16), words.bounds
                offsets = np.where(sizes > 0, sketches, 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(texts.first_row, len(texts)), pa.array(totals[0]), pa.array(totals[1]),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(offsets)].astype(np.int32)), pa.array(made[sizes > 0].astype(np.int64).ravel())),
                    pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                ], names=["id", "digest", "check", "sketches", "words"])

    return features


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = MIN_SIMILARITY) -> float:
    """Shingles that ``a`` and ``b`` share in the same order, over all their shingles.

    Only a band around the diagonal is searched, wide enough for every alignment that
    reaches ``least``; below that the result may be too small.
    """
    total = len(a) + len(b)
    need = int(np.ceil(least * total / (1 + least) - 1e-9))
    before, after = len(b) - need, len(a) - need
    if before < 0 or after < 0:
        return 0.0
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    differ = np.flatnonzero(a[::-1][:n - head] != b[::-1][:n - head])
    tail = int(differ[0]) if len(differ) else n - head
    a, b = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    places = defaultdict(list)
    for j, shingle in enumerate(a):
        places[shingle].append(j)
    row = everything = (1 << len(a)) - 1
    for i, shingle in enumerate(b):
        if at := places.get(shingle):
            match = 0
            for j in at[bisect_left(at, i - before):bisect_right(at, i + after)]:
                match |= 1 << j
            if match:
                hit = row & match
                row = ((row + hit) | (row - hit)) & everything
    common = head + tail + len(a) - row.bit_count()
    return common / (total - common)


def _compare(least: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links between the components that one group's documents belong to, not every similar pair.

        Documents of side 0 are compared with each other, those of side 1 with those of side 2.
        """
        component, side = group["component"].to_numpy(), group["side"].to_numpy()
        shingles = [window_hashes(np.frombuffer(w, dtype=np.uint16).astype(np.uint64), SHINGLE_WORDS) for w in group["words"].to_pylist()]
        sizes = np.array([len(s) for s in shingles])
        starts = np.cumsum(sizes) - sizes
        distinct, numbers = np.unique(np.concatenate(shingles), return_inverse=True)
        group_of = {int(c): int(c) for c in component}

        def find(x: int) -> int:
            while group_of[x] != x:
                group_of[x] = x = group_of[group_of[x]]
            return x

        links = []
        for i in np.flatnonzero(side < 2).tolist():
            # What each text has in common with this one in any order bounds what it has in the same order.
            here = np.zeros(len(distinct), dtype=bool)
            here[numbers[starts[i]:starts[i] + sizes[i]]] = True
            common = np.minimum(np.add.reduceat(here[numbers], starts, dtype=np.int64), sizes[i])
            likely = common >= least * (sizes + sizes[i] - common) - 1e-6
            if side[i]:
                likely &= side == 2
            else:
                likely[:i + 1] = False
            for j in np.flatnonzero(likely).tolist():
                one, other = find(int(component[i])), find(int(component[j]))
                if one != other and aligned_similarity(shingles[i], shingles[j], least) >= least:
                    group_of[max(one, other)] = min(one, other)
                    links.append((one, other))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _link(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``members`` hold ``bucket, part, id, component, side``."""
    return (members.join(texts, "id").select("bucket", "part", "id", "component", "side", "words")
            .groupBy("bucket", "part").applyInArrow(_compare(least), "a long, b long"))


def _pair_parts(split: DataFrame, part_rows: int) -> DataFrame:
    """Brings each stray together with all documents of its bucket and of about its length, two bounded parts at a time.

    ``split`` holds ``bucket, id, level, component, stray``. Similar documents are at most
    one level apart, so parts are filled in the order of levels and meet only those nearby.
    """
    levels = split.groupBy("bucket", "stray", "level").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("bucket", "stray").orderBy("level")) - F.col("rows")
    place = F.col("before") + F.pmod(F.xxhash64("id", "bucket"), F.col("rows"))
    placed = saved(split.join(levels.withColumn("before", before), ["bucket", "stray", "level"])
                   .select("bucket", "id", "level", "component", "stray", F.struct("stray", F.floor(place / part_rows).alias("number")).alias("own")))
    others = placed.groupBy("bucket", F.col("own").alias("other")).agg(F.min("level").alias("low"), F.max("level").alias("high"))
    met = placed.join(others, "bucket").where("(stray or other.stray) and level between low - 1 and high + 1")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return met.select("bucket", F.struct(F.least("own", "other"), F.greatest("own", "other")).alias("part"), "id", "component", side.alias("side"))


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_similarity: float = MIN_SIMILARITY,
                      sketches: int = SKETCHES, part_rows: int = PART_ROWS) -> DataFrame:
    """Groups documents that are copies of each other or nearly so.

    Two documents are linked when their words are equal, or when they share at least
    ``min_similarity`` of their five-word shingles in the same order. Returns one row per
    id: ``class_id``, the smallest id that its links lead to, and ``kept``, whether that is
    the document itself. Texts without words are copies of each other; texts of fewer than
    five words have exact copies only. Documents without an id are left out. Rows that
    repeat an id are one document; if their texts differ, the smallest of their classes counts.

    Documents with a common sketch are first compared within parts of ``part_rows``. Where
    a sketch has several parts, those that did not join its largest component are then
    compared with all of its documents whose length allows the similarity, two parts at a
    time, so that large groups lose no link, and no task holds more than two parts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    # The shorter of two similar texts has at least ``min_similarity`` of the other's shingles:
    # their levels differ by one at most. The small term keeps rounding from making it two.
    shingles = F.greatest(F.length("words") / 2 - (SHINGLE_WORDS - 1), F.lit(1.0))
    level = F.floor(F.log(shingles) / (1e-9 - math.log(max(min_similarity, 1e-9))))
    features = saved(rows.mapInArrow(_features(sketches), "id long, digest long, check long, sketches array<long>, words binary").withColumn("level", level))
    exact = saved(features.groupBy("digest", "check").agg(F.min("id").alias("first")))
    firsts = features.join(exact, [features.digest == exact.digest, features.check == exact.check, features.id == exact["first"]], "left_semi")
    texts = firsts.select("id", "words")

    places = (firsts.select("id", "level", F.posexplode("sketches").alias("table", "sketch"))
              .select("id", "level", F.xxhash64("table", "sketch").alias("bucket")).distinct())
    # Sketches shared by the very same documents give the same comparisons: one of them is enough.
    buckets = (places.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id") % 2_000_000_011).alias("members"),
                                            F.sum(F.xxhash64("id", F.lit(1)) % 2_000_000_011).alias("again"))
               .where("size > 1").groupBy("size", "members", "again").agg(F.min("bucket").alias("bucket")))
    parts = F.ceil(F.col("size") / part_rows).cast("int")
    members = saved(places.join(saved(buckets.select("bucket", "size")), "bucket")
                    .select("bucket", "id", "level", "size", F.pmod(F.xxhash64("id", "bucket"), parts).cast("int").alias("part")))
    links = saved(_link(members.select("bucket", "part", "id", F.col("id").alias("component"), F.lit(0).alias("side")), texts, min_similarity))

    found = saved(connected_components(links))
    large = (members.where(F.col("size") > part_rows).join(found, F.col("id") == F.col("node"), "left")
             .select("bucket", "id", "level", F.coalesce("component", "id").alias("component")))
    main = (large.groupBy("bucket", "component").count().groupBy("bucket")
            .agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("all")).where("most.count < all"))
    split = large.join(saved(main.select("bucket", F.col("most.component").alias("main"))), "bucket").withColumn("stray", F.col("component") != F.col("main"))
    bridges = connected_components(_link(_pair_parts(split, part_rows), texts, min_similarity))

    copies = features.join(exact, ["digest", "check"]).select("id", "first")
    joined = copies.join(found, F.col("first") == F.col("node"), "left").select("id", F.coalesce("component", "first").alias("class_id"))
    return (joined.join(bridges, F.col("class_id") == F.col("node"), "left")
            .groupBy("id").agg(F.min(F.coalesce("component", "class_id")).alias("class_id"))
            .select(F.col("id").alias(doc_id), "class_id")
            .withColumn("kept", F.col(doc_id) == F.col("class_id")))
