"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Unit vectors at a small distance fall into the same cells of quantised random projections.
Several tables of such cells give the candidates; each is then checked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickprep.llm.words import mix
from clickprep.operators.components import connected_components, saved

MIN_COSINE = 0.98
# With these, a pair at a cosine of 0.98 shares a cell of at least one table with a
# probability of 0.9999, an unrelated pair with about 0.01.
TABLES, PROJECTIONS, CELL_WIDTH = 16, 10, 2.0
# A cell with more vectors is compared part by part, each pair of parts in a group of its own.
PART_ROWS = 512


def _lengths(column: pa.Array) -> np.ndarray:
    """The length of each vector; 0 for a null."""
    return np.where(np.asarray(column.is_valid()), np.diff(column.offsets.to_numpy()), 0)


def _units(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of one length in double precision, and the rows they come from; unusable vectors are left out."""
    whole = np.flatnonzero(_lengths(column) == width)
    places = column.offsets.to_numpy()[whole][:, None] + np.arange(width)
    values = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)[places]
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        largest = np.abs(values).max(axis=1, keepdims=True)
        scaled = values / largest
        units = scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    good = np.isfinite(units).all(axis=1)
    return units[good], whole[good]


def _cells(tables: int, projections: int, width: float, seed: int):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = _lengths(batch.column("vector"))
            for length in np.unique(lengths[lengths > 0]):
                units, rows = _units(batch.column("vector"), length)
                if not len(rows):
                    continue
                random = np.random.default_rng(seed)
                lines = random.standard_normal((length, tables * projections))
                shifts = random.uniform(0, width, tables * projections)
                grid = np.floor((units @ lines + shifts) / width).astype(np.int64).astype(np.uint64)
                keys = np.zeros((len(rows), tables), dtype=np.uint64)
                for step in range(projections):
                    keys = mix(keys * np.uint64(31) + grid[:, step::projections] + np.uint64(step))
                flat = pa.array(keys.astype(np.int64).ravel())
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), part.column("vector"),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, tables, dtype=np.int32)), flat)],
                    names=["id", "label", "vector", "cells"])

    return cells


def _compare(min_cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links of each vector in one group, and the smallest vector of its component there.

        A pair that shares cells in several tables is counted in the first of them only.
        """
        ids, part = group["id"].to_numpy(), group["part"].to_numpy()
        table = int(group["table"][0].as_py())
        cells = group["cells"].combine_chunks().values.to_numpy().reshape(len(ids), -1)
        vectors = group["vector"].combine_chunks()
        units, _ = _units(vectors, _lengths(vectors)[0])
        linked = units @ units.T >= min_cosine
        linked &= ids[:, None] != ids[None, :]
        if group["first"][0].as_py() != group["second"][0].as_py():
            linked &= part[:, None] != part[None, :]
        for earlier in range(table):
            linked &= cells[:, earlier][:, None] != cells[:, earlier][None, :]
        counts = linked.sum(axis=1)
        rows = np.flatnonzero(counts)
        linked, roots = linked[np.ix_(rows, rows)], ids[rows]
        while len(rows):
            lower = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == roots).all():
                break
            roots = lower
        return pa.table({"id": ids[rows], "links": counts[rows].astype(np.int64), "root": roots})

    return compare


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 min_cosine: float = MIN_COSINE, tables: int = TABLES, projections: int = PROJECTIONS,
                 cell_width: float = CELL_WIDTH, part_rows: int = PART_ROWS, seed: int = 7) -> DataFrame:
    """Links vectors of equal label whose cosine is at least ``min_cosine``.

    Returns one row per id: the number of other vectors it is linked with, the smallest id
    that its links lead to, and whether that is itself (``kept``). Vectors that are null,
    empty, zero or not finite, and those without id or label, link with nothing, and vectors
    of different length not with each other. Rows that share an id are never linked with each other; their
    links are added up.
    """
    # Only vectors of one length can be alike, so the length is part of the label that they must share.
    shared = F.concat(F.size(vector).cast("string"), F.lit(":"), F.col(label).cast("string")).alias("label")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), shared, F.col(vector).alias("vector"))
    kind = rows.schema["vector"].dataType.simpleString()
    usable = rows.where("id is not null and label is not null")
    hashed = usable.mapInArrow(_cells(tables, projections, cell_width, seed), f"id long, label string, vector {kind}, cells array<long>")
    places = hashed.select("*", F.posexplode("cells").alias("table", "cell"))
    sizes = places.groupBy("label", "table", "cell").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / part_rows).cast("int")
    spread = (places.join(sizes, ["label", "table", "cell"])
              .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other")))
    found = (spread.select("label", "table", "cell", "first", "second", "part", "id", "vector", "cells")
             .groupBy("label", "table", "cell", "first", "second")
             .applyInArrow(_compare(min_cosine), "id long, links long, root long"))
    found = saved(found.groupBy("id", "root").agg(F.sum("links").alias("links")))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (rows.select("id").distinct()
            .join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(vec_id), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id"))))
