"""CSV files whose columns are found by each file's own header.

Files of one folder may differ in their column order. Spark reads every line as plain fields;
as a file with possible line breaks in its text is never split, its header comes first in its
task and tells where the fields of the following lines belong. Fields move as whole Arrow
columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Text is taken as it stands, with its spaces and line breaks; quotes are doubled inside fields.
EXACT_TEXT = {"multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": ""}


def _bind(names: Sequence[str], optional: Sequence[str], width: int):
    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places = None, {}
        for batch in batches:
            files = batch.column("_path").dictionary_encode()
            changes = np.flatnonzero(np.diff(files.indices.to_numpy())) + 1
            for start, end in zip([0, *changes], [*changes, len(batch)]):
                if start == end:
                    continue
                path = files[start].as_py()
                if path != current:
                    current, header = path, [batch.column(i)[start].as_py() for i in range(width)]
                    places = {name: header.index(name) for name in names if name in header}
                    missing = [name for name in names if name not in places and name not in optional]
                    if missing:
                        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
                    start += 1
                rows = batch.slice(start, end - start)
                found = [rows.column(places[name]) if name in places else pa.nulls(len(rows), pa.string()) for name in names]
                yield pa.RecordBatch.from_arrays([*found, rows.column("source_file"), rows.column("arrived_at")], names=[*names, "source_file", "arrived_at"])

    return bind


def read_headed_csv(spark: SparkSession, path, names: Sequence[str], optional: Sequence[str] = (), stream: DataStreamReader | None = None,
                    width: int | None = None) -> DataFrame:
    """The columns ``names`` of CSV files as text, with the name and modification time of each row's file.

    A column that a file lacks is null if it is ``optional``; otherwise the read fails and
    names it. ``width`` is the number of columns of a file, by default that of the first one.
    With ``stream`` the files are read as they arrive.
    """
    if width is None:
        width = len(spark.read.options(**EXACT_TEXT).csv(path).columns)
    schema = ", ".join(f"_c{i} string" for i in range(width))
    lines = (stream or spark.read).options(**EXACT_TEXT).schema(schema).csv(path)
    told = lines.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("arrived_at"))
    columns = ", ".join(f"`{name}` string" for name in names)
    return told.mapInArrow(_bind(names, optional, width), f"{columns}, source_file string, arrived_at timestamp")
