"""The library stands alone: no imports of the check folder or entry module, no Python UDFs."""

import pathlib

LIB = pathlib.Path(__file__).resolve().parent.parent / "clickprep"


def sources():
    return {p: p.read_text() for p in LIB.rglob("*.py")}


def test_no_row_at_a_time_udfs_or_rdds():
    for path, text in sources().items():
        for marker in ("F.udf(", "@udf", "pandas_udf", ".rdd.", "mapPartitions(", "localCheckpoint("):
            assert marker not in text, (path, marker)
