"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# The setting that names a folder every executor can reach; jobs write their tables
# and checkpoints below it.
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """All times in this package are UTC instants kept to the microsecond.

    Pins the session zone to UTC and has Parquet store timestamps as microsecond
    integers (the default INT96 is a legacy nanosecond layout).
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.parquet.outputTimestampType", None) != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage all executors reach. Only when it is
    unset on a local master (tests, a laptop) is a fresh temporary folder taken and
    registered, so later calls in the session use the same folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="clickprep-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def move_file(spark: SparkSession, src: str, dst: str, mtime_ms: int | None = None) -> None:
    """Moves a file on any Hadoop file system, optionally setting its modification time."""
    sp, fs = _fs(spark, src)
    dp, _ = _fs(spark, dst)
    fs.mkdirs(dp.getParent())
    if not fs.rename(sp, dp):
        raise OSError(f"could not move {src} to {dst}")
    if mtime_ms is not None:
        fs.setTimes(dp, int(mtime_ms), -1)
