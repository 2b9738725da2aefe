"""Session settings a job needs, and where jobs keep their written tables."""

from __future__ import annotations

import contextlib
import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library relies on:
# - UTC session zone, so timestamps shown and collected are UTC wall times;
# - microsecond Parquet timestamps, which (unlike INT96) get filter pushdown;
# - partial JSON results, so one badly typed field does not blank a payload.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.adaptive.enabled": "true",
}


def configure_job(spark: SparkSession) -> SparkSession:
    """Applies :data:`JOB_SETTINGS` to the session and returns it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables and stream checkpoints of a run live under it, so they
    survive the loss of any executor. Only a local-mode session without the
    setting gets a fresh temporary folder, registered as its checkpoint dir.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="pointstream-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/pointstream/{name}-{uuid.uuid4().hex[:12]}"


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in a folder that are written to the end; none if there is no folder yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = [s.getPath() for s in files.listStatus(path)] if files.exists(path) else []
    return sorted(t.getName() for t in tables if files.exists(t.suffix("/_SUCCESS")))


# Input bytes per shuffle partition for jobs that shuffle a whole table.
BYTES_PER_SHUFFLE_PARTITION = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under the given paths, from one file-system summary per path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        total += hpath.getFileSystem(conf).getContentSummary(hpath).getLength()
    return total


@contextlib.contextmanager
def shuffle_partitions_for(spark: SparkSession, *paths: str, bytes_each: int | None = None):
    """Raises ``spark.sql.shuffle.partitions`` for a job that shuffles whole tables.

    Adaptive execution merges small shuffle partitions but cannot split
    large ones, so a job that shuffles a whole store starts from about one
    partition per ``bytes_each`` of input (128 MB by default); the setting is
    restored afterwards. Only ever raises the session's value.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    wanted = math.ceil(input_bytes(spark, *paths) / (bytes_each or BYTES_PER_SHUFFLE_PARTITION))
    if wanted > int(before):
        spark.conf.set(key, str(wanted))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Removes the shuffle files of every query in the block as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage. For jobs
    that write each step to a table and read only that; the setting is restored afterwards.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


# Bytes of rows that a Python task is handed at once.
PYTHON_BATCH_BYTES = 4_000_000


@contextlib.contextmanager
def small_python_batches(spark: SparkSession):
    """Hands rows to Python in batches of about :data:`PYTHON_BATCH_BYTES` for every query run in the block.

    Otherwise a batch is bounded by its number of rows alone, and 10,000 long texts
    are in memory several times over. The setting is restored afterwards.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(PYTHON_BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
