"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "mycoflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write their outputs and lineage cuts to.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session with no folder named: its own scratch folder is shared
        # by every task, so it serves. A cluster session must name one.
        d = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the work folder (reruns of a job reuse it)."""
    return "/".join([work_dir(spark), "mycoflow", *parts])


def input_key(path: str) -> str:
    """Short stable key of an input location and of this library's version, so tables kept
    per input never mix inputs or versions."""
    import hashlib

    from . import __version__
    return hashlib.md5(f"{__version__}|{path.rstrip('/')}".encode("utf-8")).hexdigest()[:12]


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used location under the work folder (for new snapshots)."""
    return job_path(spark, *parts, uuid.uuid4().hex)


class _Scopes(threading.local):
    """The clean-up lists of the open scopes, for each thread its own."""

    def __init__(self):
        self.open: list[list[str]] = []


_SCOPES = _Scopes()


@contextmanager
def lineage_scope(spark: SparkSession):
    """Remove the lineage tables ``cut_lineage`` makes inside the block when it ends.

    Only for blocks whose result no longer reads them (it was written out and read back).
    Nothing else is ever removed.
    """
    made: list[str] = []
    _SCOPES.open.append(made)
    try:
        yield
    finally:
        _SCOPES.open.pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def cut_lineage(df):
    """Materialise ``df`` as a Parquet table in the checkpoint folder and read it back.

    Used where a plan is reused (the passes of iterative jobs, micro-batch state): a lost
    executor recomputes from the written table, not from the start of the plan, and the
    planner sees the table's real size, so a small intermediate is broadcast.
    """
    spark = df.sparkSession
    # Grouped per application: the whole folder can go once the application has ended.
    path = job_path(spark, "_lineage", spark.sparkContext.applicationId, uuid.uuid4().hex)
    df.write.parquet(path)
    if _SCOPES.open:
        _SCOPES.open[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def input_bytes(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> int:
    """Total stored size of the given tables (or the whole folder), from the file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables] if tables else [data_dir]
    total = 0
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if fs.exists(hp):
            total += fs.getContentSummary(hp).getLength()
    return int(total)


def scale_settings(total_input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                   expansion: float = 3.0, max_partitions: int = 200_000) -> dict[str, str]:
    """Settings that size partitions for an input of ``total_input_bytes``.

    Parquet expands several-fold in memory, so shuffles start with enough partitions for
    about ``partition_bytes`` of expanded data each (capped, since map-output metadata
    grows with mappers x reducers); adaptive execution then coalesces small ones and
    splits skewed join partitions (a hot key holding a third of the rows is split across
    tasks instead of landing in one).
    """
    shuffle = min(max_partitions, max(200, int(total_input_bytes * expansion // partition_bytes) + 1))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_scale_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Size the running session's shuffles for the tables under ``data_dir``."""
    settings = scale_settings(input_bytes(spark, data_dir))
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
