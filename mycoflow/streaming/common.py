"""Shared plumbing: log streams, epoch-keyed outputs and running a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists
from ..sources.tables import SCHEMAS

#: Request ids seen so far are kept on the executors' disks, not in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
HEAP_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_log_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                    glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of one request log with its declared schema.

    When ``folder/{name}.parquet`` is a folder (a table of part files), its files are
    streamed; otherwise the files of ``folder`` matching ``glob`` (default
    ``{name}.parquet``) are. New matching files are picked up as they land.
    """
    table = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob is None and is_folder(spark, table):
        return reader.option("pathGlobFilter", "*.parquet").parquet(table)
    return reader.option("pathGlobFilter", glob or f"{name}.parquet").parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_epoch(df: DataFrame, root: str, epoch: int, by: str | None = None) -> None:
    """Write one micro-batch's rows as ``root/epoch=N``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(f"{root}/epoch={epoch}")


#: Rows of a snapshot in one slot, about, and the range of slots.
SLOT_ROWS, MIN_SLOTS, MAX_SLOTS = 500_000, 8, 4096


class KeyedTable:
    """A snapshot laid out in slots of its key's hash range, so that few keys read few files.

    It is written once under ``root``, when a stream first starts; a restart reads the same copy.
    """

    def __init__(self, df: DataFrame, key: str, root: str):
        self.spark, self.key, self.path = df.sparkSession, key, f"{root}/rows"
        self.schema = T.StructType([*df.schema.fields, T.StructField("slot", T.IntegerType())])
        if not path_exists(self.spark, f"{self.path}/_SUCCESS"):
            slots = min(MAX_SLOTS, max(MIN_SLOTS, df.count() // SLOT_ROWS))
            self.spark.range(1).select(F.lit(slots).alias("slots")).coalesce(1).write.mode("overwrite").parquet(f"{root}/slots")
            slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
            df.withColumn("slot", slot).repartition("slot").write.mode("overwrite").partitionBy("slot").parquet(self.path)
        self.slots = self.spark.read.parquet(f"{root}/slots").first()["slots"]

    def slot(self, column: str) -> Column:
        """The slot of a key."""
        return F.pmod(F.xxhash64(column), F.lit(self.slots)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The slots that hold ``keys`` (one column named like the key)."""
        return [r["slot"] for r in keys.select(self.slot(self.key).alias("slot")).distinct().collect()]

    def read(self, keys: DataFrame, touched: list[int]) -> DataFrame:
        """The rows of ``keys``, from their slots only."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows.where(F.col("slot").isin(touched)).drop("slot").join(keys, self.key, "left_semi")


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of all committed epochs (those before ``before`` when given), with ``epoch``."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(root)
    return df.where(F.col("epoch") < before) if before is not None else df


#: After so many micro-batches the rows of all earlier ones are merged.
COMPACT_EVERY = 20


def read_latest(spark: SparkSession, root: str, schema: T.StructType, key: str, order: list[str], before: int,
                slots: list[int] | None = None) -> DataFrame:
    """The latest row per ``key`` of all epochs before ``before``, with ``epoch``.

    The epochs are partitioned by ``slot``, a function of the key; only those in ``slots`` are read.

    Latest is by epoch, then ``order``. Every COMPACT_EVERY epochs the result is written beside
    the epochs, so that a late micro-batch reads that table and a few epochs, not all of them.
    """
    done = before // COMPACT_EVERY * COMPACT_EVERY
    merged = f"{root}_merged/before={done}"
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])

    def latest(rows: DataFrame) -> DataFrame:
        return _last_rows(rows if slots is None else rows.where(F.col("slot").isin(slots)), key, order, full)

    recent = read_epochs(spark, root, schema, before)
    if not done:
        return latest(recent)
    if not path_exists(spark, f"{merged}/_SUCCESS"):
        read_latest(spark, root, schema, key, order, done - 1).unionByName(
            read_epochs(spark, root, schema, done).where(F.col("epoch") == done - 1)).transform(
            lambda rows: _last_rows(rows, key, order, full)).repartition("slot").write.mode("overwrite").partitionBy("slot").parquet(merged)
    return latest(spark.read.schema(full).parquet(merged).unionByName(recent.where(F.col("epoch") >= done)))


def _last_rows(rows: DataFrame, key: str, order: list[str], schema: T.StructType) -> DataFrame:
    row = F.struct("epoch", *order, *(n for n in schema.names if n not in (key, "epoch", *order)))
    return rows.groupBy(key).agg(F.max(row).alias("r")).select(key, "r.*").select(*schema.names)


def run_stream(df: DataFrame, handler, checkpoint: str, output_mode: str = "append",
               trigger: dict | None = None):
    """Run ``handler(batch, epoch)`` per micro-batch; by default until the input is drained."""
    conf = df.sparkSession.conf
    if conf.get(STATE_STORE, None) in (None, HEAP_STORE):
        conf.set(STATE_STORE, DISK_STORE)
    w = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(**(trigger or {"availableNow": True}))
    q = w.start()
    if (trigger or {"availableNow": True}).get("availableNow"):
        q.awaitTermination()
    return q
