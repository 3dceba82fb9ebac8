"""Stream sources and exactly-once sinks.

Sources read a table's Parquet files as a file stream in their stored order
(oldest first), at most ``max_files`` files per micro-batch.

Sinks:

* :func:`to_parquet` - Spark's file sink; its metadata log makes appends
  exactly-once.
* :class:`BatchSink` - for ``foreachBatch`` logic (per-batch de-duplication,
  versioned tables). Each micro-batch writes into a fresh attempt folder and
  then commits a small record naming that attempt. A replayed batch is worked
  off again, so its state is always computed, and readers take one committed
  attempt of each batch. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from piiveil.sources.database import check_files
from piiveil.sources.markers import folder_exists, put_record, records

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


DEFAULT_MAX_FILES = 1000


def read_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """``<root>/<name>.parquet`` as a stream; a folder table streams its files,
    a single-file table streams that file.

    Micro-batches take at most ``max_files`` files (default
    :data:`DEFAULT_MAX_FILES`), so a large backlog is worked off in bounded
    batches even when a run processes everything available."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    check_files(spark, path, schema)
    reader = (spark.readStream.schema(schema).option("latestFirst", "false")
              .option("maxFilesPerTrigger", str(max_files or DEFAULT_MAX_FILES)))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def to_parquet(stream: DataFrame, out: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Append ``stream`` to the Parquet folder ``out`` exactly once.

    State is kept on disk, so that it may outgrow the memory of the executors."""
    stream.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start(out)


_COMMIT = "batch_id long, attempt string"


class BatchSink:
    """Committed per-batch outputs below ``root``.

    Every call of :meth:`write` makes a new attempt, also for a batch that is
    replayed after a stop, and commits it with a record once it is complete.
    Readers take one committed attempt of each batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> DataFrame:
        """``batch_id`` and the ``attempt`` to read, one row per committed batch."""
        return records(self.spark, f"{self.root}/commits", _COMMIT).groupBy("batch_id").agg(
            F.min("attempt").alias("attempt"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/data/batch_id={batch_id}/attempt={attempt}")
        put_record(self.spark, f"{self.root}/commits", (batch_id, attempt), _COMMIT)

    def _read(self, schema: T.StructType, wanted: DataFrame) -> DataFrame:
        if not folder_exists(self.spark, f"{self.root}/data"):
            return self.spark.createDataFrame([], schema)
        placed = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()),
                                               T.StructField("attempt", T.StringType())])
        stored = self.spark.read.schema(placed).parquet(f"{self.root}/data")
        return stored.join(F.broadcast(wanted), ["batch_id", "attempt"], "left_semi").select(
            [f.name for f in schema.fields])

    def read_all(self, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """Union of committed outputs (an empty frame before the first commit)."""
        wanted = self.committed()
        return self._read(schema, wanted if upto is None else wanted.where(F.col("batch_id") <= upto))

    def read_latest(self, schema: T.StructType) -> DataFrame:
        """Output of the last committed batch."""
        last = self.committed().agg(F.max_by(F.struct("batch_id", "attempt"), "batch_id").alias("last"))
        return self._read(schema, last.where("last is not null").select("last.*"))


def run_batches(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
                available_now: bool = True) -> StreamingQuery:
    """Drive ``handler(batch_df, batch_id)`` over the stream, with its state in
    RocksDB whatever the session was built with."""
    stream.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handler))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()
