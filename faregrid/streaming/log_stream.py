"""Reading the request log as a stream and writing stream results.

The log is read with the file source, so every file added to the folder is
picked up once, in order of arrival, and a restart resumes from the
checkpoint. Deliveries repeated within the watermark delay are dropped
(``dropDuplicatesWithinWatermark``), keeping state bounded.

A bounded run can be closed with an end marker: a one-row file far in the
future that moves the watermark past every real event, so all pending
results are emitted. A continuous deployment simply never writes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.session import run_folder
from faregrid.sources.schemas import SCHEMAS

# Rows may arrive up to six hours late; the watermark waits a little longer.
DEFAULT_DELAY = "7 hours"
END_MARKER_TS = dt.datetime(2999, 1, 1)
END_MARKER_PATH = "__end_of_input__"
# A micro-batch takes no more new files than this, whatever has piled up.
BATCH_BYTES = 8 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_log_stream(spark: SparkSession, folder: str, file_glob: str = "api_requests*.parquet",
                    files_per_trigger: int | None = None) -> DataFrame:
    """The request log under ``folder`` as a stream of typed rows."""
    reader = spark.readStream.schema(SCHEMAS["api_requests"]).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def read_log_files(spark: SparkSession, folder: str, file_glob: str = "api_requests*.parquet") -> DataFrame:
    """The files of ``read_log_stream`` as a plain table."""
    return (spark.read.schema(SCHEMAS["api_requests"]).option("pathGlobFilter", file_glob)
            .parquet(folder))


def write_end_marker(spark: SparkSession, folder: str) -> None:
    """Add the end marker file to ``folder``."""
    row = [(-1, END_MARKER_TS, END_MARKER_PATH, None, "END", END_MARKER_PATH, 0, None)]
    schema = SCHEMAS["api_requests"]
    spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(folder)


def _make_folder(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def with_end_marker(spark: SparkSession, log: DataFrame, folder: str,
                    finish: bool) -> DataFrame:
    """``log`` joined by the marker stream of ``folder`` (always part of the
    query, so its sources stay the same across restarts); ``finish`` adds
    the marker that closes a bounded run."""
    _make_folder(spark, folder)
    if finish:
        write_end_marker(spark, folder)
    marker = spark.readStream.schema(SCHEMAS["api_requests"]).parquet(folder)
    return log.unionByName(marker)


def instant(ts: str) -> Column:
    """The instant of a stored clock time, read as UTC in any session zone."""
    return F.make_timestamp(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.minute(ts),
                            F.extract(F.lit("SECOND"), F.col(ts)), F.lit("UTC"))


def clock_time(instant: str) -> Column:
    """The UTC clock time of an instant in whole seconds, in any session zone."""
    return (F.lit("1970-01-01").cast("timestamp_ntz")
            + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)")))


def watermarked(log: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Add ``event_time`` with a watermark and drop repeated deliveries."""
    timed = log.withColumn("event_time", instant("ts"))
    return (timed.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["request_id"])
            .filter(F.col("path") != END_MARKER_PATH))


def state_partitions(spark: SparkSession) -> int:
    """Partitions for streaming state: the session's shuffle partitions. They stay for the
    life of a query, so choose them for the data to come and not for today's cores."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_stream(stream: DataFrame, folder: str, schema, once: bool = True,
               mode: str = "append", partitions: int | None = None):
    """Write ``stream`` to Parquet under ``folder`` (exactly once, with a
    checkpoint); with ``once`` process what is available and stop.

    The number of state partitions is fixed when a query first starts and
    kept in its checkpoint; it is taken from ``partitions`` (default
    ``state_partitions``) for the start only. State is kept in RocksDB, so it may
    outgrow the memory of the executors.
    """
    spark = stream.sparkSession
    writer = (stream.writeStream.format("parquet")
              .option("path", f"{folder}/out")
              .option("checkpointLocation", f"{folder}/checkpoint")
              .outputMode(mode))
    writer = writer.trigger(availableNow=True) if once else writer
    wanted = {"spark.sql.shuffle.partitions": str(partitions or state_partitions(spark)), STATE_STORE: ROCKSDB}
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        query = writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    if once:
        query.awaitTermination()
    return query


def read_output(spark: SparkSession, folder: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/out")


def new_run(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)
