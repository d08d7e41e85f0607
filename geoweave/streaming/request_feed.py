"""The routing-request feed as a Structured Streaming job.

Requests land as Parquet files in a folder. The monitor reads files as they
arrive and folds every micro-batch into partial counts keyed by request day and
request id: rows, late rows, and whether the request targets the hub. Copies
of one request inside a batch collapse there, so the partial table grows with
distinct requests rather than raw rows.

Each micro-batch is written to its own folder named by its batch id, with
overwrite, so a retried batch replaces its earlier attempt and nothing is
counted twice; the stream's checkpoint records which files were read. No
watermark is used: a request can arrive days late and still counts on its
request day, so the daily figures are exact, not a windowed approximation.
A batch read folds the partials into the same daily counts the batch query
gives (:func:`geoweave.operators.requests.daily_counts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geoweave.operators.requests import is_late, utc_day
from geoweave.session import fs_exists

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source_junction", T.LongType()),
        T.StructField("target_junction", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Largest number of new files one micro-batch takes.
FILES_PER_BATCH = 1000


def _watch_path(spark: SparkSession, path: str) -> str:
    """A path the file source can watch: a folder as it is, a single file through a glob of its name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # The file source lists a folder or a glob; bracketing the last
        # character makes a glob that matches this one file only.
        return f"{path[:-1]}[{path[-1]}]"
    return path


def request_stream(spark: SparkSession, path: str, schema: T.StructType = REQUEST_SCHEMA) -> DataFrame:
    """A streaming DataFrame of the request rows stored as Parquet under ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(_watch_path(spark, path))
    )


def partial_daily_counts(rows: DataFrame, hub: int | None) -> DataFrame:
    """Per request day and request id: rows, late rows, and whether one targets ``hub``."""
    to_hub = (F.col("target_junction") == F.lit(hub)) if hub is not None else F.lit(False)
    return (
        rows.withColumn("day", utc_day(F.col("requested_at")))
        .groupBy("day", "request_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(is_late(F.col("requested_at"), F.col("received_at"))).alias("n_late"),
            F.bool_or(F.coalesce(to_hub, F.lit(False))).alias("to_hub"),
        )
    )


def start_feed_monitor(
    spark: SparkSession,
    source: str,
    out: str,
    hub: int | None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the monitor over the files under ``source``, keeping its partials and checkpoint under ``out``.

    With ``available_now`` it reads every file present and stops; otherwise
    it keeps running, one micro-batch per ``interval``. Starting it again
    with the same ``out`` reads only files it has not seen.
    """
    partials = f"{out}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial_daily_counts(batch, hub).write.mode("overwrite").parquet(f"{partials}/batch={batch_id}")

    writer = (
        request_stream(spark, source)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def fold_daily_counts(partials: DataFrame) -> DataFrame:
    """Daily counts from the partials of all micro-batches: ``day, n_rows, n_requests, n_late, n_to_hub_target``."""
    per_request = partials.groupBy("day", "request_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_late").alias("n_late"),
        F.bool_or("to_hub").alias("to_hub"),
    )
    return per_request.groupBy("day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.count_if("to_hub").alias("n_to_hub_target"),
    )


def read_partials(spark: SparkSession, out: str) -> DataFrame:
    """The partials written so far under ``out`` (empty before the first batch)."""
    path = f"{out}/partials"
    if not fs_exists(spark, path):
        return spark.createDataFrame(
            [], "day date, request_id bigint, n_rows bigint, n_late bigint, to_hub boolean"
        )
    return spark.read.parquet(path).drop("batch")
