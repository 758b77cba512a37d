"""Parquet streaming sources: a landing directory, and an ordered replay of a historical table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clicktide.sources.files import Location

BATCH_BYTES = 64 * 2**30

# Minimum number of replay batches. More are used if the average batch would exceed the row limit.
MIN_REPLAY_BATCHES = 2
REPLAY_BATCH_ROWS = 1_000_000_000


def build_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Build a stream reader that reads a directory recursively, regardless of file age.

    By default, Spark silently skips a late-arriving file that is over a week older than the newest one it has seen.
    """
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest files first, in micro-batches of up to roughly ``batch_bytes``."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(location.path)
    reader = build_stream_reader(spark, schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source accepts a single file only if the path is a glob pattern.
    return reader.parquet(location.sibling(f"{{{location.name}}}").path)


def equal_width_batch_id(
    df: DataFrame, order_col: Column, min_batches: int = MIN_REPLAY_BATCHES
) -> Column:
    """Return a batch id that buckets ``order_col`` into equal-width ranges, preserving its order."""
    order_value = order_col.cast("double")
    [(row_count, min_value, max_value)] = df.agg(
        F.count("*"), F.min(order_value), F.max(order_value)
    ).collect()
    if not row_count or min_value == max_value:
        return F.lit(0)
    num_batches = max(min_batches, math.ceil(row_count / REPLAY_BATCH_ROWS))
    return F.least(
        F.floor((order_value - min_value) * num_batches / (max_value - min_value)),
        F.lit(num_batches - 1),
    )


class FeedReplay:
    """Replays a historical table one numbered batch at a time, for backfills through a streaming job.

    The file source orders files only by modification time. For a job that needs ordered input, each batch is
    therefore delivered atomically, and only after the job has processed the previous one.
    """

    def __init__(self, df: DataFrame, batch_no: Column, replay_dir: str):
        spark = df.sparkSession
        self._waiting = Location(spark, f"{replay_dir}/waiting")
        self._inbox = Location(spark, f"{replay_dir}/inbox").make_folder()
        df.withColumn("batch_no", batch_no).write.partitionBy("batch_no").parquet(
            self._waiting.path
        )
        self.stream = stream_files(spark, self._inbox.path, df.schema, batch_bytes=None)

    def waiting(self) -> list[int]:
        """List the pending batch numbers in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in self._waiting.children()
            if name.startswith("batch_no=")
        )

    def deliver(self, batch_no: int) -> None:
        """Move a batch into the stream's input directory."""
        (self._waiting / f"batch_no={batch_no}").move_to(
            self._inbox / f"batch-{batch_no}"
        )
