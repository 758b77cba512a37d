"""Tumbling-window counts backed by Spark's state store, for streams with low, bounded lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.sources.commits import CommitLog, Table
from clicktide.streaming.job import StreamJob


def _get_latest_counts(updates: DataFrame) -> DataFrame:
    """Return the latest count per window and label. Counts never decrease, so the maximum is the latest."""
    return updates.groupBy("slot_ts", "label").agg(F.max("counts").alias("counts"))


_COUNTS_TABLE = Table(
    "counts", "slot_ts timestamp, label string, counts long", _get_latest_counts
)


class WatermarkedCountsJob(StreamJob):
    """Counts rows by ``label_column`` in tumbling windows over ``time_column``. Open windows are queryable.

    A window's state is evicted once event time is ``watermark_delay`` past its end, and rows that arrive after that
    are dropped. If every row must be counted, use :class:`clicktide.streaming.summaries.Summaries`.

    Each state partition writes checkpoint files per batch, so raise ``state_partitions`` only for
    high-cardinality labels.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        time_column: str,
        label_column: str,
        seconds: int,
        watermark_delay: str = "1 minute",
        state_partitions: int = 4,
    ):
        super().__init__(spark, root)
        self._log = self.with_upkeep(CommitLog(spark, self.root, [_COUNTS_TABLE]))
        self._time_column = time_column
        self._label = label_column
        self._seconds = seconds
        self._patience = watermark_delay
        self.query_settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    def counts(self) -> DataFrame:
        """Return the current ``counts`` per ``slot_ts`` and ``label``."""
        return _get_latest_counts(self._log.read(_COUNTS_TABLE))

    def prepare(self, stream: DataFrame) -> DataFrame:
        window = F.window(self._time_column, f"{self._seconds} seconds")
        return (
            stream.withWatermark(self._time_column, self._patience)
            .groupBy(window, F.col(self._label).cast("string").alias("label"))
            .agg(F.count("*").alias("counts"))
            .select(F.col("window.start").alias("slot_ts"), "label", "counts")
        )

    def process(self, token: str, batch: DataFrame) -> None:
        # Do not skip replayed batches: Spark rebuilds its state only if the batch is evaluated, and
        # duplicate updates are deduplicated on read.
        with self._log.commit(token) as txn:
            txn.add(_COUNTS_TABLE, batch)
