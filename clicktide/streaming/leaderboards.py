"""Streaming job that refreshes the live dashboard's leaderboards."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.operators.panels import LIST_LENGTH, WINDOW_SECONDS, Refresh, all_panels
from clicktide.operators.rollups import ROLLUPS, split_rollups, to_all_rollup_rows
from clicktide.sources.commits import CommitLog, Table
from clicktide.sources.results import PANELS
from clicktide.streaming.job import StreamJob

_COUNTS_TABLE = Table(
    "counts", "summary string, group_a long, group_b long, counts long"
)


class LeaderboardsJob(StreamJob):
    """Writes all three panels after every batch of events.

    The state holds only per-second counts that have not expired from the window, so ``clock`` must be monotonic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dests: Callable[[], DataFrame],
        clock: Callable[[], datetime] = partial(datetime.now, UTC),
        seconds: int = WINDOW_SECONDS,
        length: int = LIST_LENGTH,
    ):
        super().__init__(spark, root)
        self._log = CommitLog(spark, self.root, [_COUNTS_TABLE, PANELS])
        self._dests = dests
        self._clock = clock
        self._seconds = seconds
        self._length = length

    def panels(self) -> DataFrame:
        """Return the panels from the latest refresh."""
        return self._log.read(PANELS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("ts", *ROLLUPS)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. With an ``interval``, add a heartbeat so counts still expire while the feed is idle."""
        if interval:
            ticks = (
                self.spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            heartbeat = ticks.select(F.lit(None).cast("timestamp").alias("ts"))
            stream = stream.unionByName(heartbeat, allowMissingColumns=True)
        return super().start(stream, interval)

    def process(self, token: str, batch: DataFrame) -> None:
        self.refresh(token, batch, self._clock())

    def refresh(self, token: str, events: DataFrame, clock: datetime) -> None:
        """Count new events and write the panels as of ``clock``."""
        if self._log.find(token):
            return
        spec = Refresh(clock, self._seconds, self._length)
        stored_df = self._log.read(_COUNTS_TABLE).withColumn(
            "second_ts", F.timestamp_seconds("group_b")
        )
        windowed_df = (
            spec.window(stored_df)
            .drop("second_ts")
            .union(to_all_rollup_rows(spec.window(events, "ts")))
        )
        counts = windowed_df.groupBy("summary", "group_a", "group_b").agg(
            F.sum("counts").alias("counts")
        )
        with self._log.commit(token, replace=True) as txn:
            txn.add(
                PANELS,
                all_panels(
                    split_rollups(txn.add(_COUNTS_TABLE, counts)), self._dests(), spec
                ),
            )
