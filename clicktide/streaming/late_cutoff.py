"""Click counts over the raw feed. Clicks past the allowed lateness go to a separate table to keep state bounded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import MICROS_PER_SECOND
from clicktide.operators.admission import deduplicate_clicks
from clicktide.operators.retention import HISTORY_SECONDS
from clicktide.operators.rollups import ROLLUPS
from clicktide.schemas import EVENT_KEY, EVENT_KEYS, RAW_CLICKS
from clicktide.session import cached
from clicktide.sources.commits import CommitLog, Table
from clicktide.streaming.job import StreamJob

_USER_ROLLUP = ROLLUPS["src"]

_DEDUP_KEYS_TABLE = Table("open_keys", EVENT_KEYS)
_COUNTS_TABLE = Table(
    _USER_ROLLUP.name, _USER_ROLLUP.schema, _USER_ROLLUP.merge, journal=True
)
_LATE_CLICKS_TABLE = Table("too_late", RAW_CLICKS, journal=True)


class OnTimeCountsJob(StreamJob):
    """Counts distinct on-time clicks per second and user, from a feed in ``received_at`` order.

    A deduplication key is retained only while a duplicate could still arrive on time. Spark watermarks cannot
    express this: a watermark on ``ts`` would let a future-dated click make others late, and one on
    ``received_at`` would evict a future-dated key too early.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_lateness_seconds: int = HISTORY_SECONDS,
    ):
        super().__init__(spark, root)
        self._log = self.with_upkeep(
            CommitLog(
                spark, self.root, [_DEDUP_KEYS_TABLE, _COUNTS_TABLE, _LATE_CLICKS_TABLE]
            )
        )
        self._limit_micros = allowed_lateness_seconds * MICROS_PER_SECOND

    def counts(self) -> DataFrame:
        """Return the current counts, including those for seconds that are not yet final."""
        return _USER_ROLLUP.merge(self._log.read(_COUNTS_TABLE))

    def too_late(self) -> DataFrame:
        """Return the clicks that exceeded the allowed lateness."""
        return self._log.read(_LATE_CLICKS_TABLE)

    def open_keys(self) -> DataFrame:
        """Return the keys still tracked for deduplication. These are the job's only state."""
        return self._log.read(_DEDUP_KEYS_TABLE)

    def process(self, token: str, batch: DataFrame) -> None:
        if self._log.find(token):
            return
        clicks = batch.dropna(subset=list(EVENT_KEY))
        arrival = F.unix_micros("received_at")
        deadline = F.unix_micros("ts") + self._limit_micros
        [(max_arrival,)] = clicks.agg(F.max(arrival)).collect()
        if max_arrival is None:
            return
        seen_keys = self.open_keys()
        new_df = deduplicate_clicks(
            clicks.filter(arrival <= deadline).select(*EVENT_KEY, "seq"), seen_keys
        ).drop("seq")
        with cached(new_df), self._log.commit(token, replace=True) as txn:
            txn.add_all(
                {
                    _COUNTS_TABLE: _USER_ROLLUP.build(new_df),
                    _DEDUP_KEYS_TABLE: seen_keys.union(new_df)
                    .filter(deadline >= max_arrival)
                    .hint("rebalance"),
                    _LATE_CLICKS_TABLE: clicks.filter(arrival > deadline),
                }
            )
