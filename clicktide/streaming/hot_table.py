"""Streaming jobs that maintain a capped table of the latest events, optionally with rollups or archiving."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators import retention, rollups
from clicktide.operators.lookup import Lookup
from clicktide.schemas import ARCHIVED_EVENTS, EVENT_KEY
from clicktide.sources.archive import Archive
from clicktide.sources.commits import CommitLog, Table
from clicktide.sources.results import CAPPED_SUMMARIES, EVENTS
from clicktide.streaming.job import StreamJob


class HotTableJob(StreamJob):
    """Retains the latest ``cap`` events per shard. Each batch overwrites the whole table."""

    # Derived tables, rebuilt from the retained events and overwritten in the same commit.
    _derived: Mapping[Table, Callable[[DataFrame], DataFrame]] = {}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cap: int = retention.HOT_ROWS,
        shards: int = 1,
    ):
        super().__init__(spark, root)
        self._log = CommitLog(spark, self.root, [EVENTS, *self._derived])
        self._cap = cap
        self._shards = shards

    def events(self) -> DataFrame:
        """Return the retained events."""
        return self._log.read(EVENTS)

    def process(self, token: str, batch: DataFrame) -> None:
        if self._log.find(token):
            return
        candidates = self.events().unionByName(batch)
        with self._log.commit(token, replace=True) as txn:
            retained_df = txn.add(
                EVENTS, retention.newest(candidates, self._cap, self._shards)
            )
            txn.add_all(
                {table: build(retained_df) for table, build in self._derived.items()}
            )


class CappedRollupsJob(HotTableJob):
    """A hot table with summaries over the retained events only, so evictions reduce the counts."""

    _derived = {CAPPED_SUMMARIES: rollups.all_summaries}

    def summaries(self) -> DataFrame:
        """Return the per-second counts by user, destination and segment, and the pair summary."""
        return self._log.read(CAPPED_SUMMARIES)


class ArchivingHotTableJob(HotTableJob):
    """A hot table that archives each batch as the next generation before evicting any events."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive: Archive,
        cap: int = retention.HOT_ROWS,
        first_generation: int = 1,
    ):
        super().__init__(spark, root, cap)
        self._archive = archive
        self._first_generation = first_generation

    def process(self, token: str, batch: DataFrame) -> None:
        if not self._log.find(token):
            generation = self._first_generation + self._log.head()
            self._archive.export(batch, generation)
            self._archive.seal(generation)
            super().process(token, batch)

    def archived(self) -> DataFrame:
        """Return all archived events, with a ``still_hot`` flag marking those still in the hot table."""
        hot_lookup = Lookup(self.events().select(*EVENT_KEY, F.lit(True).alias("kept")))
        joined_df = hot_lookup.attach(
            self._archive.read(), {name: name for name in EVENT_KEY}, {"kept": "kept"}
        )
        return joined_df.select(
            *ARCHIVED_EVENTS.names, F.col("kept").isNotNull().alias("still_hot")
        )
