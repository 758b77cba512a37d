"""Streaming job that maintains a capped event table and keeps its summaries and dashboard consistent with it."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.dictionaries import Dictionaries
from clicktide.operators.panels import Refresh, all_panels
from clicktide.operators.retention import HOT_ROWS
from clicktide.operators.rollups import all_summaries, split_rollups
from clicktide.sources.commits import CommitLog
from clicktide.sources.event_store import Scorer
from clicktide.sources.results import CAPPED_SUMMARIES, PANELS
from clicktide.streaming.ingest import Ingest


class LiveViewsJob(Ingest):
    """Ingests clicks into a capped table and rebuilds its materialized views in ``<root>/views`` after each batch.

    The table never exceeds its cap for more than one batch, so the rebuild cost is bounded and evictions reduce
    the counts. ``refresh`` is called on each rebuild to get the dashboard's as-of time, window and list length.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        get_dictionaries: Callable[[], Dictionaries],
        score: Scorer,
        cap: int = HOT_ROWS,
        refresh: Callable[[], Refresh] = lambda: Refresh(datetime.now(UTC)),
    ):
        super().__init__(spark, root, get_dictionaries, score, cap)
        self._views = CommitLog(spark, f"{self.root}/views", [CAPPED_SUMMARIES, PANELS])
        self._refresh = refresh

    def summaries(self) -> DataFrame:
        """Return the per-second counts by user, destination and segment, and the pair summary."""
        return self._views.read(CAPPED_SUMMARIES)

    def panels(self) -> DataFrame:
        """Return the panels from the latest refresh."""
        return self._views.read(PANELS)

    def process(self, token: str, batch: DataFrame) -> None:
        super().process(token, batch)
        if not self._views.find(token):
            with self._views.commit(token, replace=True) as txn:
                summaries = txn.add(
                    CAPPED_SUMMARIES, all_summaries(self.store.events())
                )
                txn.add(
                    PANELS,
                    all_panels(
                        split_rollups(summaries),
                        self._dictionaries().dests,
                        self._refresh(),
                    ),
                )
