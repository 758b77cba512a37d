"""Incremental updates of rollups, pair summaries and audience sketches from the event stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.rollups import SummarySpec
from clicktide.sources.summary_store import SummaryStore
from clicktide.streaming.job import StreamJob


class Summaries(StreamJob):
    """Merges every batch of events into stored summaries.

    Late events are always counted, so a streaming aggregation would need unbounded state. Merging into files
    keeps memory usage constant and makes the latest second queryable immediately.
    """

    def __init__(
        self, spark: SparkSession, root: str, summaries: Sequence[SummarySpec]
    ):
        super().__init__(spark, root)
        self.store = SummaryStore(spark, self.root, summaries)
        self.with_upkeep(self.store.log)
        self._inputs = sorted(
            {name for summary in summaries for name in summary.inputs}
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self._inputs)

    def process(self, token: str, batch: DataFrame) -> None:
        self.store.merge(token, batch)
