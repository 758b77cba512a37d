"""Incrementally maintained summary tables whose update cost depends only on the incoming batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.rollups import SummarySpec
from clicktide.sources.commits import CommitLog, Table


class SummaryStore:
    """Stores summaries as one partial aggregate per batch, merged on read and during compaction.

    A late event therefore updates its one-second bucket without rewriting data or holding state in memory.
    """

    def __init__(
        self, spark: SparkSession, root: str, summaries: Sequence[SummarySpec]
    ):
        self._tables = {
            summary: Table(summary.name, summary.schema, summary.merge)
            for summary in summaries
        }
        self.log = CommitLog(spark, root, list(self._tables.values()))

    def merge(self, idempotency_key: str, events: DataFrame) -> None:
        """Atomically merge a batch of events into all summaries, unless ``idempotency_key`` is already committed."""
        if not self.log.find(idempotency_key):
            with self.log.commit(idempotency_key) as transaction:
                transaction.add_all(
                    {
                        table: summary.build(events)
                        for summary, table in self._tables.items()
                    }
                )

    def read(self, summary: SummarySpec) -> DataFrame:
        """Read a summary aggregated over all committed batches."""
        return summary.merge(self.read_parts(summary))

    def read_parts(self, summary: SummarySpec) -> DataFrame:
        """Read the partial aggregates, in which keys may repeat. Avoids a shuffle if they are aggregated further."""
        return self.log.read(self._tables[summary])

    def read_with_change(
        self, summary: SummarySpec, idempotency_key: str, measure_col: str
    ) -> DataFrame:
        """Like :meth:`read`, plus an ``added`` column with the given batch's contribution to ``measure_col``."""
        table = self._tables[summary]
        delta_df = self.log.read_added(table, idempotency_key).select(
            *summary.keys, F.col(measure_col).alias("added")
        )
        partials_df = self.read_parts(summary).unionByName(
            delta_df, allowMissingColumns=True
        )
        return summary.merge(
            partials_df, F.coalesce(F.sum("added"), F.lit(0)).alias("added")
        )
