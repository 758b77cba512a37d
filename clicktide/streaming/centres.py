"""Incremental model updates from new archive generations, without rereading older ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from clicktide.schemas import CENTRES, FEATURES
from clicktide.segmentation.model import Centres
from clicktide.segmentation.refinement import (
    SUM_COLUMNS,
    apply_centre_totals,
    aggregate_by_centre,
)
from clicktide.session import run_concurrently
from clicktide.sources.commits import CommitLog, Table
from clicktide.sources.model_store import ModelStore
from clicktide.streaming.job import StreamJob

_UPDATE_SCHEMA = StructType(
    [
        StructField("generation", LongType()),
        *CENTRES,
        StructField("members", LongType()),
        *(StructField(name, DecimalType(38, 0)) for name in SUM_COLUMNS),
    ]
)


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per generation and centre, relying on ``members`` never decreasing."""
    return (
        updates.groupBy("generation", "id")
        .agg(F.max_by(F.struct("*"), "members").alias("last"))
        .select("last.*")
    )


_CURRENT_TABLE = Table("current", _UPDATE_SCHEMA)
_UPDATES_TABLE = Table("updates", _UPDATE_SCHEMA, _get_latest_updates, journal=True)


class SequentialKMeansJob(StreamJob):
    """Sequential k-means, where each centre is the running mean of all rows assigned to it.

    Rows are assigned to the nearest centre of the model that preceded their generation. The state is a count and
    four exact sums per centre. A batch is applied one generation at a time, and the model is published after each.
    A generation may span several batches. Rows that arrive after a later generation has started are still scored
    against the model that preceded their own generation, but count towards the latest one.
    """

    def __init__(
        self, spark: SparkSession, root: str, start: Centres, model_store: ModelStore
    ):
        super().__init__(spark, root)
        self._log = self.with_upkeep(
            CommitLog(spark, self.root, [_CURRENT_TABLE, _UPDATES_TABLE])
        )
        self.with_upkeep(model_store.log)
        self._start_model = start
        self._models = model_store
        [(self._generation,)] = (
            self._log.read(_CURRENT_TABLE).agg(F.max("generation")).collect()
        )
        self._model = (
            start
            if self._generation is None
            else Centres(self._log.read(_CURRENT_TABLE))
        )

    def updates(self) -> DataFrame:
        """Return the centres after each generation, with their cumulative ``members`` counts."""
        return _get_latest_updates(self._log.read(_UPDATES_TABLE)).drop(*SUM_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("generation", *FEATURES)

    def process(self, token: str, batch: DataFrame) -> None:
        for (generation,) in sorted(batch.select("generation").distinct().collect()):
            generation_token = f"{token}-generation-{generation}"
            if not self._log.find(generation_token):
                self._absorb(
                    generation_token,
                    generation,
                    batch.filter(F.col("generation") == generation),
                )
            self._models.replace(self._model, generation_token)

    def _absorb(self, token: str, generation: int, df: DataFrame) -> None:
        is_first = self._generation is None
        is_new = is_first or generation > self._generation
        state = (
            self._start_model.table
            if is_first
            else self._log.read(_CURRENT_TABLE).drop("generation")
        )
        totals = aggregate_by_centre(
            df, self._model if is_new else self._model_before(generation)
        )
        latest_generation = generation if is_new else self._generation
        with self._log.commit(token, replace=True) as txn:
            update = apply_centre_totals(state, totals).withColumn(
                "generation", F.lit(latest_generation).cast("long")
            )
            current_df = txn.add(_CURRENT_TABLE, update)
            append_updates = partial(txn.add, _UPDATES_TABLE, current_df)
            inlined, _ = run_concurrently(
                self.spark, [lambda: Centres(current_df).inlined, append_updates]
            )
        self._generation = latest_generation
        self._model = (
            Centres(self._log.read(_CURRENT_TABLE))
            if inlined is None
            else Centres.of(self.spark, inlined)
        )

    def _model_before(self, generation: int) -> Centres:
        prior_df = self.updates().filter(F.col("generation") < generation)
        [(previous,)] = prior_df.agg(F.max("generation")).collect()
        return (
            self._start_model
            if previous is None
            else Centres(prior_df.filter(F.col("generation") == previous))
        )
