"""End-to-end streaming job covering ingestion, archiving, the dashboard and model retraining."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import floor_div
from clicktide.functions.times import (
    MICROS_PER_SECOND,
    from_micros,
    timestamp_literal,
    to_micros,
)
from clicktide.jobs.maintenance import MIN_COMMITS_TO_MERGE
from clicktide.operators.dictionaries import Dictionaries
from clicktide.operators.retention import HISTORY_SECONDS, anti_join_on_event_key
from clicktide.schemas import ARCHIVED_EVENTS
from clicktide.segmentation.kmeans import Fit, Trainer
from clicktide.segmentation.model import Centres
from clicktide.session import submit_in_background, create_local_df, run_concurrently
from clicktide.sources.archive import Archive
from clicktide.sources.commits import CommitLog, Table, new_token
from clicktide.sources.event_store import EventStore
from clicktide.sources.model_store import ModelStore
from clicktide.sources.results import CYCLES
from clicktide.streaming.job import StreamJob
from clicktide.streaming.leaderboards import LeaderboardsJob

_START = "start"
_ORIGIN_TABLE = Table("origin", "generation long, micros long", journal=True)


@dataclass(frozen=True)
class LoopSettings:
    """Settings for operational table retention, cycle duration and the retraining interval in cycles.

    Setting ``retrain_every`` to 0 disables retraining. The loop then uses the latest model published to its store.
    """

    history_seconds: int = HISTORY_SECONDS
    retrain_every: int = 6
    cycle_seconds: int = 600
    trainer: Trainer = Trainer()


class SegmentationLoop(StreamJob):
    """Ingests and archives a feed in ``received_at`` order, refreshes the dashboard and retrains the scoring model.

    A cycle is a tumbling window of arrival time, and its events form one archive generation. Retraining due after
    cycle N runs in the background during cycle N + 1, and the new model scores from cycle N + 2, so ingestion blocks
    only if training takes longer than a cycle. The model that scores a click therefore depends only on its arrival
    time, not on batch sizes or restarts. Expired events are deleted by :meth:`upkeep`.

    ``prior_archive`` holds events archived before the loop started. It is read in place for every retraining.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        get_dictionaries: Callable[[], Dictionaries],
        settings: LoopSettings = LoopSettings(),
        prior_archive: DataFrame | None = None,
    ):
        super().__init__(spark, root)
        self.events = EventStore(spark, f"{self.root}/events")
        self.archive = Archive(spark, f"{self.root}/archive", "parquet")
        self.models = ModelStore(spark, f"{self.root}/models")
        self.dashboard = LeaderboardsJob(
            spark, f"{self.root}/dashboard", lambda: get_dictionaries().dests
        )
        self.with_upkeep(self.events.log)
        self.with_upkeep(self.models.log)
        self._log = self.with_upkeep(
            CommitLog(spark, f"{self.root}/cycles", [_ORIGIN_TABLE, CYCLES])
        )
        self._dictionaries = get_dictionaries
        self._settings = settings
        self._earlier = (
            create_local_df(spark, [], ARCHIVED_EVENTS)
            if prior_archive is None
            else prior_archive
        )
        self._fits: dict[int, Future[Fit | None]] = {}

    def cycles(self) -> DataFrame:
        """Return one row per cycle, with its ingestion metrics and latest top user and URL."""
        return CYCLES.merge(self._log.read(CYCLES))

    def start_with(
        self, stored_events: DataFrame, model: Centres, start_time: datetime
    ) -> None:
        """Bootstrap from an event table and a model, starting the first cycle at ``start_time``.

        Stored events missing from the prior archive are backfilled, so every event is archived from this point on.
        Does nothing if the loop is already initialized.
        """
        if self._log.head():
            return
        generation = self._last_earlier_generation() + 1
        tasks = (
            lambda: self.archive.export(
                anti_join_on_event_key(stored_events, self._earlier), generation
            ),
            lambda: self.events.start_with(stored_events),
            lambda: self.models.replace(model, _START, start_time),
            lambda: self.dashboard.refresh(_START, stored_events, start_time),
        )
        run_concurrently(self.spark, tasks)
        self._record_origin(generation, to_micros(start_time))

    def process(self, token: str, batch: DataFrame) -> None:
        arrival = F.unix_micros("received_at")
        if not self._log.head():
            [(min_arrival,)] = batch.agg(F.min(arrival)).collect()
            if min_arrival is None:
                return
            self._record_origin(
                max([self._last_earlier_generation(), *self.archive.generations()]),
                min_arrival,
            )
        elapsed = F.greatest(arrival - self._origin.micros, F.lit(0))
        cycle = floor_div(elapsed, self._settings.cycle_seconds * MICROS_PER_SECOND) + 1
        for cycle_no, count, max_arrival in sorted(
            batch.groupBy(cycle).agg(F.count("*"), F.max(arrival)).collect()
        ):
            if not self._log.find(cycle_token := f"{token}-cycle-{cycle_no}"):
                self._run_part(
                    cycle_token,
                    batch.filter(cycle == cycle_no),
                    cycle_no,
                    count,
                    from_micros(max_arrival),
                )

    def upkeep(self, merge_from: int = MIN_COMMITS_TO_MERGE) -> None:
        """Compact files, then delete stored events that are archived and past retention as of the latest arrival."""
        super().upkeep(merge_from)
        [(as_of,)] = self._log.read(CYCLES).agg(F.max(F.unix_micros("clock"))).collect()
        if as_of is not None:
            self.events.expire(
                new_token("expiry"),
                self._history(),
                from_micros(as_of),
                self._settings.history_seconds,
            )

    def _run_part(
        self,
        token: str,
        clicks: DataFrame,
        cycle_no: int,
        click_count: int,
        as_of: datetime,
    ) -> None:
        """Process a batch's clicks for one cycle. Completed steps are skipped after a restart."""
        self._update_model(cycle_no, as_of)
        generation = self._open_generation(cycle_no)
        self.events.ingest(
            token, clicks, self._dictionaries(), self.models.score_with_live
        )
        accepted_df = self.events.added_by(token)
        tasks = (
            lambda: self.archive.export(accepted_df, generation),
            lambda: self.dashboard.refresh(token, accepted_df, as_of),
        )
        run_concurrently(self.spark, tasks)

        stats = {"cycle_no": cycle_no, "calls": click_count, "generation": generation}
        cols = {name: F.lit(value).cast("long") for name, value in stats.items()} | {
            "clock": timestamp_literal(as_of)
        }
        with self._log.commit(token) as txn:
            txn.add(CYCLES, self._observations(accepted_df).withColumns(cols))

    def _open_generation(self, cycle_no: int) -> int:
        """Return a cycle's generation, sealing the previous one on rollover. Late events use the open generation."""
        generation = self._origin.generation + cycle_no
        latest_generation = max(self.archive.generations(), default=generation)
        if latest_generation < generation:
            self.archive.seal(latest_generation)
        return max(generation, latest_generation)

    def _update_model(self, cycle_no: int, as_of: datetime) -> None:
        """Publish the model due for this cycle and start any background training for a later cycle."""
        if not (interval := self._settings.retrain_every):
            return
        current_cutoff, next_cutoff = (
            (cycle_no - lag) // interval * interval for lag in (2, 1)
        )
        for cutoff_cycle in {current_cutoff, next_cutoff} - self._fits.keys():
            if cutoff_cycle > 0 and not self.models.has_published(
                f"after-cycle-{cutoff_cycle}"
            ):
                training_df = self._history().filter(
                    F.col("generation") <= self._origin.generation + cutoff_cycle
                )
                self._fits[cutoff_cycle] = submit_in_background(
                    self.spark, self._settings.trainer.fit, training_df
                )
        if current_cutoff in self._fits and (
            fit := self._fits.pop(current_cutoff).result()
        ):
            self.models.replace(fit.model, f"after-cycle-{current_cutoff}", as_of)

    def _history(self) -> DataFrame:
        return self._earlier.unionByName(self.archive.read())

    def _last_earlier_generation(self) -> int:
        return self._earlier.agg(F.max("generation")).first()[0] or 0

    def _record_origin(self, generation: int, micros: int) -> None:
        with self._log.commit(_START) as txn:
            txn.add(
                _ORIGIN_TABLE,
                create_local_df(
                    self.spark, [(generation, micros)], _ORIGIN_TABLE.schema
                ),
            )

    @cached_property
    def _origin(self) -> Row:
        """The last generation before the first cycle, and that cycle's start time."""
        return self._log.read(_ORIGIN_TABLE).first()

    def _observations(self, accepted_df: DataFrame) -> DataFrame:
        top_entries = self.dashboard.panels().filter(F.col("place") == 1)

        def get_leader(panel: str) -> DataFrame:
            return top_entries.agg(
                F.max(F.when(F.col("panel") == panel, F.col("label")))
            )

        counts = accepted_df.agg(
            F.count("*").alias("accepted"), F.max("load_id").alias("scored_with_load")
        )
        return counts.withColumns(
            {
                "top_user": get_leader("users").scalar(),
                "top_url": get_leader("dests").scalar(),
            }
        )
