"""Base class for streaming jobs, covering the root directory, checkpointing and idempotent batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktide.jobs.maintenance import MIN_COMMITS_TO_MERGE, merge_files
from clicktide.session import settings_in_force
from clicktide.sources.commits import CommitLog
from clicktide.sources.feeds import FeedReplay
from clicktide.sources.files import Location

MAINTENANCE_INTERVAL_SECONDS = 120


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under one root directory.

    Spark replays a micro-batch if the job stopped before it was committed to the checkpoint. Each batch has an
    idempotency token that is stable across replays, so the stores can skip batches they have already written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        # Session config overrides that apply only to this job's query.
        self.query_settings: dict[str, str] = {}
        self._growing: list[CommitLog] = []

    @abstractmethod
    def process(self, token: str, batch: DataFrame) -> None:
        """Process one micro-batch. Must be idempotent for a given token."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Only projections made here are pushed down to the source."""
        return stream

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "5 seconds", or with ``availableNow`` if omitted."""
        return self._start(
            stream, {"processingTime": interval} if interval else {"availableNow": True}
        )

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Start the query and await termination, running maintenance periodically and once more at the end."""
        query = self.start(stream, interval)
        try:
            while not query.awaitTermination(MAINTENANCE_INTERVAL_SECONDS):
                # If a concurrent maintenance run commits first, the next iteration handles any remaining work.
                with suppress(FileExistsError):
                    self.upkeep()
        finally:
            query.stop()
        self.upkeep()

    def with_upkeep(self, log: CommitLog) -> CommitLog:
        """Register a log for compaction and return it. Use for tables that gain small files with every batch."""
        self._growing.append(log)
        return log

    def upkeep(self, merge_from: int = MIN_COMMITS_TO_MERGE) -> None:
        """Compact tables with files from at least ``merge_from`` commits. Can run concurrently with batches."""
        for log in self._growing:
            merge_files(log, merge_from)

    def replay(
        self,
        replay: FeedReplay,
        stream: DataFrame | None = None,
        before_batch: Callable[[int], None] | None = None,
    ) -> None:
        """Replay a recorded feed, or a ``stream`` derived from it, one batch at a time in a single query."""
        query = self._start(
            replay.stream if stream is None else stream, {"processingTime": "0 seconds"}
        )
        try:
            for batch_no in replay.waiting():
                if before_batch:
                    before_batch(batch_no)
                replay.deliver(batch_no)
                query.processAllAvailable()
        finally:
            query.stop()

    def _start(self, stream: DataFrame, trigger: dict) -> StreamingQuery:
        checkpoint = Location(self.spark, self.root) / "checkpoint"
        checkpoint_id = _get_checkpoint_id(checkpoint)
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.process(
                    f"batch-{batch_id}-{checkpoint_id}", batch
                )
            )
            .option("checkpointLocation", checkpoint.path)
            .outputMode("update")
            .trigger(**trigger)
        )
        with settings_in_force(stream.sparkSession, self.query_settings):
            return writer.start()


def _get_checkpoint_id(checkpoint: Location) -> str:
    """Get or create the checkpoint's ID, which keeps tokens unique when a new checkpoint reuses batch IDs."""
    id_dir = checkpoint / "lineage"
    if not id_dir.children():
        (id_dir / uuid4().hex[:12]).make_folder()
    return id_dir.children()[0]
