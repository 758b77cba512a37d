"""Entry points for all jobs. Each takes paths and settings and delegates to the other packages.

Streaming commands stop after processing the available data, unless given a trigger ``interval`` such as "5 seconds".
``clock`` is the reference time in UTC and defaults to now.
"""

import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clicktide import plans
from clicktide.jobs import compaction, exploration, maintenance, training
from clicktide.jobs.dashboard import ingest_and_refresh_dashboard
from clicktide.jobs.harvest import TrainingSet
from clicktide.jobs.recovery import replay_refused, restore_dump
from clicktide.operators.browsing import run_sql
from clicktide.operators.panels import LIST_LENGTH, WINDOW_SECONDS, Refresh
from clicktide.operators.retention import HISTORY_SECONDS, HOT_ROWS
from clicktide.operators.rollups import PAIRS, ROLLUPS
from clicktide.schemas import RAW_CLICKS
from clicktide.segmentation.kmeans import SEGMENTS, Fit, Trainer
from clicktide.segmentation.model import to_model_rows
from clicktide.sources import text
from clicktide.sources.archive import NUM_SHARDS, Archive
from clicktide.sources.commits import new_token
from clicktide.sources.database import NUM_PARTITIONS, EventDatabase, ModelDatabase
from clicktide.sources.dictionary_store import DictionaryStore
from clicktide.sources.event_store import EventStore
from clicktide.sources.feeds import stream_files
from clicktide.sources.inputs import (
    follow_events,
    open_dictionaries,
    open_events,
    open_models,
    open_scorer,
    token_of_files,
)
from clicktide.sources.model_store import ModelStore
from clicktide.sources.results import read_result
from clicktide.sources.tables import read_with_schema
from clicktide.streaming.click_actions import ClickActionsJob
from clicktide.streaming.hot_table import ArchivingHotTableJob, CappedRollupsJob
from clicktide.streaming.ingest import Ingest
from clicktide.streaming.leaderboards import LeaderboardsJob
from clicktide.streaming.live_views import LiveViewsJob
from clicktide.streaming.loop import LoopSettings, SegmentationLoop
from clicktide.streaming.summaries import Summaries
from clicktide.streaming.warehouse import WarehouseFeed

COMMANDS: list[Callable] = []

_log = logging.getLogger(__name__)


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def load_dictionaries(spark: SparkSession, urls: str, agents: str, store: str) -> None:
    """Load a new dictionary store from a URL list and a user-agent list."""
    DictionaryStore(spark, store).load(text.read_lists(spark, urls, agents))


@command
def extend_dictionaries(
    spark: SparkSession, urls: str, agents: str, store: str
) -> None:
    """Add new URLs and user agents to a dictionary store, preserving existing IDs."""
    DictionaryStore(spark, store).extend(text.read_lists(spark, urls, agents))


@command
def ingest(
    spark: SparkSession, feed: str, dictionaries: str, model: str, store: str
) -> None:
    """Validate, encode and score a batch of raw clicks, and append them to an event store."""
    clicks = read_with_schema(spark, feed, "raw_clicks")
    lookups = open_dictionaries(spark, dictionaries)()
    EventStore(spark, store).ingest(
        new_token("ingest"), clicks, lookups, open_scorer(spark, model)
    )


@command
def replay_rejected(
    spark: SparkSession, store: str, dictionaries: str, output: str
) -> None:
    """Revalidate an event store's rejected clicks and write those that can now be ingested."""
    event_store = EventStore(spark, store)
    rejected_clicks = event_store.rejected().drop("reason").distinct()
    replay_refused(
        rejected_clicks,
        open_dictionaries(spark, dictionaries)(),
        event_store.taken_keys(),
        output,
    )


@command
def dashboard(
    spark: SparkSession,
    feed: str,
    dictionaries: str,
    model: str,
    output: str,
    *,
    clock: datetime | None = None,
    window: int = WINDOW_SECONDS,
    length: int = LIST_LENGTH,
    batch: str | None = None,
) -> None:
    """Ingest raw clicks and build the three dashboard panels in one run.

    Rerunning with the same files or batch name resumes that batch. Any other input is appended to the output.
    """
    clicks = read_with_schema(spark, feed, "raw_clicks")
    lookups = open_dictionaries(spark, dictionaries)()
    refresh = Refresh(clock or datetime.now(UTC), window, length)
    batch = batch or token_of_files(clicks)
    _print_rows(
        ingest_and_refresh_dashboard(
            clicks, lookups, open_scorer(spark, model), output, refresh, batch
        ).orderBy("panel", "place")
    )


@command
def export(
    spark: SparkSession,
    events: str,
    archive: str,
    generation: int,
    *,
    shards: int = NUM_SHARDS,
    file_format: str | None = None,
    seal: bool = False,
) -> None:
    """Archive the event table as one generation. Sealing it lets feature extraction avoid relisting its files."""
    target = Archive(spark, archive, file_format)
    target.export(open_events(spark, events), generation, shards)
    if seal:
        target.seal(generation)


@command
def expire(
    spark: SparkSession,
    store: str,
    archive: str,
    *,
    clock: datetime | None = None,
    history_seconds: int = HISTORY_SECONDS,
    file_format: str | None = None,
) -> None:
    """Delete events from an event store if they are past the retention period and already archived."""
    archived_events = Archive(spark, archive, file_format).read()
    EventStore(spark, store).expire(
        new_token("expiry"),
        archived_events,
        clock or datetime.now(UTC),
        history_seconds,
    )


@command
def maintain(
    spark: SparkSession,
    store: str,
    archive: str,
    *,
    clock: datetime | None = None,
    history_seconds: int = HISTORY_SECONDS,
    merge_all: bool = False,
) -> None:
    """Backfill the archive, delete expired events and compact small files. Safe to run during ingestion.

    Use --merge-all occasionally to also combine the output of earlier compactions.
    """
    event_store = EventStore(spark, store)
    now = clock or datetime.now(UTC)
    maintenance.maintain(
        event_store, Archive(spark, archive), now, history_seconds, merge_all
    )


@command
def unused_folders(spark: SparkSession, store: str) -> None:
    """List the unreferenced directories left in an event store by earlier runs."""
    for path in EventStore(spark, store).log.unused_folders():
        print(path)


@command
def compact(
    spark: SparkSession, archive: str, target: str, *, file_format: str | None = None
) -> None:
    """Deduplicate an archive into a new directory, keeping one row per event."""
    compaction.compact(
        Archive(spark, archive, file_format).read(), Archive(spark, target, file_format)
    )


@command
def export_to_warehouse(
    spark: SparkSession,
    events: str,
    url: str,
    table: str,
    *,
    slices: int = NUM_PARTITIONS,
) -> None:
    """Insert missing events into a database table over JDBC."""
    EventDatabase(spark, url, table).export(open_events(spark, events), slices)


@command
def scan_database(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    *,
    slices: int = NUM_PARTITIONS,
) -> None:
    """Copy a database's event table to a new Parquet directory using a partitioned JDBC read."""
    EventDatabase(spark, url, table).scan(slices).write.parquet(target)


@command
def dump(spark: SparkSession, events: str, target: str) -> None:
    """Write the event table to a new directory as comma-separated text lines."""
    text.write_dump(open_events(spark, events), target)


@command
def restore(
    spark: SparkSession, lines: str, store: str, *, target: str | None = None
) -> None:
    """Insert events from a text dump into an event store and report the skipped lines."""
    _write_or_print(
        restore_dump(text.read_lines(spark, lines), EventStore(spark, store)), target
    )


@command
def explore(
    spark: SparkSession,
    lines: str,
    *,
    file_format: str = "text",
    statements: Sequence[str] = (),
    target: str | None = None,
) -> None:
    """Register a text dump as the view "events", then run the standard queries and any custom SQL statements.

    If a target is given, each custom statement's result is written to a numbered subdirectory of it.
    """
    exploration.load_dump(spark, lines, file_format)
    _print_rows(exploration.run_standard_queries(spark))
    for index, statement in enumerate(statements, start=1):
        _write_or_print(spark.sql(statement), target and f"{target}/{index}")


@command
def sql(
    spark: SparkSession,
    events: str,
    statement: str,
    *,
    args: Sequence[str] = (),
    target: str | None = None,
) -> None:
    """Run a SQL statement against the view "events", binding the arguments to its "?" placeholders."""
    _write_or_print(run_sql(open_events(spark, events), statement, args), target)


@command
def harvest(
    spark: SparkSession, archive: str, work_dir: str, *, file_format: str | None = None
) -> None:
    """Extract features from newly archived files and append them to the training set."""
    run_no = TrainingSet(spark, work_dir).harvest(Archive(spark, archive, file_format))
    _log.info("finished harvest %d", run_no)


@command
def train(spark: SparkSession, source: str, target: str) -> None:
    """Train the segmentation model on Parquet features and write the cluster centres to a new directory."""
    _print_rows(training.train_from_files(spark, source, target))


@command
def retrain_from_table(
    spark: SparkSession,
    events: str,
    models: str,
    *,
    segments: int = SEGMENTS,
    cycles: int = 1,
    pause_seconds: float = 60,
) -> None:
    """Retrain the model on the event table and publish it. With --cycles 0, repeat until the table is empty."""
    read_events = partial(open_events, spark, events)
    store = ModelStore(spark, models)
    for fit in training.retrain_from_table(
        read_events, store.replace, Trainer(segments), cycles or None, pause_seconds
    ):
        _log_fit_summary(fit)
        maintenance.merge_files(store.log)


@command
def retrain_from_database(
    spark: SparkSession,
    url: str,
    events_table: str,
    model_table: str,
    *,
    segments: int = SEGMENTS,
    slices: int = NUM_PARTITIONS,
    cycles: int = 1,
    pause_seconds: float = 60,
) -> None:
    """Retrain as in retrain-from-table, reading events from a database and writing the cluster centres back."""
    read_events = partial(EventDatabase(spark, url, events_table).scan, slices)
    model = ModelDatabase(spark, url, model_table)
    for fit in training.retrain_from_table(
        read_events, model.replace, Trainer(segments), cycles or None, pause_seconds
    ):
        _log_fit_summary(fit)


@command
def retrain_from_archive(
    spark: SparkSession,
    archive: str,
    models: str,
    *,
    segments: int = SEGMENTS,
    newest_only: bool = False,
    file_format: str | None = None,
    table: str = "clusters",
    work_dir: str | None = None,
) -> None:
    """Extract features from new archive files, retrain on the history, then stage and promote the model.

    The model is published to a model store or a JDBC table. JDBC requires --work-dir for the training set.
    """
    source = Archive(spark, archive, file_format)
    store = open_models(spark, models, table)
    if not work_dir and isinstance(store, ModelDatabase):
        raise SystemExit("publishing to a database needs --work-dir")
    job = training.ArchiveRetraining(
        spark, source, store, work_dir or f"{models}/training", Trainer(segments)
    )
    if fit := job.run(full_history=not newest_only):
        _log_fit_summary(fit)


@command
def publish(
    spark: SparkSession,
    centres: str,
    models: str,
    *,
    table: str = "clusters",
    staging_table: str | None = None,
) -> None:
    """Stage externally trained cluster centres and promote them to the live model in a model store or JDBC table."""
    fitted_centres = read_with_schema(spark, centres, "fitted_centres")
    open_models(spark, models, table, staging_table).publish(
        to_model_rows(fitted_centres)
    )


@command
def stream_ingest(
    spark: SparkSession,
    feed: str,
    dictionaries: str,
    model: str,
    store: str,
    *,
    cap: int | None = None,
    interval: str | None = None,
) -> None:
    """Ingest raw clicks arriving in a directory, with a response per request. With --cap, keep only the latest events."""
    job = Ingest(
        spark,
        store,
        open_dictionaries(spark, dictionaries),
        open_scorer(spark, model),
        cap,
    )
    job.run(stream_files(spark, feed, RAW_CLICKS), interval)


@command
def stream_live_views(
    spark: SparkSession,
    feed: str,
    dictionaries: str,
    model: str,
    store: str,
    *,
    cap: int = HOT_ROWS,
    clock: datetime | None = None,
    window: int = WINDOW_SECONDS,
    length: int = LIST_LENGTH,
    interval: str | None = None,
) -> None:
    """Ingest into a capped event store and maintain summaries and panels in its "views" directory."""

    def build_refresh() -> Refresh:
        return Refresh(clock or datetime.now(UTC), window, length)

    job = LiveViewsJob(
        spark,
        store,
        open_dictionaries(spark, dictionaries),
        open_scorer(spark, model),
        cap,
        build_refresh,
    )
    job.run(stream_files(spark, feed, RAW_CLICKS), interval)


@command
def stream_to_warehouse(
    spark: SparkSession,
    feed: str,
    dictionaries: str,
    model: str,
    store: str,
    url: str,
    table: str,
    *,
    slices: int = NUM_PARTITIONS,
    interval: str | None = None,
) -> None:
    """Ingest into an event store and append each micro-batch's events to a database table."""
    load_lookups = open_dictionaries(spark, dictionaries)
    scorer = open_scorer(spark, model)
    job = WarehouseFeed(
        spark, store, load_lookups, scorer, EventDatabase(spark, url, table), slices
    )
    job.run(stream_files(spark, feed, RAW_CLICKS), interval)


@command
def stream_actions(
    spark: SparkSession,
    feed: str,
    dictionaries: str,
    model: str,
    output: str,
    *,
    interval: str | None = None,
) -> None:
    """Select an ad for each incoming click, or block the user for spamming."""
    job = ClickActionsJob(
        spark, output, open_dictionaries(spark, dictionaries), open_scorer(spark, model)
    )
    job.run(stream_files(spark, feed, RAW_CLICKS), interval)


@command
def stream_summaries(
    spark: SparkSession, events: str, output: str, *, interval: str | None = None
) -> None:
    """Incrementally update the three per-second rollups and the pair summary as events arrive in a directory."""
    Summaries(spark, output, [*ROLLUPS.values(), PAIRS]).run(
        follow_events(spark, events), interval
    )


@command
def stream_hot_table(
    spark: SparkSession,
    events: str,
    output: str,
    *,
    cap: int = HOT_ROWS,
    shards: int = 1,
    interval: str | None = None,
) -> None:
    """Maintain a capped table of the latest events, with summaries of the retained rows only."""
    CappedRollupsJob(spark, output, cap, shards).run(
        follow_events(spark, events), interval
    )


@command
def stream_export(
    spark: SparkSession,
    events: str,
    archive: str,
    output: str,
    *,
    cap: int = HOT_ROWS,
    first_generation: int = 1,
    interval: str | None = None,
) -> None:
    """Archive incoming events and retain the latest in a capped table."""
    job = ArchivingHotTableJob(
        spark, output, Archive(spark, archive), cap, first_generation
    )
    job.run(follow_events(spark, events), interval)


@command
def stream_dashboard(
    spark: SparkSession,
    events: str,
    dictionaries: str,
    output: str,
    *,
    window: int = WINDOW_SECONDS,
    length: int = LIST_LENGTH,
    interval: str | None = None,
) -> None:
    """Refresh the three dashboard panels as events arrive."""
    load_lookups = open_dictionaries(spark, dictionaries)
    job = LeaderboardsJob(
        spark, output, lambda: load_lookups().dests, seconds=window, length=length
    )
    job.run(follow_events(spark, events), interval)


@command
def loop(
    spark: SparkSession,
    feed: str,
    dictionaries: str,
    root: str,
    *,
    history_seconds: int = LoopSettings.history_seconds,
    retrain_every: int = LoopSettings.retrain_every,
    cycle_seconds: int = LoopSettings.cycle_seconds,
    interval: str | None = None,
) -> None:
    """Run the full pipeline: ingest, archive, evict, refresh the dashboard and retrain."""
    settings = LoopSettings(history_seconds, retrain_every, cycle_seconds)
    job = SegmentationLoop(
        spark, root, open_dictionaries(spark, dictionaries), settings
    )
    job.run(stream_files(spark, feed, RAW_CLICKS), interval)


@command
def read(
    spark: SparkSession, output: str, table: str, *, target: str | None = None
) -> None:
    """Read a job's output table, such as events, rejected, panels or events_by_second."""
    _write_or_print(read_result(spark, output, table), target)


@command
def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    clock: datetime | None = None,
    target: str | None = None,
) -> None:
    """Run a named query from clicktide.plans against a data directory."""
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        function = getattr(importlib.import_module(module_info.name), name, None)
        if inspect.isfunction(function) and _is_query(function):
            _write_or_print(
                function(
                    spark,
                    data_dir,
                    **_get_clock_arguments(function, clock or datetime.now(UTC)),
                ),
                target,
            )
            return
    raise SystemExit(f"there is no query named {name!r}")


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _get_clock_arguments(function: Callable, clock: datetime) -> dict:
    """Return the keyword arguments that set a query's reference time, if it accepts one."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }
    return {
        name: replace(default, clock=clock) if isinstance(default, Refresh) else clock
        for name, default in defaults.items()
        if name == "clock" or isinstance(default, Refresh)
    }


def _log_fit_summary(fit: Fit) -> None:
    _log.info("published %d centres fitted on %d events", len(fit.centres), fit.rows)


def _write_or_print(df: DataFrame, target: str | None) -> None:
    """Write a DataFrame to a new Parquet directory, or print it if no target is given."""
    if target:
        df.write.parquet(target)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    """Print all rows, fetching one partition at a time to the driver."""
    string_df = df.select(
        *(df[index].cast("string") for index in range(len(df.columns)))
    )
    print("", *df.columns, "", sep="|")
    for row in string_df.toLocalIterator():
        print("", *("NULL" if value is None else value for value in row), "", sep="|")
