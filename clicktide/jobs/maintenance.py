"""Maintenance that runs independently of ingestion: archive backfill, retention and small-file compaction."""

from datetime import datetime

from clicktide.operators.retention import HISTORY_SECONDS, anti_join_on_event_key
from clicktide.schemas import EVENT_KEY
from clicktide.sources.archive import Archive
from clicktide.sources.commits import (
    Commit,
    CommitLog,
    Table,
    new_token,
    reaching,
    scan,
)
from clicktide.sources.event_store import EventStore
from clicktide.sources.scratch import materialize

# Routine compaction skips a table until this many commits have written to it.
MIN_COMMITS_TO_MERGE = 16


def maintain(
    store: EventStore,
    archive: Archive,
    clock: datetime,
    retention_seconds: int = HISTORY_SECONDS,
    merge_all: bool = False,
) -> int | None:
    """Backfill missing events into the archive, compact small files and delete expired events.

    Returns the new generation number, or None if no backfill was needed. Each step is atomic and deletion
    rechecks the archive, so the job is safe to interrupt and to run concurrently with ingestion.
    """
    unarchived_events = materialize(
        anti_join_on_event_key(store.events(), archive.read()), "missed-events"
    )
    generation = (
        None
        if unarchived_events.isEmpty()
        else max(archive.generations(), default=0) + 1
    )
    if generation is not None:
        archive.export(unarchived_events, generation)
    merge_files(store.log, at_least=2, everything=merge_all)
    store.expire(new_token("expiry"), archive.read(), clock, retention_seconds)
    return generation


def merge_files(
    log: CommitLog, at_least: int = MIN_COMMITS_TO_MERGE, everything: bool = False
) -> None:
    """Compact files added since each table's last compaction, or all files if ``everything``. Results are unchanged."""
    eligible_tables = [
        table
        for table in log.tables
        if everything or len(_get_unmerged_commits(log, table, log.head())) >= at_least
    ]
    if not eligible_tables:
        return
    with log.commit(new_token("merge"), upkeep=True) as txn:
        for table in eligible_tables:
            commits = [] if everything else _get_unmerged_commits(log, table, txn.base)
            start_version = min((commit.number for commit in commits), default=1)
            paths = [
                path
                for version, path in log.live(table, txn.base)
                if version >= start_version
            ]
            df = scan(log.root.spark, table.schema, paths)
            if table.by_day:
                df = df.repartitionByRange(*EVENT_KEY)
            else:
                df = table.merge(df) if table.merge else df.hint("rebalance")
            txn.replace(table, df, start_version)
            # Readers will skip the compacted commits, so carry forward their replacements of earlier day partitions.
            replacements = (
                replacement
                for commit in commits
                for replacement in commit.replacements(table)
            )
            txn.replaced[table] += reaching(replacements, start_version - 1)


def _get_unmerged_commits(log: CommitLog, table: Table, as_of: int) -> list[Commit]:
    """Return the commits that wrote to a table since its last whole-commit replacement, newest first."""
    unmerged_commits = []
    for commit in map(log.load, range(as_of, 0, -1)):
        if any(
            not replacement.day_folder for replacement in commit.replacements(table)
        ):
            break
        if commit.folders_of(table):
            unmerged_commits.append(commit)
    return unmerged_commits
