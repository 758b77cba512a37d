"""End-to-end batch pipeline from raw clicks to dashboard panels."""

from pyspark.sql import DataFrame

from clicktide.operators.dictionaries import Dictionaries
from clicktide.operators.panels import Refresh, all_panels
from clicktide.operators.rollups import ROLLUPS
from clicktide.sources.commits import CommitLog, new_token
from clicktide.sources.event_store import EventStore, Scorer
from clicktide.sources.results import PANELS
from clicktide.sources.summary_store import SummaryStore


def ingest_and_refresh_dashboard(
    clicks: DataFrame,
    dictionaries: Dictionaries,
    scorer: Scorer,
    output_dir: str,
    refresh: Refresh,
    batch: str,
) -> DataFrame:
    """Ingest a batch of clicks, merge it into the three per-second rollups, then write and return the panels.

    Writes ``events``, ``rollups`` and ``panels`` under ``output_dir``. Rerunning with the same ``batch`` name
    resumes that batch, while a new name appends to the existing data.
    """
    spark = clicks.sparkSession
    event_store = EventStore(spark, f"{output_dir}/events")
    event_store.ingest(batch, clicks, dictionaries, scorer)

    rollup_store = SummaryStore(spark, f"{output_dir}/rollups", list(ROLLUPS.values()))
    rollup_store.merge(batch, event_store.added_by(batch))

    rollups = {
        dimension: rollup_store.read_parts(summary)
        for dimension, summary in ROLLUPS.items()
    }
    panel_log = CommitLog(spark, f"{output_dir}/panels", [PANELS])
    with panel_log.commit(new_token("refresh"), replace=True) as txn:
        txn.add(PANELS, all_panels(rollups, dictionaries.dests, refresh))
    return panel_log.read(PANELS)
