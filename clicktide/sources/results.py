"""Output tables that jobs write for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.operators.rollups import PAIRS, ROLLUPS
from clicktide.sources.commits import CommitLog, Table, holds_commits

EVENTS = Table("events", schemas.EVENTS)
REPLIES = Table("replies", schemas.REPLIES, journal=True)
REJECTED = Table("rejected", schemas.REJECTED_CLICKS, journal=True)
PANELS = Table("panels", "panel string, place int, label string, counts long")
CAPPED_SUMMARIES = Table(
    "summaries",
    "summary string, group_a long, group_b long, counts long, last_ts timestamp",
)
ACTIONS = Table(
    "actions",
    "seq long, src int, cluster long, action string, advert_dest long, advert_url string",
    journal=True,
)
CYCLES = Table(
    "cycles",
    "cycle_no long, clock timestamp, calls long, accepted long, scored_with_load long, generation long, "
    "top_user string, top_url string",
    merge=lambda partials_df: partials_df.groupBy("cycle_no").agg(
        F.max("clock").alias("clock"),
        *(F.sum(name).alias(name) for name in ("calls", "accepted")),
        *(F.max(name).alias(name) for name in ("scored_with_load", "generation")),
        *(F.max_by(name, "clock").alias(name) for name in ("top_user", "top_url")),
    ),
    journal=True,
)

_SUMMARIES = [
    Table(summary.name, summary.schema, summary.merge)
    for summary in (*ROLLUPS.values(), PAIRS)
]
_TABLES_BY_NAME = {
    table.name: table
    for table in (
        EVENTS,
        REPLIES,
        REJECTED,
        PANELS,
        CAPPED_SUMMARIES,
        ACTIONS,
        CYCLES,
        *_SUMMARIES,
    )
}


def read_result(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read an output table as of a job's latest commit. Safe to call while the job is running."""
    if table_name not in _TABLES_BY_NAME:
        raise ValueError(
            f"there is no table {table_name!r}; choose one of {', '.join(_TABLES_BY_NAME)}"
        )
    if not holds_commits(spark, root):
        raise FileNotFoundError(f"no job has written to {root}")
    table = _TABLES_BY_NAME[table_name]
    df = CommitLog(spark, root, [table]).read(table)
    return table.merge(df) if table.merge else df
