"""Input readers and default reference timestamps shared across queries."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import admission
from clicktide.operators.dictionaries import Dictionaries
from clicktide.operators.overlap import Overlap
from clicktide.segmentation.model import Centres
from clicktide.segmentation.scoring import with_nearest
from clicktide.sources.event_store import Scorer
from clicktide.sources.tables import read_table

# Time of the event table snapshot, and end time of the recorded feed that follows it.
SNAPSHOT_TIME = datetime(2025, 3, 4, 12, 0, tzinfo=UTC)
FEED_END = datetime(2025, 3, 4, 12, 30, tzinfo=UTC)


def read_dictionaries(spark: SparkSession, data_dir: str) -> Dictionaries:
    """Read the URL and user-agent dictionaries."""
    return Dictionaries(
        read_table(spark, data_dir, "dests"), read_table(spark, data_dir, "agents")
    )


def load_current_model(spark: SparkSession, data_dir: str) -> Centres:
    """Load the active clustering model."""
    return Centres(read_table(spark, data_dir, "clusters"))


def load_current_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Return a function that scores events against the active model."""
    return partial(with_nearest, model=load_current_model(spark, data_dir))


def read_feed_and_overlapping_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw clicks and the stored events that overlap them in time and so could have duplicate keys."""
    clicks = read_table(spark, data_dir, "raw_clicks")
    return clicks, Overlap.of(clicks).restrict(
        read_table(spark, data_dir, "stored_events")
    )


def read_accepted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded clicks that ingestion would append to the event table."""
    clicks, stored_events = read_feed_and_overlapping_events(spark, data_dir)
    return admission.accepted(clicks, read_dictionaries(spark, data_dir), stored_events)
