"""Deduplicate archived events into a new archive."""

from pyspark.sql import DataFrame

from clicktide.operators.audit import one_row_per_key
from clicktide.sources.archive import Archive


def compact(archived_events: DataFrame, target: Archive) -> DataFrame:
    """Write deduplicated events to a new archive and return them, with each original row count in ``copies``."""
    return target.create(one_row_per_key(archived_events))
