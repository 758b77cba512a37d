"""Query a text dump of events with SQL."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.browsing import EVENTS_VIEW
from clicktide.operators.lines import parse_lines
from clicktide.sources.scratch import materialize
from clicktide.sources.text import read_multiline_records

MALFORMED_VIEW = "malformed_lines"

# Basic profiling queries for a dump. Each returns a scalar.
STANDARD_QUERIES = {
    "counttotal": f"SELECT count(*) FROM {EVENTS_VIEW}",
    "countdistinct": f"SELECT count(DISTINCT src) FROM {EVENTS_VIEW}",
    "min_src": f"SELECT min(src) FROM {EVENTS_VIEW}",
    "max_src": f"SELECT max(src) FROM {EVENTS_VIEW}",
    "key_above_7": f"SELECT count_if(key > 7) FROM {EVENTS_VIEW}",
    "key_above_98": f"SELECT count_if(key > 98) FROM {EVENTS_VIEW}",
    "key_is_7": f"SELECT count_if(key = 7) FROM {EVENTS_VIEW}",
    "malformed": f"SELECT count(*) FROM {MALFORMED_VIEW}",
}

_log = logging.getLogger(__name__)


def load_dump(spark: SparkSession, path: str, file_format: str = "text") -> DataFrame:
    """Parse a dump once, register its well-formed records as the temp view ``events``, and return them.

    The dump can be plain text or any other file format with a ``line`` column.
    """
    lines = (
        spark.read.format(file_format).schema("line string").load(path).select("line")
    )
    parsed_lines = materialize(
        parse_lines(lines.union(read_multiline_records(spark, path))), "parsed-lines"
    )
    parsed_lines.filter("NOT well_formed").createOrReplaceTempView(MALFORMED_VIEW)
    events = parsed_lines.filter("well_formed").drop("well_formed")
    events.createOrReplaceTempView(EVENTS_VIEW)
    _log.info(
        "view %s has the columns %s\n%s",
        EVENTS_VIEW,
        ", ".join(events.columns),
        events.schema.treeString(),
    )
    return events


def run_standard_queries(spark: SparkSession) -> DataFrame:
    """Profile the loaded dump, returning one row with a column per query. Spark merges the subquery scans."""
    return spark.sql(
        "SELECT "
        + ", ".join(f"({sql}) AS {name}" for name, sql in STANDARD_QUERIES.items())
    )
