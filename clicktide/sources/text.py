"""Plain text I/O: list files read in line order, and dumps of the event table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.dictionaries import AGENTS, URLS
from clicktide.operators.lines import format_event_line
from clicktide.operators.ordering import number_rows
from clicktide.session import create_local_df
from clicktide.sources.files import Location, appearing_at_once

_MULTILINE_SUBDIR = "_set_aside/lines"

_log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` at a path with a 1-based ``line_no``, in file name order with multiline records last."""
    order_cols = {
        "file": F.col("_metadata.file_path"),
        "split": F.col("_metadata.file_block_start"),
        "within_split": F.monotonically_increasing_id(),
    }
    lines_df = spark.read.text(path).withColumns(order_cols)
    lines_df = lines_df.unionByName(
        read_multiline_records(spark, path).toDF("value"), allowMissingColumns=True
    )
    numbered_df = number_rows(lines_df, list(map(F.asc_nulls_last, order_cols)))
    return numbered_df.select(
        F.col("place").alias("line_no"), F.col("value").alias("line")
    )


def read_lists(spark: SparkSession, urls_path: str, agents_path: str) -> DataFrame:
    """Read the URL and user-agent list files into one DataFrame of ``line_no``, ``list_name`` and ``entry``."""
    urls, agents = (
        read_lines(spark, path).select(
            "line_no",
            F.lit(list_spec.name).alias("list_name"),
            F.col("line").alias("entry"),
        )
        for list_spec, path in ((URLS, urls_path), (AGENTS, agents_path))
    )
    return urls.union(agents)


def write_dump(events: DataFrame, path: str) -> None:
    """Write events to a new directory as comma-separated lines without a header.

    A record whose ``method`` contains a line break would be read back as several lines. Such records are written to
    a hidden Parquet subdirectory and a warning is logged. Other tools do not see them; use
    :func:`read_multiline_records` to read them.
    """
    has_line_break = F.nvl("method", F.lit("")).rlike(r"[\r\n]")
    with appearing_at_once(Location(events.sparkSession, path)) as staging_dir:
        events.filter(~has_line_break).select(format_event_line()).write.mode(
            "append"
        ).text(staging_dir.path)
        if multiline_count := events.filter(has_line_break).count():
            events.filter(has_line_break).select(format_event_line()).write.parquet(
                (staging_dir / _MULTILINE_SUBDIR).path
            )
            _log.warning(
                "%d events hold a line end and are in %s/%s, as Parquet",
                multiline_count,
                path,
                _MULTILINE_SUBDIR,
            )


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a dump that contain a line break."""
    multiline_dir = Location(spark, path) / _MULTILINE_SUBDIR
    return (
        spark.read.parquet(multiline_dir.path)
        if multiline_dir.exists()
        else create_local_df(spark, [], "line string")
    )
