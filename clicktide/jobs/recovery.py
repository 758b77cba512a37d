"""Recover events by replaying rejected clicks after a dictionary update or by restoring a text dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators import admission
from clicktide.operators.dictionaries import Dictionaries
from clicktide.operators.lines import parse_lines
from clicktide.schemas import RAW_CLICKS
from clicktide.session import cached
from clicktide.sources.commits import new_token
from clicktide.sources.event_store import EventStore
from clicktide.sources.files import Location, appearing_at_once
from clicktide.sources.scratch import materialize


def replay_refused(
    rejected_clicks: DataFrame,
    dictionaries: Dictionaries,
    existing_keys: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Revalidate rejected clicks and return those that can now be ingested.

    ``existing_keys`` is used to detect duplicates. ``output_dir`` is created atomically with the tables
    ``recovered`` and ``still_refused``. Both preserve the raw click fields, so ``recovered`` can be ingested directly.
    """
    spark = rejected_clicks.sparkSession
    validated_clicks = admission.flag_duplicates(
        admission.validate_clicks(
            rejected_clicks.select(*RAW_CLICKS.names), dictionaries
        ),
        existing_keys,
    )
    clicks = admission.restore_raw_fields(validated_clicks, dictionaries)
    is_valid = F.col("reason").isNull()
    with cached(clicks), appearing_at_once(Location(spark, output_dir)) as staging_dir:
        clicks.filter(is_valid).drop("reason").write.parquet(
            (staging_dir / "recovered").path
        )
        clicks.filter(~is_valid).write.parquet((staging_dir / "still_refused").path)
    return spark.read.schema(RAW_CLICKS).parquet(f"{output_dir}/recovered")


def restore_dump(lines: DataFrame, store: EventStore) -> DataFrame:
    """Insert events parsed from numbered text lines and return the ``line_no`` and ``reason`` of each skipped line.

    Events already in the store are also skipped and reported, so restoring a dump is idempotent.
    """
    parsed_lines = materialize(parse_lines(lines), "parsed-lines")
    events = (
        parsed_lines.filter("well_formed")
        .drop("well_formed")
        .withColumnRenamed("line_no", "seq")
    )
    malformed_lines = parsed_lines.filter("NOT well_formed").select(
        "line_no", F.lit("malformed").alias("reason")
    )
    return malformed_lines.union(store.insert(new_token("restore"), events))
