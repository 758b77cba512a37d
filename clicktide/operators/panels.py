"""The three dashboard panels, computed from per-second rollups that may be only partially aggregated."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.ipv4 import format_address
from clicktide.functions.times import timestamp_literal, seconds_before
from clicktide.operators.dictionaries import with_urls
from clicktide.operators.ordering import top_k

WINDOW_SECONDS = 60
LIST_LENGTH = 10


@dataclass(frozen=True)
class Refresh:
    """Parameters of a dashboard refresh: the as-of time, lookback window and top-k list length."""

    clock: datetime
    seconds: int = WINDOW_SECONDS
    length: int = LIST_LENGTH

    def window(self, df: DataFrame, time_col: str = "second_ts") -> DataFrame:
        """Keep rows from ``seconds`` before ``clock`` (truncated to the second) onward, including future-dated ones."""
        return df.filter(
            F.col(time_col)
            >= seconds_before(timestamp_literal(self.clock), self.seconds)
        )


def top_users(user_rollup: DataFrame, refresh: Refresh) -> DataFrame:
    """Return the most active users. Ties are broken by the lower packed address, before it is formatted."""
    ranked = top_k(
        _sum_in_window(user_rollup, "src", refresh),
        [F.desc("counts"), "src"],
        refresh.length,
    )
    return ranked.withColumn("src", format_address(F.col("src")))


def top_dests(dest_rollup: DataFrame, dests: DataFrame, refresh: Refresh) -> DataFrame:
    """Return the most visited URLs. Unknown IDs are dropped before ranking, and ties are broken by URL."""
    url_counts = (
        with_urls(_sum_in_window(dest_rollup, "dest", refresh), dests)
        .groupBy("url")
        .agg(F.sum("counts").alias("counts"))
    )
    return top_k(url_counts, [F.desc("counts"), "url"], refresh.length)


def segment_distribution(segment_rollup: DataFrame, refresh: Refresh) -> DataFrame:
    """Count events per active segment, numbered by ID. The unpartitioned window sees only one row per segment."""
    row_number = F.row_number().over(Window.orderBy("cluster"))
    return _sum_in_window(segment_rollup, "cluster", refresh).select(
        row_number.alias("place"), "cluster", "counts"
    )


def all_panels(
    rollups: Mapping[str, DataFrame], dests: DataFrame, refresh: Refresh
) -> DataFrame:
    """Compute the three panels from the ``src``, ``dest`` and ``cluster`` rollups and union them."""
    panels = {
        "users": (top_users(rollups["src"], refresh), "src"),
        "dests": (top_dests(rollups["dest"], dests, refresh), "url"),
        "clusters": (segment_distribution(rollups["cluster"], refresh), "cluster"),
    }
    panel_dfs = (
        df.select(
            F.lit(name).alias("panel"),
            "place",
            F.col(label_col).cast("string").alias("label"),
            "counts",
        )
        for name, (df, label_col) in panels.items()
    )
    return reduce(DataFrame.union, panel_dfs)


def _sum_in_window(rollup: DataFrame, dimension: str, refresh: Refresh) -> DataFrame:
    return (
        refresh.window(rollup)
        .groupBy(dimension)
        .agg(F.sum("count_values").alias("counts"))
    )
