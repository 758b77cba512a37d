"""Pre-filter a large history table to the rows a smaller table could match, before shuffling by event key."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import EPOCH, MINUTE, time_bucket
from clicktide.schemas import EVENT_KEY

MAX_MINUTES = 10_000

# A filter with more ranges than this costs more to plan and evaluate than it saves.
MAX_RANGES = 32

# One eight-byte hash per row is broadcast, so this bounds the broadcast at a few dozen megabytes.
MAX_BROADCAST_KEYS = 2_000_000


class MinuteStats(NamedTuple):
    """Row count and min/max timestamps, in epoch microseconds, for one epoch minute."""

    number: int
    rows: int
    first: int
    last: int

    @property
    def spans(self) -> list[tuple[int, int]]:
        """Inclusive ranges covering this minute's rows, or their exact timestamps if there are at most two."""
        if self.rows > 2:
            return [(self.first, self.last)]
        return [(micros, micros) for micros in sorted({self.first, self.last})]


@dataclass(frozen=True)
class Overlap:
    """A table and its per-minute statistics in ascending order. ``minutes`` is None if there are too many."""

    table: DataFrame
    minutes: list[MinuteStats] | None

    @classmethod
    def of(cls, table: DataFrame, max_minutes: int = MAX_MINUTES) -> "Overlap":
        """Collect per-minute statistics from the table's ``ts`` column."""
        micros = F.unix_micros("ts")
        per_minute = table.filter("ts IS NOT NULL").groupBy(time_bucket("ts", MINUTE))
        stats = (
            per_minute.agg(F.count("*"), F.min(micros), F.max(micros))
            .limit(max_minutes + 1)
            .collect()
        )
        return cls(
            table,
            (
                sorted(map(MinuteStats._make, stats))
                if len(stats) <= max_minutes
                else None
            ),
        )

    @property
    def days(self) -> set[date] | None:
        """The UTC dates present in the table, or None if they cannot be determined."""
        if self.minutes is None:
            return None
        try:
            return {
                (EPOCH + timedelta(minutes=minute.number)).date()
                for minute in self.minutes
            }
        except OverflowError:
            return None

    def restrict(self, history: DataFrame) -> DataFrame:
        """Filter ``history`` to the time ranges covered by the table.

        Most rows fall into a few ``ts`` ranges. Each outlier gets its own, and the closest ranges are merged once
        there are too many. If the history is sorted by time, the scan can skip all other row groups and pages.
        """
        if self.minutes is None:
            return history
        if not self.minutes:
            return history.limit(0)
        minute_literals = ", ".join(f"{minute.number}L" for minute in self.minutes)
        candidates = self._in_ranges(history).withColumn(
            "_minute", time_bucket("ts", MINUTE)
        )
        return candidates.filter(f"_minute IN ({minute_literals})").drop("_minute")

    def restrict_closely(
        self, history: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
    ) -> DataFrame:
        """Filter like :meth:`restrict`, with a broadcast semi join on the key hash if the table is small.

        Late-arriving clicks spread a batch over nearly every recent minute. The semi join keeps the shuffle
        proportional to the batch, regardless of the size of the history.
        """
        if not 0 < sum(minute.rows for minute in self.minutes or ()) <= max_keys:
            return self.restrict(history)
        key_hash = F.xxhash64(*EVENT_KEY)
        hashes = F.broadcast(self.table.select(key_hash.alias("_hash")))
        return self._in_ranges(history).join(
            hashes, key_hash == F.col("_hash"), "left_semi"
        )

    def _in_ranges(self, history: DataFrame) -> DataFrame:
        """Filter by range predicates, since a long ``IN`` list makes Parquet read everything from its min to its max."""
        predicates = (
            (
                f"ts = {_timestamp_sql(first)}"
                if first == last
                else f"ts >= {_timestamp_sql(first)} AND ts <= {_timestamp_sql(last)}"
            )
            for first, last in covering_ranges(self.minutes)
        )
        return history.filter(f"ts IS NOT NULL AND ({' OR '.join(predicates)})")


def covering_ranges(
    minutes: list[MinuteStats], max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Cover ``minutes`` with at most ``max_ranges`` inclusive epoch-microsecond ranges, split at the largest gaps."""
    spans = [span for minute in minutes for span in minute.spans]
    gaps = [
        (start - end, i)
        for i, ((_, end), (start, _)) in enumerate(pairwise(spans), start=1)
    ]
    split_indices = sorted(
        {0, len(spans), *(i for _, i in sorted(gaps, reverse=True)[: max_ranges - 1])}
    )
    return [
        (spans[start][0], spans[end - 1][1]) for start, end in pairwise(split_indices)
    ]


def _timestamp_sql(micros: int) -> str:
    return f"timestamp_micros({micros}L)"
