"""Distributed row numbering, running aggregates and ranking that avoid moving a table to a single partition."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.sources.scratch import materialize

type Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID above them.
_ROW_INDEX_BITS = 33

_TOP_K_SALTS = 256
_DIGIT_BITS = 20


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``place``. Each task emits only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``place``.

    For small ``k``, Spark applies the group limit before the shuffle. Above its threshold, a salted top-k
    runs first so that a skewed group is never processed by a single task.
    """

    def limit_per_group(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("place", row_number).filter(F.col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *group_cols, F.pmod(F.hash(*df.columns), F.lit(_TOP_K_SALTS))
        )
    return limit_per_group(df, *group_cols)


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``place``, the 1-based global row number in the given order.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those before it.
    The sorted rows are materialized because recomputing them could sample different partition boundaries.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn("_index", F.monotonically_increasing_id()),
        "sorted",
    )
    partition_id = F.shiftright("_index", _ROW_INDEX_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    row_number = partition_offset + F.col("_index").bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return indexed.select(row_number.alias("place"), *df.columns)


def with_running_aggregates(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    measures: Mapping[str, Column],
    order_by: Order,
    block: Column,
    include_own: bool = True,
) -> DataFrame:
    """Add a running sum or maximum for each of ``measures``, including the current row if ``include_own``.

    ``block`` must split the ordered rows into ranges that fit in one task and be non-decreasing in the sort
    order. Blocks are processed in parallel, each seeded with a row that aggregates all preceding blocks.
    Only the block totals, one row per block, are moved to a single partition.
    """
    data_rows = df.withColumns({**measures, "_block": block, "_own": F.lit(True)})
    block_totals = data_rows.groupBy("_block").agg(
        *(agg_func(name).alias(name) for name in measures)
    )
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = block_totals.withColumns(
        {name: agg_func(name).over(preceding_blocks) for name in measures}
    )

    running_window = (
        Window.partitionBy("_block")
        .orderBy(F.asc_nulls_first("_own"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    return (
        data_rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in measures})
        .filter("_own")
        .drop("_block", "_own")
    )


def values_at_ranks(
    df: DataFrame,
    value: Column,
    ranks: Mapping[str, Callable[[Column], Column]],
    group_cols: Sequence[str] = (),
    value_bits: int = 60,
) -> DataFrame:
    """Find the exact integer values at the given ranks of each group, without sorting its rows.

    ``ranks`` maps a label to a function from the group size to a 1-based ascending rank. The result has
    the group columns, ``label``, ``value``, ``ties`` (rows with that value), ``below`` (rows with a smaller
    one) and ``total``. Out-of-range ranks produce no row. Rows with a null value or group key are ignored.

    Uses radix selection over histograms of the values' leading bits, 20 bits per level, so a window partition
    holds at most about a million counts regardless of group size or skew.
    """
    # Filter nulls up front so the joins below infer no extra filters and all levels share one scan.
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in (*group_cols, "value"))
    valid_rows = df.select(*group_cols, value.alias("value")).filter(not_null)
    histograms = [
        valid_rows.groupBy(*group_cols, F.nvl("value", F.lit(0)).alias("value")).agg(
            F.count("*").alias("ties")
        )
    ]
    parent_bucket = F.shiftright("value", _DIGIT_BITS)
    for _ in range(_DIGIT_BITS, value_bits, _DIGIT_BITS):
        histograms.append(
            histograms[-1]
            .groupBy(*group_cols, parent_bucket.alias("value"))
            .agg(F.sum("ties").alias("ties"))
        )

    def count_below(*keys: str) -> Column:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("ties").over(running_window) - F.col("ties")

    target_ranks = [
        F.struct(
            F.lit(label).alias("label"),
            rank_func(F.col("total")).cast("long").alias("rank"),
        )
        for label, rank_func in ranks.items()
    ]
    contains_rank = (F.col("below") < F.col("rank")) & (
        F.col("rank") <= F.col("below") + F.col("ties")
    )
    matches = (
        histograms.pop()
        .withColumns(
            {
                "below": count_below(*group_cols),
                "total": F.sum("ties").over(Window.partitionBy(*group_cols)),
            }
        )
        .select("*", F.inline(F.array(*target_ranks)))
        .filter(contains_rank)
    )
    for histogram in reversed(histograms):
        parents = matches.select(
            *group_cols,
            F.col("value").alias("_parent"),
            "label",
            "rank",
            "below",
            "total",
        )
        matches = (
            histogram.withColumn("_parent", parent_bucket)
            .join(parents, [*group_cols, "_parent"])
            .withColumn(
                "below", F.col("below") + count_below(*group_cols, "_parent", "label")
            )
            .filter(contains_rank)
        )
    return matches.select(*group_cols, "label", "value", "ties", "below", "total")
