"""Mix sources according to target weights, where a document may belong to several sources.

Documents with the same set of sources (their *pattern*) form one token pool. A min-cost flow allocates each pool's
tokens to its sources, with an increasing cost for repetition. Each pool's documents are then arranged in a seeded
order that repeats every epoch, and its sources are assigned consecutive token ranges of that sequence.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.llm.components import find_connected_components, with_root
from clicktide.llm.flow import route_tokens
from clicktide.llm.frames import (
    map_text_column,
    broadcast_if_small,
    unwrap_row,
    wrap_row,
)
from clicktide.llm.text import Texts
from clicktide.operators.ordering import number_rows
from clicktide.sources.scratch import materialize

_ROUTES_SCHEMA = (
    "pattern array<string>, pool_size long, documents long, "
    "stretches array<struct<source: string, start: long, end: long>>"
)


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in ``text`` when split on ASCII whitespace, or 0 for null text."""
    return map_text_column(
        docs,
        "text",
        lambda texts: {"size": Texts.of(texts).words().counts},
        "size long",
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin, in code point order of ``source`` with nulls last."""
    numbered_sources = number_rows(sources, [F.asc_nulls_last("source")])
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered_sources.withColumn(
        "weight", F.get(F.lit(list(weights)), weight_index)
    ).drop("place")


def with_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by splitting a budget of ``fraction`` times the total ``source_size`` by ``weight``.

    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed to other sources.
    """
    cap = max_epochs * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = cap <= scale * F.col("weight")
        remaining_budget = fraction * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        [(next_scale,)] = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).collect()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), scale * F.nvl("weight", F.lit(0)))
            )
        scale = next_scale


def mix_sources(
    docs: DataFrame, targets: DataFrame, max_epochs: int = 2, seed: int = 0
) -> DataFrame:
    """Sample whole documents to approximate each source's token target while minimizing repetition.

    ``docs`` has ``doc_id``, a ``size`` in tokens and a ``sources`` array, in which null is a valid source.
    ``targets`` has a ``target`` per ``source``. Adds ``draws``, the zero-based ``epoch`` and the ``source`` for each
    time the document is sampled, and ``taken``, its total sampled tokens. A document is sampled at most
    ``max_epochs`` times, and a source deviates from its allocation in each pool by at most one document.

    A document is never sampled if its size is null or 0, or if none of its sources has a target. Duplicate rows are
    treated as separate documents, and duplicate targets are summed. The result is deterministic for a given
    ``seed``, except that rows with the same ID and size are interchangeable. The output columns replace existing
    columns with the same names. Empty input produces empty output.
    """
    pattern = F.array_sort(F.array_distinct(F.coalesce("sources", F.array()))).alias(
        "pattern"
    )
    size = F.greatest("size", F.lit(0)).cast("long").alias("size")
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 1).alias(
        "turn"
    )
    keyed_docs = docs.select(wrap_row(), pattern, size, sort_key)
    pools = keyed_docs.groupBy("pattern").agg(
        F.sum("size").alias("pool_size"), F.count("*").alias("documents")
    )
    allocations = broadcast_if_small(
        _allocate_pools(materialize(pools, "pools"), targets, max_epochs), "routes"
    )

    def get_epoch_draws(epoch: Column) -> Column:
        midpoint = (
            epoch * F.col("pool_size") + F.col("offset") + F.shiftright("size", 1)
        )
        matching_spans = F.filter(
            "stretches",
            lambda span: (span.start <= midpoint)
            & (midpoint < span.end)
            & (F.col("size") > 0),
        )
        return F.transform(
            matching_spans,
            lambda span: F.struct(epoch.alias("epoch"), span.source.alias("source")),
        )

    draws = F.coalesce(
        F.flatten(F.transform(F.lit(list(range(max_epochs))), get_epoch_draws)),
        F.array(),
    )
    docs_with_draws = _with_offsets(
        keyed_docs.join(allocations, "pattern", "left")
    ).withColumn("draws", draws)
    return unwrap_row(
        docs_with_draws, draws=F.col("draws"), taken=F.col("size") * F.size("draws")
    )


def _allocate_pools(pools: DataFrame, targets: DataFrame, max_epochs: int) -> DataFrame:
    """Solve the flow for each connected component of overlapping sources and return each pool's token ranges."""
    quota = F.round(F.sum("target")).cast("long").alias("quota")
    quotas = targets.groupBy(F.array("source").alias("member")).agg(quota)
    pool_sources = pools.select("*", F.explode("pattern").alias("source")).withColumn(
        "member", F.array("source")
    )
    pool_sources = pool_sources.withColumn("node", F.xxhash64(F.get("pattern", 0)))
    components = find_connected_components(
        pool_sources.select(F.col("node").alias("a"), F.xxhash64("source").alias("b"))
    )
    schema = to_arrow_schema(StructType.fromDDL(_ROUTES_SCHEMA))

    def solve_flow(component: pa.Table) -> pa.Table:
        rows = sorted(component.to_pylist(), key=lambda row: repr(row["pattern"]))
        pools_by_pattern = {tuple(row["pattern"]): row for row in rows}
        sizes = {pattern: row["pool_size"] for pattern, row in pools_by_pattern.items()}
        flows = route_tokens(
            sizes,
            {row["source"]: max(row["quota"] or 0, 0) for row in rows},
            max_epochs,
        )
        for pattern, allocation in flows.items():
            spans = pairwise(accumulate(allocation.values(), initial=0))
            pools_by_pattern[pattern]["stretches"] = [
                (source, *span) for source, span in zip(allocation, spans, strict=True)
            ]
        return pa.Table.from_pylist(list(pools_by_pattern.values()), schema)

    return (
        with_root(pool_sources.join(quotas, "member", "left"), components)
        .groupBy("root")
        .applyInArrow(solve_flow, _ROUTES_SCHEMA)
    )


def _with_offsets(df: DataFrame) -> DataFrame:
    """Add ``offset``, the cumulative token count of the preceding documents in the pool, ordered by ``turn``.

    A pool of n documents is split into sqrt(n) buckets, which limits each window partition to about sqrt(n) rows.
    """
    num_buckets = F.ceil(F.sqrt(F.nvl("documents", F.lit(2**32))))
    bucketed_df = df.withColumn("lane", F.floor(F.col("turn") / 2.0**63 * num_buckets))

    def sum_preceding_sizes(*keys: str, order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_totals = bucketed_df.groupBy("pattern", "lane").agg(
        F.sum("size").alias("size")
    )
    bucket_offsets = bucket_totals.select(
        "pattern",
        "lane",
        sum_preceding_sizes("pattern", order_by="lane").alias("lane_start"),
    )
    joined_df = bucketed_df.join(bucket_offsets, ["pattern", "lane"])
    return joined_df.withColumn(
        "offset",
        F.col("lane_start") + sum_preceding_sizes("pattern", "lane", order_by="turn"),
    )
