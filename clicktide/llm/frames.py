"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.llm.text import text_slices
from clicktide.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20

Batches = Iterator[pa.RecordBatch]


def map_text_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of a text column and add the columns in ``schema``, without a shuffle.

    Nulls are passed as empty strings. Output columns replace input columns with the same names, and all other
    columns stay in the JVM. Spark broadcasts any state that the function captures, such as a model.
    """
    _set_default_batch_limit(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(func(chunk), arrow_schema)
            for chunk in text_slices(texts.fill_null(""))
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    passthrough_cols = (
        F.col(f"`{name.replace('`', '``')}`")
        for name in _exclude_columns(df.columns, spark_schema.names)
    )
    # Wrap the UDF in a generator so it is evaluated once, however many filters and projections use its output.
    return df.select(*passthrough_cols, F.inline(F.array(process_texts(column))))


def wrap_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unwrap_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo :func:`wrap_row` and add ``new_columns``, replacing input columns with the same names."""
    names = _exclude_columns(df.schema["row"].dataType.names, list(new_columns))
    return df.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def document_key() -> Column:
    """Build a compact ``document`` join key that distinguishes rows even if ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits within ``BROADCAST_BYTES``.

    Larger tables fall back to a shuffle join, where adaptive query execution (AQE) splits hot keys.
    """
    materialized_df = materialize(df, label)
    [(size_bytes,)] = materialized_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).collect()
    return (
        F.broadcast(materialized_df)
        if (size_bytes or 0) <= BROADCAST_BYTES
        else materialized_df
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined to skewed data on its grouping keys.

    AQE splits a hot key only if both sides come directly from the join's own shuffles, so the aggregate is
    rebalanced to discard its existing partitioning.
    """
    return aggregated_df.hint("rebalance")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size, then release unused memory because workers are reused."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    _set_default_batch_limit(df)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Mapping]], schema: str
) -> DataFrame:
    """Apply ``func`` to many small groups at a time. Each call receives complete groups, sorted by integer key."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for groups in _iter_complete_groups(batches, key):
            for result in func(groups.combine_chunks()):
                yield pa.record_batch(result, arrow_schema)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def _set_default_batch_limit(df: DataFrame) -> None:
    """Limit the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch contains 10,000 documents, and each task holds several copies of it off-heap.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _iter_complete_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _exclude_columns(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if name.lower() not in excluded]
