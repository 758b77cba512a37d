import pyarrow as pa
from pyspark.sql import functions as F

from clicktide.llm.frames import (
    BATCH_BYTES,
    map_batches,
    map_groups,
    broadcast_if_small,
)
from clicktide.session import settings_in_force


def large_rows_df(spark):
    return spark.range(0, 1000, numPartitions=1).select(
        (F.col("id") % 3).alias("key"), F.repeat(F.lit("x"), 20_000)
    )


def test_arrow_batch_size_is_bounded(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    @F.arrow_udf("long")
    def batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    df = large_rows_df(spark)
    for sizes_df in (
        map_batches(df, get_batch_sizes, "size long"),
        df.select(batch_size(df[1])),
    ):
        assert max(size for (size,) in sizes_df.collect()) < 1.1 * BATCH_BYTES


def test_group_spanning_batches_is_not_split(spark):
    def count_by_key(groups):
        yield groups.group_by("key").aggregate([([], "count_all")]).to_pydict()

    counts = map_groups(
        large_rows_df(spark), "key", count_by_key, "key long, count_all long"
    )
    assert sorted(counts.collect()) == [(0, 334), (1, 333), (2, 333)]


def test_table_is_broadcast_only_if_measured_size_is_within_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("clicktide.llm.frames.BROADCAST_BYTES", 1000)
    with settings_in_force(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for num_rows, is_broadcast in ((10, True), (1000, False)):
            spark.range(5000).join(
                broadcast_if_small(spark.range(num_rows), "test"), "id"
            ).explain()
            assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
