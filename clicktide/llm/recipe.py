"""Production settings shared by the named queries and the corpus pipeline."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.decontamination import split_questions
from clicktide.llm.frames import broadcast_if_small
from clicktide.llm.mixing import (
    mix_sources,
    with_cyclic_weights,
    with_targets,
    with_word_count,
)
from clicktide.llm.tables import read_corpus_table
from clicktide.sources.scratch import materialize

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_PASSES = 2

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.clicktide.surrogate.secret"
_DEMO_KEY = "public key for trial runs"


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the surrogate key from the session config. If unset, warn and fall back to the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so anyone can trace these surrogates back",
            stacklevel=2,
        )
    return (key or _DEMO_KEY).encode()


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_questions(read_corpus_table(spark, data_dir, "benchmark"))


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix documents based on each one's single ``source`` and the word count of its ``text``.

    Drops ``text`` and adds ``size``, ``source_size``, ``target`` and the sampling results ``draws`` and ``taken``.
    """
    doc_sizes = materialize(with_word_count(docs).drop("text"), "sizes").withColumn(
        "sources", F.array("source")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = with_targets(
        with_cyclic_weights(source_sizes, SOURCE_WEIGHTS), MIX_SHARE, MAX_PASSES
    )
    stats = broadcast_if_small(
        targets.select(F.array("source").alias("sources"), "source_size", "target"),
        "targets",
    )
    return mix_sources(doc_sizes, targets, MAX_PASSES).join(stats, "sources")
