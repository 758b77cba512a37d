"""From raw documents to a training mix: languages, near copies, benchmark leaks, personal data, source weights.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER TARGET

Each stage processes the full output of the previous one. All stages except the last preserve their input columns,
regardless of column names, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import recipe
from clicktide.llm.decontamination import find_contamination
from clicktide.llm.frames import unwrap_row, wrap_row
from clicktide.llm.language import fit_language_model, identify_languages
from clicktide.llm.near_dedup import drop_near_duplicates
from clicktide.llm.pii import replace_personal_data
from clicktide.llm.tables import read_corpus_table
from clicktide.session import build_session
from clicktide.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep rows scoring at least ``MIN_LANGUAGE_SCORE``.

    Null texts and texts without letters are dropped. If no labelled document contains a word, all rows are dropped.
    """
    scored_df = identify_languages(
        docs.select(wrap_row(), "text"), fit_language_model(docs)
    )
    return unwrap_row(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    flagged_df = find_contamination(
        docs.select(wrap_row(), "doc_id", "text"), recipe.benchmark_items(spark, sf_dir)
    )
    return unwrap_row(flagged_df.filter("NOT contaminated"))


def substitute_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts. No rows are dropped."""
    masked_df = replace_personal_data(
        docs.select(wrap_row(), "doc_id", "text"), recipe.get_surrogate_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.size("replaced") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return unwrap_row(masked_df.select(row.alias("row")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by source weight, returning one row per draw with its ``epoch``. Texts without words are excluded."""
    mixed_df = recipe.standard_mix(docs.select(wrap_row(), "doc_id", "source", "text"))
    return unwrap_row(mixed_df, epoch=F.explode("draws.epoch"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", substitute_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the training mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.target)


if __name__ == "__main__":
    main()
