"""Plans for fitting and refining segment models. They have no reference SQL, so tests verify them by brute force."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.jobs import training
from clicktide.plans.inputs import load_current_model
from clicktide.schemas import CENTRES, EVENT_KEY, FEATURES
from clicktide.segmentation import refinement
from clicktide.segmentation.kmeans import Trainer
from clicktide.segmentation.model import model_to_df
from clicktide.segmentation.reports import fits_frame, with_members
from clicktide.sources.model_store import ModelStore
from clicktide.sources.scratch import create_scratch_dir
from clicktide.sources.tables import read_table, table_path


def train_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit segments on the archive's feature columns, write the centres and read them back."""
    output_path = f"{create_scratch_dir(spark, 'training')}/centres"
    return training.train_from_files(
        spark, table_path(data_dir, "exported_events"), output_path
    )


def retrain_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit segments on the event table, publish them and return the resulting active model."""
    model_store = ModelStore(spark, create_scratch_dir(spark, "models"))
    model_store.replace(load_current_model(spark, data_dir))
    cycles = training.retrain_from_table(
        lambda: read_table(spark, data_dir, "stored_events"), model_store.replace
    )
    fit = next(cycles, None)
    return with_members(model_store.live().table, fit)


def retrain_per_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each export generation. All models share the same passes over the archive."""
    fits = Trainer().fit_many(
        read_table(spark, data_dir, "exported_events"), group=F.col("generation")
    )
    return (
        fits_frame(spark, fits)
        .withColumnRenamed("group", "generation")
        .drop("k", "cost")
    )


def choose_segment_count(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = (10, 20, 40)
) -> DataFrame:
    """Return a fitted model and its cost for each k, to help choose the number of segments."""
    return fits_frame(
        spark,
        Trainer().fit_many(read_table(spark, data_dir, "exported_events"), k_values),
    ).drop("group")


def train_scaled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit segments on standardised features, so destination, referrer and agent weigh as much as the address."""
    output_path = f"{create_scratch_dir(spark, 'training')}/model"
    saved_model = training.train_scaled(
        read_table(spark, data_dir, "exported_events"), output_path
    )
    return saved_model.drop("means", "deviations")


def train_and_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new model on the archive, and label every archived event with its new segment and centre."""
    archived_events = read_table(spark, data_dir, "exported_events").select(
        "generation", *EVENT_KEY, *FEATURES[1:]
    )
    return training.train_and_label(
        archived_events, create_scratch_dir(spark, "training")
    )


def evaluate_on_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the latest generation and evaluate on that holdout, to see how well segments generalise."""
    archived_events = read_table(spark, data_dir, "exported_events")
    [(latest_generation,)] = archived_events.agg(F.max("generation")).collect()
    fit = Trainer().fit(archived_events.filter(F.col("generation") < latest_generation))
    model = fit.model if fit else ()
    test_stats = refinement.aggregate_by_centre(
        archived_events.filter(F.col("generation") == latest_generation), model
    )
    train_stats = with_members(model_to_df(spark, model), fit).withColumnRenamed(
        "members", "train_members"
    )
    joined = train_stats.join(
        test_stats.select("id", "members", "cost"), "id", "left"
    ).fillna(0)
    return joined.select(
        *CENTRES.names,
        "train_members",
        F.col("members").alias("test_members"),
        F.col("cost").alias("test_cost"),
        F.col("trained_rows").alias("train_rows"),
        F.sum("members").over(Window.partitionBy()).alias("test_rows"),
    )


def refine_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the archive, warm-starting from the current centres to keep segment ids stable."""
    return refinement.refine(
        read_table(spark, data_dir, "exported_events"),
        load_current_model(spark, data_dir),
    )


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the current model on the event table and return the cost and reassignment count per iteration."""
    return refinement.trace_refinement(
        read_table(spark, data_dir, "stored_events"),
        load_current_model(spark, data_dir),
    )
