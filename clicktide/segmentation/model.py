"""The segment model (cluster centres with integer coordinates) and its validation rules."""

from collections.abc import Iterable
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import round_half_up, to_long_or_null
from clicktide.functions.times import DAY, time_bucket
from clicktide.operators.ordering import number_rows, with_running_aggregates
from clicktide.schemas import CENTRES, FEATURE_ROWS
from clicktide.session import collect_if_small, create_local_df

# Models with up to this many centres are collected and inlined into queries. Larger ones stay DataFrames.
INLINE_LIMIT = 256

_BIT_WIDTHS = {"int": 32, "bigint": 64}


class Centre(NamedTuple):
    id: int
    src: int
    dest: int
    referral: int
    agent: int

    @property
    def point(self) -> tuple[int, ...]:
        return self[1:]


# Centres in ascending id order, which is also the tie-breaking order.
type Model = tuple[Centre, ...]


class InvalidModelError(ValueError):
    """Raised when the centres contain a null or a duplicate id."""


def build_model(centres: Iterable[Row]) -> Model:
    """Validate rows of id and coordinates, and return them as a model sorted by id."""
    model = [Centre(*centre) for centre in centres]
    if any(None in centre for centre in model):
        raise InvalidModelError("a centre has a missing or unusable value")
    if len({centre.id for centre in model}) < len(model):
        raise InvalidModelError("two centres share an id")
    return tuple(sorted(model))


class Centres:
    """A model of any size, backed by ``table``. It is validated on first access to its size or contents."""

    def __init__(self, table: DataFrame):
        self.table = table.select(*CENTRES.names)

    @classmethod
    def of(cls, spark: SparkSession, model: "Model | Centres") -> "Centres":
        if isinstance(model, Centres):
            return model
        centres = cls(model_to_df(spark, model))
        centres.inlined = model if len(model) <= INLINE_LIMIT else None
        return centres

    @cached_property
    def inlined(self) -> Model | None:
        """The centres collected to the driver, or None if there are more than ``INLINE_LIMIT``."""
        rows = collect_if_small(self.table, INLINE_LIMIT)
        return None if rows is None else build_model(rows)

    @cached_property
    def size(self) -> int:
        if self.inlined is not None:
            return len(self.inlined)
        valid_id = F.when(
            reduce(and_, (F.col(name).isNotNull() for name in CENTRES.names)),
            F.col("id"),
        )
        [(row_count, valid_count)] = self.table.agg(
            F.count("*"), F.count_distinct(valid_id)
        ).collect()
        if valid_count < row_count:
            raise InvalidModelError(
                "a centre has a missing or unusable value, or two share an id"
            )
        return row_count

    def __len__(self) -> int:
        return self.size

    def checked(self) -> DataFrame:
        """Validate the model and return its DataFrame."""
        return self.table if self.size else self.table.limit(0)


def model_to_df(spark: SparkSession, model: Model) -> DataFrame:
    """Convert a model to a DataFrame of centres."""
    return create_local_df(spark, model, CENTRES)


def to_model_rows(fitted_centres: DataFrame) -> DataFrame:
    """Round fitted centres into model rows. A coordinate that does not fit its integer type becomes null."""
    coordinates = (
        to_long_or_null(
            round_half_up(F.col(field.name)), _BIT_WIDTHS[field.dataType.simpleString()]
        )
        .cast(field.dataType)
        .alias(field.name)
        for field in FEATURE_ROWS
    )
    return number_rows(fitted_centres, ["slot"]).select(
        (F.col("place") - 1).cast("long").alias("id"), *coordinates
    )


def is_valid_model(centres: Column) -> Column:
    """Check that an array of centres has no nulls or duplicate ids. An empty array is valid."""
    has_no_nulls = F.forall(
        centres,
        lambda centre: reduce(
            and_, (centre[name].isNotNull() for name in CENTRES.names)
        ),
    )
    return has_no_nulls & (
        F.array_size(F.array_distinct(centres["id"])) == F.array_size(centres)
    )


def get_active_centres_per_load(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the active centres after each load request, given the stored model versions.

    If the model is empty after a request, that request gets a single row with ``place`` 0.
    """
    order_cols = ["loaded_at", "load_id"]
    load_statuses = (
        requests.select(*order_cols, F.lit(False).alias("stored"))
        .union(versions.select(*order_cols, F.lit(True)))
        .groupBy(*order_cols)
        .agg(
            F.bool_or("stored").alias("applied"),
            F.bool_or(~F.col("stored")).alias("requested"),
        )
    )
    applied_version = {"live": F.when(F.col("applied"), F.struct(*order_cols))}
    timeline = with_running_aggregates(
        load_statuses,
        F.max,
        applied_version,
        order_cols,
        block=time_bucket("loaded_at", DAY),
    ).filter("requested")
    return (
        timeline.join(
            versions.select(F.struct(*order_cols).alias("live"), "centres"),
            "live",
            "left",
        )
        .select(
            "load_id",
            "applied",
            F.posexplode_outer(F.sort_array("centres")).alias("index", "centre"),
        )
        .select(
            "load_id",
            "applied",
            F.coalesce(F.col("index") + 1, F.lit(0)).alias("place"),
            "centre.*",
        )
    )
