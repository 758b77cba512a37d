"""Per-click decisions: block users who exceed the rate limit, or select an advert for the click's segment.

Both rules use only time windows that closed before the click was received, so decisions are independent
of later clicks and of batch boundaries. Arrival time is used throughout because a spammer can forge
the event time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import MINUTE, time_bucket
from clicktide.operators.lookup import Lookup
from clicktide.operators.ordering import top_k_per_group
from clicktide.operators.users import count_by_user_second, with_rolling_count

SPAM_CALLS = 60
SPAM_SECONDS = 60


def user_activity(calls: DataFrame) -> DataFrame:
    """Count calls per user and arrival second. Invalid and duplicate calls are included because they also add load."""
    return count_by_user_second(calls.filter(F.col("src").isNotNull()), "received_at")


def segment_tastes(calls: DataFrame) -> DataFrame:
    """Count ``clicks`` per arrival ``minute``, segment and destination."""
    return (
        calls.filter(F.col("cluster").isNotNull())
        .groupBy(time_bucket("received_at", MINUTE).alias("minute"), "cluster", "dest")
        .agg(F.count("*").alias("clicks"))
    )


def assign_actions(
    calls: DataFrame,
    activity: DataFrame,
    segment_counts: DataFrame,
    spam_calls: int = SPAM_CALLS,
) -> DataFrame:
    """Assign each call an ``action`` and, for adverts, the destination to advertise as ``advert_dest``.

    ``block``: the user made more than ``spam_calls`` calls in the preceding 60 whole seconds.
    ``reject``: the click is not ``valid``. ``advert``: advertise the segment's most visited destination
    from the previous minute. ``house_advert``: the click has no segment, or its segment was inactive.
    """
    over_limit = with_rolling_count(activity, SPAM_SECONDS).filter(
        F.col("load") - F.col("events") > spam_calls
    )
    top_dests = top_k_per_group(
        segment_counts, ["minute", "cluster"], [F.desc("clicks"), "dest"], 1
    )

    bucketed_calls = calls.withColumns(
        {
            "second": F.unix_seconds("received_at"),
            "previous_minute": time_bucket("received_at", MINUTE) - 1,
        }
    )
    with_load = Lookup(over_limit).attach(
        bucketed_calls, {"src": "src", "second": "second"}, {"flood": "load"}
    )
    segment_join_keys = {"previous_minute": "minute", "cluster": "cluster"}
    enriched = Lookup(top_dests).attach(
        with_load, segment_join_keys, {"favourite": "dest"}
    )
    action = (
        F.when(F.col("flood").isNotNull(), "block")
        .when(~F.col("valid"), "reject")
        .when(F.col("favourite").isNotNull(), "advert")
        .otherwise("house_advert")
    )
    advert_dest = F.when(action == "advert", F.col("favourite"))
    return enriched.select(
        "seq",
        "src",
        "cluster",
        action.alias("action"),
        advert_dest.alias("advert_dest"),
    )
