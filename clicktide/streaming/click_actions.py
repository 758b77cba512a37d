"""Streaming job that assigns an action to each click based on its segment."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import MINUTE
from clicktide.operators import actions, admission
from clicktide.operators.dictionaries import URLS, Dictionaries
from clicktide.session import cached
from clicktide.sources.commits import CommitLog, Table
from clicktide.sources.event_store import Scorer
from clicktide.sources.results import ACTIONS
from clicktide.streaming.job import StreamJob

_USER_ACTIVITY_TABLE = Table("user_activity", "src int, second long, events long")
_SEGMENT_PREFERENCES_TABLE = Table(
    "segment_tastes", "minute long, cluster long, dest long, clicks long"
)


class ClickActionsJob(StreamJob):
    """Writes one action per click: block, reject or show an advert. The feed must be in ``received_at`` order.

    The state holds recent counts per user and per segment, which are evicted once they leave the lookback window.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        get_dictionaries: Callable[[], Dictionaries],
        score: Scorer,
        spam_calls: int = actions.SPAM_CALLS,
    ):
        super().__init__(spark, root)
        self._log = self.with_upkeep(
            CommitLog(
                spark,
                self.root,
                [_USER_ACTIVITY_TABLE, _SEGMENT_PREFERENCES_TABLE, ACTIONS],
            )
        )
        self._dictionaries = get_dictionaries
        self._score = score
        self._spam_calls = spam_calls

    def actions(self) -> DataFrame:
        """Return the action assigned to each click processed so far."""
        return self._log.read(ACTIONS)

    def process(self, token: str, batch: DataFrame) -> None:
        if self._log.find(token):
            return
        dictionaries = self._dictionaries()
        with cached(self._segmented(batch, dictionaries)) as clicks:
            [(start_second,)] = clicks.agg(
                F.min(F.unix_seconds("received_at"))
            ).collect()
            if start_second is None:
                return
            with self._log.commit(token, replace=True) as txn:
                activity, preferences = txn.add_all(
                    self._counts_from(start_second, clicks)
                )
                actions_df = actions.assign_actions(
                    clicks, activity, preferences, self._spam_calls
                )
                txn.add(
                    ACTIONS,
                    dictionaries.with_text(
                        actions_df, URLS, "advert_dest", "advert_url"
                    ),
                )

    def _segmented(self, batch: DataFrame, dictionaries: Dictionaries) -> DataFrame:
        scored_df = self._score(admission.validate_clicks(batch, dictionaries))
        result_exprs = (
            "reason IS NULL AS valid",
            "if(reason IS NULL, cluster, NULL) AS cluster",
        )
        return scored_df.selectExpr("seq", "received_at", "src", "dest", *result_exprs)

    def _counts_from(
        self, start_second: int, clicks: DataFrame
    ) -> dict[Table, DataFrame]:
        """Merge the batch's counts with the stored counts still in the lookback window at ``start_second``."""
        activity = self._log.read(_USER_ACTIVITY_TABLE).filter(
            F.col("second") >= start_second - actions.SPAM_SECONDS
        )
        preferences = self._log.read(_SEGMENT_PREFERENCES_TABLE).filter(
            F.col("minute") >= start_second // MINUTE - 1
        )
        return {
            _USER_ACTIVITY_TABLE: _sum_counts(
                activity.union(actions.user_activity(clicks))
            ),
            _SEGMENT_PREFERENCES_TABLE: _sum_counts(
                preferences.union(actions.segment_tastes(clicks))
            ),
        }


def _sum_counts(counts: DataFrame) -> DataFrame:
    *keys, measure = counts.columns
    return counts.groupBy(*keys).agg(F.sum(measure).alias(measure))
