"""Per-ranker aggregate tables, updated incrementally after each feedback micro-batch."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.storage import Workspace
from emberlab.streaming.feed import FeedbackConsumer, State
from emberlab.streaming.tallies import (
    compute_click_stat_deltas,
    compute_new_rewards,
    count_events_by_list,
)


class RankerTotals(FeedbackConsumer):
    """Running totals per ranker. Each commit stores the previous commit's totals plus the deltas of its own batch."""

    schema: str

    @abstractmethod
    def changes(self, event_counts: DataFrame) -> DataFrame:
        """Return the deltas that a batch adds to each ranker's totals."""

    def prepare(self, events: DataFrame) -> DataFrame:
        return count_events_by_list(events, self.state_key())

    def advance(self, batch: DataFrame, state: State, commit: Workspace) -> State:
        totals = self.totals(state)
        combined = totals.unionByName(self.changes(batch).select(*totals.columns))
        commit.write(
            "totals",
            combined.groupBy("ranker").sum().toDF(*totals.columns).to(totals.schema),
        )
        return {"totals": [state["commit"]]}

    def totals(self, state: State | None = None) -> DataFrame:
        return self.committed(
            "totals", self.schema, (state or self.state()).get("totals", [])
        )


class ClickMonitor(RankerTotals):
    """Tracks the mean and variance of clicks per exploration impression for each ranker."""

    schema = (
        "ranker string, impressions long, clicks long, squared_clicks decimal(38,0)"
    )

    def changes(self, event_counts: DataFrame) -> DataFrame:
        return compute_click_stat_deltas(event_counts)

    def result(self) -> DataFrame:
        n, clicks = F.col("impressions"), F.col("clicks")
        # Use exact integer arithmetic to avoid losing precision when subtracting two large sums.
        variance_numerator = (
            n * F.col("squared_clicks") - clicks.cast("decimal(19,0)") * clicks
        )
        variance = F.try_divide(variance_numerator.cast("double") / n, n - 1)
        metrics = {
            "click_count": clicks,
            "mean_clicks": clicks / n,
            "variance": variance,
        }
        return (
            self.totals().withColumns(metrics).select("ranker", "impressions", *metrics)
        )


class RewardCounter(RankerTotals):
    """Counts clicks on exploration lists, crediting each to the ranker named in the click event."""

    schema = "ranker string, rewards long"

    def changes(self, event_counts: DataFrame) -> DataFrame:
        return compute_new_rewards(event_counts)

    def result(self) -> DataFrame:
        totals = self.totals()
        best = [
            row.ranker for row in totals.orderBy(F.desc("rewards"), "ranker").take(1)
        ]
        return totals.withColumn("is_best", F.col("ranker").isin(best))
