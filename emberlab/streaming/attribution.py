"""Attribute clicks to preceding impressions within an attribution window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.operators.feedback import is_click, is_impression
from emberlab.operators.ordering import running_totals
from emberlab.storage import Workspace
from emberlab.streaming.feed import HOUR, HoldingConsumer, State, micros

ALLOWED_LATENESS = HOUR
CLICK_WINDOW = 24 * HOUR

_MIN_TIMESTAMP = -(2**62)
_EVENT_SCHEMA = (
    "event_id long, event_kind string, search_uuid string, ranker string, time long"
)
_IMPRESSION_SCHEMA = (
    "event_id long, search_uuid string, ranker string, click_count long"
)


class ClickAttribution(HoldingConsumer):
    """Writes each impression once, with the number of clicks on its result list within `CLICK_WINDOW`.

    Events received more than `ALLOWED_LATENESS` after their event time are counted as late and dropped. An
    impression is emitted once no more on-time clicks can arrive for it, and only batches with unfinalized
    events are reread. Spark's stream-stream join would instead keep all events for a list in one task,
    pair every click with every impression, and never emit the last day of a bounded log.

    Input files should be ordered by arrival time. An event so far out of order that its impression may already
    have been emitted cannot change that output and is recorded as overdue.
    """

    def prepare(self, events: DataFrame) -> DataFrame:
        time_cols = micros("event_time").alias("time"), micros("received_at").alias(
            "received"
        )
        return events.select(
            "event_id", "event_kind", "search_uuid", "ranker", *time_cols
        )

    def advance(self, batch: DataFrame, state: State, commit: Workspace) -> State:
        is_late = F.col("received") - F.col("time") > ALLOWED_LATENESS
        is_overdue = F.col("time") - F.when(is_click(), CLICK_WINDOW).otherwise(
            0
        ) < state.get("settled", _MIN_TIMESTAMP)
        commit.write(
            "left_out",
            batch.where(is_late | is_overdue).select(
                "event_id", is_late.alias("is_late")
            ),
        )
        max_arrival_time, max_event_time = batch.agg(
            F.max("received"), F.max("time")
        ).first()
        events = commit.write("events", batch.where(~is_late).drop("received"))
        # All impressions before the `settled` cutoff have been emitted; `open` tracks the batches with later events.
        cutoff, open_batches = state.get("settled", _MIN_TIMESTAMP), dict(
            state.get("open", {})
        )
        if max_arrival_time is not None:
            cutoff = max(cutoff, max_arrival_time - CLICK_WINDOW - ALLOWED_LATENESS)
            open_batches[state["commit"]] = max_event_time
            self._settle(
                events.unionByName(self._open_events(state)),
                F.col("time") < cutoff,
                state,
                commit,
            )
        return {
            "settled": cutoff,
            "open": {
                name: max_time
                for name, max_time in open_batches.items()
                if max_time >= cutoff
            },
        }

    def release(self, state: State, commit: Workspace) -> None:
        self._settle(self._open_events(state), F.lit(True), state, commit)

    def result(self) -> DataFrame:
        return self.committed("impressions", _IMPRESSION_SCHEMA)

    def left_out(self) -> dict[str, int]:
        """Count distinct late and overdue events. An event that is both counts only as late."""
        events = self.committed("left_out", "event_id long, is_late boolean").distinct()
        counts = events.selectExpr(
            "count_if(is_late) AS late_events",
            "count_if(NOT is_late) AS overdue_events",
        )
        return counts.first().asDict()

    def _open_events(self, state: State) -> DataFrame:
        return self.committed("events", _EVENT_SCHEMA, list(state.get("open", {})))

    def _settle(
        self, events: DataFrame, is_final: Column, state: State, commit: Workspace
    ) -> None:
        pending = events.where(
            F.col("time") >= state.get("settled", _MIN_TIMESTAMP)
        ).distinct()
        commit.write(
            "impressions",
            count_clicks(
                pending.where(is_impression() & is_final), pending.where(is_click())
            ),
        )


def count_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute each impression's `click_count` as its result list's cumulative click count at the window end minus
    the count at the window start. This avoids joining clicks to impressions.
    """
    window_bounds = F.array(
        F.struct(F.col("time"), F.lit(-1).alias("side")),
        F.struct((F.col("time") + CLICK_WINDOW).alias("time"), F.lit(1).alias("side")),
    )
    boundaries = impressions.select(
        "search_uuid",
        "event_id",
        "ranker",
        F.inline(window_bounds),
        F.lit(0).alias("click"),
    )
    timeline = boundaries.union(
        clicks.select(
            "search_uuid", "event_id", F.lit(None), "time", F.lit(0), F.lit(1)
        )
    )
    cumulative_counts = running_totals(
        timeline, ["search_uuid", "time", "side", "event_id"], {"clicks": "click"}
    )
    by_impression = cumulative_counts.where(F.col("side") != 0).groupBy(
        "event_id", "search_uuid", "ranker"
    )
    return by_impression.agg(
        F.sum(F.col("side") * F.col("clicks")).alias("click_count")
    )
