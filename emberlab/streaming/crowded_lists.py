"""Click attribution for skewed result lists that are too large for one task, such as a default id shared by many clients.

In event-time order, each impression is followed by the clicks that may be attributed to it. A running count of
impressions therefore identifies each click's impression, and a running count of all events gives its click number.
Both are computed over range partitions, so a list is spread across all tasks whether its skew comes from clicks or
from impressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.operators.ordering import running_totals
from emberlab.operators.partitioning import salted_join
from emberlab.storage import materialize
from emberlab.streaming.attribution import CLICK_WINDOW, ALLOWED_LATENESS

_IMPRESSION_KEY = ["search_uuid", "impression_no"]


def credit_skewed_lists(
    events: DataFrame, watermark: int
) -> tuple[DataFrame, DataFrame]:
    """Return the attribution verdicts that are final at `watermark`, and the events to carry over to the next batch.

    All events received up to `watermark` must be known. `events` has `event_id`, `is_click`, `search_uuid`, `ranker`,
    `time` and `received` (both in microseconds), and the `clicks` already credited to an impression. Events are
    deduplicated by `event_id`.
    """
    is_click = F.col("is_click")
    event_time = F.col("time")
    received = F.col("received")
    is_late = received - event_time > ALLOWED_LATENESS
    is_ready = F.greatest(received, event_time + ALLOWED_LATENESS) <= watermark
    deduplicated = materialize(
        events.where(is_click | ~is_late).dropDuplicates(["event_id"])
    )
    ready_events = _add_running_counts(deduplicated.where(is_ready & ~is_late))

    late_verdicts = deduplicated.where(is_ready & is_late).select(
        "event_id", F.lit("late").alias("verdict")
    )
    verdicts = materialize(
        _compute_verdicts(ready_events).unionByName(
            late_verdicts, allowMissingColumns=True
        )
    )
    latest_impressions = ready_events.where(
        "NOT is_click AND impression_no = impression_no_total"
    )
    open_impressions = latest_impressions.where(
        event_time + CLICK_WINDOW + ALLOWED_LATENESS > watermark
    )
    carried_over = open_impressions.withColumn(
        "clicks", F.expr("clicks + place_total - place")
    ).select(*deduplicated.columns)
    return verdicts, carried_over.union(deduplicated.where(~is_ready))


def _add_running_counts(events: DataFrame) -> DataFrame:
    """Add each event's position in its list (`place`), the latest `impression_no`, and the per-list totals of both."""
    with_indicators = events.withColumns(
        {"one": F.lit(1), "shown": (~F.col("is_click")).cast("int")}
    )
    sum_columns = {"place": "one", "impression_no": "shown"}
    return materialize(
        running_totals(
            with_indicators,
            ["time", "is_click", "event_id"],
            sum_columns,
            ["search_uuid"],
        )
    )


def _compute_verdicts(ready_events: DataFrame) -> DataFrame:
    impression_struct = F.struct("event_id", "ranker", "time", "place", "clicks").alias(
        "earner"
    )
    impressions = ready_events.where("NOT is_click").select(
        *_IMPRESSION_KEY, impression_struct
    )
    clicks = salted_join(
        ready_events.where("is_click"),
        impressions,
        _IMPRESSION_KEY,
        ["event_id"],
        "left",
    )
    click_delay = F.col("time") - F.col("earner.time")
    attribution_columns = {
        "impression_id": F.col("earner.event_id"),
        "ranker": F.col("earner.ranker"),
        "wait_seconds": click_delay / 1e6,
        "click_no": F.expr("earner.clicks + place - earner.place"),
    }
    is_credited = click_delay <= CLICK_WINDOW
    verdict = F.when(is_credited, "credited").otherwise("unmatched").alias("verdict")
    return clicks.select(
        "event_id",
        verdict,
        *(
            F.when(is_credited, column).alias(name)
            for name, column in attribution_columns.items()
        ),
    )
