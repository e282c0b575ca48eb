"""Stateful event counts per result list, for statistics that must stay correct however late an event arrives.

Spark's state store holds each list's click and exploration impression counts by ranker. A batch reads only the totals
of the lists it updates, so its cost does not grow with the age of the stream. Events are pre-aggregated within each
partition before the state update, so hot keys such as bot traffic do not cause skew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emberlab.operators.feedback import is_click, is_exploration
from emberlab.streaming.feed import hour_of, micros

_GROUP_KEY = ["search_uuid", "is_click", "ranker"]
_TOTAL_SCHEMA = "search_uuid string, is_click boolean, ranker string, count long"
_HOURLY_COUNT_SCHEMA = f"{_TOTAL_SCHEMA}, hour long"


def count_events_by_list(events: DataFrame, state_key: Column) -> DataFrame:
    """Count deduplicated clicks and exploration impressions by list, `is_click`, `ranker` and `hour` received.

    Each batch also includes the previous totals of its lists, as rows with a null `hour`.
    """
    columns = (
        "search_uuid",
        is_click().alias("is_click"),
        "ranker",
        hour_of(micros("received_at")).alias("hour"),
    )
    deduplicated = (
        events.where(is_click() | is_exploration())
        .select("event_id", *columns)
        .dropDuplicates(["event_id"])
    )
    grouped = (
        deduplicated.drop("event_id")
        .mapInArrow(_preaggregate_partition, _HOURLY_COUNT_SCHEMA)
        .withColumn("key", state_key)
        .groupBy("key")
    )
    state_schema = f"totals array<struct<{_TOTAL_SCHEMA}>>"
    return grouped.applyInPandasWithState(
        _update_running_totals,
        _HOURLY_COUNT_SCHEMA,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _preaggregate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by([*_GROUP_KEY, "hour"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "count"}).select(
            [*_GROUP_KEY, "count", "hour"]
        ).to_batches()


def _update_running_totals(
    _, fresh: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_rows = list(map(tuple, state.get[0])) if state.exists else []
    new_rows = [
        row
        for pdf in fresh
        for row in zip(*(pdf[name].tolist() for name in (*_GROUP_KEY, "count", "hour")))
    ]
    totals: Counter = Counter()
    for row in previous_rows + new_rows:
        totals[row[:3]] += row[3]
    state.update(([(*group_key, count) for group_key, count in totals.items()],))
    updated_list_ids = {row[0] for row in new_rows}
    output_rows = new_rows + [
        (*row, None) for row in previous_rows if row[0] in updated_list_ids
    ]
    yield pd.DataFrame(output_rows, columns=[*_GROUP_KEY, "count", "hour"])


def compute_click_stat_deltas(event_counts: DataFrame) -> DataFrame:
    """Return a batch's per-`ranker` deltas for exploration `impressions`, their `clicks` and `squared_clicks`."""
    current = F.col("count")
    previous = _previous_count()
    current_clicks, previous_clicks = (
        _sum_per_list(F.col("is_click"), count).cast("decimal(12,0)")
        for count in (current, previous)
    )
    deltas = event_counts.select(
        "is_click",
        "ranker",
        (current - previous).alias("impressions"),
        (current * current_clicks - previous * previous_clicks).alias("clicks"),
        (
            current * current_clicks * current_clicks
            - previous * previous_clicks * previous_clicks
        ).alias("squared_clicks"),
    )
    sums = (
        F.sum(name).alias(name) for name in ("impressions", "clicks", "squared_clicks")
    )
    return deltas.where(~F.col("is_click")).groupBy("ranker").agg(*sums)


def compute_new_rewards(event_counts: DataFrame) -> DataFrame:
    """Count the clicks that become rewards in this batch, as (`hour`, the click's `ranker`, `rewards`).

    A click becomes a reward in the first hour by which both it and an exploration impression of its list have arrived.
    """
    is_impression = ~F.col("is_click")
    first_impression_hour = F.min(F.when(is_impression, F.col("hour"))).over(
        Window.partitionBy("search_uuid")
    )
    first_eligible_hour = F.when(
        first_impression_hour.isNotNull(), F.greatest("hour", first_impression_hour)
    )
    reward_hour = F.when(
        _sum_per_list(is_impression, _previous_count()) > 0, F.col("hour")
    ).otherwise(first_eligible_hour)
    rewarded_clicks = event_counts.withColumn("hour", reward_hour).where(
        "is_click AND hour IS NOT NULL"
    )
    return rewarded_clicks.groupBy("hour", "ranker").agg(
        F.sum("count").alias("rewards")
    )


def _previous_count() -> Column:
    return F.when(F.col("hour").isNull(), F.col("count")).otherwise(0)


def _sum_per_list(condition: Column, count: Column) -> Column:
    return F.sum(F.when(condition, count).otherwise(0)).over(
        Window.partitionBy("search_uuid")
    )
