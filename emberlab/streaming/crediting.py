"""Last-touch attribution of clicks to impressions, with active result lists kept in Spark's state store.

The watermark (stored as `horizon`) is the arrival time up to which all events are known. On-time events arrive within
`ALLOWED_LATENESS`, so events at least that far behind the watermark are complete and can be finalized in event-time
order. The state therefore holds the last hour's events and, per list, one finalized impression with its click count.
An event-time timeout finalizes idle lists and evicts their state once the attribution window has expired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emberlab.operators.feedback import is_click, is_impression
from emberlab.operators.partitioning import broadcast_if_small
from emberlab.sources.tables import create_summary_table
from emberlab.storage import Workspace, materialize
from emberlab.streaming.attribution import CLICK_WINDOW, ALLOWED_LATENESS
from emberlab.streaming.crowded_lists import credit_skewed_lists
from emberlab.streaming.feed import ONE_KEY_PER_LIST, HoldingConsumer, State, micros

_MICROS_PER_MILLI = 1000
_MAX_TIMESTAMP = 2**62
_VERDICT_SCHEMA = "event_id long, verdict string, impression_id long, ranker string, wait_seconds double, click_no long"
# Each key's state is a table with these columns. `clicks` is an impression's finalized click count.
_BUFFERED_EVENT_TYPES = {
    "event_id": "long",
    "is_click": "boolean",
    "search_uuid": "string",
    "ranker": "string",
    "time": "long",
    "received": "long",
    "clicks": "long",
}


class ClickCrediting(HoldingConsumer):
    """Writes each click once, when its verdict is final.

    A click is 'late' if it was received more than `ALLOWED_LATENESS` after its event time. Otherwise it is 'credited'
    to the latest on-time impression of its result list in the preceding `CLICK_WINDOW` (ties go to the largest ID),
    or 'unmatched' if there is none. Credited clicks go to the `credited` table and all others to `quarantine`.

    Batches must be ordered by arrival time, within a tolerance of `disorder_ms`. A click that exceeds the tolerance is
    quarantined as 'overdue', even if it is a duplicate of a finalized click.

    `skewed_lists` holds the `search_uuid` of lists with too many events for one task. They get the same verdicts but
    bypass the state store: they are processed across all tasks, and each commit carries their last hour of events
    forward. The set of skewed lists is fixed when the stream first starts.
    """

    def __init__(
        self,
        workspace: Workspace,
        state_keys: int = ONE_KEY_PER_LIST,
        disorder_ms: int = 0,
        skewed_lists: DataFrame | None = None,
    ):
        super().__init__(workspace, state_keys)
        # Add 1 ms because more events may still arrive with the latest timestamp.
        self.delay_ms = disorder_ms + 1
        if skewed_lists is None:
            skewed_lists = create_summary_table(self.spark, [], "search_uuid string")
        self._crowded_lists = workspace.table(
            "crowded_lists", skewed_lists.select("search_uuid").distinct
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        derived_cols = {
            "is_click": is_click(),
            "time": micros("event_time"),
            "received": micros("received_at"),
        }
        df = events.where(is_click() | is_impression()).withColumns(
            {**derived_cols, "clicks": F.lit(0).cast("long")}
        )
        skew_flags = self._crowded_lists.withColumn("is_crowded", F.lit(True))
        df = df.select(*_BUFFERED_EVENT_TYPES).join(
            broadcast_if_small(skew_flags, F.octet_length("search_uuid")),
            "search_uuid",
            "left",
        )
        timestamped_df = df.withColumn("receipt", F.timestamp_micros("received"))
        # Skewed lists must also advance the watermark. Drop them with explode, as a filter would be pushed below it.
        key = F.explode(F.when(F.col("is_crowded").isNull(), F.array(self.state_key())))
        grouped = (
            timestamped_df.withWatermark("receipt", f"{self.delay_ms} milliseconds")
            .withColumn("key", key)
            .groupBy("key")
        )
        state_schema = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in _BUFFERED_EVENT_TYPES.items()
        )
        credit_fn = partial(_credit_clicks, delay_ms=self.delay_ms)
        verdicts = grouped.applyInPandasWithState(
            credit_fn,
            _VERDICT_SCHEMA,
            state_schema,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        # Spark silently drops rows behind the watermark, so also route the input rows around the stateful operator.
        skewed_event = F.when(
            F.col("is_crowded"), F.struct(*_BUFFERED_EVENT_TYPES)
        ).alias("crowded")
        return verdicts.unionByName(
            df.select("event_id", "is_click", "received", skewed_event),
            allowMissingColumns=True,
        )

    def advance(self, batch: DataFrame, state: State, commit: Workspace) -> State:
        previous_watermark = state.get("horizon", 0)
        watermark = max(
            previous_watermark,
            _compute_watermark(
                batch.agg(F.max("received")).first()[0] or 0, self.delay_ms
            ),
        )
        overdue_verdict = F.when(
            F.col("is_click") & (F.col("received") <= previous_watermark), "overdue"
        )
        verdicts = batch.withColumn(
            "verdict", F.coalesce("verdict", overdue_verdict)
        ).drop("is_click", "received", "crowded")
        new_skewed_events = batch.where(
            F.col("crowded.received") > previous_watermark
        ).select("crowded.*")
        self._write(
            verdicts,
            self._held_of_crowded(state).union(new_skewed_events),
            watermark,
            commit,
        )
        return {"horizon": watermark, "held_in": [state["commit"]]}

    def release(self, state: State, commit: Workspace) -> None:
        def flush_state(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for state_row in (
                row for batch in batches for row in batch.itertuples(index=False)
            ):
                yield _settle(_to_events_pdf(state_row), _MAX_TIMESTAMP)[0]

        if state:
            state_df = self.keyed_state(batchId=len(self.commits.names()) - 1)
            verdicts = materialize(state_df.mapInPandas(flush_state, _VERDICT_SCHEMA))
            self._write(verdicts, self._held_of_crowded(state), _MAX_TIMESTAMP, commit)

    def result(self) -> DataFrame:
        return self.committed("credited", _VERDICT_SCHEMA).union(
            self.committed("quarantine", _VERDICT_SCHEMA)
        )

    def _held_of_crowded(self, state: State) -> DataFrame:
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _BUFFERED_EVENT_TYPES.items()
        )
        return self.committed("held", schema, state.get("held_in", []))

    def _write(
        self, verdicts: DataFrame, crowded: DataFrame, watermark: int, commit: Workspace
    ) -> None:
        """Write the stateful operator's `verdicts` together with those for the skewed-list events in `crowded`."""
        if not self._crowded_lists.isEmpty():
            skewed_verdicts, buffered = credit_skewed_lists(crowded, watermark)
            commit.write("held", buffered)
            verdicts = verdicts.unionByName(skewed_verdicts)
        commit.write("credited", verdicts.where("verdict = 'credited'"))
        commit.write(
            "quarantine",
            verdicts.where("verdict != 'credited'").select("event_id", "verdict"),
        )


def _compute_watermark(max_arrival_time: int, delay_ms: int) -> int:
    """Return the watermark that Spark derives from `max_arrival_time`, in microseconds."""
    return (int(max_arrival_time) // _MICROS_PER_MILLI - delay_ms) * _MICROS_PER_MILLI


def _to_events_pdf(columns: tuple) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(_BUFFERED_EVENT_TYPES, columns, strict=True)))


def _credit_clicks(
    _, arrived: Iterator[pd.DataFrame], state: GroupState, delay_ms: int
) -> Iterator[pd.DataFrame]:
    watermark = state.getCurrentWatermarkMs() * _MICROS_PER_MILLI
    input_pdfs = [
        pdf.loc[pdf["received"] > watermark, list(_BUFFERED_EVENT_TYPES)]
        for pdf in arrived
        if len(pdf)
    ]
    events = pd.concat(
        input_pdfs + ([_to_events_pdf(state.get)] if state.exists else []),
        ignore_index=True,
    )
    if events.empty:
        return
    verdicts, buffered = _settle(
        events, max(watermark, _compute_watermark(events["received"].max(), delay_ms))
    )
    if buffered.empty:
        state.remove()
    else:
        state.update(tuple(buffered[name].tolist() for name in _BUFFERED_EVENT_TYPES))
        timeout_micros = np.where(
            buffered["is_click"],
            _get_finalization_time(buffered),
            buffered["time"] + CLICK_WINDOW + ALLOWED_LATENESS,
        ).min()
        state.setTimeoutTimestamp(-(-int(timeout_micros) // _MICROS_PER_MILLI))
    yield verdicts


def _is_late(events: pd.DataFrame) -> pd.Series:
    return events["received"] - events["time"] > ALLOWED_LATENESS


def _get_finalization_time(events: pd.DataFrame) -> pd.Series:
    """Return, for each event, the watermark at which no duplicate or earlier on-time event can still arrive."""
    return np.maximum(events["received"], events["time"] + ALLOWED_LATENESS)


def _settle(events: pd.DataFrame, watermark: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the verdicts that are final at `watermark` and the events that must remain buffered."""
    events = events[events["is_click"] | ~_is_late(events)].drop_duplicates("event_id")
    is_final = _get_finalization_time(events) <= watermark
    is_late = _is_late(events)
    finalized = events[is_final & ~is_late].sort_values(
        ["search_uuid", "time", "is_click", "event_id"]
    )
    list_ids, times, click_mask = (
        finalized[name].to_numpy() for name in ("search_uuid", "time", "is_click")
    )

    # In this sort order, each impression is followed by its credited clicks, then by any clicks outside its window.
    row_idx = np.arange(len(finalized))
    impression_idx = np.maximum.accumulate(row_idx * ~click_mask)
    is_credited = (
        click_mask
        & ~click_mask[impression_idx]
        & (list_ids[impression_idx] == list_ids)
        & (times - times[impression_idx] <= CLICK_WINDOW)
    )
    matched_impressions = finalized.iloc[impression_idx[is_credited]]
    credited_clicks = {
        "event_id": finalized["event_id"].to_numpy()[is_credited],
        "verdict": "credited",
        "impression_id": pd.array(matched_impressions["event_id"], "Int64"),
        "ranker": matched_impressions["ranker"].to_numpy(),
        "wait_seconds": (times - times[impression_idx])[is_credited] / 1e6,
        "click_no": pd.array(
            matched_impressions["clicks"] + (row_idx - impression_idx)[is_credited],
            "Int64",
        ),
    }
    unmatched_clicks = finalized.loc[click_mask & ~is_credited, ["event_id"]].assign(
        verdict="unmatched"
    )
    late_clicks = events.loc[is_final & is_late, ["event_id"]].assign(verdict="late")

    with_counts = finalized.assign(
        clicks=finalized["clicks"]
        + np.bincount(impression_idx[is_credited], minlength=len(finalized))
    )
    open_impressions = with_counts[
        ~click_mask & (times + CLICK_WINDOW + ALLOWED_LATENESS > watermark)
    ]
    buffered = pd.concat(
        [
            open_impressions.drop_duplicates("search_uuid", keep="last"),
            events[~is_final],
        ]
    )
    return (
        pd.concat(
            [pd.DataFrame(credited_clicks), unmatched_clicks, late_clicks],
            ignore_index=True,
        ),
        buffered,
    )
