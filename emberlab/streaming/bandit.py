"""Select a ranker for each request using an epsilon-greedy policy."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.randomness import DEFAULT_SEED, uniform
from emberlab.operators.feedback import is_impression, random_arm
from emberlab.operators.ordering import add_row_index_and_count
from emberlab.storage import Workspace
from emberlab.streaming.feed import (
    HOUR,
    ONE_KEY_PER_LIST,
    HoldingConsumer,
    State,
    hour_of,
    micros,
)
from emberlab.streaming.tallies import compute_new_rewards, count_events_by_list

_REQUEST_SCHEMA = "event_id long, received long"
_DECISION_SCHEMA = "event_id long, request_no long, best_ranker string, explores boolean, chosen_ranker string"

# Rewards as (arrival hour, arm, count).
Rewards = list[tuple[int, str, int]]


class BanditPolicy(HoldingConsumer):
    """Assigns a random arm to the first `warm_up` requests and to a fraction `epsilon` of later ones. All others get
    the arm with the most rewards as of the start of their hour, with ties broken by the order of `arms`.

    Because the best arm changes only on the hour, a batch's requests are processed in parallel and batch boundaries
    do not affect the result. Requests at a batch's latest timestamp are buffered, as more may arrive with that timestamp.
    """

    def __init__(
        self,
        workspace: Workspace,
        arms: Sequence[str],
        warm_up: int = 10_000,
        epsilon: float = 0.1,
        seed: int = DEFAULT_SEED,
        state_keys: int = ONE_KEY_PER_LIST,
    ):
        super().__init__(workspace, state_keys)
        self.arms = list(arms)
        self.warm_up = warm_up
        self.epsilon = epsilon
        self.seed = seed

    def prepare(self, events: DataFrame) -> DataFrame:
        requests = events.where(is_impression()).select(
            "event_id", micros("received_at").alias("received")
        )
        return count_events_by_list(events, self.state_key()).unionByName(
            requests, allowMissingColumns=True
        )

    def advance(self, batch: DataFrame, state: State, commit: Workspace) -> State:
        is_request = F.col("event_id").isNotNull()
        new_rewards = compute_new_rewards(batch.where(~is_request)).where(
            F.col("ranker").isin(self.arms)
        )
        # Duplicates of an event share its arrival time, so they are all in this union before any is assigned an arm.
        requests = (
            batch.where(is_request)
            .select("event_id", "received")
            .union(self._waiting(state))
        )
        rewards = [
            *map(tuple, state.get("rewards", [])),
            *map(tuple, new_rewards.collect()),
        ]
        max_arrival_time = requests.agg(F.max("received")).first()[0]
        if max_arrival_time is None:
            return {"rewards": rewards}
        commit.write("waiting", requests.where(F.col("received") == max_arrival_time))
        total_count = self._decide(
            requests.where(F.col("received") < max_arrival_time),
            state.get("requests", 0),
            rewards,
            commit,
        )
        return {
            "requests": total_count,
            "rewards": _compact_rewards_before(max_arrival_time // HOUR, rewards),
            "waiting": [state["commit"]],
        }

    def release(self, state: State, commit: Workspace) -> None:
        self._decide(
            self._waiting(state),
            state.get("requests", 0),
            state.get("rewards", []),
            commit,
        )

    def result(self) -> DataFrame:
        return self.committed("decisions", _DECISION_SCHEMA)

    def _waiting(self, state: State) -> DataFrame:
        return self.committed("waiting", _REQUEST_SCHEMA, state.get("waiting", []))

    def _decide(
        self,
        requests: DataFrame,
        previous_count: int,
        rewards: Rewards,
        commit: Workspace,
    ) -> int:
        """Assign an arm to each request, write the decisions and return the cumulative request count."""
        indexed_requests, count = add_row_index_and_count(
            requests.distinct(), ["received", "event_id"], "number"
        )
        request_no = F.col("number") + previous_count + 1
        best_arm = self._best_arm(hour_of(F.col("received")), rewards)
        random_value = uniform("event_id", purpose="explore", seed=self.seed)
        should_explore = (request_no <= self.warm_up) | (random_value < self.epsilon)
        chosen_arm = F.when(
            should_explore, random_arm(self.arms, "event_id", self.seed)
        ).otherwise(best_arm)
        decision_cols = {
            "request_no": request_no,
            "best_ranker": best_arm,
            "explores": should_explore,
            "chosen_ranker": chosen_arm,
        }
        commit.write(
            "decisions",
            indexed_requests.withColumns(decision_cols).select(
                "event_id", *decision_cols
            ),
        )
        return previous_count + count

    def _best_arm(self, hour: Column, rewards: Rewards) -> Column:
        totals = Counter()
        current_arm = self.arms[0]
        when_clauses = []
        for reward_hour, arm, count in sorted(rewards):
            totals[arm] += count
            if (best_arm := max(self.arms, key=totals.__getitem__)) != current_arm:
                current_arm = best_arm
                when_clauses.append(F.when(hour > reward_hour, current_arm))
        return F.coalesce(*reversed(when_clauses), F.lit(self.arms[0]))


def _compact_rewards_before(hour: int, rewards: Rewards) -> Rewards:
    """Merge all rewards before `hour` into one entry per arm, since later requests only need their totals."""
    merged: Counter = Counter()
    for reward_hour, arm, count in rewards:
        merged[max(reward_hour, hour - 1), arm] += count
    return [(*key, count) for key, count in merged.items()]
