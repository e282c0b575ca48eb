"""Neural network training with resilient backpropagation (Riedmiller and Braun; iRprop- variant by Igel and Huesken).

Each epoch is one Spark pass that aggregates the full-batch gradient. Only the gradient signs are used: every weight
has its own step size, which increases while the sign is unchanged and decreases when it flips. There is no learning
rate to tune and no averaging of diverging model replicas, and the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import batch_slices
from emberlab.functions.randomness import DEFAULT_SEED
from emberlab.models.networks import Network
from emberlab.models.training import Block, TrainingRows

_GROWTH, _SHRINKAGE = 1.2, 0.5
_FIRST_STEP = 0.1
_LEAST_STEP = 1e-6
_GREATEST_STEP = 50.0
_BATCH_ROWS = 2048


def train_rprop(
    network: Network,
    df: DataFrame,
    key_cols: Sequence[str],
    epochs: int,
    seed: int = DEFAULT_SEED,
) -> Iterator[Network]:
    """Train on the flat `features` array to predict the class index `label`. Yields the network after each epoch."""
    initial_network = network if network.parameters else network.initialised(seed)
    network = replace(
        initial_network,
        parameters=[param.astype(float) for param in initial_network.parameters],
    )
    states = [_RpropState(param.shape) for param in network.parameters]
    with TrainingRows(
        df,
        key_cols,
        {"features": "features", "label": F.col("label").cast("int")},
        seed,
    ) as train_data:
        for _ in range(epochs):
            deltas = map(
                _RpropState.change, states, compute_total_gradients(train_data, network)
            )
            updated_params = [
                param + delta
                for param, delta in zip(network.parameters, deltas, strict=True)
            ]
            network = replace(
                network, parameters=updated_params, epochs_done=network.epochs_done + 1
            )
            yield network


def compute_total_gradients(
    train_data: TrainingRows, network: Network
) -> list[np.ndarray]:
    """Return the log loss gradient for each parameter, summed over all rows."""

    def compute_block_gradients(block: Block, model: Network) -> list[np.ndarray]:
        batches = batch_slices(len(block["label"]), _BATCH_ROWS)
        return list(
            map(
                sum,
                zip(
                    *(
                        model.gradients(block["features"][idx], block["label"][idx])
                        for idx in batches
                    )
                ),
            )
        )

    gradients = train_data.total(
        compute_block_gradients,
        network,
        size=sum(param.size for param in network.parameters),
    )
    return gradients or [np.zeros_like(param) for param in network.parameters]


class _RpropState:
    """Per-weight step sizes and previous gradient signs for one parameter array."""

    def __init__(self, shape: tuple[int, ...]):
        self.steps = np.full(shape, _FIRST_STEP)
        self.signs = np.zeros(shape)

    def change(self, gradient: np.ndarray) -> np.ndarray:
        sign_product = np.sign(gradient) * self.signs
        factors = np.select(
            [sign_product > 0, sign_product < 0], [_GROWTH, _SHRINKAGE], 1.0
        )
        self.steps = np.clip(self.steps * factors, _LEAST_STEP, _GREATEST_STEP)
        # After a sign flip, skip the weight's update for one epoch so the same flip does not shrink its step twice.
        self.signs = np.sign(gradient) * (sign_product >= 0)
        return -self.signs * self.steps
