"""Neural network classifiers, trained by parameter averaging.

Each shard runs mini-batch gradient descent from the same initial parameters, and the averaged result
initialises the next pass. MLlib's multilayer perceptron supports neither tanh units nor convolutions.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import (
    from_matrix,
    arrow_batch_udf,
    batch_slices,
    to_matrix,
)
from emberlab.functions.randomness import DEFAULT_SEED
from emberlab.models.layers import Convolution, Dense, Shape
from emberlab.models.training import Block, TrainingRows
from emberlab.storage import Workspace


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. One model replica is trained per shard of about `shard_rows` rows, and replicas
    are averaged every `epochs_per_average` epochs. None of this depends on the cluster configuration.
    """

    epochs: int
    learning_rate: float
    batch_size: int = 32
    momentum: float = 0.9
    shard_rows: int = 1024
    epochs_per_average: int = 1
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Network:
    """A feed-forward network that outputs one logit per class. `parameters` alternates layer weights and biases."""

    input_shape: Shape
    layers: Sequence[Dense | Convolution]
    parameters: Sequence[np.ndarray] = ()
    epochs_done: int = 0

    def train(
        self, df: DataFrame, key_cols: Sequence[str], schedule: TrainingSchedule
    ) -> Iterator[Network]:
        """Train on the `features` (flat array) and `label` (class index) columns, resuming after `epochs_done`.

        Yields the network after each round of parameter averaging.
        """
        network = self if self.parameters else self.initialised(schedule.seed)
        columns = {
            "features": F.col("features").cast("array<float>"),
            "label": F.col("label").cast("int"),
        }
        with TrainingRows(
            df, key_cols, columns, schedule.seed, shard_rows=schedule.shard_rows
        ) as training:
            remaining_epochs = range(self.epochs_done + 1, schedule.epochs + 1)
            for epoch_slice in batch_slices(
                len(remaining_epochs), schedule.epochs_per_average
            ):
                train_shards = partial(
                    _train_shards,
                    schedule=schedule,
                    epochs=remaining_epochs[epoch_slice],
                )
                num_params = sum(parameter.size for parameter in network.parameters)
                if totals := training.total_by_task(
                    train_shards, network, size=num_params
                ):
                    averaged = [
                        (total / totals[0]).astype(np.float32) for total in totals[1:]
                    ]
                    network = replace(network, parameters=averaged)
                yield replace(network, epochs_done=remaining_epochs[epoch_slice][-1])

    def fit(
        self, df: DataFrame, key_cols: Sequence[str], schedule: TrainingSchedule
    ) -> Network:
        """Run `train` to completion and return the final network."""
        return deque(self.train(df, key_cols, schedule), maxlen=1).pop()

    def fit_resumably(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        schedule: TrainingSchedule,
        folder: Workspace,
    ) -> Network:
        """Like `fit`, but checkpoint to `folder` after each averaging round and resume from the latest checkpoint."""
        checkpoints = folder.names()
        latest = self.load(folder.child(checkpoints[-1])) if checkpoints else self
        if latest.epochs_done < schedule.epochs:
            for network in latest.train(df, key_cols, schedule):
                folder.bundle(f"epoch-{network.epochs_done:06d}", network.save)
                latest = network
        return latest

    def predict(self, df: DataFrame, output_col: str = "probabilities") -> DataFrame:
        """Add `output_col` with the predicted probability of each class."""
        return predict_with_networks([self], df, output_col)

    def probabilities(self, features: np.ndarray) -> tuple[np.ndarray, list]:
        """Return the class probabilities and each layer's backward function. Runs on executors."""
        activations = features.reshape(len(features), *self.input_shape)
        backward_fns = []
        for layer, weights, bias in zip(
            self.layers, self.parameters[::2], self.parameters[1::2], strict=True
        ):
            activations, backward = layer.forward(activations, weights, bias)
            backward_fns.append(backward)
        exp_logits = np.exp(activations - activations.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True), backward_fns

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, scale: float = 1.0
    ) -> list[np.ndarray]:
        """Return the gradient of `scale` times the total log loss for every parameter. Runs on executors."""
        grad, backward_fns = self.probabilities(features)
        grad[np.arange(len(labels)), labels] -= 1
        grad *= scale
        gradients: list[np.ndarray] = []
        for backward in reversed(backward_fns):
            grad, *grad_params = backward(grad)
            gradients[:0] = grad_params
        return gradients

    def save(self, folder: Workspace) -> None:
        folder.write_arrays(
            "network",
            {str(index): parameter for index, parameter in enumerate(self.parameters)},
        )
        folder.write_json("epochs_done", self.epochs_done)

    def load(self, folder: Workspace) -> Network:
        """Return a copy of this network with the parameters and epoch count saved in `folder`."""
        parameters = list(folder.read_arrays("network").values())
        return replace(
            self, parameters=parameters, epochs_done=folder.read_json("epochs_done")
        )

    def initialised(self, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        shape = self.input_shape
        parameters = []
        for layer in self.layers:
            (num_inputs, num_outputs), shape = layer.shapes(shape)
            stddev = math.sqrt((2 if layer.activation == "relu" else 1) / num_inputs)
            weights = stddev * rng.standard_normal(
                (num_inputs, num_outputs), np.float32
            )
            parameters += [weights, np.zeros(num_outputs, np.float32)]
        return replace(self, parameters=parameters)


def predict_with_networks(
    networks: Sequence[Network], df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the class probabilities of all networks, concatenated in order."""
    networks_bc = df.sparkSession.sparkContext.broadcast(list(networks))

    def class_probabilities(vectors: pa.Array) -> pa.Array:
        features = to_matrix(vectors).astype(float)
        float64_nets = (
            replace(net, parameters=[p.astype(float) for p in net.parameters])
            for net in networks_bc.value
        )
        batches = list(batch_slices(len(features), 256))
        per_network = [
            np.vstack([net.probabilities(features[batch])[0] for batch in batches])
            for net in float64_nets
        ]
        # Floating-point error depends on a row's position in its batch; round so identical rows get identical results.
        return from_matrix(np.hstack(per_network).round(11))

    return df.withColumn(
        output_col, arrow_batch_udf(class_probabilities, "array<double>")("features")
    )


def _train_shards(
    blocks: Iterator[Block], network: Network, schedule: TrainingSchedule, epochs: range
) -> list[np.ndarray]:
    """Train on each shard in a task. Return the total row count, then each parameter's sum weighted by shard size."""
    chunks = (
        (
            shard,
            block["features"][block["shard"] == shard],
            block["label"][block["shard"] == shard],
        )
        for block in blocks
        for shard in np.unique(block["shard"])
    )
    totals = []
    for shard, shard_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        features, labels = map(
            np.concatenate, zip(*(chunk[1:] for chunk in shard_chunks), strict=True)
        )
        trained_params = _run_minibatch_sgd(
            network, features, labels, shard, schedule, epochs
        )
        weighted = [
            len(labels),
            *(len(labels) * parameter.astype(float) for parameter in trained_params),
        ]
        totals = (
            [total + value for total, value in zip(totals, weighted, strict=True)]
            if totals
            else weighted
        )
    return totals


def _run_minibatch_sgd(
    network: Network,
    features: np.ndarray,
    labels: np.ndarray,
    shard: int,
    schedule: TrainingSchedule,
    epochs: range,
) -> Sequence[np.ndarray]:
    """Run mini-batch SGD with momentum on one shard and return the updated parameters."""
    network = replace(
        network, parameters=[parameter.copy() for parameter in network.parameters]
    )
    velocities = [np.zeros_like(parameter) for parameter in network.parameters]
    for epoch in epochs:
        rng = np.random.default_rng([schedule.seed, epoch, shard])
        order = rng.permutation(len(labels))
        for batch in (
            order[batch_slice]
            for batch_slice in batch_slices(len(order), schedule.batch_size)
        ):
            steps = network.gradients(
                features[batch],
                labels[batch],
                schedule.learning_rate / schedule.batch_size,
            )
            for parameter, velocity, step in zip(
                network.parameters, velocities, steps, strict=True
            ):
                velocity *= schedule.momentum
                velocity += step
                parameter -= velocity
    return network.parameters
