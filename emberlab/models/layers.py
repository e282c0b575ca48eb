"""Feed-forward network layers. Image batches have shape (batch, height, width, channels).

`forward` returns the layer's output and a backward function. Given the loss gradient with respect to the output,
that function returns the input gradient followed by the gradients of the layer's parameters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Each activation and its derivative in terms of its output.
_ACTIVATIONS = {
    "identity": (lambda x: x, lambda y: 1),
    "relu": (lambda x: np.maximum(x, 0), lambda y: y > 0),
    "tanh": (np.tanh, lambda y: 1 - y * y),
    "sigmoid": (lambda x: (1 + np.tanh(x / 2)) / 2, lambda y: y * (1 - y)),
}

Shape = tuple[int, ...]


@dataclass(frozen=True)
class Dense:
    units: int
    activation: str = "identity"

    def shapes(self, input_shape: Shape) -> tuple[Shape, Shape]:
        """Return the weight shape and the per-sample output shape."""
        return (math.prod(input_shape), self.units), (self.units,)

    def forward(self, inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        activate, derivative = _ACTIVATIONS[self.activation]
        flat_inputs = inputs.reshape(len(inputs), -1)
        output = activate(flat_inputs @ weights + bias)

        def backward(gradient: np.ndarray):
            gradient = gradient * derivative(output)
            return (
                (gradient @ weights.T).reshape(inputs.shape),
                flat_inputs.T @ gradient,
                gradient.sum(axis=0),
            )

        return output, backward


@dataclass(frozen=True)
class Convolution:
    """2D convolution with square filters and no padding, followed by max pooling with window size `pooling`."""

    filters: int
    side: int
    activation: str = "identity"
    pooling: int = 1

    def shapes(self, input_shape: Shape) -> tuple[Shape, Shape]:
        height, width = (length - self.side + 1 for length in input_shape[:2])
        if height % self.pooling or width % self.pooling:
            raise ValueError(
                f"{height} by {width} cannot be pooled in squares of {self.pooling}"
            )
        output_shape = (height // self.pooling, width // self.pooling, self.filters)
        return (self.side**2 * input_shape[2], self.filters), output_shape

    def forward(self, inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        patches = sliding_window_view(
            inputs, (self.side, self.side), axis=(1, 2)
        ).transpose(0, 1, 2, 4, 5, 3)
        batch_size, height, width = patches.shape[:3]
        feature_maps, dense_backward = Dense(self.filters, self.activation).forward(
            patches.reshape(-1, len(weights)), weights, bias
        )
        windows = feature_maps.reshape(
            batch_size,
            -1,
            self.pooling,
            width // self.pooling,
            self.pooling,
            self.filters,
        )
        pooled = windows.max(axis=(2, 4), keepdims=True)

        def backward(gradient: np.ndarray):
            max_mask = (windows == pooled).astype(gradient.dtype)
            grad_windows = max_mask * (
                gradient.reshape(pooled.shape)
                / max_mask.sum(axis=(2, 4), keepdims=True)
            )
            grad_patches, *grad_params = dense_backward(
                grad_windows.reshape(feature_maps.shape)
            )
            grad_patches = grad_patches.reshape(patches.shape)
            grad_inputs = np.zeros_like(inputs)
            for i, j in np.ndindex(self.side, self.side):
                grad_inputs[:, i : i + height, j : j + width] += grad_patches[
                    :, :, :, i, j
                ]
            return grad_inputs, *grad_params

        return pooled.squeeze((2, 4)), backward
