"""Kernel approximation with explicit features for linear models (the Nystroem method of Williams and Seeger).

An exact kernel machine compares every pair of rows. Comparing each row with a fixed number of landmark
rows instead keeps the cost linear in the row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from emberlab.functions.batches import squared_distances

Kernel = Callable[[np.ndarray, np.ndarray], np.ndarray]


def polynomial_kernel(degree: int) -> Kernel:
    return lambda rows, other_rows: (1 + rows @ other_rows.T) ** degree


def gaussian_kernel(gamma: float) -> Kernel:
    return lambda rows, other_rows: np.exp(-gamma * squared_distances(rows, other_rows))


@dataclass(frozen=True)
class KernelFeatures:
    """A feature map whose dot products equal the kernel within the span of the landmarks."""

    kernel: Kernel
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(cls, kernel: Kernel, landmarks: np.ndarray) -> KernelFeatures:
        eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
        above_cutoff = eigenvalues > 1e-10 * eigenvalues.max(initial=0.0)
        return cls(
            kernel,
            landmarks,
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]),
        )

    @property
    def width(self) -> int:
        return self.whitening.shape[1]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.kernel(rows, self.landmarks) @ self.whitening
