"""Task-local sorting and longest common prefix (LCP) computation for fixed-length byte strings."""

from __future__ import annotations

import numpy as np

from emberlab.llm.ragged import concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick).

    Each segment is partitioned three ways on one digit of a pivot. Only the equal partition advances to the next
    digit, so no common prefix is compared twice. A digit is eight bytes, and all unsorted segments are partitioned
    in the same pass.
    """
    digits = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    order = np.arange(len(digits))
    width = digits.shape[1]
    rng = np.random.default_rng(0)
    segments = np.array([[0], [len(digits)], [0]])
    while (segments := segments[:, (segments[1] > 1) & (segments[2] < width)]).size:
        starts, sizes, depths = segments
        positions = concat_ranges(starts, sizes)
        offsets = np.cumsum(sizes) - sizes
        rows = order[positions]
        keys = digits.take(rows * width + np.repeat(depths, sizes))
        pivots = np.repeat(keys[offsets + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(starts, counts)] = rows.compress(mask)
            partitions.append([starts, counts, depths + depth_step])
            starts = starts + counts
        segments = np.hstack(partitions)
    return order


def common_prefix_lengths(sorted_strings: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each row shares with the previous row, or -1 for the first row."""
    mismatches = np.pad(
        sorted_strings[1:] != sorted_strings[:-1],
        ((0, 0), (0, 1)),
        constant_values=True,
    )
    return np.append(-1, mismatches.argmax(axis=1))[: len(sorted_strings)]
