"""Truncated SVD of sparse rows, by subspace iteration (Halko, Martinsson and Tropp).

Each iteration multiplies a set of trial vectors by the Gram matrix A^T A. If the trial vectors of all iterations fit
within the broadcast limit, this takes one scan and no shuffle. Larger ones are shuffled between executors, and only
the final basis is collected. If the basis is also too large, they stay in a DataFrame, and each row block is joined with
only the entries for the columns it uses, so a frequent column is shuffled once per block rather than once per row.
`CoordinateMatrix` also splits rows into chunks, for matrices in which a single row can span most columns.

`fit_svd` stops when the total captured sum of squares converges. `fit_exact_svd` runs until every vector converges,
using Knyazev's locally optimal block method (LOBPCG), which needs far fewer iterations to meet that criterion.
"""

from __future__ import annotations

import copy
import math
import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from emberlab.functions.batches import (
    SparseRows,
    from_matrix,
    arrow_batch_udf,
    to_matrix,
    to_numpy,
)
from emberlab.functions.expressions import constant_array, pushdown_barrier
from emberlab.functions.projection import random_projection
from emberlab.functions.randomness import DEFAULT_SEED, random_index
from emberlab.functions.vectors import (
    collect_sparse,
    indicator_vector,
    multiply_by_matrix,
)
from emberlab.models.least_squares import PrincipalComponents
from emberlab.models.training import (
    Block,
    ConvergenceWarning,
    TrainingRows,
    sum_on_executors,
    in_order,
    aggregate_single_pass,
)
from emberlab.operators.partitioning import fits_broadcast
from emberlab.session import get_parallelism
from emberlab.storage import Workspace, materialize

# Up to this many columns the Gram matrix is decomposed directly, which is exact and takes one pass.
_MAX_DIRECT_WIDTH = 1500
# Eigenvalues below this fraction of the largest one do not count towards the numerical rank.
_RANK_TOLERANCE = 1e-12
# Norms computed from a Gram matrix are rounding noise below this fraction of the largest one.
_NOISE_TOLERANCE = 1e-7
_OVERSAMPLING = 10
_EXPECTED_ITERATIONS = 8
_CELLS_PER_BLOCK = 200_000
_VECTORS_PER_SUM = 50_000


@dataclass(frozen=True)
class Basis:
    """An orthonormal basis: a `matrix` with one row per input column, or a `table` of (`index`, `entries`)."""

    dimensions: int
    matrix: np.ndarray | None = None
    table: DataFrame | None = None
    _sent: dict[str, Broadcast] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def project(
        self, rows: DataFrame, key: Sequence[str], vector: str, output_col: str
    ) -> DataFrame:
        """Project each row's sparse `vector` onto the basis as `output_col`. `key` uniquely identifies a row."""
        if self.table is not None:
            return _RowBlocks(rows, key, vector).times(
                self.table, self.dimensions, output_col
            )
        sc = rows.sparkSession.sparkContext
        # Reuse the broadcast: a service projects every batch, and each new one would leave another copy on the driver.
        if sc.applicationId not in self._sent:
            self._sent[sc.applicationId] = sc.broadcast(self.matrix)
        broadcast_matrix = self._sent[sc.applicationId]

        def project_on_basis(vectors: pa.Array) -> pa.Array:
            return from_matrix(SparseRows.of(vectors).times(broadcast_matrix.value))

        # Spark cannot plan a Python UDF once it has inlined nested lambdas into the UDF's argument.
        barrier_df = rows.withColumn(output_col, pushdown_barrier(F.col(vector)))
        return barrier_df.withColumn(
            output_col, arrow_batch_udf(project_on_basis, "array<double>")(output_col)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        if self.table is not None:
            return self.table
        indices = np.arange(len(self.matrix))
        return spark.createDataFrame(
            pa.table({"index": indices, "entries": from_matrix(self.matrix)})
        )

    def save(self, workspace: Workspace, name: str) -> None:
        if self.table is None:
            workspace.write_arrays(
                name, {"dimensions": self.dimensions, "matrix": self.matrix}
            )
        else:
            workspace.write_arrays(name, {"dimensions": self.dimensions})
            workspace.write(name, self.table)

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> Basis:
        arrays = workspace.read_arrays(name)
        return cls(
            int(arrays["dimensions"]),
            arrays.get("matrix"),
            None if "matrix" in arrays else workspace.read(name),
        )


def fit_svd(
    rows: DataFrame,
    key: Sequence[str],
    width: int,
    dimensions: int,
    tolerance: float = 2e-3,
    max_iterations: int = 50,
    seed: int = DEFAULT_SEED,
) -> Basis:
    """Compute the leading right singular vectors of the uncentred matrix in the sparse column `vector`.

    Returns `dimensions` vectors, capped at the rank of the matrix. Iteration stops when the estimated relative
    gain in captured sum of squares from another step is at most `tolerance`.
    """
    num_rows, num_nonzeros = _count_rows_and_nonzeros(rows)
    if not num_nonzeros:
        return Basis(0, np.zeros((width, 0)))
    subspace_size = _subspace_size(dimensions)
    if not fits_broadcast(rows, width * max(8 * dimensions, 4 * subspace_size)):
        blocks = _RowBlocks(rows.select(*key, "vector"), key, "vector")
        return _run_subspace_iteration(
            _JoinedSubspace(blocks, subspace_size, seed),
            dimensions,
            tolerance,
            max_iterations,
        )
    # Every task returns a full basis, so it should process several non-zeros per column.
    min_rows = 8 * width * num_rows // num_nonzeros + 500
    with TrainingRows(
        rows, key, {"vector": "vector"}, seed, min_rows, few_tasks=True
    ) as training:
        subspace = _choose_subspace_class(rows, 4 * width * subspace_size)(
            training, width, subspace_size, seed
        )
        if len(subspace.used) <= max(_MAX_DIRECT_WIDTH, subspace_size):
            return subspace.exact_basis(dimensions)
        return _run_subspace_iteration(subspace, dimensions, tolerance, max_iterations)


def fit_exact_svd(
    rows: DataFrame,
    key: Sequence[str],
    width: int,
    dimensions: int,
    centred: bool = False,
    tolerance: float = 1e-5,
    max_iterations: int = 500,
    seed: int = DEFAULT_SEED,
) -> Basis:
    """Like `fit_svd`, but iterate until each vector's residual is below `tolerance` times its squared singular value.

    With `centred`, decompose the mean-centred matrix. Centring is applied to the products rather than to the rows.
    """
    num_rows, num_nonzeros = _count_rows_and_nonzeros(rows)
    if not num_nonzeros:
        return Basis(0, np.zeros((width, 0)))
    block_size = dimensions + _OVERSAMPLING
    if not fits_broadcast(rows, 8 * 3 * block_size * width):
        by_column = rows.select(F.explode("vector").alias("index", "value")).groupBy(
            "index"
        )
        centre = (
            materialize(
                by_column.agg((F.sum("value") / math.sqrt(num_rows)).alias("centre"))
            )
            if centred
            else None
        )
        subspace = _JoinedSubspace(
            _RowBlocks(rows.select(*key, "vector"), key, "vector"),
            block_size,
            seed,
            centre,
        )
        return _run_lobpcg(subspace, dimensions, tolerance, max_iterations)
    min_rows = 8 * width * num_rows // num_nonzeros + 500
    with TrainingRows(
        rows, key, {"vector": "vector"}, seed, min_rows, few_tasks=True
    ) as training:
        subspace = _choose_subspace_class(rows, 8 * 3 * block_size * width)(
            training, width, block_size, seed, np.float64, centred
        )
        if len(subspace.used) <= max(_MAX_DIRECT_WIDTH, 3 * block_size):
            return subspace.exact_basis(dimensions)
        return _run_lobpcg(subspace, dimensions, tolerance, max_iterations)


class CoordinateMatrix:
    """A sparse matrix with `width` columns, built from (row index, column index, non-zero value) entries.

    Rows are split into chunks of at most `chunk_width` columns, so no value or group grows with the width. Products
    are DataFrames of (`index`, `entries`) that cover only the non-empty rows.
    """

    def __init__(self, entries_df: DataFrame, width: int, chunk_width: int = 100_000):
        self.width, self.piece_width = width, chunk_width
        by_chunk = entries_df.toDF("row", "index", "value").groupBy(
            "row", F.expr(f"index DIV {chunk_width} AS piece")
        )
        self.pieces = materialize(
            by_chunk.agg(collect_sparse("index", "value").alias("vector"))
        )

    def randomly_projected(self, dimensions: int) -> DataFrame:
        return self._added_up(
            self.pieces.withColumn("entries", random_projection("vector", dimensions))
        )

    def singular_coordinates(
        self, dimensions: int, tolerance: float = 2e-3, max_iterations: int = 50
    ) -> DataFrame:
        """Project the rows onto the leading right singular vectors, computed as in `fit_svd`."""
        if self.width <= self.piece_width or self.pieces.isEmpty():
            basis = fit_svd(
                self.pieces, ["row"], self.width, dimensions, tolerance, max_iterations
            )
            return self._added_up(
                basis.project(self.pieces, ["row"], "vector", "entries")
            )
        subspace = _JoinedSubspace(self, _subspace_size(dimensions), DEFAULT_SEED)
        return self.times(
            _run_subspace_iteration(
                subspace, dimensions, tolerance, max_iterations
            ).table
        )

    def times(self, matrix_df: DataFrame) -> DataFrame:
        """Multiply by `matrix_df`, a materialized DataFrame of (`index`, `entries`)."""
        return self._added_up(
            self._blocks.times(matrix_df, len(matrix_df.first()["entries"]), "entries")
        )

    def images(self, matrix_df: DataFrame) -> DataFrame:
        return self._transposed.times(materialize(self.times(matrix_df))).toDF(
            "index", "image"
        )

    @property
    def needs(self) -> DataFrame:
        return self._blocks.needs

    @cached_property
    def _blocks(self) -> _RowBlocks:
        return _RowBlocks(self.pieces, ["row", "piece"], "vector")

    @cached_property
    def _transposed(self) -> CoordinateMatrix:
        entries_df = self.pieces.select("row", F.explode("vector")).select(
            "key", "row", "value"
        )
        return CoordinateMatrix(
            entries_df, self.pieces.agg(F.max("row")).first()[0] + 1, self.piece_width
        )

    def _added_up(self, products_df: DataFrame) -> DataFrame:
        partials_df = products_df.select(
            F.col("row").cast("long").alias("index"), "entries"
        )
        return _sum_by_index(partials_df, "entries", self.pieces.count())


def _count_rows_and_nonzeros(rows: DataFrame) -> tuple[int, int | None]:
    return rows.agg(
        F.count("*"), F.sum(F.size(F.array_remove(F.map_values("vector"), 0.0)))
    ).first()


def _subspace_size(dimensions: int) -> int:
    return dimensions + max(10, dimensions // 2)


def _choose_subspace_class(
    rows: DataFrame, bytes_per_iteration: int
) -> type[_BroadcastSubspace]:
    return (
        _BroadcastSubspace
        if fits_broadcast(rows, _EXPECTED_ITERATIONS * bytes_per_iteration)
        else _ShuffledSubspace
    )


def _sum_by_index(df: DataFrame, array_col: str, count: int) -> DataFrame:
    """Sum the arrays in `array_col` element-wise for each `index`. `count` is the approximate input row count."""

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("index")
        indices, offsets = np.unique(to_numpy(bucket["index"]), return_index=True)
        return pa.table(
            {
                "index": indices,
                array_col: from_matrix(
                    np.add.reduceat(to_matrix(bucket[array_col]), offsets)
                ),
            }
        )

    num_buckets = count // _VECTORS_PER_SUM + 1
    bucketed_df = df.withColumn(
        "bucket", random_index(num_buckets, "index", purpose="sum").cast("int")
    )
    return _group_per_partition(bucketed_df, "bucket", num_buckets).applyInArrow(
        sum_bucket, f"index long, {array_col} array<double>"
    )


def _group_per_partition(rows: DataFrame, group_id_col: str, count: int) -> GroupedData:
    """Partition bounded-size groups by zero-based ID, so task input is bounded for any shuffle partition count."""
    return rows.repartitionById(max(2, count), group_id_col).groupBy(group_id_col)


def _run_subspace_iteration(
    subspace: _BroadcastSubspace | _JoinedSubspace,
    dimensions: int,
    tolerance: float,
    max_iterations: int,
) -> Basis:
    """Run subspace iteration. `subspace` stores the trial vectors alongside their images under A^T A. This function
    uses only their small Gram matrix, and expresses new vectors as linear combinations of the stored ones.
    """
    gram = subspace.gram()
    coefficients = np.eye(len(gram))
    for iteration in range(max_iterations):
        subspace.advance(_orthonormalise(coefficients, gram))
        gram = subspace.gram()
        trials, images = np.hsplit(np.eye(len(gram)), 2)
        projected_gram = trials.T @ gram @ images
        components = _top_components(projected_gram, dimensions)
        ritz_images = images @ components.directions
        # The norm of a vector's image equals its captured sum of squares only if it is a singular vector.
        if (
            np.sqrt(np.abs(np.diag(ritz_images.T @ gram @ ritz_images))).sum()
            <= (1 + tolerance) * components.variances.sum()
        ):
            break
        # Shifting by half the smallest eigenvalue in the subspace speeds up convergence on a flat spectrum (Feng et al.).
        coefficients = (
            images - np.linalg.eigvalsh(projected_gram)[0] / 2 * trials
            if iteration
            else images
        )
    else:
        warnings.warn(
            ConvergenceWarning(
                f"the singular vectors needed over {max_iterations} iterations"
            ),
            stacklevel=3,
        )
    return subspace.basis(_orthonormalise(ritz_images, gram))


def _run_lobpcg(
    subspace: _BroadcastSubspace | _JoinedSubspace,
    dimensions: int,
    tolerance: float,
    max_iterations: int,
) -> Basis:
    """Run LOBPCG: repeat Rayleigh-Ritz on the span of the current vectors, the previous ones and the residuals."""
    gram = subspace.gram()
    block_size = len(gram)
    coefficients = _orthonormalise(np.eye(len(gram)), gram)
    for _ in range(max_iterations):
        subspace.advance(coefficients)
        gram = subspace.gram()
        trials, images = np.hsplit(np.eye(len(gram)), 2)
        trial_gram = trials.T @ gram @ trials
        trial_basis = _orthonormalise(np.eye(len(trial_gram)), trial_gram)
        components = PrincipalComponents.of(
            trial_basis.T @ trials.T @ gram @ images @ trial_basis
        )
        ritz_values, (ritz_vectors, complement) = components.variances[
            :block_size
        ], np.hsplit(trial_basis @ components.directions, [block_size])
        residuals = images @ ritz_vectors - trials @ ritz_vectors * ritz_values
        residual_norms = np.sqrt(np.abs(np.diag(residuals.T @ gram @ residuals)))
        unconverged = (
            residual_norms > tolerance * ritz_values + _NOISE_TOLERANCE * ritz_values[0]
        )
        if not unconverged[:dimensions].any():
            break
        previous_directions = (
            complement
            @ np.linalg.svd(complement.T @ trial_gram[:, :block_size])[0][
                :, : unconverged.sum()
            ]
        )
        residual_basis = _orthonormalise(
            residuals[:, unconverged] / residual_norms[unconverged], gram
        )
        coefficients = np.hstack(
            [trials @ ritz_vectors, trials @ previous_directions, residual_basis]
        )
    else:
        warnings.warn(
            ConvergenceWarning(
                f"the singular vectors needed over {max_iterations} iterations"
            ),
            stacklevel=3,
        )
    return subspace.basis(
        trials
        @ ritz_vectors[
            :,
            : min(
                dimensions,
                np.count_nonzero(ritz_values > _RANK_TOLERANCE * ritz_values[0]),
            ),
        ]
    )


def _top_components(gram: np.ndarray, count: int) -> PrincipalComponents:
    components = PrincipalComponents.of(gram)
    count = min(
        count,
        np.count_nonzero(
            components.variances
            > _RANK_TOLERANCE * components.variances.max(initial=0.0)
        ),
    )
    return PrincipalComponents(
        components.variances[:count], components.directions[:, :count]
    )


def _orthonormalise(coefficients: np.ndarray, gram: np.ndarray) -> np.ndarray:
    components = _top_components(
        coefficients.T @ gram @ coefficients, coefficients.shape[1]
    )
    return coefficients @ (components.directions / np.sqrt(components.variances))


def _gram_product(batches: Iterable[SparseRows], vectors: np.ndarray) -> np.ndarray:
    """Compute `A.T @ A @ vectors` within a task, where A consists of the rows in `batches`."""
    product = np.zeros_like(vectors)
    for columns, tile in (tile for batch in batches for tile in batch.tiles(64)):
        cast_tile = tile.astype(vectors.dtype)
        product[columns] += cast_tile.T @ (cast_tile @ vectors[columns])
    return product


class _BroadcastSubspace:
    """A subspace stored as a local matrix over the `used` columns.

    The outer product of `centre` with itself is subtracted from the Gram matrix.
    Single `precision` halves network traffic; the vectors are always orthonormalised in double precision.
    """

    def __init__(
        self,
        training: TrainingRows,
        width: int,
        count: int,
        seed: int,
        precision: type = np.float32,
        centred: bool = False,
    ):
        def sum_columns(block: Block, _) -> list[np.ndarray]:
            return [
                np.bincount(
                    block["vector"].indices, block["vector"].values ** power, width
                )
                for power in (1, 2)
            ]

        sums, sums_of_squares = training.total(sum_columns, size=2 * width)
        self.training = training
        self.width = width
        self.used = np.flatnonzero(sums_of_squares)
        self.precision = precision
        self.centre = centred * sums[self.used, None] / math.sqrt(training.count)
        self._start(
            np.sqrt(sums_of_squares[self.used, None]),
            count,
            np.random.default_rng(seed),
        )

    def _start(self, scales: np.ndarray, count: int, rng: np.random.Generator) -> None:
        self.held = scales * rng.standard_normal((len(scales), count))

    def gram(self) -> np.ndarray:
        return self.held.T @ self.held

    def advance(self, coefficients: np.ndarray) -> None:
        def multiply(
            blocks: Iterable[Block], payload: tuple[np.ndarray, np.ndarray]
        ) -> list[np.ndarray]:
            used_columns, vectors = payload
            return [
                _gram_product(
                    (block["vector"].among(used_columns) for block in blocks), vectors
                )
            ]

        trials = self.held @ coefficients
        (images,) = self.training.total_by_task(
            multiply, (self.used, trials.astype(self.precision)), size=trials.size
        )
        self.held = np.hstack([trials, images - self.centre * (self.centre.T @ trials)])

    def basis(self, coefficients: np.ndarray) -> Basis:
        return self._over_all_columns(self.held @ coefficients)

    def exact_basis(self, dimensions: int) -> Basis:
        def compute_full_gram(
            blocks: Iterable[Block], used_columns: np.ndarray
        ) -> list[np.ndarray]:
            gram = np.zeros((len(used_columns), len(used_columns)))
            for columns, tile in (
                tile
                for block in blocks
                for tile in block["vector"].among(used_columns).tiles(1024)
            ):
                gram[np.ix_(columns, columns)] += tile.T @ tile
            return [gram]

        (gram,) = self.training.total_by_task(
            compute_full_gram, self.used, size=len(self.used) ** 2
        )
        return self._over_all_columns(
            _top_components(gram - self.centre * self.centre.T, dimensions).directions
        )

    def _over_all_columns(self, vectors: np.ndarray) -> Basis:
        matrix = np.zeros((self.width, vectors.shape[1]))
        matrix[self.used] = vectors
        return Basis(vectors.shape[1], matrix)


class _ColumnBand(NamedTuple):
    """The centring vector and subspace vectors for a contiguous range of columns."""

    centre: np.ndarray
    held: np.ndarray


class _ShuffledSubspace(_BroadcastSubspace):
    """A subspace partitioned across the executors, with one band of columns per task.

    Each task receives all bands and emits its partial images for each band, so no task reads more than one copy of
    the vectors, regardless of the number of tasks.
    """

    def _start(self, scales: np.ndarray, count: int, rng: np.random.Generator) -> None:
        def init_band(
            band_spec: tuple[np.ndarray, np.ndarray, np.random.Generator],
        ) -> _ColumnBand:
            centre, scale, band_rng = band_spec
            return _ColumnBand(
                centre, scale * band_rng.standard_normal((len(scale), count))
            )

        used_columns = self.used
        num_tasks = self.training.tasks
        band_specs = []
        self._rows = self.training.by_task(
            lambda block: block["vector"].among(used_columns)
        )
        for centre, scale in zip(
            np.array_split(self.centre, num_tasks),
            np.array_split(scales, num_tasks),
            strict=True,
        ):
            # Each band continues the previous band's RNG stream, so the values do not depend on the number of bands.
            band_specs.append((centre, scale, copy.deepcopy(rng)))
            rng.standard_normal((len(scale), count))
        self._hold(
            self._rows.context.parallelize(enumerate(band_specs), 1)
            .partitionBy(num_tasks, int)
            .mapValues(init_band),
            count,
        )

    def gram(self) -> np.ndarray:
        return self._gram

    def advance(self, coefficients: np.ndarray) -> None:
        num_tasks = self.training.tasks
        precision = self.precision
        centre_projection = self._along_centre @ coefficients

        def replicate_band(indexed_band: tuple[int, _ColumnBand]) -> list[tuple]:
            band_id, band = indexed_band
            payload = band_id, band.held.astype(precision)
            return [(task_id, payload) for task_id in range(num_tasks)]

        def multiply(task_id: int, bands_then_rows: Iterator) -> list[tuple]:
            vectors = np.vstack(in_order(islice(bands_then_rows, num_tasks)))
            partial_images = np.array_split(
                _gram_product(bands_then_rows, vectors), num_tasks
            )
            return [
                (band_id, (task_id, partial_image))
                for band_id, partial_image in enumerate(partial_images)
            ]

        def merge_partials(
            band_id: int, records: Iterator
        ) -> list[tuple[int, _ColumnBand]]:
            band, *partial_images = in_order(value for _, value in records)
            return [
                (
                    band_id,
                    band._replace(
                        held=np.hstack(
                            [
                                band.held,
                                sum(partial_images) - band.centre * centre_projection,
                            ]
                        )
                    ),
                )
            ]

        trials_rdd = self.training.state.latest.mapValues(
            lambda band: band._replace(held=band.held @ coefficients)
        )
        bands_and_rows_rdd = (
            trials_rdd.flatMap(replicate_band)
            .partitionBy(num_tasks, int)
            .union(self._rows)
        )
        images_rdd = (
            bands_and_rows_rdd.values()
            .mapPartitionsWithIndex(multiply)
            .partitionBy(num_tasks, int)
        )
        combined_rdd = trials_rdd.mapValues(lambda band: (-1, band)).union(images_rdd)
        self._hold(
            combined_rdd.mapPartitionsWithIndex(
                merge_partials, preservesPartitioning=True
            ),
            2 * coefficients.shape[1],
        )

    def basis(self, coefficients: np.ndarray) -> Basis:
        bands_rdd = self.training.state.latest.mapValues(
            lambda band: band.held @ coefficients
        )
        return self._over_all_columns(np.vstack(in_order(bands_rdd.collect())))

    def _hold(self, bands_rdd: RDD, count: int) -> None:
        self.training.state.keep(bands_rdd)
        products_rdd = bands_rdd.values().map(
            lambda band: [band.held.T @ band.held, band.centre.T @ band.held]
        )
        self._gram, self._along_centre = sum_on_executors(
            products_rdd, size=count * (count + 1)
        )


class _JoinedSubspace:
    """A subspace stored as a DataFrame of (`index`, `entries`), with an optional `centre` of (`index`, `centre`)."""

    def __init__(
        self,
        blocks: _RowBlocks | CoordinateMatrix,
        count: int,
        seed: int,
        centre: DataFrame | None = None,
    ):
        random_entries = random_projection(
            indicator_vector(F.array("index")), count, seed
        )
        self.blocks = blocks
        self.count = count
        self.centre = centre
        self.held = materialize(
            blocks.needs.select("index")
            .distinct()
            .withColumn("entries", random_entries)
        )

    def gram(self) -> np.ndarray:
        def compute_block_gram(block: Block) -> list[np.ndarray]:
            return [block["entries"].T @ block["entries"]]

        return aggregate_single_pass(
            self.held,
            {"entries": "entries"},
            compute_block_gram,
            size=(6 * self.count) ** 2,
        )[0]

    def advance(self, coefficients: np.ndarray) -> None:
        trials_df = self.basis(coefficients).table
        joined_df = trials_df.join(self.blocks.images(trials_df), "index")
        if self.centre is not None:
            (centre_projection,) = aggregate_single_pass(
                trials_df.join(self.centre, "index"),
                {"centre": "centre", "entries": "entries"},
                lambda block: [block["centre"] @ block["entries"]],
                size=coefficients.shape[1],
            )
            centred_image = F.zip_with(
                "image",
                constant_array(centre_projection),
                lambda image, projection: image - F.col("centre") * projection,
            )
            joined_df = joined_df.join(self.centre, "index").withColumn(
                "image", centred_image
            )
        self.held = materialize(
            joined_df.select("index", F.concat("entries", "image").alias("entries"))
        )

    def basis(self, coefficients: np.ndarray) -> Basis:
        return Basis(
            coefficients.shape[1],
            table=materialize(
                self.held.withColumn(
                    "entries", multiply_by_matrix("entries", coefficients)
                )
            ),
        )


class _RowBlocks:
    """Sparse rows in blocks of bounded size; `needs` lists the `index` of every column that a `block` uses."""

    def __init__(self, rows: DataFrame, key: Sequence[str], vector: str):
        materialized_df = materialize(rows)
        num_cells = materialized_df.agg(F.sum(F.size(vector) + 1)).first()[0] or 0
        self.vector = vector
        self.count = max(
            get_parallelism(rows.sparkSession), math.ceil(num_cells / _CELLS_PER_BLOCK)
        )
        self.rows = materialized_df.withColumn(
            "block", random_index(self.count, *key, purpose="block").cast("int")
        )
        self.needs = materialize(
            self.rows.select(
                "block", F.explode(F.map_keys(vector)).alias("index")
            ).distinct()
        )

    def times(
        self, matrix_df: DataFrame, dimensions: int, output_col: str
    ) -> DataFrame:
        """Add each row's product with `matrix_df` as `output_col`. Indices missing from `matrix_df` count as zero."""
        vector = self.vector

        def multiply(block: pa.Table, matrix_rows: pa.Table) -> pa.Table:
            sparse_rows = SparseRows.of(block[vector].combine_chunks())
            columns = np.unique(sparse_rows.indices)
            matrix = np.zeros((len(columns), dimensions))
            if len(matrix_rows):
                matrix[np.searchsorted(columns, to_numpy(matrix_rows["index"]))] = (
                    to_matrix(matrix_rows["entries"])
                )
            return block.append_column(
                output_col, from_matrix(sparse_rows.among(columns).times(matrix))
            )

        schema = StructType(
            [*self.rows.schema, StructField(output_col, ArrayType(DoubleType()))]
        )
        return (
            self._with_entries(matrix_df).applyInArrow(multiply, schema).drop("block")
        )

    def images(self, matrix_df: DataFrame) -> DataFrame:
        """Return A^T A times `matrix_df` as (`index`, `image`). `matrix_df` must cover every column the rows use."""
        vector = self.vector
        schema = "index long, image array<double>"

        def multiply(block: pa.Table, matrix_rows: pa.Table) -> pa.Table:
            matrix_rows = matrix_rows.sort_by("index")
            sparse_rows = SparseRows.of(block[vector].combine_chunks()).among(
                to_numpy(matrix_rows["index"])
            )
            images = _gram_product([sparse_rows], to_matrix(matrix_rows["entries"]))
            return pa.table(
                {"index": matrix_rows["index"], "image": from_matrix(images)}
            )

        return _sum_by_index(
            self._with_entries(matrix_df).applyInArrow(multiply, schema),
            "image",
            self.needs.count(),
        )

    def _with_entries(self, matrix_df: DataFrame):
        block_entries_df = self.needs.join(matrix_df, "index").toDF(
            "index", "destination", "entries"
        )
        return _group_per_partition(self.rows, "block", self.count).cogroup(
            _group_per_partition(block_entries_df, "destination", self.count)
        )
