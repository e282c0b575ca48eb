"""L1-regularised logistic regression with MLlib, for features too high-dimensional and sparse for Newton's method."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.models.least_squares import LinearFunction
from emberlab.operators.partitioning import fits_broadcast, task_count
from emberlab.storage import checkpoint


def fit_sparse_logistic(
    df: DataFrame, num_features: int, c: float = 1.0
) -> LinearFunction:
    """Fit `label` on the sparse `vector` column, minimising `c` * total log loss plus the L1 norm of the weights."""

    @F.udf(VectorUDT(), useArrow=True)
    def to_sparse_vector(indices, values):
        return SparseVector(num_features, indices, values)

    if not fits_broadcast(df, 8 * num_features):
        raise ValueError(
            f"{num_features} weights are too many to send to every task; raise the minimum document frequency"
        )
    num_rows = df.count()
    if not num_rows or not num_features:
        return LinearFunction(np.zeros(num_features), 0.0)
    features = to_sparse_vector(F.map_keys("vector"), F.map_values("vector"))
    train_df = checkpoint(
        df.select(features.alias("features"), F.col("label").cast("double"))
    )
    # MLlib averages the loss while this objective sums it, so divide regParam by the row count.
    estimator = LogisticRegression(
        regParam=1 / (c * num_rows), elasticNetParam=1, standardization=False, tol=1e-5
    )
    model = estimator.fit(
        train_df.coalesce(task_count(df.sparkSession, num_rows, 10_000))
    )
    return LinearFunction(model.coefficients.toArray(), model.intercept)
