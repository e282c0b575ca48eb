"""Small labelled datasets for model tests. Of the six features, one is deliberately collinear and one constant."""

import numpy as np

from emberlab.storage import materialize
from tests.brute_force import create_df

_RNG = np.random.default_rng(7)
X = _RNG.normal(size=(600, 4))
X = np.column_stack([X, X[:, 0] - X[:, 1], np.full(600, 3.0)])
REGRESSION_TARGETS = X[:, 0] - 2 * X[:, 2] + 5 + _RNG.normal(size=600)
CLASS_LABELS = (REGRESSION_TARGETS > 5).astype(float)


def create_dense_examples(spark, features, labels):
    rows = zip(range(len(labels)), features.tolist(), labels.tolist())
    return materialize(
        create_df(spark, rows, "id long, features array<double>, label double")
    )


def collect_column(df, expression):
    return np.array([row[0] for row in df.orderBy("id").select(expression).collect()])


def create_sparse_examples(spark, matrix, labels):
    sparse_vectors = (
        {int(index): float(row[index]) for index in row.nonzero()[0]} for row in matrix
    )
    return materialize(
        create_df(
            spark,
            zip(range(len(matrix)), sparse_vectors, labels.tolist()),
            "id long, vector map<bigint,double>, label double",
        )
    )
