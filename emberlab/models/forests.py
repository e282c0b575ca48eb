"""MLlib random forests for DataFrames with a `features` array column and a `label` column."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.randomness import DEFAULT_SEED
from emberlab.storage import Workspace, checkpoint

# Maximum tree depth supported by MLlib.
UNLIMITED_DEPTH = 30


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. Use impurity 'variance' for regression, 'gini' or 'entropy' for classification.

    MLlib limits trees by depth; use `LeafLimitedForest` to limit the number of leaves.
    """

    trees: int
    depth: int
    features_per_split: int
    row_share: float
    impurity: str
    least_rows_per_leaf: int = 1
    seed: int = DEFAULT_SEED

    def fit(self, df: DataFrame, key_cols: Sequence[str]) -> FittedForest:
        """Fit a forest reproducibly. MLlib samples rows by position, so the input is first repartitioned and sorted
        by `key_cols`, with a partition count that depends only on the row count.
        """
        row_count = df.count()
        if not row_count:
            return FittedForest(None)
        sorted_df = df.repartition(
            2 + math.isqrt(row_count // 2500), *key_cols
        ).sortWithinPartitions(*key_cols)
        train_df = checkpoint(
            sorted_df.select(
                array_to_vector(F.col("features")).alias("_vector"),
                F.col("label").cast("double"),
            )
        )
        estimator = (
            RandomForestRegressor
            if self.impurity == "variance"
            else RandomForestClassifier
        )(
            featuresCol="_vector",
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=str(self.features_per_split),
            subsamplingRate=self.row_share,
            impurity=self.impurity,
            minInstancesPerNode=self.least_rows_per_leaf,
            seed=self.seed,
        )
        return FittedForest(estimator.fit(train_df))


@dataclass(frozen=True)
class FittedForest:
    """A fitted random forest. If the training set was empty, `model` is None and the forest predicts 0."""

    model: RandomForestClassificationModel | RandomForestRegressionModel | None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with the predicted value for regression or the probability of label 1 for classification."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(0.0))
        scored_df = self.model.transform(
            df.withColumn("_vector", array_to_vector(F.col("features")))
        )
        prediction = F.col("prediction")
        if isinstance(self.model, RandomForestClassificationModel):
            prediction = F.coalesce(
                F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
            )
        return scored_df.select(*df.columns, prediction.alias(output_col))

    def save(self, workspace: Workspace) -> None:
        """Save the forest to `model` in the workspace, in MLlib's native format."""
        workspace.write_json(
            "summary", {"trees": self.model.getNumTrees if self.model else 0}
        )
        if self.model is not None:
            self.model.save(workspace.path("model"))
