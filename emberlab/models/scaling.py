"""Standard and min-max scaling of feature arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike, column, constant_array

# Features with a lower standard deviation are not standardised, since scaling them would only amplify noise.
MIN_STDDEV = 0.001


@dataclass(frozen=True)
class Scaler:
    """Per-feature statistics of the training set. Undefined statistics default to 0."""

    mean: np.ndarray
    deviation: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: ColumnLike, num_features: int
    ) -> Scaler:
        exploded_df = train_df.select(
            F.posexplode(_require_width(features, num_features)).alias(
                "position", "value"
            )
        )
        stats_df = exploded_df.groupBy("position").agg(
            *(fn("value") for fn in (F.avg, F.stddev_samp, F.min, F.max))
        )
        statistics = np.zeros((4, num_features))
        for position, *values in stats_df.collect():
            statistics[:, position] = [value or 0.0 for value in values]
        return cls(*statistics)

    def standardise(self, features: ColumnLike) -> Column:
        """Scale each feature as (value - mean) / sample standard deviation."""
        scalable = self.deviation >= MIN_STDDEV
        return self._rescale(
            features,
            np.where(scalable, self.mean, 0.0),
            np.where(scalable, self.deviation, 1.0),
        )

    def min_max(self, features: ColumnLike) -> Column:
        """Map the training range to [0, 1] without clipping. Features with zero range become null."""
        return self._rescale(features, self.minimum, self.maximum - self.minimum)

    def _rescale(
        self, features: ColumnLike, offset: np.ndarray, scale: np.ndarray
    ) -> Column:
        offsets = constant_array(offset)
        scales = constant_array(scale)
        validated = _require_width(features, len(self.mean))
        return F.transform(
            validated, lambda value, i: F.try_divide(value - offsets[i], scales[i])
        )


def standardise_on_training(df: DataFrame, num_features: int) -> DataFrame:
    """Standardise `features` in all rows using statistics from the `is_train` rows."""
    return df.withColumn(
        "features",
        Scaler.fit(df.where("is_train"), "features", num_features).standardise(
            "features"
        ),
    )


def _require_width(features: ColumnLike, num_features: int) -> Column:
    size_error = F.raise_error(
        f"the scaler is for rows of exactly {num_features} features"
    )
    return F.when(F.size(features) == num_features, column(features)).otherwise(
        size_error
    )
