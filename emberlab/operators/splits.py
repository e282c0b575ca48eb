"""Train/test splits, cross-validation folds and samples with exact sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike
from emberlab.functions.randomness import DEFAULT_SEED, random_key
from emberlab.operators.ordering import add_row_index_and_count


@dataclass(frozen=True)
class TrainTestSplit:
    """Split ordered rows into a leading training set, divided into folds, and a trailing test set."""

    test_share: float = 0.2
    folds: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"the test share must lie strictly between 0 and 1, not at {self.test_share}"
            )
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {self.folds}"
            )

    def training_size(self, row_count: int) -> int:
        return int(row_count * (1 - Fraction(str(self.test_share))))

    def in_order(self, df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
        """Add `row_no`, `is_train` and `fold`.

        The last fold takes the remainder. `fold` is null for test rows, and for all rows unless there are
        more training rows than folds.
        """
        indexed, row_count = add_row_index_and_count(df, order_by, "row_no")
        train_size = self.training_size(row_count)
        return indexed.withColumns(
            {"is_train": F.col("row_no") < train_size, "fold": self._fold(train_size)}
        )

    def at_random(
        self, df: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Apply `in_order` with a random order determined only by the unique key `key_cols` and the seed."""
        return self.in_order(
            df, [random_key(*key_cols, purpose="split", seed=seed), *key_cols]
        )

    def training_subsets(self) -> list[Column]:
        """Return a training filter per cross-validation model: one excluding each fold, then one with all folds."""
        return [
            F.col("is_train") & ~F.col("fold").eqNullSafe(held_out)
            for held_out in range(self.folds + 1)
        ]

    def held_out_from(self) -> Column:
        """Return the `training_subsets` index a row is held out from: its fold, or the last index for test rows."""
        return F.when(F.col("is_train"), F.col("fold")).otherwise(self.folds)

    def _fold(self, train_size: int) -> Column:
        if train_size <= self.folds:
            return F.lit(None).cast("int")
        fold = F.least(
            F.expr(f"row_no div {train_size // self.folds}"), F.lit(self.folds - 1)
        )
        return F.when(F.col("row_no") < train_size, fold).cast("int")


def assign_folds(
    df: DataFrame, key_cols: Sequence[str], num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a random `fold` to every row. Fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    shuffled, _ = add_row_index_and_count(
        df, [random_key(*key_cols, purpose="folds", seed=seed), *key_cols], "fold"
    )
    return shuffled.withColumn("fold", (F.col("fold") % num_folds).cast("int"))


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic uniform sample of `count` rows without replacement, or all rows if there are fewer."""
    return df.orderBy(
        random_key(*key_cols, purpose="sample", seed=seed), *key_cols
    ).limit(count)
