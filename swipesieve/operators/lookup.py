"""Feature lookups and training set assembly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesieve.errors import SchemaMismatchError
from swipesieve.operators.as_of import as_of_join
from swipesieve.operators.hot_keys import join_many_to_one
from swipesieve.operators.reshape import require_columns
from swipesieve.storage.scratch import materialize


@dataclass(frozen=True)
class FeatureLookup:
    """The features to fetch from a feature table and the join key to use.

    ``names`` defaults to all columns except the key and ``version_order``. An unversioned table has one
    row per key. For a point-in-time lookup, ``version_order`` lists the table's timestamp column and
    tie-breakers, and ``at`` names the input column that holds the lookup timestamp.
    """

    table: DataFrame
    key: str
    names: Sequence[str] | None = None
    at: str | None = None
    version_order: Sequence[str] = ()

    def __post_init__(self) -> None:
        if bool(self.at) != bool(self.version_order):
            raise ValueError(
                "a point-in-time lookup needs both `at` and `version_order`"
            )
        required_cols = [self.key, *self.version_order, *self.feature_names]
        require_columns(self.table.columns, required_cols, "the feature table")

    @property
    def feature_names(self) -> list[str]:
        if self.names is not None:
            return list(self.names)
        return [
            name
            for name in self.table.columns
            if name not in (self.key, *self.version_order)
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Left join the features onto ``df``. They are null where the join key is null or unmatched."""
        names = self.feature_names
        existing_cols = {name.lower() for name in df.columns}
        if conflicting_cols := [
            name for name in names if name.lower() in existing_cols
        ]:
            raise SchemaMismatchError(
                f"the rows already have a column {', '.join(conflicting_cols)}"
            )
        if self.at:
            return as_of_join(
                df, self.table, [self.key], F.col(self.at), self.version_order, names
            )
        return join_many_to_one(
            df, self.table.select(self.key, *names), self.key
        ).select(*df.columns, *names)


def build_training_set(
    labels_df: DataFrame, lookups: Sequence[FeatureLookup], exclude: Sequence[str] = ()
) -> DataFrame:
    """Join the features from all lookups onto each label row, then drop the ``exclude`` columns.

    A lookup may use columns fetched by an earlier one. Each lookup scans its input's keys before
    joining, so intermediate results are materialized to avoid recomputation.
    """
    training_df = labels_df
    for i, lookup in enumerate(lookups):
        training_df = lookup.apply(materialize(training_df) if i else training_df)
    return training_df.drop(*exclude)
