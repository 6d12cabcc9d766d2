"""Feature lineage: the sources of a model's inputs. Training and scoring share the same lookup definitions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesieve.errors import SchemaMismatchError, TableNotFoundError
from swipesieve.feature_tables import feature_names
from swipesieve.functions.sql import quote
from swipesieve.operators.lookup import FeatureLookup, build_training_set
from swipesieve.operators.reshape import require_columns
from swipesieve.storage.folders import Folder
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import materialize
from swipesieve.storage.tables import load_table_specs
from swipesieve.storage.workspace import Workspace

_FOUND = "features_found"


@dataclass(frozen=True)
class FeatureSource:
    """Features looked up in a table by ``key``. With a ``timestamp_key``, they are as of the time in column ``at``."""

    table: str
    key: str
    features: Sequence[str]
    timestamp_key: str | None = None
    at: str | None = None

    @classmethod
    def of(
        cls, table: KeyedTable, excluded: Sequence[str] = (), at: str | None = None
    ) -> FeatureSource:
        """Create a source from a table's declared keys and all of its features except ``excluded``."""
        timestamp_key = table.spec.timestamp_key
        key, *extra_keys = (name for name in table.spec.keys if name != timestamp_key)
        if extra_keys or bool(at) != bool(timestamp_key):
            raise SchemaMismatchError(
                f"{table.qualified_name} needs one key, and a time if and only if it is dated"
            )
        require_columns(table.columns, excluded, table.qualified_name)
        excluded_lower = {name.lower() for name in excluded}
        features = [
            name for name in feature_names(table) if name.lower() not in excluded_lower
        ]
        return cls(table.qualified_name, key, features, timestamp_key, at)

    @property
    def fetched(self) -> list[str]:
        """The columns that a lookup adds: the features and the timestamp key, if any."""
        return [*self.features, *filter(None, [self.timestamp_key])]


@dataclass(frozen=True)
class Lineage:
    """A model's feature sources, in lookup order, and its label. The first source's key identifies an example."""

    sources: Sequence[FeatureSource]
    label: str

    @property
    def key(self) -> str:
        return self.sources[0].key

    @property
    def features(self) -> list[str]:
        return [name for source in self.sources for name in source.features]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, content: str) -> Lineage:
        data = json.loads(content)
        return cls(
            [FeatureSource(**source) for source in data["sources"]], data["label"]
        )


class FeatureLookups:
    """Looks up features in a lineage's tables. Columns are validated once; every call reads the current data.

    Both lookup methods also add ``features_found``: whether the row's key has a match in the first source.
    """

    def __init__(self, workspace: Workspace, lineage: Lineage) -> None:
        self._spark = workspace.spark
        self._sources = lineage.sources
        names = {
            workspace.qualified(spec.name): spec.name
            for spec in load_table_specs(workspace)
            if spec.keys
        }
        keyed_tables = names.keys() & {source.table for source in self._sources}
        self._keyed = {
            table: KeyedTable.open(workspace, names[table]) for table in keyed_tables
        }
        for source in self._sources:
            require_columns(
                self._whole(source).columns, [source.key, *source.fetched], source.table
            )

    def for_all(self, df: DataFrame) -> DataFrame:
        """Join the features to a DataFrame that may match much of each table, such as a training set."""
        lookups = [
            self._lookup(source, self._whole(source)) for source in self._sources
        ]
        return build_training_set(df, lookups).fillna({_FOUND: False})

    def for_batch(self, df: DataFrame, scratch: Folder) -> DataFrame:
        """Join the features to a micro-batch, reading only the parts of keyed tables that its keys need."""
        columns = [
            *df.columns,
            *(name for source in self._sources for name in self._added(source)),
        ]
        for source in self._narrowest_first(df.columns):
            df = materialize(df, scratch)
            if table := self._keyed.get(source.table):
                features_df = table.find(
                    df.select(source.key).distinct(), source.fetched
                )
                # Only point-in-time lookups read their table several times.
                features_df = (
                    materialize(features_df, scratch) if source.at else features_df
                )
            else:
                features_df = self._whole(source)
            df = self._lookup(source, features_df).apply(df)
        return df.select(*map(quote, columns)).fillna({_FOUND: False})

    def _narrowest_first(self, cols: Sequence[str]) -> Sequence[FeatureSource]:
        """Sort sources by column count, since each lookup materialises and shuffles all previously fetched columns.

        The lineage order is preserved if a lookup needs a column that is not in ``cols``.
        """
        keys = {
            name for source in self._sources for name in (source.key, source.at) if name
        }
        return (
            sorted(self._sources, key=lambda source: len(source.fetched))
            if keys <= set(cols)
            else self._sources
        )

    def _added(self, source: FeatureSource) -> list[str]:
        return (
            [*source.fetched, _FOUND] if source is self._sources[0] else source.fetched
        )

    def _lookup(self, source: FeatureSource, features_df: DataFrame) -> FeatureLookup:
        columns = self._added(source)
        version_cols = [source.timestamp_key] if source.at else ()
        return FeatureLookup(
            features_df.withColumn(_FOUND, F.lit(True)),
            source.key,
            columns,
            source.at,
            version_cols,
        )

    def _whole(self, source: FeatureSource) -> DataFrame:
        if source.table in self._keyed:
            return self._keyed[source.table].read()
        try:
            return self._spark.table(source.table)
        except AnalysisException as error:
            raise TableNotFoundError(
                f"the model's feature table {source.table} does not exist"
            ) from error
