"""Model training and scoring for CSV exports with a custom schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from swipesieve.errors import SchemaMismatchError
from swipesieve.feature_tables import FEATURE_TABLE
from swipesieve.functions.numeric import is_binary
from swipesieve.gold import GOLD, GOLD_PROPERTIES
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.lineage import Lineage, FeatureLookups, FeatureSource
from swipesieve.models.scoring import with_scores
from swipesieve.operators.latest import latest_per_key
from swipesieve.operators.parallelism import run_concurrently
from swipesieve.operators.reshape import conform_to_schema, require_columns
from swipesieve.sources import typed_csv
from swipesieve.sources.typed_csv import PLACE, REJECTED
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import materialize, scratch_folder
from swipesieve.storage.tables import AppendTable, TableSpec, quarantine_table
from swipesieve.storage.workspace import Workspace

_METADATA_SCHEMA = (
    "_origin string, _load int, _file string, _block bigint, _serial bigint"
)
_PREDICTION_SCHEMA = (
    "origin string, model_version bigint, score double, prediction double"
)


@dataclass(frozen=True)
class CsvProject:
    """Bronze, silver, feature table, model and gold pipeline for exports with a user-specified ``key`` and ``label``.

    The schema is inferred from the first export. All columns except the key, the label and ``excluded``
    are model features, with strings treated as categorical. For duplicate keys, the latest record is used.
    Each step skips completed work, so repeating the calls resumes an interrupted run. Table paths come from
    the workspace's ``locations``.
    """

    workspace: Workspace
    model: ModelLifecycle
    key: str
    label: str
    excluded: Sequence[str] = ()
    multi_line: bool = False

    def load(self, path: str, origin: str) -> None:
        """Ingest new files under ``path``. The label column is only required in the first export."""
        with scratch_folder(self.workspace.spark) as scratch:
            raw_df = typed_csv.read_raw_csv(self.workspace.spark, path, self.multi_line)
            bronze = self._bronze(raw_df)
            require_columns(
                raw_df.columns, self._feature_schema(bronze).fieldNames(), path
            )
            loaded_files = bronze.read().select("_file").distinct()
            new_df = (
                raw_df.join(materialize(loaded_files, scratch), "_file", "left_anti")
                if bronze.tokens()
                else raw_df
            )
            schema = bronze.spec.schema[
                : len(typed_csv.get_header_columns(bronze.read()))
            ]
            parsed_df = materialize(typed_csv.typed(new_df, schema, self.key), scratch)
            rejected_df = (
                parsed_df.filter(F.isnotnull(REJECTED))
                .select("_file", REJECTED)
                .toDF("file_name", "record")
            )
            quarantine_table(self.workspace, "csv", rejected_df.schema).append_new(
                rejected_df, ["file_name"]
            )
            load_id = len(bronze.tokens()) + 1
            valid_df = parsed_df.filter(F.isnull(REJECTED))
            if not valid_df.isEmpty():
                load_df = valid_df.withColumns(
                    {"_origin": F.lit(origin), "_load": F.lit(load_id)}
                )
                bronze.append(
                    conform_to_schema(load_df, bronze.spec.schema, fill_absent=True),
                    f"load_{load_id:06d}",
                )
        self._follow(bronze)

    def train(self, run_id: str = "first_training") -> None:
        """Train on all records labelled 0 or 1 and promote the model to Production, once per ``run_id``."""
        if self.model.has_released(run_id):
            return
        lineage = Lineage(
            [
                FeatureSource.of(
                    KeyedTable.open(self.workspace, FEATURE_TABLE), self.excluded
                )
            ],
            self.label,
        )
        labels_df = AppendTable.open(self.workspace, "labels").read()
        valid_df = labels_df.withColumn(
            self.label, F.col(self.label).try_cast("double")
        ).filter(is_binary(self.label))
        latest_df = latest_per_key(valid_df, [self.key], ["_load", *PLACE]).select(
            self.key, self.label
        )
        with scratch_folder(self.workspace.spark) as scratch:
            training_df = materialize(
                FeatureLookups(self.workspace, lineage).for_all(latest_df), scratch
            )
            self.model.train_and_promote(training_df, lineage, run_id)

    def score(self) -> KeyedTable:
        """Score the keys of loads not yet in gold with the Production model, and return the gold table."""
        bronze = AppendTable.open(self.workspace, "bronze")
        features = KeyedTable.open(self.workspace, FEATURE_TABLE)
        schema = StructType(
            [bronze.spec.schema[self.key], *StructType.fromDDL(_PREDICTION_SCHEMA)]
        )
        spec = TableSpec(
            GOLD,
            schema,
            "The prediction for each key",
            [self.key],
            properties=GOLD_PROPERTIES,
        )
        gold = KeyedTable.create_if_absent(self.workspace, spec)
        model = self.model.registry.load(self.model.name)
        for token in (token for token in bronze.tokens() if not gold.has(token)):
            load_df = bronze.read(token)
            scored_df = with_scores(
                features.find(load_df.select(self.key).distinct()), model.ensemble
            )
            metadata_columns = {
                "origin": F.lit(load_df.first()["_origin"]),
                "model_version": F.lit(model.version),
            }
            gold.merge(scored_df.withColumns(metadata_columns), token, unique=True)
        return gold

    def _bronze(self, raw_df: DataFrame) -> AppendTable:
        required_columns = [self.key, self.label, *self.excluded]
        exists = AppendTable.exists(self.workspace, "bronze")
        header = (
            AppendTable.open(self.workspace, "bronze").columns
            if exists
            else typed_csv.get_header_columns(raw_df)
        )
        if missing_columns := [name for name in required_columns if name not in header]:
            raise SchemaMismatchError(
                f"no column {', '.join(missing_columns)} among {', '.join(header)}"
            )
        if exists:
            return AppendTable.open(self.workspace, "bronze")
        # Store a key inferred as double as a string, since long keys would lose precision and collide.
        type_overrides = {
            StructField(self.key, DoubleType()): StructField(self.key, StringType())
        }
        fields = [
            type_overrides.get(field, field)
            for field in typed_csv.infer_schema(raw_df, required_columns)
        ]
        schema = StructType([*fields, *StructType.fromDDL(_METADATA_SCHEMA)])
        spec = TableSpec(
            "bronze",
            schema,
            "Records as they were exported",
            properties={"quality": "bronze"},
        )
        return AppendTable.create(self.workspace, spec)

    def _feature_schema(self, bronze: AppendTable) -> StructType:
        bronze_df = bronze.read()
        return (
            bronze_df.select(*typed_csv.get_header_columns(bronze_df))
            .drop(self.label)
            .schema
        )

    def _follow(self, bronze: AppendTable) -> None:
        """Propagate pending bronze loads to both silver tables and the feature table."""
        schema = self._feature_schema(bronze)
        silver_properties = {"quality": "silver"}
        label_schema = (
            bronze.read().select(self.key, self.label, "_load", *PLACE).schema
        )
        features, labels = (
            AppendTable.create_if_absent(self.workspace, spec)
            for spec in (
                TableSpec(
                    "features",
                    schema,
                    "Records without their label",
                    properties=silver_properties,
                ),
                TableSpec(
                    "labels",
                    label_schema,
                    "The label of each record",
                    properties=silver_properties,
                ),
            )
        )
        spec = TableSpec(
            FEATURE_TABLE, schema, "The current features of each key", [self.key]
        )
        feature_table = KeyedTable.create_if_absent(self.workspace, spec)

        def propagate_load(token: str) -> None:
            load_df = bronze.read(token)
            run_concurrently(
                self.workspace.spark,
                lambda: features.append(load_df, token),
                lambda: labels.append(load_df, token),
                lambda: feature_table.merge(load_df, token, PLACE),
            )

        for token in bronze.tokens():
            propagate_load(token)
