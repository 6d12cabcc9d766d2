"""End-to-end deployment: all stages from CSV exports to gold predictions, plus teardown."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from swipesieve.errors import SchemaMismatchError
from swipesieve.feature_tables import FEATURE_TABLE, build_feature_table, feature_names
from swipesieve.functions.numeric import is_binary
from swipesieve.functions.sql import quote
from swipesieve.gold import GOLD, rescore_late_arrivals
from swipesieve.medallion import Medallion, append_csv, load_csv
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.lineage import Lineage, FeatureLookups, FeatureSource
from swipesieve.models.scoring import register_function
from swipesieve.operators.reshape import union_by_name
from swipesieve.schema import CSV_SCHEMA, LANDING_ORDER_SCHEMA, SQL_FUNCTION, VERDICT
from swipesieve.sources.csv_exports import header_schema
from swipesieve.sources.csv_ledger import CsvLedger
from swipesieve.sources.json_folders import RECORDS_PER_FILE
from swipesieve.sources.json_lines import LANDING_FORMAT
from swipesieve.sources.text_files import stream_lines
from swipesieve.storage.folders import Folder
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import materialize, scratch_folder
from swipesieve.storage.tables import AppendTable, load_table_specs
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming import ingest
from swipesieve.streaming.runner import Pace, Running, run_stream_stages
from swipesieve.streaming.scoring import start_gold_scoring

_GOLD_FEATURE_COLUMNS = ("amount",)


@dataclass(frozen=True)
class Deployment:
    """Pipeline stages that share state only through the workspace's tables and folders.

    Each stage resolves its input by name and skips completed work, so stages can run in separate
    processes and resume after an interruption without writing duplicates. The ``excluded`` features
    are stored but not used for training.
    """

    workspace: Workspace
    model: ModelLifecycle
    pace: Pace = Pace()
    landing: Folder | None = None
    records_per_file: int = RECORDS_PER_FILE
    excluded: Sequence[str] = ()

    def run(self, csv_lines: DataFrame, schema: StructType | None = None) -> KeyedTable:
        """Run all stages in order and return the gold table."""
        self.load(csv_lines, schema)
        self.build_features()
        self.train()
        self.stream()
        return self.score()

    def load(self, csv_lines: DataFrame, schema: StructType | None = None) -> None:
        """Load the first half of the payments into bronze and silver, and the second into the landing folder.

        If ``schema`` is omitted, column names come from the header. ``Class`` is the label and all other
        columns are features; downstream stages use the same columns. Subsequent calls append new files
        in full to bronze and silver.
        """
        workspace = self.workspace
        layout = LANDING_FORMAT.with_values(
            schema or header_schema(csv_lines, CSV_SCHEMA)
        )
        success_marker = workspace.checkpoints / "csv_loaded"
        if not success_marker.exists():
            load_csv(
                csv_lines,
                workspace,
                self._landing(),
                self.records_per_file,
                resume=True,
                layout=layout,
            )
            ingest.get_or_create_format(workspace, layout)
            success_marker.make()
            return
        tables = Medallion.open(workspace)
        if mismatched := set(layout.columns.values()) ^ set(tables.bronze.columns):
            raise SchemaMismatchError(
                f"the CSV files and bronze differ in the columns {', '.join(sorted(mismatched))}"
            )
        append_csv(csv_lines, tables.bronze, layout)
        for load in CsvLedger(tables.bronze).loads():
            tables.pass_to_silver(load)

    def build_features(self) -> None:
        """Create the feature table if it doesn't exist, and seed it with the silver features from the CSV loads."""
        tables = Medallion.open(self.workspace)
        build_feature_table(
            self.workspace,
            _read_csv_loads(tables, tables.features),
            LANDING_ORDER_SCHEMA,
        )

    def train(
        self, run_id: str = "first_training", with_streamed: bool = False
    ) -> None:
        """Train a model, log its metrics and promote it to Production, once per ``run_id``.

        Training uses only the CSV loads by default. Set ``with_streamed`` to include streamed labels.
        """
        if self.model.has_released(run_id):
            return
        tables = Medallion.open(self.workspace)
        lineage = Lineage([FeatureSource.of(self._features(), self.excluded)], VERDICT)
        labels_df = (
            tables.labels.read()
            if with_streamed
            else _read_csv_loads(tables, tables.labels)
        )
        training_df = FeatureLookups(self.workspace, lineage).for_all(
            labels_df.filter(is_binary(VERDICT))
        )
        with scratch_folder(self.workspace.spark) as scratch:
            self.model.train_and_promote(
                materialize(training_df, scratch), lineage, run_id
            )

    def stream(self) -> None:
        """Ingest currently available landing files, from any producer, into bronze, silver and the feature table."""
        run_stream_stages(self._flows(every=None), side_by_side=False)

    def stream_continuously(self, every: str) -> None:
        """Run all queries of ``stream`` concurrently until stopped, using ``every`` as the trigger interval."""
        run_stream_stages(self._flows(every), side_by_side=True)

    def score(self, rescan: bool = False) -> KeyedTable:
        """Score new keys from the labels table into gold, or all keys if ``rescan`` is set."""
        trigger = Pace.backlog(self.workspace.spark)
        features = self._features()
        keys_df = Medallion.open(self.workspace).labels.stream(trigger.options)
        model = self.model.registry.load(self.model.name)
        passthrough_columns = [
            name for name in _GOLD_FEATURE_COLUMNS if name in features.columns
        ]
        return start_gold_scoring(
            keys_df, features, lambda: model, trigger, passthrough_columns, rescan
        ).finish()

    def repair(self) -> None:
        """Rescore keys whose features arrived after scoring, which can happen while streams are running."""
        gold = KeyedTable.open(self.workspace, GOLD)
        rescore_late_arrivals(
            gold, self._features(), self.model.registry.load(self.model.name)
        )

    def compact(self) -> None:
        """Compact the merge logs of keyed tables and the small files of append tables. Stop the streams first."""
        for spec in load_table_specs(self.workspace):
            if spec.keys:
                KeyedTable.open(self.workspace, spec.name).compact()
            else:
                AppendTable.open(self.workspace, spec.name).rewrite()

    def expose_to_sql(self) -> None:
        """Make the tables queryable by unqualified name in this session, and register ``detect_anomaly``."""
        workspace = self.workspace
        for spec in load_table_specs(workspace):
            (KeyedTable if spec.keys else AppendTable).open(workspace, spec.name)
        workspace.spark.catalog.setCurrentDatabase(quote(workspace.database))
        production_model = self.model.registry.load(self.model.name).ensemble
        register_function(
            workspace.spark,
            SQL_FUNCTION,
            production_model,
            feature_names(self._features()),
        )

    def tear_down(self) -> None:
        """Drop the tables, database, model, feeds and checkpoints. Idempotent.

        Nothing outside the workspace is modified, including an external landing folder.
        """
        workspace = self.workspace
        if workspace.is_retired():
            return
        # Remove the model first, since the registry may be stored in the database.
        self.model.remove()
        workspace.drop_table(FEATURE_TABLE)
        workspace.drop_database()
        for folder in (workspace.feeds, workspace.checkpoints, workspace.schemas):
            workspace.discard(folder)
        workspace.retire()

    def _landing(self) -> Folder:
        return self.landing or self.workspace.feeds / "landing"

    def _features(self) -> KeyedTable:
        return KeyedTable.open(self.workspace, FEATURE_TABLE)

    def _flows(self, every: str | None) -> Iterator[list[Running]]:
        """Start and yield the streaming queries stage by stage, each reading the previous stage's output.

        ``self.pace`` rate-limits ingestion. Downstream stages process whatever has been ingested.
        """
        workspace = self.workspace
        ingest_trigger = replace(self.pace, every=every)
        downstream_trigger = Pace.backlog(workspace.spark, every)
        tables = Medallion.open(workspace)
        features = self._features()
        record_format = ingest.get_or_create_format(
            workspace, replace(LANDING_FORMAT, quoted_non_finite=True)
        )
        lines_df = stream_lines(
            workspace.spark, self._landing().path, ingest_trigger.options
        )
        fan_out = ingest.start_fan_out(
            workspace, record_format.parse(lines_df), ingest_trigger
        )
        yield [fan_out]
        yield [
            ingest.start_bronze(
                tables,
                fan_out.output[ingest.BRONZE_FEED].stream(downstream_trigger.options),
                downstream_trigger,
            ),
            ingest.start_upserts(
                features,
                fan_out.output[ingest.FEATURE_FEED].stream(downstream_trigger.options),
                downstream_trigger,
            ),
        ]
        yield ingest.start_silver(tables, downstream_trigger)


def _read_csv_loads(tables: Medallion, silver: AppendTable) -> DataFrame:
    return union_by_name(map(silver.read, CsvLedger(tables.bronze).loads()))
