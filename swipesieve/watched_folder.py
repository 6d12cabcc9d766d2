"""Ingest JSON Lines files from an externally populated folder through bronze, silver and the feature table to gold."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from swipesieve.feature_tables import build_feature_table
from swipesieve.medallion import Medallion, silver_features
from swipesieve.models.registry import ModelVersion
from swipesieve.operators.reshape import conform_to_schema, create_local_df
from swipesieve.schema import LANDING_ORDER_SCHEMA
from swipesieve.sources.json_lines import LANDING_FORMAT, RecordFormat
from swipesieve.sources.json_schema import (
    get_or_create_schema,
    infer_fields,
    schema_from_fields,
)
from swipesieve.sources.text_files import read_landing_lines, read_text, stream_lines
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming import ingest
from swipesieve.streaming.repairs import evolve_schema
from swipesieve.streaming.runner import Pace, Running, run_stream_stages
from swipesieve.streaming.scoring import start_gold_scoring

_GOLD_PASSTHROUGH_COLUMNS = ("file_id", "amount")


@dataclass(frozen=True)
class WatchedFolder:
    """Streaming pipeline that uses ``path`` as a read-only source. For ``naming``, see ``stream_lines``.

    On the first run, the schema is inferred from all files, with the ``declared`` fields as hints, and
    stored in the workspace. Bronze retains every field in that schema. The feature table contains only the
    declared fields, excluding the label, and keeps the most recently landed record per key.
    """

    workspace: Workspace
    path: str
    naming: str | None = None
    declared: RecordFormat = LANDING_FORMAT

    def load(self, payments_df: DataFrame) -> None:
        """Bootstrap the tables with payments from another source. The next ``run`` also scores them."""
        conformed_df = conform_to_schema(payments_df, self.declared.table_schema)
        tables = self.tables()
        build_feature_table(
            self.workspace, silver_features(conformed_df), LANDING_ORDER_SCHEMA
        )
        tables.load(
            conform_to_schema(conformed_df, tables.bronze.spec.schema, fill_absent=True)
        )

    def run(
        self, get_current_model: Callable[[], ModelVersion], trigger: Pace
    ) -> KeyedTable:
        """Process the files added since the last run and return the gold table."""
        return run_stream_stages(
            self._steps(get_current_model, trigger), side_by_side=bool(trigger.every)
        )[-1].output

    def add_fields(self, fields_ddl: str) -> None:
        """Add the fields in a DDL string to the stored schema and backfill them for files already ingested."""
        evolve_schema(
            self.tables(),
            read_landing_lines(self.workspace.spark, self.path, self.naming),
            fields_ddl,
        )

    def tables(self) -> Medallion:
        return Medallion.declare(
            self.workspace,
            StructType([*self._format().table_schema, *LANDING_ORDER_SCHEMA]),
        )

    def _format(self) -> RecordFormat:
        def infer_schema() -> StructType:
            lines_df = read_text(self.workspace.spark, self.path).toDF("line_text")
            inferred_schema = schema_from_fields(infer_fields(lines_df))
            undeclared_fields = (
                field
                for field in inferred_schema
                if field.name not in self.declared.columns
            )
            return StructType([*self.declared.schema, *undeclared_fields])

        return replace(
            self.declared,
            schema=get_or_create_schema(
                self.workspace.schemas, ingest.LANDING, infer_schema
            ),
        )

    def _steps(
        self, get_current_model: Callable[[], ModelVersion], trigger: Pace
    ) -> Iterator[list[Running]]:
        spark = self.workspace.spark
        tables = self.tables()
        empty_df = silver_features(
            create_local_df(spark, [], self.declared.table_schema)
        )
        feature_table = build_feature_table(
            self.workspace, empty_df, LANDING_ORDER_SCHEMA
        )
        downstream_trigger = Pace.backlog(spark, trigger.every)
        parsed_df = self._format().parse(
            stream_lines(spark, self.path, trigger.options, self.naming)
        )
        yield [ingest.start_bronze(tables, parsed_df, trigger, feature_table)]
        yield ingest.start_silver(tables, downstream_trigger)
        passthrough_columns = [
            name for name in _GOLD_PASSTHROUGH_COLUMNS if name in feature_table.columns
        ]
        yield [
            start_gold_scoring(
                tables.labels.stream(downstream_trigger.options),
                feature_table,
                get_current_model,
                downstream_trigger,
                passthrough_columns,
            )
        ]
