"""The bronze table, the two silver tables derived from it, and their batch loads from CSV."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.errors import TableExistsError
from swipesieve.operators.parallelism import parallel_map, run_concurrently
from swipesieve.operators.reshape import (
    conform_to_schema,
    rename,
    require_columns,
    create_local_df,
)
from swipesieve.schema import COLUMN_TO_FIELD, KEY, LABEL, VERDICT
from swipesieve.sources.csv_exports import (
    POSITION_COLUMNS,
    get_invalid_lines,
    good_lines,
    assign_sequential_ids,
    parse_lines,
)
from swipesieve.sources.csv_ledger import CsvLedger
from swipesieve.sources.json_folders import RECORDS_PER_FILE, LandingFolder
from swipesieve.sources.json_lines import LANDING_FORMAT, RecordFormat
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize, scratch_folder
from swipesieve.storage.tables import AppendTable, TableSpec, quarantine_table
from swipesieve.storage.workspace import Workspace

log = logging.getLogger(__name__)

BRONZE_SCHEMA = LANDING_FORMAT.table_schema

# Idempotency token for a table's initial batch load.
LOAD = "load"


def silver_features(bronze: DataFrame) -> DataFrame:
    """Drop the label column to prevent target leakage during training."""
    return bronze.drop(LABEL)


def silver_labels(bronze: DataFrame) -> DataFrame:
    """Select the key and label columns."""
    return bronze.select(KEY, F.col(LABEL).alias(VERDICT))


@dataclass(frozen=True)
class Medallion:
    """The bronze and silver tables. Batch loads and streams append to the same tables, using the same projections."""

    bronze: AppendTable
    features: AppendTable
    labels: AppendTable

    @classmethod
    def declare(
        cls,
        workspace: Workspace,
        schema: StructType = BRONZE_SCHEMA,
        must_be_new: bool = False,
    ) -> Medallion:
        """Create any missing tables. With ``must_be_new``, raise before creating anything if a table already exists."""
        require_columns(schema.fieldNames(), [KEY, LABEL], "the payments")
        empty_df = create_local_df(workspace.spark, [], schema)
        bronze = {"quality": "bronze"}
        silver = {"quality": "silver"}
        specs = [
            TableSpec(
                "bronze", schema, "Payments as they were received", properties=bronze
            ),
            TableSpec(
                "features",
                silver_features(empty_df).schema,
                "Payments without their label",
                properties=silver,
            ),
            TableSpec(
                "labels",
                silver_labels(empty_df).schema,
                "The label of each payment",
                properties=silver,
            ),
        ]
        if must_be_new and (
            existing := [
                spec.name for spec in specs if AppendTable.exists(workspace, spec.name)
            ]
        ):
            raise TableExistsError(
                f"database {workspace.database} already has {', '.join(existing)}"
            )
        return cls(*(AppendTable.create_if_absent(workspace, spec) for spec in specs))

    @classmethod
    def open(cls, workspace: Workspace) -> Medallion:
        """Open the tables created by an earlier job."""
        return cls(
            *(
                AppendTable.open(workspace, name)
                for name in ("bronze", "features", "labels")
            )
        )

    @property
    def silver(self) -> list[tuple[AppendTable, Callable[[DataFrame], DataFrame]]]:
        """Each silver table paired with its bronze-to-silver transform."""
        return [(self.features, silver_features), (self.labels, silver_labels)]

    def load(self, df: DataFrame) -> None:
        """Write the initial batch load to bronze, then propagate it to silver. A rerun completes any missing writes."""
        self.bronze.append(df, LOAD)
        self.pass_to_silver(LOAD)

    def pass_to_silver(self, token: str) -> None:
        """Idempotently propagate the bronze write identified by ``token`` to both silver tables."""
        writes = [
            (table, transform(self.bronze.read(token)))
            for table, transform in self.silver
        ]
        parallel_map(
            self.bronze.spark, lambda write: write[0].append(write[1], token), writes
        )


@dataclass(frozen=True)
class CsvLoadResult:
    """The outputs of a CSV load. ``highest_id`` is None if there were no valid lines."""

    tables: Medallion
    landing: LandingFolder
    highest_id: int | None


def landing_folder(folder: Folder, schema: StructType = BRONZE_SCHEMA) -> LandingFolder:
    """Return a landing folder for bronze rows, with column names mapped to field names."""
    return LandingFolder(folder, schema, COLUMN_TO_FIELD)


def load_csv(
    source: DataFrame,
    workspace: Workspace,
    landing: Folder,
    records_per_file: int = RECORDS_PER_FILE,
    split_id: int | None = None,
    resume: bool = False,
    layout: RecordFormat = LANDING_FORMAT,
) -> CsvLoadResult:
    """Assign ids from 0 to the valid CSV lines in ``source`` and split them between the tables and a landing folder.

    The CSV columns are the non-key fields of ``layout``. Rows with ids below ``split_id`` (by default, the
    first half) go to bronze and silver in the workspace's database. The rest overwrite the landing
    folder, to be streamed later. Invalid lines are quarantined. The tables must not exist yet, unless
    ``resume`` is set to finish an interrupted load.
    """
    tables = Medallion.declare(workspace, layout.table_schema, must_be_new=not resume)
    landing_sink = landing_folder(landing, layout.table_schema)
    ledger = CsvLedger(tables.bronze)
    with scratch_folder(workspace.spark) as scratch:
        delivery = ledger.delivery(source, LOAD, scratch)
        payments, count = _parse_and_number_payments(
            delivery.lines, layout, 0, workspace, scratch
        )
        ledger.record(LOAD, delivery, count)
        highest_id = count - 1 if count else None
        log.info(
            "loaded %d payments; the highest transaction_id is %s", count, highest_id
        )
        is_batch = F.col(KEY) < (count // 2 if split_id is None else split_id)
        run_concurrently(
            workspace.spark,
            lambda: tables.load(payments.filter(is_batch)),
            lambda: landing_sink.replace(payments.filter(~is_batch), records_per_file),
        )
    return CsvLoadResult(tables, landing_sink, highest_id)


def append_csv(
    source: DataFrame, bronze: AppendTable, layout: RecordFormat = LANDING_FORMAT
) -> int:
    """Append valid lines from files not yet ingested into bronze, continuing its id sequence without gaps.

    See ``CsvLedger`` for how already ingested files are detected. Returns the number of payments appended.
    """
    ledger = CsvLedger(bronze)
    token = f"{LOAD}_{uuid.uuid4().hex}"
    # The ledger also tracks ids assigned to rows still pending in a landing folder.
    first_id = (
        bronze.read()
        .agg(F.coalesce(F.greatest(F.max(KEY) + 1, F.lit(ledger.next_id())), F.lit(0)))
        .first()[0]
    )
    with scratch_folder(bronze.spark) as scratch:
        delivery = ledger.delivery(source, token, scratch)
        payments, count = _parse_and_number_payments(
            delivery.lines, layout, first_id, bronze.workspace, scratch
        )
        if count:
            ledger.record(token, delivery, first_id + count)
            bronze.append(
                conform_to_schema(payments, bronze.spec.schema, fill_absent=True), token
            )
    log.info("appended %d payments from new files", count)
    return count


def _parse_and_number_payments(
    lines: DataFrame,
    layout: RecordFormat,
    first_id: int,
    workspace: Workspace,
    scratch: Folder,
) -> tuple[DataFrame, int]:
    """Parse lines once and quarantine invalid ones. Return the valid rows, with ids in file and line order, and their count."""
    parsed_df = materialize(parse_lines(lines, layout.value_fields), scratch)
    invalid_df = get_invalid_lines(parsed_df)
    _, payments_and_count = run_concurrently(
        workspace.spark,
        lambda: quarantine_table(workspace, "csv", invalid_df.schema).append_new(
            invalid_df, POSITION_COLUMNS
        ),
        lambda: assign_sequential_ids(
            rename(good_lines(parsed_df), layout.columns), KEY, first_id, scratch
        ),
    )
    return payments_and_count
