"""Merge-on-read upserts for plain Parquet, which has no ``MERGE INTO``.

A keyed table consists of a snapshot, range-partitioned by lookup key, and the merges committed since. A merge
writes only its own rows. Lookups prune snapshot files by key range, and compaction rewrites only the files
affected by the merges. IDs increase over time, so for a stream all three costs scale with the batch and its
late-arriving records rather than with the table size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import cached_property, lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from swipesieve.errors import SchemaMismatchError, TableNotFoundError
from swipesieve.functions.sql import quote, quote_all, text
from swipesieve.operators.hot_keys import join_many_to_one
from swipesieve.operators.latest import (
    last_non_null_per_key,
    latest_per_key,
    deduplicate_strict,
    rank_sql,
)
from swipesieve.operators.pruning import (
    Range,
    compute_split_points,
    range_partition_id,
    find_occupied_ranges,
    overlaps,
    within_ranges,
)
from swipesieve.operators.reshape import (
    conform_to_schema,
    require_columns,
    create_local_df,
    union_by_name,
)
from swipesieve.storage.commit_log import (
    COMMIT,
    MERGE,
    RESTORE,
    SNAPSHOT,
    Commit,
    CommitLog,
    State,
    folder_name,
)
from swipesieve.storage.folders import Folder, parquet_writer
from swipesieve.storage.tables import WRITE_FOLDER, Table, get_token_prefix

FILE_BYTES = 256 << 20
MERGES_BETWEEN_SIZE_CHECKS = 8
COMPACTION_SHARE = 0.25
MAX_UNFOLDED_MERGES = 1024

# Small tables are written in parallel across all cores, provided each file reaches this size.
_MIN_FILE_BYTES = 4 << 20
_BYTES_PER_VALUE = 8
_BATCH = "_batch"
_BATCH_SERIES = "batch_"
_DELETED = "_deleted"


class DataFile(NamedTuple):
    """Metadata for a snapshot file, including the commit that wrote it and its min/max lookup key."""

    commit: int
    name: str
    size_in_bytes: int
    low: int
    high: int


class KeyedTable(Table):
    """A table with one row per key, exposed to SQL as a view of the same name."""

    def seed(self, df: DataFrame) -> bool:
        """Bulk-load rows that are already unique by key.

        The initial load becomes version 0. Later loads insert only missing keys and never overwrite
        existing rows. Returns False if there was nothing to insert.
        """
        null_columns = {
            name: F.lit(None)
            for name in self.spec.sequence_by
            if name not in df.columns
        }
        conformed_df = conform_to_schema(df.withColumns(null_columns), self.spec.schema)
        keys = list(self.spec.keys)
        if not self._log.newest():
            count = df.count()
            self._write_snapshot(
                conformed_df,
                count * len(self.columns) * _BYTES_PER_VALUE,
                0,
                State(),
                row_count=count,
            )
            return True
        new_df = conformed_df.join(self.read(keys), keys, "left_anti")
        return not new_df.isEmpty() and self.merge(new_df, unique=True)

    def merge(
        self,
        df: DataFrame,
        token: str | None = None,
        order_by: Sequence[str] = (),
        unique: bool = False,
    ) -> bool:
        """Upsert rows, replacing the entire row for existing keys.

        Columns are matched by name and extra columns are dropped. The input is deduplicated to the latest
        row per key by ``sequence_by`` and ``order_by``; if neither is set, duplicates must be identical.
        Pass ``unique`` to skip that shuffle when keys are known to be unique. A null key fails the merge.
        Returns False without writing if the idempotency ``token`` is already committed.
        """
        if token and self.has(token):
            return False
        ordering = [*self.spec.sequence_by, *order_by]
        source_df = conform_to_schema(df, self.spec.schema, keep=order_by)
        if not unique:
            keys = self.spec.keys
            source_df = (
                latest_per_key(source_df, keys, ordering)
                if ordering
                else deduplicate_strict(source_df, keys)
            )
        self._write_merge(self._stored_form(source_df), token)
        return True

    def merge_batches(
        self, df: DataFrame, batch_column: str, order_by: Sequence[str]
    ) -> None:
        """Merge numbered batches in ascending order, one version per batch, using one scan and one shuffle.

        A batch is identified by its ID and a checksum of its key and ``order_by`` columns. Merging starts at
        the first batch that is new, has gained rows or was rolled back. That batch and all later ones replace
        their previous merges.
        """
        checksum = F.concat_ws(
            "_", F.count("*"), F.sum(F.hash(*self.spec.keys, *order_by))
        )
        batch_checksums = (
            df.filter(F.isnotnull(batch_column))
            .groupBy(batch_column)
            .agg(checksum)
            .collect()
        )
        tokens = {
            batch_id: f"{_BATCH_SERIES}{batch_id}.{digest}"
            for batch_id, digest in batch_checksums
        }
        if not (
            missing_ids := [
                batch_id for batch_id, token in tokens.items() if not self.has(token)
            ]
        ):
            return
        pending_df = df.filter(F.col(batch_column) >= min(missing_ids)).withColumn(
            _BATCH, F.col(batch_column)
        )
        conformed_df = conform_to_schema(
            pending_df, self.spec.schema, keep=[_BATCH, *order_by]
        )
        latest_df = latest_per_key(
            conformed_df, [_BATCH, *self.spec.keys], [*self.spec.sequence_by, *order_by]
        )
        staged = self.folder.stage_batches(
            self._stored_form(latest_df, keep=[_BATCH]), _BATCH
        )
        for batch_id, folder in staged.items():
            self._commit_merge(
                folder,
                tokens[batch_id],
                {get_token_prefix(tokens[i]) for i in staged if i >= batch_id},
            )

    def patch(
        self, df: DataFrame, order_by: Sequence[str], token: str | None = None
    ) -> bool:
        """Upsert partial rows, keeping the stored value for null or missing columns."""
        keys = list(self.spec.keys)
        update_columns = [name for name in self._value_columns() if name in df.columns]
        updates_df = last_non_null_per_key(df, keys, update_columns, order_by)
        existing_df = self.find(df.select(*keys).distinct())
        joined_df = updates_df.alias("new").join(existing_df.alias("old"), keys, "left")
        return self.merge(
            self._combined(joined_df, update_columns, "coalesce(new.{0}, old.{0})"),
            token,
            unique=True,
        )

    def merge_columns(self, df: DataFrame) -> None:
        """Upsert the columns of ``df`` (one row per key) into a new snapshot, adding any new columns to the schema."""
        if new_fields := [
            column
            for column in df.schema.toNullable()
            if column.name not in self.columns
        ]:
            self._redefine(StructType([*self.spec.schema, *new_fields]))
        state = self._log.state()
        updates_df = df.withColumn("_sent", F.lit(True)).alias("new")
        joined_df = updates_df.join(
            self.read().alias("old"), list(self.spec.keys), "full"
        )
        total_bytes = _size_in_bytes([*self._files(state.snapshot), *state.merges])
        next_state = replace(state, version=state.version + 1, merges=())
        merged_df = self._combined(joined_df, df.columns, "IF(_sent, new.{0}, old.{0})")
        self._write_snapshot(merged_df, total_bytes, next_state.version, next_state)

    def delete(self, keys: DataFrame) -> None:
        """Delete the given keys by writing tombstones. The rows remain visible in earlier versions."""
        if self.spec.sequence_by or self._lookup_key not in self.spec.keys:
            raise SchemaMismatchError(
                f"{self.qualified_name} places rows by columns that a bare key lacks"
            )
        tombstones_df = conform_to_schema(
            keys.select(*self.spec.keys).distinct(), self.spec.schema, fill_absent=True
        )
        self._write_merge(tombstones_df.withColumn(_DELETED, F.lit(True)), None)

    def restore(self, version: int) -> None:
        """Restore the table to ``version`` without copying data. Rolled-back merges can be reapplied."""
        current = self._log.state()
        target = self._state_at(version)
        if replace(target, version=current.version) != current:
            commit = Commit(
                self._log.newest() + 1, current.version + 1, RESTORE, None, 0
            )
            self._log.append(
                self.folder.staging_place(),
                commit,
                replace(target, version=commit.version),
            )
            self._register()

    def compact(self, max_version: int | None = None, min_share: float = 0.0) -> bool:
        """Compact merges up to ``max_version`` into the snapshot without changing any version's contents.

        Compaction is skipped unless the merges make up at least ``min_share`` of the bytes to rewrite.
        This keeps the amortized cost per merged byte constant.
        """
        state = self._log.state()
        merges = [
            merge
            for merge in state.merges
            if max_version is None or merge.version <= max_version
        ]
        if not merges:
            return False
        files = self._files(state.snapshot)
        touched, _ = self._touched(files, self._scan_merges(merges))
        rewrite_bytes = _size_in_bytes([*touched, *merges])
        if _size_in_bytes(merges) < min_share * rewrite_bytes:
            return False
        next_state = replace(state, merges=state.merges[len(merges) :])
        untouched = set(files) - set(touched)
        self._write_snapshot(
            self._resolve(touched, merges, self.columns),
            rewrite_bytes,
            merges[-1].version,
            next_state,
            untouched,
        )
        if (min_retained_version := state.version - self.spec.retained_versions) > 0:
            self._log.expire(
                min_retained_version,
                lambda snapshot: {file.commit for file in self._files(snapshot)},
            )
        return True

    def read(
        self, columns: Sequence[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the keys and selected columns, optionally as of an earlier version."""
        state = self._log.state() if version is None else self._state_at(version)
        return self._resolve(
            self._files(state.snapshot), state.merges, columns or self.columns
        )

    def find(
        self,
        keys: DataFrame,
        columns: Sequence[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Look up current rows by distinct ``keys``, either full primary keys or values of one immutable column.

        ``where`` may filter on other immutable columns. It is pushed down to the scans along with the key
        ranges, so a small lookup reads and shuffles very little data.
        """
        state, column = self._log.state(), keys.columns[0]
        files, predicate = self._files(state.snapshot), (
            F.lit(True) if where is None else where
        )
        if column == self._lookup_key and self._has_ranges:
            files, ranges = self._touched(files, keys.filter(F.isnotnull(column)))
            predicate &= within_ranges(column, ranges)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if set(keys.columns) == set(self.spec.keys):
                return df.filter(predicate).join(keys, keys.columns, "left_semi")
            return join_many_to_one(df.filter(predicate), keys, column, "left_semi")

        return self._resolve(
            files, state.merges, columns or self.columns, filter_by_keys
        )

    def read_log(self) -> DataFrame:
        """Read the snapshot and later merges without deduplicating, tagging rows with the ``version`` that wrote them."""
        state = self._log.state()
        numbers, versions = (
            F.lit([merge[i] for merge in state.merges]).cast("array<bigint>")
            for i in (0, 1)
        )
        merge_version = F.map_from_arrays(numbers, versions)[F.col(COMMIT)]
        version = F.coalesce(
            merge_version, F.lit(state.snapshot and state.snapshot.version)
        ).alias("version")
        log_df = union_by_name(
            [
                self._scan_files(self._files(state.snapshot)),
                self._scan_merges(state.merges),
            ]
        )
        return log_df.filter(f"{_DELETED} IS NOT TRUE").select(version, *self.columns)

    def read_merge(self, token: str) -> DataFrame:
        """Read the rows written by the merge identified by ``token``."""
        return self._scan_merges([self._merge_named(token)]).select(*self.columns)

    def history(self) -> list[Commit]:
        """Return all retained commits, oldest first."""
        return self._log.history()

    def version(self) -> int:
        """Return the current version, which is 0 before the first merge."""
        return self._log.state().version

    def version_of(self, token: str) -> int:
        """Return the version created by the merge identified by ``token``."""
        return self._merge_named(token).version

    def batch_versions(self) -> dict[int, int]:
        """Map each batch ID to the version it created."""
        merges_by_prefix = self._log.state().named
        batches = {
            prefix: merge
            for prefix, merge in merges_by_prefix.items()
            if prefix.startswith(_BATCH_SERIES)
        }
        return {
            int(prefix.removeprefix(_BATCH_SERIES)): merge.version
            for prefix, merge in batches.items()
        }

    def version_after_batch(self, batch_id: int) -> int:
        """Return the version containing all batches up to ``batch_id``, or 0 if there is none."""
        return max(
            (
                version
                for number, version in self.batch_versions().items()
                if number <= batch_id
            ),
            default=0,
        )

    def has(self, token: str) -> bool:
        """Return whether ``token`` is the latest active merge for its prefix. Only the latest is ever replayed."""
        latest_merge = self._log.state().named.get(get_token_prefix(token))
        return latest_merge is not None and latest_merge.token == token

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.folder)

    @cached_property
    def _files(self) -> Callable[[Commit | None], list[DataFile]]:
        """A cached reader for a snapshot's file manifest."""

        def read_manifest(snapshot: Commit | None) -> list[DataFile]:
            entries = (
                json.loads(
                    self._log.folder_of(snapshot.number).read_text("_files.json")
                )
                if snapshot
                else []
            )
            return list(map(DataFile._make, entries))

        return lru_cache(maxsize=2)(read_manifest)

    @property
    def _lookup_key(self) -> str:
        return self.spec.lookup_key or self.spec.keys[0]

    @property
    def _has_ranges(self) -> bool:
        return isinstance(self.spec.schema[self._lookup_key].dataType, IntegralType)

    def _position(self) -> Column:
        """Return the value used for range pruning. Non-integer keys map to a constant, so no files are skipped."""
        return F.coalesce(
            F.col(self._lookup_key) if self._has_ranges else F.lit(0), F.lit(-(2**63))
        )

    def _touched(
        self, files: Sequence[DataFile], df: DataFrame
    ) -> tuple[list[DataFile], list[Range]]:
        """Return the files that may contain the lookup keys in ``df``, and the ranges covering those keys."""
        ranges = find_occupied_ranges(
            df,
            self._position(),
            compute_split_points([(file.low, file.high) for file in files]),
        )
        return [file for file in files if overlaps(ranges, file.low, file.high)], ranges

    def _state_at(self, version: int) -> State:
        current_version = self.version()
        if (
            not max(0, current_version - self.spec.retained_versions)
            <= version
            <= current_version
        ):
            raise TableNotFoundError(
                f"{self.qualified_name} has no version {version}, or no longer"
            )
        return self._log.state(version)

    def _merge_named(self, token: str) -> Commit:
        if not self.has(token):
            raise TableNotFoundError(
                f"{self.qualified_name} has no merge named {token}"
            )
        return self._log.state().named[get_token_prefix(token)]

    def _resolve(
        self,
        files: Sequence[DataFile],
        merges: Sequence[Commit],
        columns: Sequence[str],
        scan_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Reconcile snapshot files and merges into one row per key, applying ``scan_filter`` to each scan.

        Snapshot rows are joined only to the merged keys, so they are not shuffled if Spark can broadcast those keys.
        """
        require_columns(self.columns, columns, self.qualified_name)
        keys = list(self.spec.keys)
        projection = list(
            dict.fromkeys([*(key for key in keys if key not in columns), *columns])
        )
        base_df = (
            scan_filter(self._scan_files(files)) if files else self._scan_files(files)
        )
        if not merges:
            return base_df.select(*projection)
        updates_df = candidates_df = scan_filter(self._scan_merges(merges))
        if files and self.spec.sequence_by:
            candidates_df = union_by_name(
                [updates_df, base_df.join(updates_df.select(*keys), keys, "left_semi")]
            )
        if len(merges) > 1 or candidates_df is not updates_df:
            candidates_df = latest_per_key(
                candidates_df, keys, [*self.spec.sequence_by, COMMIT]
            )
        merged_df = candidates_df.filter(f"{_DELETED} IS NOT TRUE").select(*projection)
        return (
            base_df.join(updates_df.select(*keys), keys, "left_anti")
            .select(*projection)
            .union(merged_df)
            if files
            else merged_df
        )

    def _scan_files(self, files: Sequence[DataFile]) -> DataFrame:
        return self._scan(
            [f"{folder_name(file.commit)}/{file.name}" for file in files]
        ).select(*self.columns)

    def _scan_merges(self, merges: Sequence[Commit]) -> DataFrame:
        return self._scan([folder_name(merge.number) for merge in merges])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self._stored_ddl()}, {COMMIT} bigint"
        base = self.folder.path
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*(f"{base}/{path}" for path in paths))
        )

    def _combined(
        self, joined_df: DataFrame, update_columns: Sequence[str], sql_template: str
    ) -> DataFrame:
        """Build full rows from a join of ``old`` and ``new``, computing ``update_columns`` with ``sql_template``."""
        templates = {
            name: sql_template if name in update_columns else "old.{0}"
            for name in self._value_columns()
        }
        value_exprs = (
            f"{templates[name].format(quote(name))} AS {quote(name)}"
            for name in templates
        )
        return conform_to_schema(
            joined_df.selectExpr(*map(quote, self.spec.keys), *value_exprs),
            self.spec.schema,
        )

    def _stored_form(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        keys_not_null = " AND ".join(
            f"{quote(key)} IS NOT NULL" for key in self.spec.keys
        )
        error_expr = f"raise_error({text(f'null key in a row for {self.spec.name}')})"
        deleted_expr = f"IF({keys_not_null}, false, {error_expr}) AS {_DELETED}"
        return df.selectExpr(*map(quote, [*self.columns, *keep]), deleted_expr)

    def _write_merge(self, df: DataFrame, token: str | None) -> None:
        staging = self.folder.staging_place()
        parquet_writer(df).save(staging.path)
        uncompacted_count = len(self._commit_merge(staging, token).merges)
        if uncompacted_count % MERGES_BETWEEN_SIZE_CHECKS == 0:
            # Force compaction when too many small merges accumulate, since every read has to open them.
            self.compact(
                min_share=(
                    COMPACTION_SHARE if uncompacted_count < MAX_UNFOLDED_MERGES else 0
                )
            )

    def _commit_merge(
        self,
        staging: Folder,
        token: str | None,
        superseded_prefixes: Collection[str] = (),
    ) -> State:
        state = self._log.state()
        commit = Commit(
            self._log.newest() + 1,
            state.version + 1,
            MERGE,
            token,
            staging.size_in_bytes(),
        )
        merges = tuple(
            merge
            for merge in state.merges
            if get_token_prefix(merge.token or "") not in superseded_prefixes
        )
        merges_by_prefix = {
            prefix: merge
            for prefix, merge in state.named.items()
            if prefix not in superseded_prefixes
        }
        if token:
            merges_by_prefix[get_token_prefix(token)] = commit
        next_state = State(
            commit.version, state.snapshot, (*merges, commit), merges_by_prefix
        )
        self._log.append(staging, commit, next_state)
        self._forget_listing(self._files_name)
        if merges != state.merges:
            self._register()
        return next_state

    def _write_snapshot(
        self,
        df: DataFrame,
        size_in_bytes: int,
        version: int,
        after: State,
        untouched: Collection[DataFile] = (),
        row_count: int | None = None,
    ) -> None:
        cores = self.spark.sparkContext.defaultParallelism
        commit_number = self._log.newest() + 1
        num_files = max(
            1,
            math.ceil(size_in_bytes / FILE_BYTES),
            min(cores, size_in_bytes // _MIN_FILE_BYTES),
        )
        # Include the remaining keys in the ordering so a hot lookup key is spread across multiple files.
        sort_keys = list(dict.fromkeys([self._lookup_key, *self.spec.keys]))
        staging = self.folder.staging_place()
        if row_count and num_files > 1 and len(sort_keys) == 1 and self._has_ranges:
            # Compute range boundaries from the keys alone; Spark's sampling would read and copy every full row.
            partitioned_df = self._stored_form(df).repartitionById(
                num_files, range_partition_id(df, row_count, sort_keys[0], num_files)
            )
        else:
            partitioned_df = self._stored_form(df).repartitionByRange(
                num_files, *sort_keys
            )
        parquet_writer(partitioned_df.sortWithinPartitions(*sort_keys)).save(
            staging.path
        )
        written_df = self.spark.read.schema(self._stored_ddl()).parquet(staging.path)
        file_stats_df = written_df.groupBy(
            "_metadata.file_name", "_metadata.file_size"
        ).agg(F.min(self._position()), F.max(self._position()))
        files = sorted(
            [
                *untouched,
                *(DataFile(commit_number, *stats) for stats in file_stats_df.collect()),
            ]
        )
        staging.write_bytes("_files.json", json.dumps(files).encode())
        commit = Commit(commit_number, version, SNAPSHOT, None, _size_in_bytes(files))
        self._log.append(staging, commit, replace(after, snapshot=commit))
        self._forget_listing(self._files_name)
        self._register()

    def _register(self) -> None:
        """Register a view equivalent to ``read``. It picks up later merges without being redefined."""
        self._register_files(self._files_name, self.folder, self._stored_ddl())
        latest_commit = self._log.newest()
        state = self._log.state()
        keys = quote_all(self.spec.keys)
        files = ", ".join(
            map(text, ["", *(file.name for file in self._files(state.snapshot))])
        )
        merges = ", ".join(
            map(text, ["", *(folder_name(merge.number) for merge in state.merges)])
        )
        matched_sql = f"UNION ALL SELECT * FROM old SEMI JOIN new ON ({quote_all(self.spec.keys, 'old')}) = "
        matched_sql = (
            f"{matched_sql}({quote_all(self.spec.keys, 'new')})"
            if self.spec.sequence_by
            else ""
        )
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.qualified_name} {self.spec.description_ddl()} AS
            WITH old AS (SELECT *, '' AS {COMMIT} FROM {self._files_name} WHERE _metadata.file_name IN ({files})),
            new AS (
                SELECT * FROM (SELECT *, {WRITE_FOLDER} AS {COMMIT} FROM {self._files_name})
                WHERE {COMMIT} IN ({merges}) OR {COMMIT} > {text(folder_name(latest_commit))}
            ),
            ranked AS (
                SELECT *, {rank_sql(self.spec.keys, [*self.spec.sequence_by, COMMIT])} AS _rank
                FROM (SELECT * FROM new {matched_sql})
            )
            SELECT {quote_all(self.columns)} FROM old ANTI JOIN new USING ({keys})
            UNION ALL SELECT {quote_all(self.columns)} FROM ranked WHERE _rank = 1 AND NOT {_DELETED}"""
        )

    def _value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.spec.keys]

    def _stored_ddl(self) -> str:
        return f"{self.spec.columns_ddl()}, {_DELETED} boolean"


def _size_in_bytes(entries: Sequence[Commit | DataFile]) -> int:
    return sum(entry.size_in_bytes for entry in entries)
