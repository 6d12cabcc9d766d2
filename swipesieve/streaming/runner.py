"""Run micro-batch streams with exactly-once writes.

Spark may replay a batch after a restart. Each batch therefore gets an idempotency token made of the
stream name, checkpoint ID and batch ID, and tables skip writes whose token is already committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipesieve.errors import LostCheckpointError
from swipesieve.operators.parallelism import cached, run_concurrently
from swipesieve.sources.json_folders import JsonFeed
from swipesieve.sources.json_lines import get_valid_records, get_rejected_lines
from swipesieve.sources.text_files import BLOCK, add_line_numbers
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import scratch_folder
from swipesieve.storage.tables import AppendTable, quarantine_table
from swipesieve.storage.workspace import Workspace

_BACKLOG_BYTES_PER_CORE = 128 << 20
_IDENTITY_FILE = "identity"
_POLL_SECONDS = 1

BatchHandler = Callable[[DataFrame, str], object]
AppendSinks = Sequence[AppendTable | JsonFeed]
Output = TypeVar("Output")


@dataclass(frozen=True)
class Pace:
    """The trigger interval and micro-batch size limits of a stream.

    If ``every`` is set to an interval such as ``"10 seconds"``, the stream runs until stopped. Otherwise it
    processes the available input and terminates. ``bytes_per_batch`` overrides ``files_per_batch``; if
    neither is set, a batch includes all new files.
    """

    files_per_batch: int | None = 1
    bytes_per_batch: int | None = None
    every: str | None = None

    @classmethod
    def backlog(cls, spark: SparkSession, every: str | None = None) -> Pace:
        """Return a config for catching up on a backlog, with batches sized to one wave of tasks on the cluster."""
        return cls(
            bytes_per_batch=_BACKLOG_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism,
            every=every,
        )

    @property
    def options(self) -> dict[str, str]:
        """The rate limit options for a file source."""
        if self.bytes_per_batch:
            return {"maxBytesPerTrigger": str(self.bytes_per_batch)}
        return (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )


@dataclass(frozen=True)
class Running(Generic[Output]):
    """A started streaming query and its sink."""

    query: StreamingQuery
    output: Output

    def catch_up(self) -> None:
        """Block until the query has processed all currently available input."""
        # The first call can return early if an idle trigger polled the source just before it.
        self.query.processAllAvailable()
        self.query.processAllAvailable()

    def finish(self) -> Output:
        """Wait for the query to terminate and return its sink. Raises if the query failed."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.output


def await_all(streams: Sequence[Running]) -> None:
    """Wait for concurrent streams to terminate, stopping all of them if one fails."""
    try:
        active = list(streams)
        while active:
            active = [
                stream
                for stream in active
                if not stream.query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for stream in streams:
            stream.query.stop()


def run_stream_stages(
    stages: Iterable[Sequence[Running]], side_by_side: bool
) -> list[Running]:
    """Run stages of streams, each reading the previous stage's output, and return the streams once all terminate.

    Iterating ``stages`` starts the streams. Stages run concurrently if ``side_by_side``, otherwise sequentially.
    """
    started = []
    try:
        for stage in stages:
            started += stage
            if not side_by_side:
                await_all(stage)
        await_all(started)
    finally:
        for stream in started:
            stream.query.stop()
    return started


def start_stream(
    workspace: Workspace,
    name: str,
    source: DataFrame,
    handler: BatchHandler,
    trigger: Pace,
    append_sinks: AppendSinks = (),
    output_mode: str = "append",
    rescan: bool = False,
) -> StreamingQuery:
    """Call ``handler(batch, token)`` for each micro-batch, resuming from the workspace's checkpoint.

    ``rescan`` creates a new checkpoint and reprocesses the source from the start. This is safe for keyed
    tables but would duplicate rows in ``append_sinks``, so ``LostCheckpointError`` is raised if they
    contain writes from another checkpoint of this stream.
    """
    checkpoint = _resolve_checkpoint(workspace.checkpoints / name, rescan)
    token_prefix = f"{name}.{checkpoint.read_text(_IDENTITY_FILE)}."
    for sink in append_sinks:
        if any(
            token.startswith(f"{name}.") and not token.startswith(token_prefix)
            for token in sink.tokens()
        ):
            raise LostCheckpointError(
                f"{sink.folder.path} holds rows of stream {name}, whose checkpoint is gone"
            )
    trigger_kwargs = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    return (
        source.writeStream.queryName(f"{workspace.database}_{name}")
        .outputMode(output_mode)
        .foreachBatch(
            lambda batch, batch_id: handler(batch, f"{token_prefix}{batch_id}")
        )
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger_kwargs)
        .start()
    )


def start_record_stream(
    workspace: Workspace,
    name: str,
    parsed: DataFrame,
    handler: BatchHandler,
    trigger: Pace,
    append_sinks: AppendSinks = (),
) -> StreamingQuery:
    """Start a stream of parsed JSON lines, passing valid records to ``handler`` and quarantining the rest."""
    quarantine = quarantine_table(workspace, name, get_rejected_lines(parsed).schema)
    rejected_text = F.when(F.isnotnull("problem"), F.col("line_text"))

    def route_batch(batch: DataFrame, token: str) -> None:
        with _held(batch.withColumn("line_text", rejected_text)) as lines:
            run_concurrently(
                workspace.spark,
                lambda: quarantine.append_if_any(get_rejected_lines(lines), token),
                lambda: handler(get_valid_records(lines), token),
            )

    return start_stream(workspace, name, parsed, route_batch, trigger, append_sinks)


def parse_batch_id(token: str) -> int:
    """Extract the zero-based micro-batch ID from an idempotency token."""
    return int(token.rpartition(".")[2])


@contextmanager
def _held(lines: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch of lines to avoid recomputation, adding line numbers if read directly from text files."""
    if BLOCK in lines.columns:
        with scratch_folder(lines.sparkSession) as scratch:
            yield add_line_numbers(lines, "file_id", scratch)
    else:
        with cached(lines):
            yield lines


def _resolve_checkpoint(folder: Folder, force_new: bool) -> Folder:
    latest = max((int(name) for name in folder.names() if name.isdigit()), default=0)
    checkpoint = folder / str(latest + 1 if force_new or not latest else latest)
    checkpoint.publish_text(_IDENTITY_FILE, uuid.uuid4().hex[:12])
    return checkpoint
