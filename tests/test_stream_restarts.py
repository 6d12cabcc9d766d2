"""Tests that streams produce the same tables regardless of micro-batch boundaries, failures and restarts."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from swipesieve.errors import LostCheckpointError
from swipesieve.medallion import Medallion
from swipesieve.plans import (
    evaluation,
    features,
    landing_streams,
    scoring,
    training_data,
)
from swipesieve.plans.common_sql import LANDING_RECORDS
from swipesieve.sources.json_folders import JsonFeed
from swipesieve.sources.json_lines import LANDING_FORMAT
from swipesieve.sources.parquet import stream_table
from swipesieve.storage.scratch import get_checkpoint_folder
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.streaming import ingest
from swipesieve.streaming.runner import Pace, Running, await_all, start_stream
from tests.awkward_tables import write_batch, write_all_batches
from tests.support import (
    INPUT_TABLES,
    Interruption,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    get_reference_sql,
)

# Maps each job to its streaming source tables. Its other inputs are fully written before the first run.
STREAMED_TABLES = {
    landing_streams.landing_fanout_stream: {"landing_lines"},
    landing_streams.feature_table_stream_upsert: {"landing_lines"},
    landing_streams.quarantine_replay: {"landing_lines"},
    landing_streams.bronze_silver_stream: {"landing_lines"},
    landing_streams.landing_direct_scoring_stream: {"landing_lines"},
    features.feature_history_scd2_stream: {"feature_updates"},
    features.card_totals_stream: {"card_transactions"},
    training_data.label_feature_pairing_stream: {"label_feed", "feature_updates"},
    scoring.gold_scoring_stream: {"label_feed"},
    scoring.gold_model_handover_stream: {"card_transactions"},
    evaluation.hourly_alert_rate_stream: {"card_transactions"},
    evaluation.running_confusion_stream: {"label_feed"},
}


@contextmanager
def dying_before_the_checkpoint() -> Iterator[None]:
    """Fail streams after a micro-batch is written but before its checkpoint commit, so that Spark replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise Interruption

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interruption"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_output_matches_reference_after_late_rows_and_batch_replay(
    spark, workspace, tmp_path, tiny_hot_keys, job
):
    tables_dir = tmp_path / "tables"
    streamed_tables = STREAMED_TABLES[job]
    scratch_before = get_checkpoint_folder(spark).names()
    write_all_batches(tables_dir, set(INPUT_TABLES) - streamed_tables)
    write_batch(tables_dir, 0, streamed_tables)
    job(spark, str(tables_dir), workspace, Pace())
    write_batch(tables_dir, 1, streamed_tables)
    with dying_before_the_checkpoint():
        job(spark, str(tables_dir), workspace, Pace())
    write_batch(tables_dir, 2, streamed_tables)
    assert_matches_sql(
        job(spark, str(tables_dir), workspace, Pace()),
        tables_dir,
        get_reference_sql(job),
    )
    assert get_checkpoint_folder(spark).names() == scratch_before


def test_fanout_is_exactly_once_after_failure_between_feed_writes(
    spark, workspace, awkward
):
    original_append = JsonFeed.append

    def fail_on_feature_feed(feed, rows, token):
        if feed.folder.path.endswith(ingest.FEATURE_FEED):
            raise Interruption
        return original_append(feed, rows, token)

    job = landing_streams.landing_fanout_stream
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(JsonFeed, "append", fail_on_feature_feed)
        job(spark, awkward, workspace)
    assert_matches_sql(job(spark, awkward, workspace), awkward, get_reference_sql(job))
    invalid_lines_sql = f"WITH {LANDING_RECORDS} SELECT line_text FROM keyed_lines WHERE transaction_id IS NULL"
    quarantined_df = (
        AppendTable.open(workspace, "fan_out_quarantine").read().select("line_text")
    )
    assert_matches_sql(quarantined_df, awkward, invalid_lines_sql)


def test_ingest_timestamps_are_stable_on_replay_and_monotonic(
    spark, workspace, tmp_path
):
    tables_dir = tmp_path / "tables"
    start_time = datetime.now(UTC)
    write_batch(tables_dir, 0)
    with dying_before_the_checkpoint():
        landing_streams.ingest_timestamp_stream(spark, str(tables_dir), workspace)
    first_batch_rows = AppendTable.open(workspace, "stamped_bronze").read().collect()
    write_batch(tables_dir, 1)
    parsed_df = LANDING_FORMAT.parse(
        stream_table(spark, str(tables_dir), "landing_lines", Pace().options)
    )
    bronze = ingest.start_timestamped_ingest(
        workspace, parsed_df, clock=lambda: start_time - timedelta(days=1)
    ).finish()
    assert_same_rows(bronze.read().filter("ingest_batch = 0"), first_batch_rows)
    write_batch(tables_dir, 2)

    timestamped_df = landing_streams.ingest_timestamp_stream(
        spark, str(tables_dir), workspace
    )

    expected_sql = f"WITH {LANDING_RECORDS} SELECT file_id, line_no, landed_at, transaction_id FROM records"
    assert_matches_sql(
        timestamped_df.drop("ingest_batch", "ingested_at"), tables_dir, expected_sql
    )
    batch_ids, timestamps = zip(
        *sorted(
            timestamped_df.select("ingest_batch", "ingested_at").distinct().collect()
        ),
        strict=True,
    )
    assert batch_ids == (0, 1, 2)
    assert (
        start_time.replace(tzinfo=None)
        <= timestamps[0]
        == timestamps[1]
        < timestamps[2]
        <= datetime.now(UTC).replace(tzinfo=None)
    )


def test_inferred_schema_keeps_all_records_and_ignores_new_fields(
    spark, workspace, tmp_path
):
    tables_dir = tmp_path / "tables"
    write_all_batches(tables_dir)
    initial_dtypes = landing_streams.bronze_inferred_schema_stream(
        spark, str(tables_dir), workspace
    ).dtypes
    late_line_expr = """'{"transaction_id":77,"V1":1.5,"brand_new":1}' AS line_text"""
    late_df = spark.sql(
        f"SELECT 99L AS file_id, 1L AS line_no, TIMESTAMP_NTZ '2025-04-01' AS landed_at, {late_line_expr}"
    )
    late_df.write.mode("append").parquet(str(tables_dir / "landing_lines.parquet"))

    bronze_df = landing_streams.bronze_inferred_schema_stream(
        spark, str(tables_dir), workspace
    )

    assert bronze_df.dtypes == initial_dtypes and "brand_new" not in bronze_df.columns
    expected_sql = f"""WITH {LANDING_RECORDS}
               SELECT transaction_id, class_label, amount, doc ->> 'V3' AS v3, doc ->> 'note' AS note FROM records"""
    assert_matches_sql(
        bronze_df.select("transaction_id", "class_label", "amount", "v3", "note"),
        tables_dir,
        expected_sql,
    )
    silver = Medallion.open(workspace)
    assert_same_rows(silver.features.read(), bronze_df.drop("class_label").collect())
    assert_same_rows(
        silver.labels.read(),
        bronze_df.select("transaction_id", "class_label").collect(),
    )


def test_append_stream_rejects_checkpoint_reset(spark, workspace, awkward):
    source_df = stream_table(
        spark, awkward, "label_feed", Pace(files_per_batch=2).options
    )
    sink = AppendTable.create(workspace, TableSpec("copy", source_df.schema, "A copy"))
    Running(
        start_stream(workspace, "copy", source_df, sink.append, Pace(), [sink]), sink
    ).finish()
    with pytest.raises(LostCheckpointError):
        start_stream(
            workspace, "copy", source_df, sink.append, Pace(), [sink], rescan=True
        )
    assert_same_rows(sink.read(), run_sql(awkward, "FROM label_feed")[1])
    assert sink.read_with_files().select("token").distinct().count() == 2


def test_await_all_stops_other_streams_on_failure(spark, workspace, awkward):
    def fail_batch(batch_df, token):
        raise Interruption

    source_df = stream_table(spark, awkward, "label_feed", {})
    interval_trigger = Pace(every="1 second")
    healthy_query = start_stream(
        workspace,
        "healthy",
        source_df,
        lambda batch_df, token: batch_df.count(),
        interval_trigger,
    )
    failing_query = start_stream(
        workspace, "failing", source_df, fail_batch, interval_trigger
    )
    with pytest.raises(StreamingQueryException, match="Interruption"):
        await_all([Running(healthy_query, None), Running(failing_query, None)])
    assert not healthy_query.isActive
