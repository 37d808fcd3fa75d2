"""Streaming results must match the batch SQL regardless of batching, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skirmish import streaming
from skirmish.sources import storage
from skirmish.streaming import battles, ingest, requests
from skirmish.streaming import duckdb_sql as sql
from tests.expected import assert_matches_sql
from tests.tables import (
    TYPE_CHART,
    timestamp_at,
    make_creature,
    edge_case_tables,
    write_tables,
)

STREAMS = {
    requests.stream_damage_scoring: sql.DAMAGE_SCORING,
    requests.stream_hourly_damage: sql.HOURLY_DAMAGE,
    requests.stream_unknown_names: sql.UNKNOWN_NAMES,
    ingest.stream_move_cache_merge: sql.LIVE_MOVE_CACHE,
    ingest.stream_legal_move_updates: sql.LEGAL_MOVES,
    battles.stream_battle_standings: sql.BATTLE_STANDINGS,
    battles.stream_request_results: sql.REQUEST_RESULTS,
    battles.stream_rolling_rule_accuracy: sql.ROLLING_RULE_ACCURACY,
}
LOGS = [
    "match_requests",
    "damage_requests",
    "move_responses",
    "species_responses",
    "battles",
]
parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail once after the second micro-batch writes its output, so that a restart replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def patched_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@parametrize_streams
def test_stream_matches_sql_on_sample_tables(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), STREAMS[job], medium_dir)


@parametrize_streams
def test_out_of_order_logs_with_failure_and_restarts(
    spark, tmp_path, stop_after_second_batch, job
):
    tables = edge_case_tables()
    output_dir = f"{tmp_path}/out"
    static = {name: rows for name, rows in tables.items() if name not in LOGS}
    data_dir = write_tables(
        tmp_path / "in", **static, **{log: tables[log][::3] for log in LOGS}
    )
    assert_matches_sql(job(spark, data_dir, output_dir), STREAMS[job], data_dir)

    for offset in (1, 2):
        write_tables(data_dir, **{log: tables[log][offset::3] for log in LOGS})
    if job is not requests.stream_damage_scoring:
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dir, output_dir, files_per_batch=1)

    for _ in range(2):
        result_df = job(spark, data_dir, output_dir, files_per_batch=1)
        assert_matches_sql(result_df, STREAMS[job], data_dir)


@pytest.mark.parametrize(
    "job",
    [*STREAMS, ingest.stream_roster_ingest, battles.stream_model_retraining],
    ids=lambda job: job.__name__,
)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job):
    tables = edge_case_tables()
    output_dir = f"{tmp_path}/out"
    data_dir = write_tables(
        tmp_path / "in", **{n: tables[n] for n in tables if n not in LOGS}
    )
    for log in [*LOGS, "roster_files"]:
        (tmp_path / "in" / f"{log}.parquet").mkdir()

    initial_counts = {
        ingest.stream_move_cache_merge: 5,
        ingest.stream_legal_move_updates: 130,
    }
    assert job(spark, data_dir, output_dir).count() == initial_counts.get(job, 0)

    if job in STREAMS:
        write_tables(data_dir, roster_files=[], **{log: tables[log] for log in LOGS})
        assert_matches_sql(job(spark, data_dir, output_dir), STREAMS[job], data_dir)


def test_state_store_defaults_to_rocksdb_unless_configured(spark, odd_dir, tmp_path):
    requests.stream_damage_scoring(spark.newSession(), odd_dir, str(tmp_path))
    assert list(Path(tmp_path, "checkpoints/damage_answers/state").rglob("*.changelog"))

    custom_session = spark.newSession()
    custom_session.conf.set(streaming.STATE_PROVIDER_KEY, "another.Provider")
    streaming.configure_rocksdb_state_store(custom_session)
    assert custom_session.conf.get(streaming.STATE_PROVIDER_KEY) == "another.Provider"


def test_small_late_batch_reads_only_required_partitions(
    spark, tmp_path, monkeypatch, stop_after_second_batch
):
    monkeypatch.setattr(battles, "BATCHES_PER_COMPACTION", 1)
    data_dir = write_tables(
        tmp_path / "in", creatures=[make_creature(n, "any") for n in range(20)]
    )
    output_dir = f"{tmp_path}/out"
    table_dir = tmp_path / "out" / "battle_standings"
    # On each of four days, every creature with an even ID beats the one with the next ID.
    results = [
        (n, timestamp_at(n // 10 * 24), 2 * n % 20, 2 * n % 20 + 1, True)
        for n in range(40)
    ]
    battles.stream_battle_standings(
        spark, write_tables(data_dir, battles=results[:30]), output_dir
    )
    write_tables(data_dir, battles=results[30:])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        battles.stream_battle_standings(spark, data_dir, output_dir)
    battles.stream_battle_standings(spark, data_dir, output_dir)

    # Corrupt every file the next batch should skip, to verify partition pruning.
    bucket = F.pmod(F.hash("id"), F.lit(battles.SUMMARY_BUCKETS))
    required_partitions = {
        f"bucket={row[0]}" for row in spark.range(2).select(bucket).collect()
    }
    required_partitions |= {
        "batch_id=1",
        f"day={int(timestamp_at(24).timestamp()) // battles.SECONDS_PER_DAY}",
    }
    history_files = [
        *table_dir.glob("days/**/*.parquet"),
        *table_dir.glob("appearances/**/*.parquet"),
    ]
    pruned_files = [
        path for path in history_files if path.parent.name not in required_partitions
    ]
    for path in pruned_files:
        path.write_bytes(b"unreadable")
    monkeypatch.setattr(battles, "BATCHES_PER_COMPACTION", 16)
    write_tables(data_dir, battles=[(99, timestamp_at(25), 0, 1, False)])

    standings = sorted(
        battles.stream_battle_standings(spark, data_dir, output_dir).collect()
    )

    assert len(pruned_files) > len(history_files) / 2
    assert [row[:5] for row in standings[:3]] == [
        (0, 5, 4, 2, 2),
        (1, 5, 1, 1, 0),
        (2, 4, 4, 4, 4),
    ]


def test_request_joins_battle_within_next_24_hours_inclusive(spark, tmp_path):
    hours = [5.999, 6, 30, 30.001]
    data_dir = write_tables(
        tmp_path,
        creatures=[make_creature(1, "ember"), make_creature(2, "brook")],
        match_requests=[
            (request_id, timestamp_at(hour), "ember", "brook")
            for request_id, hour in enumerate(hours)
        ],
        battles=[
            (8, timestamp_at(30), 1, 2, False),
            (7, timestamp_at(30), 1, 2, True),
            (6, timestamp_at(31), 2, 1, True),
        ],
    )

    joined_rows = battles.stream_request_results(spark, data_dir).collect()

    assert sorted(joined_rows) == [(1, 7, 1, 2, True, 86_400), (2, 7, 1, 2, True, 0)]


def test_retraining_promotes_only_improved_models(
    spark, tmp_path, stop_after_second_batch
):
    output_dir = f"{tmp_path}/out"
    model_dir = f"{tmp_path}/out/models/outcome"
    creatures = [make_creature(n, f"no {n}", hp=10 + 200 * (n % 2)) for n in range(8)]
    data_dir = write_tables(tmp_path / "in", creatures=creatures, type_chart=TYPE_CHART)
    # The weaker side always wins, so the first challenger scores 100% and beats the vote baseline.
    results = [(n, timestamp_at(n), n % 8, (n + 3) % 8, n % 2 == 0) for n in range(200)]

    write_tables(data_dir, battles=results[:100])
    battles.stream_model_retraining(spark, data_dir, output_dir, tree_count=5)
    write_tables(data_dir, battles=results[90:])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        battles.stream_model_retraining(spark, data_dir, output_dir, tree_count=5)
    training_log_df = battles.stream_model_retraining(
        spark, data_dir, output_dir, tree_count=5
    )

    first_run, second_run = training_log_df.orderBy("batch_id").collect()
    assert first_run[1:] == (80, 20, 1.0, 0.0, True, 0)
    assert second_run[1:] == (180, 20, 1.0, 1.0, False, 1)
    assert storage.latest_model_version(spark, model_dir) == first_run.version
    assert (
        storage.load_model(spark, model_dir, second_run.version).stages[-1].getNumTrees
        == 5
    )

    # Concept drift: the stronger side now wins, which a challenger learns only without the old rows.
    flipped_results = [
        (n + 200, timestamp_at(n + 200), p1, p2, not won)
        for n, _, p1, p2, won in results
    ]
    write_tables(data_dir, battles=flipped_results)
    training_log_df = battles.stream_model_retraining(
        spark, data_dir, output_dir, tree_count=5, max_training_rows=50
    )
    assert training_log_df.orderBy("batch_id").tail(1)[0][1:] == (
        50,
        40,
        1.0,
        0.0,
        True,
        2,
    )
