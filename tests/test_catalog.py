import json
from pathlib import Path

import pytest

from skirmish.operators import moves
from skirmish.sources import catalog, storage
from skirmish.streaming import ingest
from tests.tables import (
    timestamp_at,
    make_creature,
    move_body,
    species_body,
    write_tables,
)

JAB_ENTRY = ("jab", True, "jab", "ash", "physical", 80, 0)
NOT_FOUND_ENTRY = ("gone", False, "gone", None, None, None, None)


def test_response_must_be_single_json_object_with_string_fields(spark, tmp_path):
    # Synthetic response bodies, deliberately malformed.
    valid = move_body("jab")
    malformed = [
        valid[:-1],
        valid + "]",
        valid + ",1",
        valid + "] x",
        valid.replace('"', "'"),
        move_body(7),
    ]
    bodies = [f" {valid}\n", move_body("jab", power="80"), *malformed]
    responses = [
        (i, timestamp_at(0), "jab", 1, 200, body) for i, body in enumerate(bodies)
    ]

    parsed_df = catalog.move_response_parsing(
        spark, write_tables(tmp_path, move_responses=responses)
    )

    verdicts = [(row.verdict, row.move_power) for row in sorted(parsed_df.collect())]
    assert verdicts == [("found", 80), ("found", None)] + [("bad_body", None)] * len(
        malformed
    )


def test_duplicate_json_keys_do_not_invalidate_response(spark, tmp_path):
    # Synthetic response bodies. The first two for each lookup key are deliberately malformed.
    duplicate_keys = ', "meta": {"a": 1, "a": 1}, "id": 1, "id": 2'
    move_prefix = move_body("jab")[:-1]
    species_prefix = species_body("jab")[:-1]
    suffixes = list(
        enumerate([duplicate_keys, duplicate_keys + "} x", duplicate_keys + "}"])
    )
    data_dir = write_tables(
        tmp_path,
        creatures=[make_creature(1, "ember", moves="jab")],
        move_cache=[],
        move_responses=[
            (i, timestamp_at(i), "jab", 1, 200, move_prefix + suffix)
            for i, suffix in suffixes
        ],
        species_responses=[
            (i, timestamp_at(i), "ember", 200, species_prefix + suffix)
            for i, suffix in suffixes
        ],
    )

    for job, expected in [
        (catalog.move_cache_refresh, (*JAB_ENTRY, True)),
        (catalog.species_allow_lists, ("ember", 2, True, ["jab"], 1)),
        (ingest.stream_move_cache_merge, (*JAB_ENTRY, 2)),
        (ingest.stream_legal_move_updates, (1, 2, "jab")),
    ]:
        assert job(spark.newSession(), data_dir).collect() == [expected]


def test_role_classification_can_rerun_with_same_output_dir(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        creatures=[make_creature(1, "ember", moves="jab")],
        move_responses=[],
    )
    assert (
        moves.role_classification(spark, data_dir, str(tmp_path)).first().role
        == "Balanced"
    )

    write_tables(
        data_dir, move_responses=[(1, timestamp_at(0), "jab", 1, 200, move_body("jab"))]
    )
    rerun_df = moves.role_classification(spark, data_dir, str(tmp_path))

    assert rerun_df.first().role == "Physical Attacker"


def test_refresh_initializes_cache_and_never_updates_existing_slugs(spark, tmp_path):
    initial_responses = [
        (1, timestamp_at(5), "jab", 1, 200, move_body("jab")),
        (2, timestamp_at(5), "gone", 1, 503, None),
    ]
    data_dir = write_tables(tmp_path / "in", move_responses=initial_responses)
    assert catalog.move_cache_refresh(spark, data_dir, str(tmp_path)).collect() == [
        (*JAB_ENTRY, True)
    ]

    late_responses = [
        (3, timestamp_at(0), "jab", 1, 404, None),
        (4, timestamp_at(6), "gone", 2, 404, None),
    ]
    write_tables(data_dir, move_responses=late_responses)
    for _ in range(2):
        cache_df = catalog.move_cache_refresh(spark, data_dir, str(tmp_path))
        assert sorted(cache_df.collect()) == [
            (*NOT_FOUND_ENTRY, True),
            (*JAB_ENTRY, True),
        ]


def test_cache_repair_is_idempotent(spark, odd_dir, tmp_path):
    first_run = catalog.move_cache_repair(spark, odd_dir, str(tmp_path)).collect()
    second_run = catalog.move_cache_repair(spark, odd_dir, str(tmp_path)).collect()

    assert {"inserted", "updated"} <= {row.action for row in first_run}
    assert sorted(second_run) == sorted((*row[:-1], "kept") for row in first_run)


def test_interrupted_write_preserves_previous_cache(spark, odd_dir, tmp_path):
    original_rows = sorted(
        catalog.move_cache_refresh(spark, odd_dir, str(tmp_path)).collect()
    )
    cache_dir = f"{tmp_path}/move_cache"

    with pytest.raises(KeyboardInterrupt):
        with storage.publishing(
            spark, storage.next_revision_path(spark, cache_dir)
        ) as staging_dir:
            spark.range(1).write.parquet(staging_dir)
            raise KeyboardInterrupt

    assert catalog.load_move_cache(spark, odd_dir, cache_dir).count() == len(
        original_rows
    )
    assert (
        sorted(catalog.move_cache_refresh(spark, odd_dir, str(tmp_path)).collect())
        == original_rows
    )


def test_publishing_does_not_overwrite_existing_directory(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    with pytest.raises(FileExistsError):
        with storage.publishing(spark, f"{tmp_path}/table") as staging_dir:
            spark.range(1).write.parquet(staging_dir)
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3


def test_catalog_round_trips_through_cache_files(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(catalog, "ENTRIES_PER_CACHE_FILE", 4)
    imported = catalog.cache_file_import(spark, odd_dir, str(tmp_path)).collect()

    json_texts = [
        path.read_text()
        for path in Path(tmp_path, "imported_catalog_json").glob("*.txt")
    ]
    assert len(json_texts) > 1
    assert sum(len(json.loads(text)) for text in json_texts) == len(imported)
    exported_files = [
        (file_id, timestamp_at(0), text) for file_id, text in enumerate(json_texts)
    ]
    reimported_df = catalog.cache_file_import(
        spark, write_tables(tmp_path / "again", cache_files=exported_files)
    )
    assert sorted(row[:7] for row in reimported_df.collect()) == sorted(
        row[:7] for row in imported
    )


def test_cache_file_with_empty_json_object_is_readable(spark, tmp_path):
    json_texts = [
        "{}",
        "",
        "[]",
        '{"jab": {"exists": true}',
        '{"jab": {"exists": false}}',
    ]
    files = [
        (file_id, timestamp_at(0), text) for file_id, text in enumerate(json_texts)
    ]
    data_dir = write_tables(tmp_path / "in", cache_files=files)

    imported_df = catalog.cache_file_import(spark, data_dir, str(tmp_path))

    assert imported_df.select("slug", "is_found", "file_count").collect() == [
        ("jab", False, 1)
    ]
    unreadable_files = spark.read.parquet(
        f"{tmp_path}/unreadable_cache_files"
    ).collect()
    assert sorted(row.cache_file_id for row in unreadable_files) == [1, 2, 3]


def test_legal_move_filter_preserves_order_and_duplicates_and_normalizes_names(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        creatures=[
            make_creature(1, "Ember", moves="U-Turn, Ember Jab,,Tide Beam ,u-turn"),
            make_creature(2, "Ember", moves=None),
            make_creature(3, "Never fetched", moves="u-turn"),
        ],
        species_responses=[
            (1, timestamp_at(0), " ember", 200, species_body("ember-jab", "u-turn"))
        ],
    )

    assert sorted(
        moves.legal_move_filter(spark, data_dir, str(tmp_path)).collect()
    ) == [
        (1, "u-turn, ember-jab, u-turn", 3, ["", "Tide Beam"]),
        (2, "", 0, []),
        (3, "", 0, ["u-turn"]),
    ]
    columns = spark.read.parquet(f"{data_dir}/creatures.parquet").columns
    assert spark.read.parquet(f"{tmp_path}/filtered_creatures").columns[:24] == columns
