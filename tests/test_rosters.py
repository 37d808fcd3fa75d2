import csv
import io
import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from skirmish.__main__ import main
from skirmish.sources import duckdb_sql, rosters
from skirmish.sources.rosters import NULL_MARKERS, ROSTER_HEADERS
from skirmish.streaming.ingest import stream_roster_ingest
from tests.expected import assert_same_rows, name_of, run_sql
from tests.tables import (
    TYPE_CHART,
    STATS,
    timestamp_at,
    make_creature,
    read_table,
    species_body,
    write_tables,
)

HEADER = ",".join(ROSTER_HEADERS)
RECORD = '0,Ember,Ash,,Glow,,,50,64,60,80,50,70,50,90,400,8.5,0.6,Étin,Field,,"Ember Jab, u-turn"'

# Synthetic CSV files, each deliberately malformed.
EDGE_CASE_FILES = [
    f'{HEADER}\n{RECORD}\n\n{RECORD}\n{RECORD},one too many\n3,Short,Tide\n   \n""',
    f"\r\n\r\n{HEADER.replace('Type2,Ab', ' Tyep2 ,Ab')},Notes\r\n"
    f'{RECORD},"say ""hi"",\r\nok"\r\n',
    f'{HEADER}\n7.0,\xa0NÉW ,NA,"null",,,, 45.0 ,12kg,-3,1e3,+4,"1,5", NA,.5,,nan,Infinity,,,,None',
    f"{HEADER}\n7.5,N/A,{'x' * 50_000},5\" tall,\"{'a,' * 20_000}\"",
    ",".join(reversed(ROSTER_HEADERS))
    + ",notes,\nu-turn"
    + "," * 20
    + "néw,9,lower,nameless",
    HEADER.replace("HP", "hp") + f"\n{RECORD}",
    HEADER.replace("Species", " Species") + f"\n{RECORD}",
    'Moves,Species\n"U-turn,u - turn,emberjab,\tu-turn", EMBER\nu-turn,\n,ember',
    HEADER,
    "",
    "Species,Moves,Type2,Tyep2, Moves\nember,u-turn,a,b,c",
    ",".join(["Species", "Moves", *map(str, range(105))])
    + "\nember,u-turn"
    + ",x" * 105,
    "Species,Type1,Attack,Defence\na,Ash,100,50\nb,Moss,50,100\nb,Moss,50,100\nc,,10,0\nd,x,1,1,1",
    "Species,Type1,Attack,Defence,level\nalone,Ash,100,50,?",
]


@pytest.fixture(scope="module")
def odd_files_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd_files")
    for file_id, text in enumerate(EDGE_CASE_FILES):
        file = (file_id, "roster.csv", timestamp_at(-file_id), text.encode("latin-1"))
        write_tables(input_dir, roster_files=[file])
    return write_tables(
        input_dir,
        type_chart=TYPE_CHART,
        creatures=[
            make_creature(2, "ember", hp=1),
            make_creature(1, " Ember", hp=None),
            make_creature(3, "old"),
        ],
        species_responses=[
            (1, timestamp_at(0), "Ember", 200, species_body("ember-jab", "u-turn"))
        ],
    )


@pytest.fixture(params=["odd_files_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parsed_files(data_dir):
    """Yield each roster file with its raw header, normalized header and numbered records."""
    for file in read_table(data_dir, "roster_files"):
        buffer = io.StringIO(file["file_bytes"].decode("latin-1"), newline="")
        raw_header, *records = [row for row in csv.reader(buffer) if row] or [[]]
        header = [name.strip().replace("Tyep2", "Type2") for name in raw_header]
        yield file, raw_header, header, list(enumerate(records, start=1))


def is_number(cell):
    return re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", cell.strip()) is not None


def loaded_records(data_dir, required_headers=ROSTER_HEADERS):
    rows = []
    for file, _, header, records in parsed_files(data_dir):
        for record_no, cells in records:
            if set(required_headers) - set(header) or len(cells) > len(header):
                continue
            non_null_cells = {
                name: cell
                for name, cell in zip(header, cells)
                if cell not in NULL_MARKERS
            }
            row = {"file_id": file["file_id"], "record_no": record_no}
            for name, (column, data_type) in ROSTER_HEADERS.items():
                value = (
                    "50"
                    if name == "level" and name not in header
                    else non_null_cells.get(name)
                )
                if data_type != "string" and value is not None:
                    value = float(value) if is_number(value) else None
                if data_type == "long" and value is not None:
                    value = int(value) if value.is_integer() else None
                if value is None and column in (
                    "creature_level",
                    *STATS,
                    "weight",
                    "height",
                ):
                    value = 0.0
                if value is None and column.startswith(("ability", "egg", "moves")):
                    value = "Unknown"
                row[column] = value
            rows.append(
                row
                | {"species": name_of(row["species"]), "type2": row["type2"] or "None"}
            )
    return rows


def test_header_check(spark, data_dir):
    expected = [
        {
            "file_id": file["file_id"],
            "header_count": len(header),
            "had_typo": "Tyep2" in map(str.strip, raw_header),
            "missing_headers": [name for name in ROSTER_HEADERS if name not in header],
            "extra_headers": [name for name in header if name not in ROSTER_HEADERS],
            "is_accepted": set(ROSTER_HEADERS) <= set(header),
        }
        for file, raw_header, header, _ in parsed_files(data_dir)
    ]
    assert_same_rows(
        rosters.roster_header_check(spark, data_dir).toArrow().to_pylist(), expected
    )


def test_ingest_matches_csv_module(spark, data_dir):
    ingested_df = rosters.roster_csv_ingest(spark, data_dir)
    assert_same_rows(ingested_df.toArrow().to_pylist(), loaded_records(data_dir))


def test_ingest_reports_rejected_files_and_quarantined_records(
    spark, odd_files_dir, tmp_path
):
    rosters.roster_csv_ingest(spark, odd_files_dir, str(tmp_path))

    rejected = spark.read.parquet(f"{tmp_path}/rejected_files").collect()
    missing_header_counts = {5: 1, 7: 20, 9: 22, 10: 19, 11: 20, 12: 18, 13: 17}
    assert {
        row.file_id: len(row.missing_headers) for row in rejected
    } == missing_header_counts
    quarantined = spark.read.parquet(f"{tmp_path}/quarantined_records").collect()
    assert quarantined == [(0, 3, f"{RECORD},one too many")]


def test_chunked_read_of_large_roster_matches_whole_file_read(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(rosters, "LINES_PER_PIECE", 2)
    rng = random.Random(0)
    moves = [
        '"a\nb"',
        '"a\r\n\n""b""\n,"',
        '"\n"',
        '5" tall',
        '""',
        '"x\n1,y,""\n"',
        "a,too many",
    ]
    lines = [
        RECORD.replace("0,Ember,Ash", f"{i}, Nö {i},NA")
        .replace("Glow", rng.choice(["Glow", '"Gl\now"', 'Gl"ow']))
        .replace(
            '"Ember Jab, u-turn"', rng.choice(moves) + rng.choice(["", "", "\n\n"])
        )
        for i in range(500)
    ]
    content = "\r\n".join(
        ["\n" * 9, HEADER.replace("Type2,Ab", " Tyep2,Ab"), *lines, "7,short"]
    )
    Path(tmp_path, "large.csv").write_bytes(content.encode("latin-1"))
    write_tables(
        tmp_path,
        roster_files=[(1, "large.csv", timestamp_at(0), content.encode("latin-1"))],
    )
    settings({"spark.sql.files.maxPartitionBytes": "5000"})

    loaded = rosters.load_large_roster(spark, f"{tmp_path}/large.csv").collect()

    records = [list(record.values()) for record in loaded_records(tmp_path)]
    assert 400 < len(records) < 500, "the records with a cell too many are left out"
    assert sorted(loaded) == [
        (i, 1, *record[2:]) for i, record in enumerate(records, start=1)
    ]
    assert sorted(
        rosters.roster_creature_table(spark, str(tmp_path)).collect()
    ) == sorted(loaded)


def test_bad_cells(spark, data_dir):
    numeric_headers = [
        name for name, (_, data_type) in ROSTER_HEADERS.items() if data_type != "string"
    ]
    expected = []
    for file, _, header, records in parsed_files(data_dir):
        for record_no, cells in records if set(ROSTER_HEADERS) <= set(header) else []:
            record_key = (file["file_id"], record_no)
            if len(cells) > len(header):
                expected.append((*record_key, "", "too_many_cells", None))
                continue
            if len(cells) < len(header):
                expected.append((*record_key, "", "too_few_cells", None))
            expected += [
                (*record_key, name, "not_a_number", cell)
                for name, cell in zip(header, cells)
                if name in numeric_headers
                and cell not in NULL_MARKERS
                and not is_number(cell)
            ]
    assert sorted(rosters.roster_bad_cells(spark, data_dir).collect()) == sorted(
        expected
    )


def test_move_filter(spark, data_dir):
    allow_lists = run_sql(duckdb_sql.SPECIES_ALLOW_LISTS, data_dir)
    allowed_by_species = {row["species"]: row["allowed_moves"] for row in allow_lists}
    expected = []
    for file, header, _, records in parsed_files(data_dir):
        for record_no, cells in records:
            if {"Species", "Moves"} <= set(header) and len(cells) <= len(header):
                non_null_cells = {
                    name: cell
                    for name, cell in zip(header, cells)
                    if cell not in NULL_MARKERS
                }
                species = non_null_cells.get("Species")
                moves = non_null_cells.get("Moves")
                allowed_moves = allowed_by_species.get(species and name_of(species), [])
                move_tokens = re.sub(" ", "", moves.lower()).split(",") if moves else []
                filtered_moves = ", ".join(
                    filter(allowed_moves.__contains__, move_tokens)
                )
                expected.append(
                    (file["file_id"], record_no, species, moves, filtered_moves)
                )
    assert sorted(rosters.roster_csv_move_filter(spark, data_dir).collect()) == sorted(
        expected
    )


def written_records(output_dir):
    """Yield (header, cells) for each record in the move filter's output files."""
    for part_file in Path(output_dir, "filtered_rosters").glob("*/*/part-*"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        yield from [(header, cells) for cells in records]


def test_move_filter_preserves_all_input_columns(spark, odd_files_dir, tmp_path):
    result_df = rosters.roster_csv_move_filter(spark, odd_files_dir, str(tmp_path))

    moves_by_record = {row[:2]: row.filtered_moves for row in result_df.collect()}
    expected = [
        (
            ["file_id", "record_no", *header, "filtered_moves"],
            [
                *map(str, key),
                *cells,
                *[""] * (len(header) - len(cells)),
                moves_by_record[key],
            ],
        )
        for file, header, _, records in parsed_files(odd_files_dir)
        for record_no, cells in records
        if (key := (file["file_id"], record_no)) in moves_by_record
    ]
    assert {1, 4, 10, 11} <= {file_id for file_id, _ in moves_by_record}
    assert sorted(written_records(tmp_path)) == sorted(expected)
    skipped = spark.read.parquet(f"{tmp_path}/skipped_files").collect()
    assert sorted(row.file_id for row in skipped) == [6, 9, 12, 13]


def test_move_filter_cli(spark, odd_files_dir, tmp_path):
    content = 'Species,Moves\nEmber,"U-Turn,\nsplash"\nNöne,u-turn\n'
    Path(tmp_path, "in.csv").write_text(content, encoding="latin-1")

    main(["filter-moves", f"{tmp_path}/in.csv", odd_files_dir, f"{tmp_path}/out"])

    assert [cells for _, cells in written_records(tmp_path / "out")] == [
        ["1", "1", "Ember", "U-Turn,\nsplash", "u-turn"],
        ["1", "2", "Nöne", "u-turn", ""],
    ]


def test_damage_ranking_matches_brute_force(spark, data_dir, monkeypatch):
    monkeypatch.setattr(rosters, "ATTACKERS_PER_GROUP", 2)
    entries = map(dict.values, read_table(data_dir, "type_chart"))
    chart = {
        (attack_type, defend_type): multiplier
        for attack_type, defend_type, multiplier in entries
    }

    def compute_damage(attacker, defender):
        multipliers = [
            chart.get((attacker["type1"], defender[col]), 1)
            for col in ("type1", "type2")
        ]
        scaled_attack = (
            (2 * attacker["creature_level"] / 5 + 2)
            * attacker["attack"]
            * attacker["attack"]
        )
        base_damage = scaled_attack / defender["defence"] / 50 + 2
        same_type_bonus = 1 if attacker["type1"] is None else 1.5
        return max(
            1, round(base_damage * (same_type_bonus * math.prod(multipliers) * 0.925))
        )

    records = loaded_records(data_dir, ["Species", "Type1", "Attack", "Defence"])
    expected = []
    for file_id in {record["file_id"] for record in records}:
        roster, scores = [
            record for record in records if record["file_id"] == file_id
        ], []
        for attacker in roster:
            damages = [
                compute_damage(attacker, defender)
                for defender in roster
                if defender is not attacker and defender["defence"]
            ]
            mean = sum(damages) / len(damages) if damages else None
            scores.append(
                (
                    attacker["record_no"],
                    attacker["species"],
                    attacker["creature_level"],
                    len(damages),
                    mean,
                )
            )
        scores.sort(key=lambda row: -(row[-1] or 0))
        expected += [(file_id, *row, rank) for rank, row in enumerate(scores, start=1)]

    assert sorted(rosters.roster_damage_ranking(spark, data_dir).collect()) == sorted(
        expected
    )


def test_species_merge_keeps_first_record_and_is_idempotent(spark, data_dir, tmp_path):
    sent_at = {
        file["file_id"]: file["sent_at"]
        for file in read_table(data_dir, "roster_files")
    }
    incoming = sorted(
        loaded_records(data_dir), key=lambda r: (sent_at[r["file_id"]], r["file_id"])
    )
    counts = Counter(row["species"] for row in incoming)
    expected = {}
    for row in (
        sorted(read_table(data_dir, "creatures"), key=lambda r: r["creature_id"])
        + incoming
    ):
        name = name_of(row["species"])
        attributes = [
            row["type1"],
            row["type2"] or "None",
            *[row[stat] or 0 for stat in STATS],
        ]
        expected.setdefault(name, (name, row.get("file_id"), *attributes, counts[name]))

    for _ in range(2):
        merged_df = rosters.species_table_merge(spark, data_dir, str(tmp_path))
        assert sorted(merged_df.collect()) == sorted(expected.values())


def test_streaming_ingest_matches_batch_and_returns_file_audit_log(
    spark, data_dir, tmp_path
):
    files = read_table(data_dir, "roster_files")
    for new_files in (files[1::2], files[::2]):
        input_dir = write_tables(tmp_path / "in", roster_files=new_files)
        audit_df = stream_roster_ingest(spark, input_dir, f"{tmp_path}/out")

    expected_records = loaded_records(data_dir)
    ingested_df = spark.read.parquet(f"{tmp_path}/out/arrived_records").drop("batch_id")
    assert_same_rows(ingested_df.toArrow().to_pylist(), expected_records)
    expected_audit = []
    for file, _, header, records in parsed_files(data_dir):
        is_accepted = set(ROSTER_HEADERS) <= set(header)
        names = [
            row["species"]
            for row in expected_records
            if row["file_id"] == file["file_id"]
        ]
        dropped_count = len(records) - len(names) if is_accepted else 0
        expected_audit.append(
            (file["file_id"], is_accepted, len(names), dropped_count, len(set(names)))
        )
    assert sorted(audit_df.collect()) == sorted(expected_audit)
