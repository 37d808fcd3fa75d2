"""Tests on seven synthetic creatures, one per role, with expected values from the formulas."""

import pytest

from skirmish.operators import cleaning, moves, requests
from skirmish.plans.csv_import import DEFAULT_TYPE_CHART
from tests.tables import STATS, timestamp_at, make_creature, write_tables

CREATURES = [
    ("ember", "Fire", None, 50, (60, 80, 50, 70, 50, 90), "Flame Hit, swords-dance"),
    ("brook", "Water", None, 50, (80, 60, 80, 80, 80, 50), "aqua-beam,calm mind"),
    (
        "fern",
        "Grass",
        "Poison",
        50,
        (70, 60, 60, 90, 70, 50),
        "toxic-spikes, aqua-beam, aqua-beam",
    ),
    ("wisp", "Ghost", None, None, (40, 40, 40, 100, 60, 100), None),
    ("plain", "Normal", None, 50, (50, 100, 50, 30, 50, 70), "u-turn, made up"),
    ("crag", "Rock", "Normal", 50, (90, 90, 100, 30, 40, 20), "volt-switch"),
    ("gale", "Ice", "Flying", 50, (60, 50, 60, 90, 90, 90), "aqua-beam"),
]

MOVES = [
    ("flame-hit", "fire", "physical", 80),
    ("aqua-beam", "water", "special", 90),
    ("u-turn", "bug", "physical", 70),
    ("swords-dance", "normal", "status", None),
    ("calm-mind", "psychic", "status", None),
    ("toxic-spikes", "poison", "status", None),
    ("volt-switch", "electric", "status", None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    matches = [
        ("ember", "fern"),
        ("ember", "brook"),
        ("plain", "wisp"),
        (" CRAG", "Gale"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        creatures=[
            make_creature(
                creature_id,
                name,
                type1=type1,
                type2=type2,
                creature_level=level,
                moves=move_names,
            )
            | dict(zip(STATS, stats))
            for creature_id, (
                name,
                type1,
                type2,
                level,
                stats,
                move_names,
            ) in enumerate(CREATURES)
        ],
        type_chart=[
            (attack_type, defend_type, multiplier)
            for attack_type, targets in DEFAULT_TYPE_CHART.items()
            for multiplier, defend_types in targets.items()
            for defend_type in defend_types.split()
        ],
        move_cache=[(slug, True, slug, *attributes, 0) for slug, *attributes in MOVES],
        move_responses=[],
        match_requests=[
            (request_id, timestamp_at(0), *names)
            for request_id, names in enumerate(matches)
        ],
        damage_requests=[
            (1, timestamp_at(0), "ember", "fern", 80, "Fire", True),
            (2, timestamp_at(0), "plain", "wisp", 50, "Normal", None),
            (3, timestamp_at(0), "wisp", "ember", 90, "Water", False),
        ],
    )


def test_classifies_roles_and_writes_reports(spark, data_dir, tmp_path, caplog):
    with caplog.at_level("INFO", "skirmish"):
        roles_df = moves.role_classification(spark, data_dir, str(tmp_path))

    assert [row.role for row in sorted(roles_df.collect())] == [
        "Physical Setup Sweeper",
        "Special Setup Sweeper",
        "Hazard Setter",
        "Balanced",
        "Physical Attacker",
        "Pivot",
        "Special Attacker",
    ]
    assert "7 valid and 2 invalid" in caplog.text
    report = spark.read.parquet(f"{tmp_path}/move_verification/000001").collect()
    assert {row.move_name for row in report if not row.is_found} == {
        "made up",
        "Unknown",
    }
    assert spark.read.parquet(f"{tmp_path}/move_cache/000001").count() == 7


def test_damage_is_at_least_one_and_null_level_defaults_to_zero(spark, data_dir):
    scored_rows = sorted(requests.expected_damage(spark, data_dir).collect())
    assert [row.damage for row in scored_rows] == [136, 1, 17]


def test_match_features(spark, data_dir):
    matches = sorted(requests.match_features(spark, data_dir).collect())

    assert [row.multiplier for row in matches] == [2, 0.5, 0, 4]
    assert [row.type_advantage for row in matches] == [1, -1, -4, 2]
    assert [row.stat_differential for row in matches] == pytest.approx([-2, -11, 11, 8])
    assert [row.outcome for row in matches] == [1, 0, 0, 1]


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_df = cleaning.creature_cleaning(spark, odd_dir)
    assert sorted(cleaning.clean_creatures(cleaned_df).collect()) == sorted(
        cleaned_df.collect()
    )


def test_cleaning_raises_on_missing_column(spark, data_dir):
    creatures_df = spark.read.parquet(f"{data_dir}/creatures.parquet")
    with pytest.raises(ValueError, match="seed_type"):
        cleaning.clean_creatures(creatures_df.drop("seed_type"))


def test_missing_level_column_defaults_to_50(spark, data_dir, tmp_path):
    creatures_df = spark.read.parquet(f"{data_dir}/creatures.parquet")
    creatures_df.drop("creature_level").write.parquet(f"{tmp_path}/creatures.parquet")
    damage_request = (3, timestamp_at(0), "wisp", "ember", 90, "Water", False)
    write_tables(
        tmp_path, damage_requests=[damage_request], type_chart=[("Water", "Fire", 2.0)]
    )

    # (22 x 90 x 100 / 50 / 50 + 2) x 2 x 0.925 is 150.22.
    assert requests.expected_damage(spark, str(tmp_path)).first().damage == 150
