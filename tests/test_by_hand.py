"""Tests on six synthetic creatures, with expected results computed by hand rather than in SQL.

Three have 100 in every stat and three have 50, so every z-score and stat score is 1 or -1. All are
at level 50, which makes the level factor of the damage formula 22.
"""

from math import sqrt

import pytest

from skirmish.operators import (
    requests,
)
from tests.tables import (
    TYPE_CHART,
    STATS,
    timestamp_at,
    make_creature,
    species_body,
    write_tables,
)

CREATURES = [
    (1, "ember", "Ash", 100, "Jab, swords-dance, made up"),
    (2, "fern", "Moss", 50, "beam,jab"),
    (3, "brook", "Tide", 50, "beam"),
    (4, "plain", "Normal", 100, None),
    (5, "wisp", "Mist", 50, "lost"),
    (6, " EMBER", "Ash", 100, "jab, beam"),
]
LOGS = {
    "move_responses": [
        (1, timestamp_at(0), "lost", 1, 503, None),
        (2, timestamp_at(1), "lost", 2, 200, "{"),
        (3, timestamp_at(2), "made-up", 1, 404, None),
    ],
    "species_responses": [
        (1, timestamp_at(0), "plain", 500, None),
        (2, timestamp_at(0), "Ember", 200, species_body("jab")),
        (3, timestamp_at(0), "fern", 200, species_body("beam")),
        (4, timestamp_at(0), "brook", 404, None),
    ],
    "match_requests": [
        (1, timestamp_at(0), "ember", "fern"),
        (2, timestamp_at(0), "brook", "Ember"),
        (3, timestamp_at(0), "plain", "wisp"),
        (4, timestamp_at(0), "nobody", "ember"),
    ],
    "damage_requests": [
        (1, timestamp_at(0.0), "ember", "fern", 50, "Ash", True),
        (2, timestamp_at(0.5), "ember", "brook", 50, "Ash", None),
        (3, timestamp_at(1.0), "fern", "ember", 100, None, False),
        (4, timestamp_at(0.2), "ember", "nobody", 50, "Ash", True),
        (5, timestamp_at(1.5), "fern", "ember", None, "Tide", True),
    ],
    # The voting rule correctly predicts all but the second of the five valid battles.
    "battles": [
        (1, timestamp_at(0), 1, 2, True),
        (2, timestamp_at(1), 2, 6, True),
        (3, timestamp_at(2), 3, 1, True),
        (4, timestamp_at(24), 1, 2, True),
        (5, timestamp_at(25), 4, 5, False),
        (6, timestamp_at(26), 1, 1, True),
        (7, timestamp_at(27), 1, 2, None),
        (8, timestamp_at(28), 1, 99, True),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the input tables, duplicating the first row of each log."""
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        creatures=[
            make_creature(
                creature_id,
                species,
                type1=type1,
                moves=moves,
                **dict.fromkeys(STATS, stat_value),
            )
            for creature_id, species, type1, stat_value, moves in CREATURES
        ],
        type_chart=TYPE_CHART,
        move_cache=[
            ("jab", True, "jab", "ash", "physical", 40, 0),
            ("beam", True, "beam", "tide", "special", 60, 0),
            ("swords-dance", True, "swords-dance", "normal", "status", None, 0),
        ],
        **{name: rows + rows[:1] for name, rows in LOGS.items()},
    )


def test_popular_matchup_requires_three_requests_for_same_ordered_pair(spark, tmp_path):
    pairs = [
        ("Ember", "fern"),
        (" ember", "FERN"),
        ("ember", "fern"),
        *[("fern", "ember")] * 2,
    ]
    rows = [
        (i, timestamp_at(0), *pair)
        for i, pair in enumerate(pairs + [("fern", None)] * 3)
    ]
    data_dir = write_tables(tmp_path, match_requests=rows + rows[3:])

    assert requests.approx_popular_matchups(spark, data_dir).collect() == [
        ("ember", "fern", 3)
    ]
