"""Compare each batch job that can be expressed in SQL with its DuckDB reference query."""

import pytest
from skirmish.operators import (
    move_advice,
)
from skirmish.operators import duckdb_sql as sql
from skirmish.streaming.duckdb_sql import DAMAGE_SCORING
from skirmish.streaming.requests import stream_damage_scoring
from tests.expected import assert_matches_sql


def test_large_league_is_scored_in_groups(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(move_advice, "ATTACKS_PER_GROUP", 2)
    assert_matches_sql(
        move_advice.best_learnable_moves(spark, odd_dir),
        sql.BEST_LEARNABLE_MOVES,
        odd_dir,
    )
