"""DuckDB comparison helpers and a pure-Python reference implementation of the combat rules."""

import math
from datetime import datetime, timezone
from pathlib import Path
from statistics import fmean, pstdev

import duckdb
import pytest

from tests.tables import STATS, read_table


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats with a tolerance."""

    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    def normalize_and_sort(rows):
        rows = [
            {name: normalize_timestamp(value) for name, value in row.items()}
            for row in rows
        ]
        return sorted(
            rows,
            key=lambda row: repr([v for v in row.values() if type(v) is not float]),
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        normalize_and_sort(actual), normalize_and_sort(expected)
    ):
        assert list(actual_row) == list(expected_row)
        assert actual_row == expected_row or actual_row == {
            name: (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if type(value) is float
                else value
            )
            for name, value in expected_row.items()
        }


def assert_matches_sql(result, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert expected, "the input leaves nothing to compare"
    assert_same_rows(result.toArrow().to_pylist(), expected)


def name_of(species: str | None) -> str:
    return "unknown" if species is None else species.strip().lower()


class Roster:
    """In-memory creature lookup with reference implementations of the pairwise combat rules."""

    def __init__(self, data_dir: str):
        self.chart = {
            (entry["attack_type"], entry["defend_type"]): entry["multiplier"]
            for entry in read_table(data_dir, "type_chart")
        }
        self.rows = sorted(
            read_table(data_dir, "creatures"), key=lambda row: row["creature_id"]
        )
        for row in self.rows:
            row.update({stat: row[stat] or 0 for stat in STATS})
            row.update(species=name_of(row["species"]), stat_score=0.0)
        for stat in STATS:
            values = [row[stat] for row in self.rows]
            mean, stddev = fmean(values), pstdev(values) or 1
            for row in self.rows:
                row["stat_score"] += (row[stat] - mean) / stddev / 6
        self.by_id = {row["creature_id"]: row for row in self.rows}
        self.by_name = {row["species"]: row for row in reversed(self.rows)}

    def multiplier(self, p1, p2) -> float:
        type_cols = ("type1", "type2")
        return math.prod(
            self.chart.get((p1[a], p2[d]), 1.0) for a in type_cols for d in type_cols
        )

    def advantage(self, p1, p2) -> float:
        product = self.multiplier(p1, p2)
        return max(-4.0, min(4.0, math.log2(product))) if product > 0 else -4.0

    def differential(self, p1, p2) -> float:
        total = 0.0
        for weight, stat in zip([0.3, 0.4, 0.3, 0.2, 0.2, 0.1], STATS):
            total += weight * (p1[stat] - p2[stat])
        return total

    def vote(self, p1, p2) -> int:
        """Predict a p1 win by type advantage, then stats, then speed. Assumes integer advantages."""
        margins = (
            self.advantage(p1, p2),
            self.differential(p1, p2),
            p1["speed"] - p2["speed"],
        )
        return int(margins > (0, 0, 0))

    def win_rate(self, row, opponents) -> float:
        outcomes = [
            0.6 * self.advantage(row, opponent)
            + 0.4 * (row["stat_score"] - opponent["stat_score"])
            > 0
            for opponent in opponents
            if opponent["species"] != row["species"]
        ]
        return fmean(outcomes) if outcomes else 0.0

    def duel(self, p1, p2) -> bool | None:
        def compute_damage(attacker, defender):
            is_normal = [
                "Normal" in (side["type1"], side["type2"])
                for side in (attacker, defender)
            ]
            effectiveness = (
                self.chart.get(("Normal", defender["type1"]), 1) if is_normal[1] else 1
            )
            return (
                50
                * attacker["attack"]
                / defender["defence"]
                * effectiveness
                * (1 + is_normal[0] / 2)
            )

        if 0 in (p1["defence"], p2["defence"]):
            return None
        first, second = (p1, p2) if p1["speed"] > p2["speed"] else (p2, p1)
        return (
            first is p1
            if compute_damage(first, second) >= second["hp"]
            else compute_damage(p1, p2) > compute_damage(p2, p1)
        )
