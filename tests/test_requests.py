"""Compare name suggestions with a brute-force search, and sketch estimates with exact values."""

import random
from collections import Counter, defaultdict
from difflib import SequenceMatcher

import pytest

from skirmish.operators import duckdb_sql, requests
from tests.expected import name_of, run_sql
from tests.tables import timestamp_at, read_table


def count_mentions(data_dir, table, name_cols):
    deduplicated = {
        row["request_id"]: row for row in read_table(data_dir, table)
    }.values()
    return Counter(
        name_of(row[col])
        for row in deduplicated
        for col in name_cols
        if row[col] is not None
    )


def find_closest_names(data_dir, names, cutoff):
    known_names = {name_of(row["species"]) for row in read_table(data_dir, "creatures")}
    for name in set(names) - known_names:
        similarity, best_match = max(
            (SequenceMatcher(None, c, name, False).ratio(), c) for c in known_names
        )
        yield (
            (name, best_match, similarity)
            if similarity >= cutoff
            else (name, None, None)
        )


def test_daily_distinct_counts(spark, data_dir):
    pairs_by_day = defaultdict(set)
    for row in read_table(data_dir, "damage_requests"):
        if None not in (row["attacker"], row["defender"]):
            pair = name_of(row["attacker"]), name_of(row["defender"])
            pairs_by_day[row["requested_at"].date()].add(pair)

    daily_counts = sorted(
        requests.approx_daily_distinct_matchups(spark, data_dir).collect()
    )

    assert [row.request_day for row in daily_counts] == sorted(pairs_by_day)
    cumulative_pairs = set()
    for day, *estimates in daily_counts:
        cumulative_pairs |= pairs_by_day[day]
        exact = [
            len({attacker for attacker, _ in pairs_by_day[day]}),
            len(pairs_by_day[day]),
            len(cumulative_pairs),
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_damage_percentiles(spark, data_dir):
    move_types = {
        row["request_id"]: row["move_type"]
        for row in read_table(data_dir, "damage_requests")
    }
    damages_by_type = defaultdict(list)
    for row in run_sql(duckdb_sql.EXPECTED_DAMAGE, data_dir):
        if row["status"] == "ok":
            damages_by_type[move_types[row["request_id"]] or "None"].append(
                row["damage"]
            )

    summary = requests.approx_damage_percentiles(spark, data_dir).collect()

    assert {row.move_type for row in summary} == set(damages_by_type)
    for move_type, count, *percentiles in summary:
        assert count == len(damages_by_type[move_type])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert any(
                damage == estimate and abs(rank - quantile * count) <= 0.005 * count + 1
                for rank, damage in enumerate(
                    sorted(damages_by_type[move_type]), start=1
                )
            )
