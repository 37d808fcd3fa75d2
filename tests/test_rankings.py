"""Brute-force checks of row numbering, sampled and iterative rankings, ratings and duel counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skirmish.functions.combat import TypeChart
from skirmish.operators import duckdb_sql, round_robin
from skirmish.operators.ordering import number_rows, with_running_totals
from tests.expected import Roster, run_sql
from tests.tables import (
    TYPE_CHART,
    timestamp_at,
    make_creature,
    read_table,
    write_tables,
)


def test_rows_are_numbered_across_partitions(spark, spread_out):
    numbered_df, row_count = number_rows(
        spark.range(1000), F.col("id") % 3, F.desc("id")
    )

    expected_ids = sorted(range(1000), key=lambda row_id: (row_id % 3, -row_id))
    assert row_count == 1000
    assert dict(numbered_df.select("position", "id").collect()) == dict(
        enumerate(expected_ids)
    )


def test_running_totals_split_hot_key_across_partitions(spark, spread_out):
    skewed_df = spark.range(900).withColumn(
        "key", F.when(F.col("id") < 600, -1).otherwise(F.col("id"))
    )

    totals_df = with_running_totals(
        skewed_df, ["key"], ["id"], rows=F.lit(1), ids=F.col("id")
    )

    rows = totals_df.orderBy("id").collect()
    assert [row.ids_so_far for row in rows] == [
        *accumulate(range(600)),
        *range(600, 900),
    ]
    assert [row.rows_total for row in rows] == [600] * 600 + [1] * 300
    rows_with_partition_id = totals_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == -1}) > 1


def dense_newton_strengths(wins):
    """Fit Bradley-Terry strengths to a win matrix using damped Newton steps.

    Each step changes the rating difference between any two opponents by at most 1.
    """
    games = wins + wins.T
    ratings = np.zeros(len(wins))
    while True:
        win_probs = 1 / (1 + np.exp(ratings - ratings[:, None]))
        prior_probs = 1 / (1 + np.exp(-ratings))
        gradient = (
            (games * win_probs).sum(axis=1) + 2 * prior_probs - wins.sum(axis=1) - 1
        )
        weights = games * win_probs * win_probs.T
        step = np.linalg.solve(
            np.diag(weights.sum(axis=1) + 2 * prior_probs * (1 - prior_probs))
            - weights,
            gradient,
        )
        ratings -= step / max(1, np.abs(step - step[:, None])[games > 0].max())
        if np.abs(step).max() < 1e-8:
            return np.exp(ratings)


@pytest.mark.parametrize("slab_size", [61, round_robin.BLOCK_SIZE])
def test_duel_counts_handle_ties_rounding_zeros_and_negatives(
    spark, tmp_path, slab_size
):
    rng = random.Random(slab_size)
    stat_values = [0, -14, 7, 14, 21, 22, 33, 42, 63, 66]
    types = ["Normal", "Normal", "Mist", "Moss", "Odd", "Inverse", None]
    creatures = [
        make_creature(
            creature_id,
            f"species {creature_id}",
            league_id=rng.choice([1, 1, 1, 2, creature_id + 10]),
            type1=rng.choice(types),
            type2=rng.choice(types),
            hp=rng.choice([0, -50, 25, 50, 65, 75, 100, 150]),
            attack=rng.choice(stat_values),
            defence=rng.choice(stat_values),
            speed=rng.choice([10, 20, 30]),
        )
        for creature_id in range(400)
    ]
    chart = [*TYPE_CHART, ("Normal", "Odd", 1.3), ("Normal", "Inverse", -1.0)]
    roster = Roster(write_tables(tmp_path, creatures=creatures, type_chart=chart))

    standings = round_robin.compute_round_robin_standings(
        spark.read.parquet(f"{tmp_path}/creatures.parquet").withColumnRenamed(
            "league_id", "pool"
        ),
        TypeChart(spark.read.parquet(f"{tmp_path}/type_chart.parquet")),
        slab_size,
    ).collect()

    expected = defaultdict(Counter)
    for p1, p2 in combinations(roster.rows, 2):
        if p1["league_id"] == p2["league_id"]:
            p1_wins = roster.duel(p1, p2)
            expected[p1["creature_id"]][p1_wins] += 1
            expected[p2["creature_id"]][None if p1_wins is None else not p1_wins] += 1
    assert len(standings) == len(creatures)
    for row in standings:
        counts = expected[row.creature_id]
        assert (row.wins, row.losses, row.undecided) == (
            counts[True],
            counts[False],
            counts[None],
        )


def test_sampled_win_rates_are_within_tolerance(spark, medium_dir, odd_dir):
    for data_dir, sample_size, tolerance in [
        (odd_dir, 2500, 1e-12),
        (medium_dir, 1000, 0.05),
    ]:
        estimates = round_robin.approx_duel_win_rates(
            spark, data_dir, sample_size
        ).collect()

        expected = {
            row["species"]: row["wins"] / (row["wins"] + row["losses"])
            for row in run_sql(duckdb_sql.GLOBAL_DUEL_STANDINGS, data_dir)
            if row["wins"] + row["losses"]
        }
        win_rates = {row.species: row.win_rate for row in estimates}
        assert win_rates == pytest.approx(expected, abs=tolerance)
