"""Test random sampling for sample size, bias and determinism given the same seed and rows."""

import math
from collections import Counter
from statistics import fmean

import pytest

from skirmish.operators import duckdb_sql, evaluation
from tests.expected import run_sql


def test_stratified_battle_split(spark, data_dir):
    rows = sorted(evaluation.stratified_battle_split(spark, data_dir).collect())

    valid_battles = run_sql(duckdb_sql.BALANCED_CLASS_WEIGHTS, data_dir)
    assert [row[:2] for row in rows] == sorted(
        (row["battle_id"], row["outcome"]) for row in valid_battles
    )
    assert sum(row.split == "test" for row in rows) == math.ceil(len(rows) / 5)
    first_half_test_fraction = fmean(
        row.split == "test" for row in rows[: len(rows) // 2]
    )
    assert first_half_test_fraction == pytest.approx(
        0.2, abs=2.5 / math.sqrt(len(rows))
    )


@pytest.mark.parametrize(
    ("losses", "wins", "expected"),
    [
        (2, 2, [1, 0]),
        (2, 3, [0, 1]),
        (2, 6, [1, 1]),
        (0, 6, [0, 2]),
        (31, 9, [6, 2]),
        (1, 0, [1, 0]),
    ],
)
def test_stratified_split_allocates_test_rows_by_largest_remainder(
    spark, losses, wins, expected
):
    labelled_df = spark.createDataFrame(
        enumerate([0] * losses + [1] * wins), "id long, outcome int"
    )

    rows = evaluation.split_stratified(labelled_df, "id", seed=1).collect()

    test_counts = Counter(row.outcome for row in rows if row.split == "test")
    assert [test_counts[0], test_counts[1]] == expected
