from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from skirmish.llm import quality
from skirmish.llm.corpus import labelled_sample
from tests.expected import assert_matches_sql
from tests.llm.corpora import (
    make_documents_df,
    to_multiset,
    edge_case_documents,
    text_of,
)

UNTRAINED_MODEL = quality.boost_trees(
    np.zeros((0, len(quality.FEATURES))),
    np.zeros(0),
    np.zeros(len(quality.FEATURES), dtype=int),
)


def test_base_rules_match_reference_sql(spark, corpus_dir):
    verdicts_df = quality.quality_verdicts(spark, corpus_dir).cache()

    assert_matches_sql(
        verdicts_df.drop("kept", "quality_score"), quality.BASE_RULES_SQL, corpus_dir
    )
    assert verdicts_df.filter(F.col("kept") & F.col("base_failed")).isEmpty()


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{i}" for i in range(60)]
    rows = [
        (1, text_of(unique_words[:50])),
        (2, text_of(unique_words[:49])),
        (3, text_of(unique_words[:45], unique_words[:15])),
        (4, text_of(unique_words[:44], unique_words[:15])),
        (5, "a b c\n\na b c\na b c \n$5 <b>"),
    ]

    scored_df = quality.score_quality(make_documents_df(spark, rows), UNTRAINED_MODEL)

    assert sorted(
        scored_df.select("doc_id", *quality.BASE_STATISTICS, "kept").collect()
    ) == [
        (1, 50, 140, 0, 0, 0, True),
        (2, 49, 137, 0, 0, 0, False),
        (3, 60, 160, 0, 0, 30, True),
        (4, 59, 157, 0, 0, 30, False),
        (5, 11, 14, 3, 1, 9, False),
    ]


def test_other_columns_pass_through(spark):
    docs_df = make_documents_df(spark, edge_case_documents())

    scored_df = quality.score_quality(docs_df, UNTRAINED_MODEL)

    passthrough_cols = [
        name for name in docs_df.columns if name not in ("kept", "n_words")
    ]
    assert len(set(scored_df.columns)) == len(scored_df.columns)
    assert to_multiset(scored_df.select(passthrough_cols).collect()) == to_multiset(
        docs_df.select(passthrough_cols).collect()
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert quality.quality_verdicts(spark, empty_corpus_dir).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    is_held_out = F.col("doc_id") % 3 == 0

    model = quality.fit_quality_model(docs_df, labels_df.filter(~is_held_out))

    scored_df = quality.score_quality(docs_df, model).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    rows = scored_df.filter(~F.col("base_failed")).collect()
    assert sum(row.quality == 0 for row in rows) >= 5
    assert fmean(row.kept == row.quality for row in rows) >= 0.97


def test_sample_respects_max_rows_with_duplicate_ids(spark):
    docs_df = make_documents_df(spark, [(i % 10, f"text {i}") for i in range(100)])
    labels_df = docs_df.select("doc_id", F.lit(1).alias("quality"))

    assert labelled_sample(docs_df, labels_df, "quality", max_rows=4).count() == 4


@pytest.fixture(scope="module")
def wavy_data():
    """Generate non-monotonic data: oscillating trends in two features and a peak in the third."""
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    trend = 4 * (features[:, 0] - features[:, 1]) + 2 * np.sin(
        15 * features[:, :2]
    ).sum(axis=1)
    peak = 3 - 12 * np.abs(features[:, 2] - 0.5)
    return features, (rng.logistic(size=3000) < trend + peak).astype(int)


@pytest.mark.parametrize("directions", [(1, -1, 0), (0, 0, 0)])
def test_monotonic_constraints_hold_on_non_monotonic_data(wavy_data, directions):
    features, labels = wavy_data

    model = quality.boost_trees(features, labels, np.array(directions), trees=30)

    assert np.mean((model.probabilities(features) > 0.5) == labels) > 0.75
    for feature, direction in enumerate(directions):
        sweep = np.repeat(features[:40], 100, axis=0)
        sweep[:, feature] = np.tile(np.linspace(-0.1, 1.1, 100), 40)
        deltas = np.diff(model.probabilities(sweep).reshape(40, 100))
        assert (deltas.min() < -1e-12, deltas.max() > 1e-12) == (
            direction <= 0,
            direction >= 0,
        )


def test_vectorized_scoring_matches_tree_traversal(wavy_data):
    features, labels = wavy_data
    model = quality.boost_trees(features, labels, np.array([1, -1, 0]), trees=10)

    def get_leaf_value(node, row):
        while model.left[node] != node:
            goes_left = row[model.feature[node]] <= model.threshold[node]
            node = model.left[node] if goes_left else model.right[node]
        return model.value[node]

    margins = [
        sum(get_leaf_value(root, row) for root in model.roots) for row in features[:50]
    ]
    expected = 1 / (1 + np.exp(-model.prior - np.array(margins)))
    assert model.probabilities(features[:50]) == pytest.approx(expected)
