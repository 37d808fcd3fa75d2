"""Quality filtering: length and repetition rules, then gradient-boosted trees on text statistics.

The model is trained on a bounded sample of labelled documents. Features that only indicate low
quality have monotonic constraints, so more symbols or more repetition never increase a score, even
with noisy labels. Scoring is a single pass over the documents with no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from skirmish.llm.corpus import (
    labelled_sample,
    mix64,
    split_batches,
    split_words,
    window_hashes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint). The
# constraint is -1 for a non-increasing score, 1 for non-decreasing, and 0 for unconstrained.
FEATURES = [
    ("word_chars", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_capital_words", "n_words", -1),
    ("n_letterless_words", "n_words", -1),
    ("n_short_words", "n_words", 1),
    ("n_exclamations", "n_words", -1),
    ("n_full_stops", "n_words", 0),
    ("n_words", "n_lines", 0),
]

BASE_RULES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), positions AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word, lead(word) OVER following_words AS second_word,
           lead(word, 2) OVER following_words AS third_word
    FROM positions WINDOW following_words AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE third_word IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, word, second_word, third_word) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n_covered
    FROM repeated, range(3) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the rules and features. Null texts get all zeros."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary)
    has_letter = pc.match_substring_regex(vocabulary, r"\pL")
    vocabulary_stats = {
        "word_chars": lengths,
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]"),
        "n_capital_words": pc.utf8_is_upper(vocabulary),
        "n_letterless_words": pc.invert(has_letter),
        "n_short_words": pc.and_(has_letter, pc.less_equal(lengths, 3)),
        "n_exclamations": pc.count_substring(vocabulary, "!"),
        "n_full_stops": pc.ends_with(vocabulary, "."),
    }
    stats = {
        name: words.sums(values.to_numpy(zero_copy_only=False)[words.ids])
        for name, values in vocabulary_stats.items()
    }
    stats["n_words"] = words.sizes()

    # Include the row index in the hash so that words and windows only match within the same text.
    keys = mix64((words.rows() << 32 | words.ids).astype(np.uint64))
    starts = words.window_starts(REPEAT_WINDOW)
    windows = pd.Index(window_hashes(keys, REPEAT_WINDOW)[starts])
    is_repeated = np.zeros(len(keys), dtype=bool)
    is_repeated[
        starts[windows.duplicated(keep=False), None] + np.arange(REPEAT_WINDOW)
    ] = True
    stats["n_repeat_words"] = words.sums(is_repeated)
    stats["n_doubled_words"] = words.sums(
        np.concatenate([[False], keys[1:] == keys[:-1]])
    )

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.fill_null("").cast(pa.binary()).to_pylist()
    ]
    stats["n_lines"] = np.array([len(lines) for lines in lines_per_text])
    stats["n_dup_lines"] = np.array(
        [len(lines) - len(set(lines)) for lines in lines_per_text]
    )
    return stats


def _build_features(stats: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        stats[numer] / np.maximum(stats[denom], 1) for numer, denom, _ in FEATURES
    ]
    return np.column_stack(ratios)


class BoostedTrees(NamedTuple):
    """A tree ensemble stored as flat node arrays. A leaf's child indices point to itself."""

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return 1 / (1 + np.exp(-self.prior - self.value[nodes].sum(axis=1)))


def boost_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    n_bins: int = 128,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Train a tree ensemble with logistic loss, using Newton boosting on quantile bins.

    A split on a constrained feature must order its child values according to
    ``monotone_constraints``. The midpoint of those values then bounds all descendant leaves, which
    makes the whole tree monotonic. With no training rows, the model always predicts 0.5.
    """
    n_rows, n_cols = features.shape
    quantiles = np.linspace(0, 1, n_bins + 1)[1:]
    edges = (
        np.quantile(features, quantiles, axis=0).T
        if n_rows
        else np.zeros((n_cols, n_bins))
    )
    binned = np.column_stack(
        [np.searchsorted(edges[k], features[:, k]) for k in range(n_cols)]
    )
    flat_bins = binned + n_bins * np.arange(n_cols)
    prior = float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    margins = np.full(n_rows, prior)
    nodes = []

    def find_best_split(
        rows: np.ndarray, grad_hess: np.ndarray, low: float, high: float
    ):
        """Return the feature, last left bin and value midpoint of the best valid split, or None."""
        histograms = [
            np.bincount(
                flat_bins[rows].ravel(),
                np.repeat(weights[rows], n_cols),
                n_cols * n_bins,
            )
            for weights in grad_hess
        ]
        left = np.reshape(histograms, (2, n_cols, n_bins)).cumsum(axis=2)
        total = np.broadcast_to(left[:, :, -1:], left.shape)
        gradient, hessian = np.stack([left, total - left, total], axis=1)
        value = np.clip(-gradient / (hessian + l2_penalty), low, high)
        loss = gradient * value + (hessian + l2_penalty) * value**2 / 2
        is_monotonic = monotone_constraints[:, None] * (value[1] - value[0]) >= 0
        is_valid = is_monotonic & (hessian.min(axis=0) >= l2_penalty)
        gain = np.where(is_valid, loss[2] - loss[0] - loss[1], 0)
        feature, bin_idx = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (feature, bin_idx, value[:2, feature, bin_idx].mean())
            if gain.max() > 1e-6
            else None
        )

    def grow_tree(
        rows: np.ndarray, grad_hess: np.ndarray, depth: int, low: float, high: float
    ) -> int:
        node = len(nodes)
        gradient, hessian = grad_hess[:, rows].sum(axis=1)
        leaf_value = learning_rate * np.clip(
            -gradient / (hessian + l2_penalty), low, high
        )
        nodes.append((0, 0.0, node, node, leaf_value))
        split = (
            find_best_split(rows, grad_hess, low, high) if depth < max_depth else None
        )
        if split is None:
            margins[rows] += leaf_value
            return node

        feature, bin_idx, midpoint = split
        left_mask = binned[rows, feature] <= bin_idx
        left_bounds, right_bounds = {
            1: [(low, midpoint), (midpoint, high)],
            0: [(low, high), (low, high)],
            -1: [(midpoint, high), (low, midpoint)],
        }[monotone_constraints[feature]]
        left = grow_tree(rows[left_mask], grad_hess, depth + 1, *left_bounds)
        right = grow_tree(rows[~left_mask], grad_hess, depth + 1, *right_bounds)
        values = features[rows, feature]
        threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
        nodes[node] = (feature, threshold, left, right, 0.0)
        return node

    roots = []
    for _ in range(trees):
        probabilities = 1 / (1 + np.exp(-margins))
        grad_hess = np.stack(
            [probabilities - labels, probabilities * (1 - probabilities)]
        )
        roots.append(grow_tree(np.arange(n_rows), grad_hess, 0, -np.inf, np.inf))
    return BoostedTrees(prior, max_depth, np.array(roots), *map(np.array, zip(*nodes)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> BoostedTrees:
    """Train a model to predict ``labels.quality`` (1 is good) on at most ``max_rows`` documents."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            yield pa.array(_build_features(text_statistics(texts)).tolist())

    sample = (
        labelled_sample(docs, labels, "quality", max_rows)
        .select("doc_id", "label", extract_features("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    monotone_constraints = np.array([constraint for _, _, constraint in FEATURES])
    return boost_trees(features, sample["label"].to_numpy(), monotone_constraints)


def score_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add the ``BASE_STATISTICS``, ``base_failed``, ``kept`` and ``quality_score`` columns.

    A document fails the base rules if it has fewer than 50 words, or if more than half of its words
    are in trigrams repeated within it. ``kept`` is true if it passes the rules and scores at least
    ``min_score``. Null and empty texts have no words and fail; long texts are not truncated. Rows
    are scored independently, including duplicates. Other columns are preserved unless their names
    collide with an output column. Empty input returns no rows.
    """
    stat_fields = [StructField(name, LongType()) for name in BASE_STATISTICS]

    @F.arrow_udf(StructType([*stat_fields, StructField("quality_score", DoubleType())]))
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [*BASE_STATISTICS, "quality_score"]
        for texts in split_batches(batches):
            stats = text_statistics(texts)
            stats["quality_score"] = model.probabilities(_build_features(stats))
            yield pa.StructArray.from_arrays([stats[name] for name in names], names)

    stats = F.col("found")
    n_words = F.col("found.n_words")
    is_repetitive = 100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    output_columns = {
        **{name: stats[name] for name in BASE_STATISTICS},
        "base_failed": base_failed,
        "kept": ~base_failed & (stats["quality_score"] >= min_score),
        "quality_score": stats["quality_score"],
    }
    return (
        docs.drop(*output_columns)
        .select(F.struct("*").alias("row"), score_texts("text").alias("found"))
        .withColumns(output_columns)
        .select("row.*", *output_columns)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels in ``data_dir``; return each document's statistics, flags and score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(docs, fit_quality_model(docs, labels)).drop("text")
