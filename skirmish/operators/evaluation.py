"""Training data preparation and evaluation metrics for binary classifiers.

The helpers take any DataFrame with an ``outcome`` of 0 or 1; metrics also need a ``prediction``.
The jobs apply them to the recorded battles and to the voting rule, the baseline for every model.
"""

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.combat import (
    TypeChart,
    outcome_features,
    predict_by_weighted_vote,
)
from skirmish.operators.battles import usable_battles
from skirmish.operators.ordering import number_rows, with_running_totals

log = logging.getLogger(__name__)

TEST_FRACTION = Fraction(1, 5)

# The numeric inputs of the outcome model.
NUMERIC_FEATURES = [
    "type_advantage",
    "stat_differential",
    "speed_advantage",
    "p1_hp",
    "p1_attack",
    "p1_defence",
    "p2_hp",
    "p2_attack",
    "p2_defence",
]


def split_stratified(
    labelled: DataFrame,
    id_column: str,
    seed: int,
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Add a random train/test ``split`` column, stratified by ``outcome``.

    The ceil(n x test_fraction) test rows are allocated to classes by the largest remainder method.
    """
    shuffled, row_count = number_rows(
        labelled,
        "outcome",
        F.xxhash64(F.lit(seed), F.lit("split"), id_column),
        id_column,
    )
    loss_count = shuffled.filter(F.col("outcome") == 0).count()
    test_count = math.ceil(row_count * test_fraction)
    test_loss_count = math.floor(
        Fraction(test_count * loss_count, row_count or 1) + Fraction(1, 2)
    )
    # Losses sort first, so the test rows form one contiguous range across the class boundary.
    test_start = loss_count - test_loss_count
    is_test = F.col("position").between(test_start, test_start + test_count - 1)
    return shuffled.withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    ).drop("position")


def split_by_time(
    battles: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add a ``split`` column that holds out the latest battles to prevent temporal leakage."""
    ordered, row_count = number_rows(battles, "fought_at", "battle_id")
    is_test = F.col("position") >= row_count - math.ceil(row_count * test_fraction)
    return ordered.withColumn("split", F.when(is_test, "test").otherwise("train")).drop(
        "position"
    )


def compute_class_weights(labelled: DataFrame) -> dict[int, float]:
    """Return a row weight per observed class so that all classes have the same total weight."""
    counts = dict(labelled.groupBy("outcome").count().collect())
    row_count = sum(counts.values())
    return {
        outcome: row_count / (len(counts) * count) for outcome, count in counts.items()
    }


def build_battle_examples(
    battles: DataFrame, creatures: DataFrame, chart: TypeChart
) -> DataFrame:
    """Build one labelled example for the outcome model per deduplicated usable battle."""
    return (
        usable_battles(battles.distinct(), creatures)
        .withColumns(outcome_features(chart, F.col("p1"), F.col("p2")))
        .withColumn("outcome", F.col("p1_won").cast("int"))
        .select(
            "battle_id",
            "fought_at",
            "outcome",
            "p1_species",
            "p2_species",
            *NUMERIC_FEATURES,
        )
    )


def _cell_count(actual: int, predicted: int) -> Column:
    return F.count_if((F.col("outcome") == actual) & (F.col("prediction") == predicted))


def confusion_counts_agg() -> Column:
    """Return an aggregate expression for the counts of all four confusion matrix cells."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            _cell_count(actual, predicted).alias("battle_count"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return F.array(*cells)


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count each of the four combinations of actual and predicted class, zeros included."""
    return predictions.agg(confusion_counts_agg().alias("cells")).select(
        F.inline("cells")
    )


def _classification_metrics_agg() -> Column:
    """Return an aggregate expression for the rows of the classification report."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.zeroifnull(F.try_divide(numerator, denominator))

    metrics, support = {}, {}
    for label in (0, 1):
        correct = _cell_count(label, label)
        actual = correct + _cell_count(label, 1 - label)
        predicted = correct + _cell_count(1 - label, label)
        f1_score = safe_divide(2 * correct, actual + predicted)
        metrics[str(label)] = [
            safe_divide(correct, predicted),
            safe_divide(correct, actual),
            f1_score,
        ]
        support[str(label)] = actual

    total = F.count("*")
    by_class = list(zip(metrics["0"], metrics["1"]))
    metrics["accuracy"] = [
        safe_divide(_cell_count(0, 0) + _cell_count(1, 1), total)
    ] * 3
    metrics["macro avg"] = [(neg + pos) / 2 for neg, pos in by_class]
    metrics["weighted avg"] = [
        safe_divide(neg * support["0"] + pos * support["1"], total)
        for neg, pos in by_class
    ]
    report_rows = [
        F.struct(
            F.lit(label).alias("label"),
            precision.alias("precision_score"),
            recall.alias("recall_score"),
            f1_score.alias("f1_score"),
            support.get(label, total).alias("support"),
        )
        for label, (precision, recall, f1_score) in metrics.items()
    ]
    return F.array(*report_rows)


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus averages and accuracy. 0/0 is 0."""
    return predictions.agg(_classification_metrics_agg().alias("lines")).select(
        F.inline("lines")
    )


def log_evaluation(predictions: DataFrame) -> None:
    """Log each split's accuracy, and the test set's confusion matrix and classification report."""
    is_correct = (F.col("prediction") == F.col("outcome")).cast("int")
    split_metrics = predictions.groupBy("split").agg(
        F.avg(is_correct), confusion_counts_agg(), _classification_metrics_agg()
    )
    for split, accuracy, cells, report_rows in sorted(split_metrics.collect()):
        log.info("Accuracy on %s rows: %.4f", split, accuracy)
        if split == "test":
            for cell in cells:
                log.info("Actual %d, predicted %d: %d test rows", *cell)
            for row in report_rows:
                log.info("%s: precision %.4f, recall %.4f, F1 %.4f, support %d", *row)


def stratified_battle_split(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Split the usable battles 80/20 at random, stratified by outcome."""
    battles = spark.read.parquet(f"{data_dir}/battles.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")

    outcome = F.col("p1_won").cast("int").alias("outcome")
    labelled = usable_battles(battles.distinct(), creatures).select(
        "battle_id", outcome
    )
    return split_stratified(labelled, "battle_id", seed)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each usable battle so that wins and losses contribute equally to training."""
    battles = spark.read.parquet(f"{data_dir}/battles.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")

    outcome = F.col("p1_won").cast("int").alias("outcome")
    labelled = usable_battles(battles.distinct(), creatures).select(
        "battle_id", outcome
    )
    weights = compute_class_weights(labelled)
    weight = F.when(F.col("outcome") == 1, weights.get(1, 1.0)).otherwise(
        weights.get(0, 1.0)
    )
    return labelled.withColumn("class_weight", weight)


def battle_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features and index the species, fitting on the training set only.

    A species' slot is its index in that side's sorted training vocabulary, or null if unseen.
    The vocabulary stays in a DataFrame, so it can scale to the size of the roster.
    """
    battles = spark.read.parquet(f"{data_dir}/battles.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    examples = split_by_time(build_battle_examples(battles, creatures, chart))
    train = examples.filter(F.col("split") == "train")

    moments = train.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in NUMERIC_FEATURES]
    )
    z_scores = [
        ((F.col(name) - mean) / (stddev or 1.0)).alias(f"z_{name}")
        for name, (mean, stddev) in zip(NUMERIC_FEATURES, moments.first())
    ]

    train_species = train.unpivot(
        [], ["p1_species", "p2_species"], "side", "name"
    ).distinct()
    vocabulary = with_running_totals(train_species, ["side"], ["name"], names=F.lit(1))
    for side in ("p1", "p2"):
        species_indices = vocabulary.filter(F.col("side") == f"{side}_species").select(
            F.col("name").alias(f"{side}_species"),
            (F.col("names_so_far") - 1).alias(f"{side}_slot"),
        )
        examples = examples.join(species_indices, f"{side}_species", "left")
    return examples.select("battle_id", "split", *z_scores, "p1_slot", "p2_slot")


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the voting rule on the recorded battles."""
    battles = spark.read.parquet(f"{data_dir}/battles.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    predictions = usable_battles(battles.distinct(), creatures).select(
        F.col("p1_won").cast("int").alias("outcome"),
        predict_by_weighted_vote(chart, F.col("p1"), F.col("p2")).alias("prediction"),
    )
    return confusion_matrix(predictions)


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of the voting rule on the recorded battles."""
    battles = spark.read.parquet(f"{data_dir}/battles.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    predictions = usable_battles(battles.distinct(), creatures).select(
        F.col("p1_won").cast("int").alias("outcome"),
        predict_by_weighted_vote(chart, F.col("p1"), F.col("p2")).alias("prediction"),
    )
    return classification_report(predictions)
