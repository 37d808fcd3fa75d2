"""Streaming jobs over battle results: standings, request matching, monitoring and retraining.

Win streaks and next-battle matching depend on event order, so late data can change much older
results. These jobs store their events in a table partitioned by day rather than in the state
store, and each micro-batch recomputes only the affected days and keys.
"""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.functions.combat import TypeChart, predict_by_weighted_vote
from skirmish.operators.battles import usable_battles
from skirmish.operators.evaluation import (
    build_battle_examples,
    compute_class_weights,
    split_by_time,
)
from skirmish.operators.ordering import number_rows, with_running_totals
from skirmish.operators.outcome_model import (
    OUTCOME_MODELS,
    fit_outcome_model,
    latest_outcome_model,
    predict_outcomes,
)
from skirmish.operators.requests import resolve_names
from skirmish.sources.storage import (
    current_revision_path,
    exists,
    new_run_dir,
    promote_model,
    publishing,
)
from skirmish.streaming import FILES_PER_BATCH, configure_rocksdb_state_store
from skirmish.streaming.requests import MATCH_REQUEST_SCHEMA
from skirmish.streaming.upserts import merge_changes, get_latest_rows

log = logging.getLogger(__name__)

BATTLE_SCHEMA = (
    "battle_id long, fought_at timestamp, p1_id long, p2_id long, p1_won boolean"
)

STANDING_SCHEMA = (
    "creature_id long, battle_count long, win_count long, longest_streak long, "
    "current_streak long, last_fought_at timestamp"
)
REQUEST_RESULT_SCHEMA = "request_id long, battle_id long, p1_id long, p2_id long, p1_won boolean, delay_seconds long"
MODEL_COMPARISON_SCHEMA = (
    "version string, train_count long, test_count long, challenger_accuracy double, "
    "incumbent_accuracy double, is_promoted boolean"
)

SECONDS_PER_DAY = 86_400

# Compaction interval and number of creature_id hash buckets for the standings' daily summaries.
BATCHES_PER_COMPACTION = 16
SUMMARY_BUCKETS = 128


def _append_and_read_affected_events(
    new_events: DataFrame, log_dir: str, keys: list[str]
) -> DataFrame:
    """Append to a log partitioned by ``day`` and return all events for the affected days and keys.

    Duplicate input rows and replayed batches leave duplicates in the log, which are dropped on read.
    """
    new_events.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
        log_dir
    )

    affected_days = [row.day for row in new_events.select("day").distinct().collect()]
    affected_keys = (
        new_events.select(*keys, "day")
        .distinct()
        .hint("rebalance")  # Lets AQE split skewed keys in the join
    )
    return (
        new_events.sparkSession.read.schema(new_events.schema)
        .parquet(log_dir)
        .filter(F.col("day").isin(affected_days))
        .join(affected_keys, affected_keys.columns)
        # Without a separate shuffle, distinct() would prevent skew join optimization.
        .repartition(*new_events.columns)
        .distinct()
    )


def _compute_daily_streaks(appearances: DataFrame) -> DataFrame:
    """Aggregate results per creature and day, with the opening, longest and closing win streaks."""
    # Consecutive wins share a cumulative loss count, which identifies the streak.
    streaks = (
        with_running_totals(
            appearances,
            ["creature_id", "day"],
            ["fought_at", "battle_id"],
            losses=(~F.col("won")).cast("int"),
        )
        .groupBy("creature_id", "day", "losses_so_far")
        .agg(F.count_if("won").alias("run"), F.max("fought_at").alias("fought_at"))
    )
    return streaks.groupBy("creature_id", "day").agg(
        F.sum("run").alias("wins"),
        F.max("losses_so_far").alias("losses"),
        F.sum(F.when(F.col("losses_so_far") == 0, F.col("run")).otherwise(0)).alias(
            "opening_run"
        ),
        F.max("run").alias("longest_run"),
        F.max_by("run", "losses_so_far").alias("closing_run"),
        F.max("fought_at").alias("last_fought_at"),
    )


def _compute_standings(daily_summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into standings per creature. Win streaks can span multiple days."""
    by_day = Window.partitionBy("creature_id").orderBy("day")
    preceding_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_wins = F.col("wins_so_far")
    wins_at_last_loss = F.max("wins_at_last_loss")
    prior_streak = (
        cumulative_wins
        - F.col("wins")
        - F.zeroifnull(wins_at_last_loss.over(preceding_days))
    )
    return (
        daily_summaries.withColumn("wins_so_far", F.sum("wins").over(by_day))
        .withColumn(
            "wins_at_last_loss",
            F.when(F.col("losses") > 0, cumulative_wins - F.col("closing_run")),
        )
        .withColumn("opening_run", prior_streak + F.col("opening_run"))
        .groupBy("creature_id")
        .agg(
            (F.sum("wins") + F.sum("losses")).alias("battle_count"),
            F.sum("wins").alias("win_count"),
            F.max(F.greatest("opening_run", "longest_run")).alias("longest_streak"),
            (F.sum("wins") - F.zeroifnull(wins_at_last_loss)).alias("current_streak"),
            F.max("last_fought_at").alias("last_fought_at"),
        )
    )


def _load_daily_summaries(
    spark: SparkSession, summaries_dir: str, batch_id: int
) -> DataFrame:
    """Load the compacted and uncompacted daily summaries up to and including ``batch_id``.

    Compaction runs first if enough batches have accumulated. A compacted directory is named after
    the number of batches it covers, so a replayed batch reuses it instead of writing another.
    """
    compacted_path = current_revision_path(spark, summaries_dir)
    pending_ids = range(
        int(posixpath.basename(compacted_path)) if compacted_path else 0, batch_id + 1
    )
    summaries = spark.read.option("basePath", summaries_dir).parquet(
        *[f"{summaries_dir}/batch_id={pending_id}" for pending_id in pending_ids]
    )
    if compacted_path:
        summaries = summaries.unionByName(
            spark.read.schema(summaries.schema).parquet(compacted_path)
        )
    if len(pending_ids) <= BATCHES_PER_COMPACTION:
        return summaries

    compacted = get_latest_rows(
        summaries.filter(F.col("batch_id") < batch_id), ["creature_id", "day"]
    )
    with publishing(spark, f"{summaries_dir}/{batch_id:06d}") as staging:
        compacted.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            staging
        )
    return _load_daily_summaries(spark, summaries_dir, batch_id)


def stream_battle_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each creature's battle count, win count and win streaks into ``battle_standings``."""
    output_dir = output_dir or new_run_dir(spark, "stream_battle_standings")
    table_dir = f"{output_dir}/battle_standings"
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    battles = (
        spark.readStream.schema(BATTLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{battles.parquet}}")
    )

    day = F.floor(F.unix_seconds("fought_at") / SECONDS_PER_DAY)
    bucket = F.pmod(F.hash("creature_id"), F.lit(SUMMARY_BUCKETS))
    participants = F.array(
        F.struct(F.col("p1_id").alias("creature_id"), F.col("p1_won").alias("won")),
        F.struct(F.col("p2_id").alias("creature_id"), (~F.col("p1_won")).alias("won")),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = (
            usable_battles(batch_df, creatures)
            .select("battle_id", "fought_at", F.inline(participants), day.alias("day"))
            .persist()
        )
        appearances = _append_and_read_affected_events(
            new_events, f"{table_dir}/appearances", ["creature_id"]
        )
        updated_summaries = _compute_daily_streaks(appearances).withColumn(
            "bucket", bucket
        )
        updated_summaries.write.mode("append").parquet(
            f"{table_dir}/days/batch_id={batch_id}"
        )

        affected_creatures = new_events.select("creature_id").distinct()
        affected_buckets = [
            row[0] for row in new_events.select(bucket).distinct().collect()
        ]
        daily_summaries = (
            _load_daily_summaries(spark, f"{table_dir}/days", batch_id)
            .filter(F.col("bucket").isin(affected_buckets))
            .join(affected_creatures, "creature_id")
        )
        standings = _compute_standings(
            get_latest_rows(daily_summaries, ["creature_id", "day"])
        )
        standings.write.mode("append").parquet(
            f"{table_dir}/changes/batch_id={batch_id}"
        )
        new_events.unpersist()

    (
        battles.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/battle_standings")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    revision_path = merge_changes(spark, table_dir, STANDING_SCHEMA, ["creature_id"])
    return spark.read.parquet(revision_path).drop("batch_id")


def _match_requests_to_next_battle(events: DataFrame) -> DataFrame:
    """Match each request to the next battle of the same creature pair within 24 hours.

    A range join would produce a near-Cartesian product of requests and battles for hot keys.
    Joining on a battle sequence number instead matches each request to at most one battle.
    """
    partition_cols = ["p1_id", "p2_id", "day"]
    is_battle = F.isnotnull("battle_id")
    # Null IDs sort first, so a request precedes a battle with the same timestamp.
    numbered_events = with_running_totals(
        events,
        partition_cols,
        ["at", "battle_id", "request_id"],
        battles=is_battle.cast("int"),
    )
    requests = numbered_events.filter(~is_battle).select(
        *partition_cols,
        "request_id",
        F.col("at").alias("requested_at"),
        (F.col("battles_so_far") + 1).alias("battles_so_far"),
    )
    battles = numbered_events.filter(is_battle).drop("request_id")
    delay_seconds = (F.unix_micros("at") - F.unix_micros("requested_at")) / 1_000_000
    return (
        requests.join(battles, [*partition_cols, "battles_so_far"])
        .filter(delay_seconds <= SECONDS_PER_DAY)
        .withColumn("delay_seconds", F.floor(delay_seconds))
        .select("request_id", "battle_id", "p1_id", "p2_id", "p1_won", "delay_seconds")
    )


def stream_request_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the first battle following each match request into ``request_results``.

    The battle must have the same two creatures on the same sides and occur within 24 hours.
    """
    output_dir = output_dir or new_run_dir(spark, "stream_request_results")
    table_dir = f"{output_dir}/request_results"
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    requests = (
        spark.readStream.schema(MATCH_REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{match_requests.parquet}}")
    )
    battles = (
        spark.readStream.schema(BATTLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{battles.parquet}}")
    )

    # Battles are replicated to the previous day's partition so requests can match within their own.
    day = F.floor(F.unix_seconds("at") / SECONDS_PER_DAY)
    request_events = (
        resolve_names(requests, creatures, "p1_species", "p2_species", "inner")
        .select(
            "request_id",
            F.col("requested_at").alias("at"),
            F.col("p1.creature_id").alias("p1_id"),
            F.col("p2.creature_id").alias("p2_id"),
        )
        .withColumn("day", day)
    )
    battle_events = (
        battles.filter(F.isnotnull("p1_won") & (F.col("p1_id") != F.col("p2_id")))
        .withColumnRenamed("fought_at", "at")
        .withColumn("day", F.explode(F.array(day - 1, day)))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = _append_and_read_affected_events(
            batch_df.persist(), f"{table_dir}/events", ["p1_id", "p2_id"]
        )
        matched_requests = _match_requests_to_next_battle(events)
        matched_requests.write.mode("append").parquet(
            f"{table_dir}/changes/batch_id={batch_id}"
        )
        batch_df.unpersist()

    (
        request_events.unionByName(battle_events, allowMissingColumns=True)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/request_results")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    revision_path = merge_changes(
        spark, table_dir, REQUEST_RESULT_SCHEMA, ["request_id"]
    )
    return spark.read.parquet(revision_path).drop("batch_id")


def stream_rolling_rule_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert voting rule accuracy into ``rule_accuracy`` per 7-day window, sliding by UTC day."""
    configure_rocksdb_state_store(spark)
    output_dir = output_dir or new_run_dir(spark, "stream_rolling_rule_accuracy")
    table_dir = f"{output_dir}/rule_accuracy"
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))
    battles = (
        spark.readStream.schema(BATTLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{battles.parquet}}")
    )

    is_correct = predict_by_weighted_vote(chart, F.col("p1"), F.col("p2")) == F.col(
        "p1_won"
    ).cast("int")
    evaluated_predictions = usable_battles(battles, creatures).select(
        "battle_id", "fought_at", is_correct.alias("is_correct")
    )
    (
        evaluated_predictions.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/checked_votes")
        .trigger(availableNow=True)
        .start(f"{output_dir}/checked_votes")
        .awaitTermination()
    )

    rolling_accuracy = (
        spark.readStream.schema(evaluated_predictions.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{output_dir}/checked_votes")
        .dropDuplicates(["battle_id"])
        .groupBy(F.window("fought_at", "7 days", "1 day"))
        .agg(
            F.count("*").alias("battle_count"),
            F.count_if("is_correct").alias("correct_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "battle_count",
            "correct_count",
            (F.col("correct_count") / F.col("battle_count")).alias("accuracy"),
        )
    )

    def write_changes(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("append").parquet(
            f"{table_dir}/changes/batch_id={batch_id}"
        )

    (
        rolling_accuracy.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{output_dir}/checkpoints/rule_accuracy")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    revision_path = merge_changes(
        spark, table_dir, rolling_accuracy.schema, ["window_start"]
    )
    return spark.read.parquet(revision_path).drop("batch_id")


def stream_model_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tree_count: int = 200,
    max_depth: int = 10,
    max_training_rows: int = 500_000,
) -> DataFrame:
    """Retrain the outcome model after each batch of battles, and promote it only if it is better.

    The latest 20% of the batch is held out as a test set unseen by either model. A challenger is
    trained on the latest ``max_training_rows`` remaining battles, which bounds the training cost
    as history grows, and is saved as a new version. It is promoted if its test accuracy exceeds
    the incumbent's. If the model store is empty, the incumbent is the model trained on the voting
    rule. Returns the history of model comparisons.
    """
    output_dir = output_dir or new_run_dir(spark, "stream_model_retraining")
    model_dir = f"{output_dir}/{OUTCOME_MODELS}"
    table_dir = f"{output_dir}/retraining"
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))
    battles = (
        spark.readStream.schema(BATTLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{battles.parquet}}")
    )

    def train_and_evaluate(batch_id: int) -> tuple:
        batch_dirs = [f"{table_dir}/examples/batch_id={batch_id}"]
        prior_row_count = 0
        while len(batch_dirs) <= batch_id and prior_row_count < max_training_rows:
            batch_dirs.append(
                f"{table_dir}/examples/batch_id={batch_id - len(batch_dirs)}"
            )
            prior_row_count += spark.read.parquet(batch_dirs[-1]).count()
        examples = spark.read.option("basePath", f"{table_dir}/examples").parquet(
            *batch_dirs
        )

        is_holdout = (F.col("batch_id") == batch_id) & (F.col("split") == "test")
        newest_first = [F.desc("batch_id"), F.desc("fought_at"), F.desc("battle_id")]
        ranked_examples, _ = number_rows(examples.filter(~is_holdout), *newest_first)
        train_df = ranked_examples.filter(F.col("position") < max_training_rows)
        test_df = examples.filter(is_holdout)
        train_count = train_df.count()
        test_count = test_df.count()
        if test_count == 0 or len(compute_class_weights(train_df)) < 2:
            return None, train_count, test_count, None, None, False

        challenger = fit_outcome_model(train_df, "battle_id", tree_count, max_depth)
        max_timestamp = test_df.agg(
            F.date_format(F.max("fought_at"), "yyyyMMdd_HHmmss")
        ).first()[0]
        version = f"{max_timestamp}_batch{batch_id}"
        if not exists(spark, f"{model_dir}/{version}"):
            with publishing(spark, f"{model_dir}/{version}") as staging:
                challenger.save(staging)

        accuracy = F.avg((F.col("prediction") == F.col("outcome")).cast("int"))
        new_accuracy, old_accuracy = (
            predict_outcomes(model, test_df).agg(accuracy).first()[0]
            for model in (challenger, latest_outcome_model(spark, data_dir, output_dir))
        )
        return (
            version,
            train_count,
            test_count,
            new_accuracy,
            old_accuracy,
            new_accuracy > old_accuracy,
        )

    def retrain(batch_df: DataFrame, batch_id: int) -> None:
        examples_dir = f"{table_dir}/examples/batch_id={batch_id}"
        if not exists(spark, examples_dir):
            if batch_id > 0:
                # The ID range filter lets Parquet skip older files that cannot contain duplicates.
                min_id, max_id = batch_df.agg(
                    F.min("battle_id"), F.max("battle_id")
                ).first()
                existing = spark.read.parquet(f"{table_dir}/examples")
                existing_in_range = existing.filter(
                    F.col("battle_id").between(min_id, max_id)
                )
                batch_df = batch_df.join(existing_in_range, "battle_id", "left_anti")
            with publishing(spark, examples_dir) as staging:
                split_by_time(
                    build_battle_examples(batch_df, creatures, chart)
                ).write.parquet(staging)

        # Write the promotion decision before applying it, so a replayed batch cannot change it.
        comparison_dir = f"{table_dir}/ledger/batch_id={batch_id}"
        if not exists(spark, comparison_dir):
            with publishing(spark, comparison_dir) as staging:
                spark.createDataFrame(
                    [train_and_evaluate(batch_id)], MODEL_COMPARISON_SCHEMA
                ).write.parquet(staging)
        comparison = spark.read.parquet(comparison_dir).first()
        log.info("Retraining after batch %d: %s", batch_id, comparison.asDict())
        if comparison.is_promoted:
            promote_model(spark, model_dir, comparison.version)

    (
        battles.writeStream.foreachBatch(retrain)
        .option("checkpointLocation", f"{output_dir}/checkpoints/retraining")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not exists(spark, f"{table_dir}/ledger"):
        return spark.createDataFrame([], f"{MODEL_COMPARISON_SCHEMA}, batch_id int")
    return spark.read.parquet(f"{table_dir}/ledger")
