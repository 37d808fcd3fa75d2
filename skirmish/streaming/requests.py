"""Streaming jobs that score and monitor incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.combat import TypeChart
from skirmish.functions.text import lookup_name, roster_name
from skirmish.operators.outcome_model import latest_outcome_model, predict_matches
from skirmish.operators.requests import score_attacks
from skirmish.sources.storage import new_run_dir
from skirmish.streaming import FILES_PER_BATCH, configure_rocksdb_state_store
from skirmish.streaming.upserts import merge_changes

MATCH_REQUEST_SCHEMA = (
    "request_id long, requested_at timestamp, p1_species string, p2_species string"
)
DAMAGE_REQUEST_SCHEMA = (
    "request_id long, requested_at timestamp, attacker string, defender string, "
    "move_power int, move_type string, is_physical boolean"
)


def _scored_attacks(
    spark: SparkSession, data_dir: str, output_dir: str, files_per_batch: int
) -> DataFrame:
    """Score available damage requests and return the results as a stream, without deduplicating."""
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))
    requests = (
        spark.readStream.schema(DAMAGE_REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{damage_requests.parquet}}")
    )

    scored = score_attacks(requests, creatures, chart).select(
        "request_id", "requested_at", "move_type", "damage"
    )
    (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/scored_attacks")
        .trigger(availableNow=True)
        .start(f"{output_dir}/scored_attacks")
        .awaitTermination()
    )
    return (
        spark.readStream.schema(scored.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{output_dir}/scored_attacks")
    )


def stream_damage_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score damage requests and append exactly one result per request to ``damage_answers``."""
    configure_rocksdb_state_store(spark)
    output_dir = output_dir or new_run_dir(spark, "stream_damage_scoring")

    results = (
        _scored_attacks(spark, data_dir, output_dir, files_per_batch)
        .select("request_id", "requested_at", "damage")
        .dropDuplicates(["request_id"])
    )
    (
        results.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/damage_answers")
        .trigger(availableNow=True)
        .start(f"{output_dir}/damage_answers")
        .awaitTermination()
    )
    return spark.read.schema(results.schema).parquet(f"{output_dir}/damage_answers")


def stream_hourly_damage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert request counts and expected damage by UTC hour and move type into ``hourly_damage``."""
    configure_rocksdb_state_store(spark)
    output_dir = output_dir or new_run_dir(spark, "stream_hourly_damage")
    table_dir = f"{output_dir}/hourly_damage"

    totals = (
        _scored_attacks(spark, data_dir, output_dir, files_per_batch)
        .dropDuplicates(["request_id"])
        .fillna({"move_type": "None"})
        .groupBy(F.window("requested_at", "1 hour"), "move_type")
        .agg(
            F.count("*").alias("request_count"),
            F.count("damage").alias("scored_count"),
            F.zeroifnull(F.sum("damage")).alias("total_damage"),
        )
        .select(F.col("window.start").alias("hour_start"), "*")
        .drop("window")
    )

    def write_changes(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("append").parquet(
            f"{table_dir}/changes/batch_id={batch_id}"
        )

    (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{output_dir}/checkpoints/hourly_damage")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    revision_path = merge_changes(
        spark, table_dir, totals.schema, ["hour_start", "move_type"]
    )
    return spark.read.parquet(revision_path).drop("batch_id")


def stream_match_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append one prediction per request to ``match_predictions`` using the latest outcome model.

    Requests with an unresolved species name are written to ``unresolved_requests`` instead.
    """
    configure_rocksdb_state_store(spark)
    output_dir = output_dir or new_run_dir(spark, "stream_match_prediction")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))
    model = latest_outcome_model(spark, data_dir, output_dir)
    requests = (
        spark.readStream.schema(MATCH_REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{match_requests.parquet}}")
    )

    scored = predict_matches(model, requests, creatures, chart)
    (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/scored_matches")
        .trigger(availableNow=True)
        .start(f"{output_dir}/scored_matches")
        .awaitTermination()
    )

    scored_matches = (
        spark.readStream.schema(scored.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{output_dir}/scored_matches")
    )
    is_resolved = F.col("is_resolved")
    p1_win_prob = F.col("probability_p1_wins")
    winner = (
        F.when(p1_win_prob > 0.5, F.col("p1_id"))
        .otherwise(F.col("p2_id"))
        .alias("winner_id")
    )
    predictions = scored_matches.filter(is_resolved).select(
        "request_id", "p1_id", "p2_id", p1_win_prob, winner
    )
    unresolved = scored_matches.filter(~is_resolved).select(
        "request_id", "p1_species", "p2_species"
    )
    for table, df in [
        ("match_predictions", predictions),
        ("unresolved_requests", unresolved),
    ]:
        (
            df.dropDuplicates(["request_id"])
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{output_dir}/checkpoints/{table}")
            .trigger(availableNow=True)
            .start(f"{output_dir}/{table}")
            .awaitTermination()
        )
    return spark.read.schema(predictions.schema).parquet(
        f"{output_dir}/match_predictions"
    )


def stream_unknown_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert mention counts and first/last seen times of non-roster names into ``unknown_names``."""
    configure_rocksdb_state_store(spark)
    output_dir = output_dir or new_run_dir(spark, "stream_unknown_names")
    table_dir = f"{output_dir}/unknown_names"
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    match_requests = (
        spark.readStream.schema(MATCH_REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{match_requests.parquet}}")
    )
    damage_requests = (
        spark.readStream.schema(DAMAGE_REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{damage_requests.parquet}}")
    )

    id_cols = ["request_id", "requested_at"]
    match_name_cols = ["p1_species", "p2_species"]
    damage_name_cols = ["attacker", "defender"]
    known_names = (
        creatures.select(roster_name("species").alias("requested_name"))
        .distinct()
        .hint("rebalance")  # Lets AQE split skewed keys in the join
    )
    unknown_mentions = (
        match_requests.unpivot(id_cols, match_name_cols, "side", "typed")
        .unionByName(
            damage_requests.unpivot(id_cols, damage_name_cols, "side", "typed")
        )
        .dropna(subset=["typed"])
        .select(*id_cols, "side", lookup_name("typed").alias("requested_name"))
        .join(known_names, "requested_name", "left_anti")
    )
    (
        unknown_mentions.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/unknown_mentions")
        .trigger(availableNow=True)
        .start(f"{output_dir}/unknown_mentions")
        .awaitTermination()
    )

    # The two logs have different "side" values, so their IDs cannot collide during deduplication.
    counts = (
        spark.readStream.schema(unknown_mentions.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{output_dir}/unknown_mentions")
        .dropDuplicates(["request_id", "side"])
        .groupBy("requested_name")
        .agg(
            F.count_if(F.col("side").isin(match_name_cols)).alias("match_mentions"),
            F.count_if(F.col("side").isin(damage_name_cols)).alias("damage_mentions"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )

    def write_changes(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("append").parquet(
            f"{table_dir}/changes/batch_id={batch_id}"
        )

    (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{output_dir}/checkpoints/unknown_names")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    revision_path = merge_changes(spark, table_dir, counts.schema, ["requested_name"])
    return spark.read.parquet(revision_path).drop("batch_id")
