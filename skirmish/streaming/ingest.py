"""Streaming ingestion of roster files and lookup service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.text import roster_name
from skirmish.operators.moves import filter_legal_slugs
from skirmish.sources.catalog import (
    CACHE_SCHEMA,
    ENTRY_COLUMNS,
    resolve_move_entries,
    resolve_species_allow_lists,
)
from skirmish.sources.rosters import read_headers, read_records, parse_records
from skirmish.sources.storage import (
    current_revision_path,
    exists,
    new_run_dir,
    next_revision_path,
    publishing,
)
from skirmish.streaming import FILES_PER_BATCH, configure_rocksdb_state_store
from skirmish.streaming.upserts import merge_changes

ROSTER_FILE_SCHEMA = (
    "file_id long, file_name string, sent_at timestamp, file_bytes binary"
)
MOVE_RESPONSE_SCHEMA = "response_id long, fetched_at timestamp, slug string, attempt int, http_status int, body string"
SPECIES_RESPONSE_SCHEMA = "response_id long, fetched_at timestamp, species_key string, http_status int, body string"

LEDGER_SCHEMA = "file_id long, is_accepted boolean, loaded_count long, dropped_count long, species_count long"
LIVE_CACHE_SCHEMA = f"{CACHE_SCHEMA}, response_id long"
LEGAL_MOVES_SCHEMA = "creature_id long, response_id long, filtered_moves string"

# Sentinel batch_id for a table's seed rows.
BEFORE_FIRST_BATCH = -1


def stream_roster_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new roster files into ``arrived_records`` and return ``roster_ledger``.

    The ledger holds each file's header validation result and record counts.
    """
    output_dir = output_dir or new_run_dir(spark, "stream_roster_ingest")
    roster_files = (
        spark.readStream.schema(ROSTER_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{roster_files.parquet}}")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = read_headers(batch_df)
        records = parse_records(
            read_records(files.filter(F.col("is_accepted")))
        ).persist()
        is_valid = F.isnull("overlong")
        records_dir = f"{output_dir}/arrived_records/batch_id={batch_id}"
        if not exists(spark, records_dir):
            with publishing(spark, records_dir) as staging:
                records.filter(is_valid).drop("sent_at", "overlong").write.parquet(
                    staging
                )

        counts = records.groupBy("file_id").agg(
            F.count_if(is_valid).alias("loaded_count"),
            F.count_if(~is_valid).alias("dropped_count"),
            F.count_distinct(F.when(is_valid, F.col("species"))).alias("species_count"),
        )
        ledger = (
            files.select("file_id", "is_accepted")
            .join(counts, "file_id", "left")
            .fillna(0)
        )
        ledger_dir = f"{output_dir}/roster_ledger/batch_id={batch_id}"
        if not exists(spark, ledger_dir):
            with publishing(spark, ledger_dir) as staging:
                ledger.write.parquet(staging)
        records.unpersist()

    (
        roster_files.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/roster_ledger")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not exists(spark, f"{output_dir}/roster_ledger"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.parquet(f"{output_dir}/roster_ledger").drop("batch_id")


def stream_move_cache_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert move responses into ``live_move_cache``, seeded from the input move cache.

    Seed entries are never overwritten. Every other slug uses its earliest conclusive response, so
    late data can replace an entry.
    """
    configure_rocksdb_state_store(spark)
    output_dir = output_dir or new_run_dir(spark, "stream_move_cache_merge")
    table_dir = f"{output_dir}/live_move_cache"
    seed_cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    responses = (
        spark.readStream.schema(MOVE_RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{move_responses.parquet}}")
    )

    if current_revision_path(spark, table_dir) is None:
        with publishing(spark, next_revision_path(spark, table_dir)) as staging:
            seed_cache.select(
                "slug",
                *ENTRY_COLUMNS,
                F.lit(None).cast("long").alias("response_id"),
                F.lit(BEFORE_FIRST_BATCH).alias("batch_id"),
            ).write.parquet(staging)

    def write_changes(batch_df: DataFrame, batch_id: int) -> None:
        uncached = batch_df.join(seed_cache, "slug", "left_anti")
        uncached.write.mode("append").parquet(
            f"{table_dir}/changes/batch_id={batch_id}"
        )

    (
        resolve_move_entries(responses)
        .writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{output_dir}/checkpoints/live_move_cache")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    revision_path = merge_changes(spark, table_dir, LIVE_CACHE_SCHEMA, ["slug"])
    return spark.read.parquet(revision_path).drop("batch_id")


def stream_legal_move_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each creature's moves, filtered by its species allow list, into ``legal_moves``.

    All move lists start empty, and a response updates only the creatures of its species.
    """
    configure_rocksdb_state_store(spark)
    output_dir = output_dir or new_run_dir(spark, "stream_legal_move_updates")
    table_dir = f"{output_dir}/legal_moves"
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    responses = (
        spark.readStream.schema(SPECIES_RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{species_responses.parquet}}")
    )

    if current_revision_path(spark, table_dir) is None:
        with publishing(spark, next_revision_path(spark, table_dir)) as staging:
            creatures.select(
                "creature_id",
                F.lit(None).cast("long").alias("response_id"),
                F.lit("").alias("filtered_moves"),
                F.lit(BEFORE_FIRST_BATCH).alias("batch_id"),
            ).write.parquet(staging)

    def write_changes(allow_lists: DataFrame, batch_id: int) -> None:
        # The species join key can be skewed regardless of batch size. Writing and rereading the
        # allow lists moves the join outside the stateful query, so AQE can split skewed keys.
        allow_lists_dir = f"{table_dir}/allow_lists/batch_id={batch_id}"
        allow_lists.write.mode("append").parquet(allow_lists_dir)
        filtered_moves = F.array_join(
            filter_legal_slugs("moves", "allowed_moves"), ", "
        )
        (
            creatures.withColumn("species", roster_name("species"))
            .join(spark.read.parquet(allow_lists_dir), "species")
            .select(
                "creature_id", "response_id", filtered_moves.alias("filtered_moves")
            )
            .write.mode("append")
            .parquet(f"{table_dir}/changes/batch_id={batch_id}")
        )

    (
        resolve_species_allow_lists(responses)
        .writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{output_dir}/checkpoints/legal_moves")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    revision_path = merge_changes(spark, table_dir, LEGAL_MOVES_SCHEMA, ["creature_id"])
    return spark.read.parquet(revision_path).drop("batch_id")
