"""Import roster CSV files into a data directory ready for the full analysis."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skirmish.operators.ordering import number_rows
from skirmish.sources.catalog import CACHE_SCHEMA, ENTRY_COLUMNS, cache_file_import
from skirmish.sources.rosters import (
    load_large_roster,
    roster_creature_table,
    roster_header_check,
)
from skirmish.streaming.ingest import MOVE_RESPONSE_SCHEMA, SPECIES_RESPONSE_SCHEMA
from skirmish.streaming.requests import MATCH_REQUEST_SCHEMA

log = logging.getLogger(__name__)

MAX_BROADCAST_PATHS = 100_000

# Maps attacking type -> damage multiplier -> space-separated defending types.
DEFAULT_TYPE_CHART = {
    "Normal": {0.5: "Rock Steel", 0.0: "Ghost"},
    "Fire": {2.0: "Grass Ice Bug", 0.5: "Fire Water Rock Dragon Steel"},
    "Water": {2.0: "Fire Ground Rock", 0.5: "Water Grass Dragon"},
    "Electric": {2.0: "Water Flying", 0.5: "Electric Grass Dragon", 0.0: "Ground"},
    "Grass": {
        2.0: "Water Ground Rock",
        0.5: "Fire Grass Poison Flying Bug Dragon Steel",
    },
    "Ice": {2.0: "Grass Ground Flying Dragon", 0.5: "Fire Water Ice Steel"},
    "Fighting": {
        2.0: "Normal Ice Rock Dark Steel",
        0.5: "Poison Flying Psychic Bug Fairy",
        0.0: "Ghost",
    },
    "Poison": {2.0: "Grass Fairy", 0.5: "Poison Ground Rock Ghost", 0.0: "Steel"},
    "Ground": {2.0: "Fire Electric Poison Rock Steel", 0.5: "Grass Bug", 0.0: "Flying"},
    "Flying": {2.0: "Grass Fighting Bug", 0.5: "Electric Rock Steel"},
    "Psychic": {2.0: "Fighting Poison", 0.5: "Psychic Steel", 0.0: "Dark"},
    "Bug": {
        2.0: "Grass Psychic Dark",
        0.5: "Fire Fighting Poison Flying Ghost Steel Fairy",
    },
    "Rock": {2.0: "Fire Ice Flying Bug", 0.5: "Fighting Ground Steel"},
    "Ghost": {2.0: "Psychic Ghost", 0.5: "Dark", 0.0: "Normal"},
    "Dragon": {2.0: "Dragon", 0.5: "Steel", 0.0: "Fairy"},
    "Dark": {2.0: "Psychic Ghost", 0.5: "Fighting Dark Fairy"},
    "Steel": {2.0: "Ice Rock Fairy", 0.5: "Fire Water Electric Steel"},
    "Fairy": {2.0: "Fighting Dragon Dark", 0.5: "Fire Poison Steel"},
}


def import_csv_rosters(
    spark: SparkSession,
    csv_path: str,
    data_dir: str,
    cache_path: str | None = None,
    single_roster: bool = False,
) -> None:
    """Initialize a data directory from a CSV file, directory or glob pattern.

    Each file is a league with its own header, unless ``single_roster`` is set, in which case the
    files are parts of one possibly very large roster. ``cache_path`` points to JSON move caches
    used to seed ``move_cache``. Also writes the default type chart, and empty request and response
    logs to which files can be appended.
    """
    if single_roster:
        creatures = load_large_roster(spark, csv_path)
    else:
        files = spark.read.format("binaryFile").load(csv_path)
        paths, file_count = number_rows(files.select("path"), "path")
        if file_count <= MAX_BROADCAST_PATHS:
            paths = F.broadcast(paths)
        files.join(paths, "path").select(
            (F.col("position") + 1).alias("file_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").alias("sent_at"),
            F.col("content").alias("file_bytes"),
        ).write.parquet(f"{data_dir}/roster_files.parquet")
        rejected_count = (
            roster_header_check(spark, data_dir).filter(~F.col("is_accepted")).count()
        )
        if rejected_count:
            log.warning(
                "%d files lack required headers; roster_header_check lists them",
                rejected_count,
            )
        creatures = roster_creature_table(spark, data_dir)
    creatures.write.parquet(f"{data_dir}/creatures.parquet")

    chart_rows = [
        (attack_type, defend_type, multiplier)
        for attack_type, matchups in DEFAULT_TYPE_CHART.items()
        for multiplier, defend_types in matchups.items()
        for defend_type in defend_types.split()
    ]
    chart = spark.createDataFrame(
        chart_rows, ["attack_type", "defend_type", "multiplier"]
    )
    chart.write.parquet(f"{data_dir}/type_chart.parquet")

    cache = spark.createDataFrame([], CACHE_SCHEMA)
    if cache_path:
        spark.read.text(cache_path, wholetext=True).select(
            F.xxhash64("_metadata.file_path").alias("cache_file_id"),
            F.col("_metadata.file_modification_time").alias("saved_at"),
            F.col("value").alias("json_text"),
        ).write.parquet(f"{data_dir}/cache_files.parquet")
        cache = cache_file_import(spark, data_dir).select("slug", *ENTRY_COLUMNS)
    cache.write.parquet(f"{data_dir}/move_cache.parquet")

    for table, schema in [
        ("match_requests", MATCH_REQUEST_SCHEMA),
        ("move_responses", MOVE_RESPONSE_SCHEMA),
        ("species_responses", SPECIES_RESPONSE_SCHEMA),
    ]:
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{table}.parquet")
