"""Roster cleaning, profiling and deduplication to one row per species for lookups."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.combat import STATS
from skirmish.functions.text import roster_name
from skirmish.sources.storage import new_run_dir

log = logging.getLogger(__name__)

ROSTER_COLUMNS = [
    "entry_no",
    "species",
    "type1",
    "type2",
    "ability1",
    "ability2",
    "ability3",
    "creature_level",
    "base_experience",
    *STATS,
    "stat_total",
    "weight",
    "height",
    "seed_type",
    "egg_type1",
    "egg_type2",
    "moves",
]

# Fill values for missing data. Columns that are not listed keep their nulls.
DEFAULTS = {
    "type2": "None",
    "ability1": "Unknown",
    "ability2": "Unknown",
    "ability3": "Unknown",
    "egg_type1": "Unknown",
    "egg_type2": "Unknown",
    "moves": "Unknown",
    **dict.fromkeys(["creature_level", *STATS, "weight", "height"], 0),
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError listing any missing required columns. Only inspects the schema."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"Table {table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def clean_creatures(creatures: DataFrame) -> DataFrame:
    """Fill missing values and normalize species to its lookup key. No row is dropped or merged."""
    require_columns(creatures, ROSTER_COLUMNS, "creatures")
    return creatures.fillna(DEFAULTS).withColumn("species", roster_name("species"))


def deduplicate_by_species(creatures: DataFrame, *group_columns: str) -> DataFrame:
    """Keep the row with the lowest creature_id per normalized species and any ``group_columns``.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    value_columns = [
        name for name in creatures.columns if name not in ("species", *group_columns)
    ]
    return creatures.groupBy(
        *group_columns, roster_name("species").alias("species")
    ).agg(*[F.min_by(name, "creature_id").alias(name) for name in value_columns])


def _missing_counts(creatures: DataFrame) -> list[Column]:
    """Build one aggregate expression per roster column to count its nulls and NaNs."""
    dtypes = dict(creatures.dtypes)
    counts = []
    for name in ROSTER_COLUMNS:
        is_missing = F.isnull(name)
        if dtypes[name] in ("float", "double"):
            is_missing = is_missing | F.isnan(name)
        counts.append(F.count_if(is_missing).alias(name))
    return counts


def creature_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and clean the roster, and write it to ``clean_creatures``."""
    output_dir = output_dir or new_run_dir(spark, "creature_cleaning")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")

    clean_creatures(creatures).write.parquet(f"{output_dir}/clean_creatures")

    cleaned = spark.read.parquet(f"{output_dir}/clean_creatures")
    missing_counts = cleaned.agg(*_missing_counts(cleaned)).first()
    log.info("Values still missing per column: %s", missing_counts.asDict())
    return cleaned


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each roster column's missing values before and after cleaning, in one pass."""
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    require_columns(creatures, ROSTER_COLUMNS, "creatures")

    is_filled = F.col("column_name").isin("species", *DEFAULTS)
    return (
        creatures.agg(F.count("*").alias("row_count"), *_missing_counts(creatures))
        .unpivot("row_count", ROSTER_COLUMNS, "column_name", "missing_raw")
        .select(
            "column_name",
            "row_count",
            "missing_raw",
            F.when(is_filled, 0).otherwise(F.col("missing_raw")).alias("missing_clean"),
        )
    )


def first_row_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row with the lowest creature_id per species, with row and variant counts."""
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")

    variant_columns = ["type1", "type2", *STATS]
    variants = creatures.groupBy(
        roster_name("species").alias("species"), *variant_columns
    ).agg(F.min("creature_id").alias("first_id"), F.count("*").alias("copies"))
    return variants.groupBy("species").agg(
        F.min("first_id").alias("creature_id"),
        *[F.min_by(name, "first_id").alias(name) for name in variant_columns],
        F.sum("copies").alias("row_count"),
        F.count("*").alias("variant_count"),
    )
