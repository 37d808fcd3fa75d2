"""Build the move catalog and species allow-lists from lookup service responses.

These jobs never call the service. They parse its stored raw responses, which include failures.
A response is *conclusive* if it is a 404 or a 200 with a valid body. Any other response leaves
the key unresolved, so it is never cached and the key stays in the backlog.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.text import lookup_name, move_slug, move_tokens
from skirmish.operators.cleaning import clean_creatures
from skirmish.sources.storage import (
    current_revision_path,
    exists,
    new_run_dir,
    next_revision_path,
    publishing,
)

log = logging.getLogger(__name__)

CACHE_SCHEMA = (
    "slug string, is_found boolean, move_name string, move_type string, damage_class string, "
    "move_power int, move_priority int"
)

# Maps each cache entry column to its key in a JSON cache file and its data type.
ENTRY_FIELDS = {
    "is_found": ("exists", "boolean"),
    "move_name": ("name", "string"),
    "move_type": ("type", "string"),
    "damage_class": ("damage_class", "string"),
    "move_power": ("power", "int"),
    "move_priority": ("priority", "int"),
}
ENTRY_COLUMNS = list(ENTRY_FIELDS)
ENTRIES_PER_CACHE_FILE = 50_000

# Read schemas for each JSON format. Leaf fields stay variants until their type is validated.
MOVE_BODY_SCHEMA = (
    "struct<name: variant, type: struct<name: variant>, damage_class: struct<name: variant>, "
    "power: variant, priority: variant>"
)
SPECIES_BODY_SCHEMA = "struct<moves: array<struct<move: struct<name: variant>>>>"
CACHE_FILE_SCHEMA = "map<string, map<string, variant>>"


def _with_parsed_json(rows: DataFrame, text: Column, shape: str) -> DataFrame:
    """Parse ``text`` into a ``document`` column, null unless it is exactly one JSON object.

    Fields that do not match the schema ``shape`` become null without affecting other fields. For
    duplicate keys, the last value is used.
    """
    # JSON allows duplicate keys, but Spark's parser accepts them only with this session setting.
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # Spark's parser ignores trailing content after the first value. Wrap the text in an array that
    # ends with its checksum, so trailing content either fails to parse or displaces the checksum.
    checksum = F.crc32(text.cast("binary"))
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("framed", "$[1]", "long") == checksum
    return (
        rows.withColumn("framed", F.try_parse_json(wrapped_json))
        .withColumn(
            "document",
            F.when(is_single_value, F.try_variant_get("framed", "$[0]", shape)),
        )
        .drop("framed")
    )


def _strict_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant if its JSON type matches, else return null. Avoids coercing "80" to 80."""
    json_type = {"string": "STRING", "int": "BIGINT", "boolean": "BOOLEAN"}[data_type]
    return F.when(F.schema_of_variant(value) == json_type, value.try_cast(data_type))


def parse_move_responses(responses: DataFrame) -> DataFrame:
    """Parse each move response into a ``verdict`` and, if it is 'found', the move's attributes."""
    status = F.col("http_status")
    attributes = {
        "move_name": _strict_cast_variant(F.col("document.name"), "string"),
        "move_type": _strict_cast_variant(F.col("document.type.name"), "string"),
        "damage_class": _strict_cast_variant(
            F.col("document.damage_class.name"), "string"
        ),
        "move_power": _strict_cast_variant(F.col("document.power"), "int"),
        "move_priority": _strict_cast_variant(F.col("document.priority"), "int"),
    }
    body = F.when(status == 200, F.col("body"))
    parsed = _with_parsed_json(responses, body, MOVE_BODY_SCHEMA).withColumns(
        attributes
    )

    is_found = (
        F.isnotnull("move_name")
        & F.isnotnull("move_type")
        & F.isnotnull("damage_class")
    )
    verdict = (
        F.when(is_found, "found")
        .when(status == 200, "bad_body")
        .when(status == 404, "not_found")
        .otherwise("failed")
    )
    return parsed.select(
        "response_id",
        "fetched_at",
        "slug",
        verdict.alias("verdict"),
        *[F.when(is_found, F.col(name)).alias(name) for name in attributes],
    )


def resolve_move_entries(responses: DataFrame, latest: bool = False) -> DataFrame:
    """Return one cache entry per slug from its earliest (or latest) conclusive response.

    Supports both batch and streaming DataFrames.
    """
    entry = F.struct(
        (F.col("verdict") == "found").alias("is_found"),
        F.coalesce("move_name", "slug").alias("move_name"),
        "move_type",
        "damage_class",
        "move_power",
        "move_priority",
        "response_id",
    )
    # Failures get a null sort key, so the aggregate skips them. A filter would be pushed below the
    # projection and reparse every body for each field it references.
    is_conclusive = F.col("verdict").isin("found", "not_found")
    sort_key = F.when(is_conclusive, F.struct("fetched_at", "response_id"))
    agg_func = F.max_by if latest else F.min_by
    return (
        parse_move_responses(responses)
        .groupBy("slug")
        .agg(agg_func(entry, sort_key).alias("entry"))
        .filter(F.isnotnull("entry"))
        .select("slug", "entry.*")
    )


def build_move_catalog(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the cache with the earliest conclusive response for each uncached slug."""
    new_entries = resolve_move_entries(responses).join(cache, "slug", "left_anti")
    return cache.select("slug", *ENTRY_COLUMNS).unionByName(
        new_entries.drop("response_id")
    )


def resolve_species_allow_lists(responses: DataFrame) -> DataFrame:
    """Return each requested species' allow-list from its earliest conclusive response.

    Supports both batch and streaming DataFrames.
    """
    status = F.col("http_status")
    move_names = F.transform(
        "document.moves",
        lambda entry: _strict_cast_variant(entry["move"]["name"], "string"),
    )
    lookup_result = F.struct("response_id", (status == 200).alias("is_found"), "moves")
    is_conclusive = (status == 404) | F.isnotnull("moves")
    sort_key = F.when(is_conclusive, F.struct("fetched_at", "response_id"))
    return (
        _with_parsed_json(
            responses, F.when(status == 200, F.col("body")), SPECIES_BODY_SCHEMA
        )
        .withColumn(
            "moves", F.sort_array(F.array_distinct(F.array_compact(move_names)))
        )
        .groupBy(lookup_name("species_key").alias("species"))
        .agg(F.min_by(lookup_result, sort_key).alias("answer"))
        .select(
            "species",
            "answer.response_id",
            "answer.is_found",
            F.coalesce("answer.moves", F.array()).alias("allowed_moves"),
        )
    )


def move_response_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored move responses into typed, deduplicated rows classified by ``verdict``."""
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")
    # Deduplicate after parsing to avoid shuffling the response bodies.
    return parse_move_responses(responses).drop("fetched_at").distinct()


def species_allow_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves each species may learn, with the id of the source response."""
    responses = spark.read.parquet(f"{data_dir}/species_responses.parquet")
    return resolve_species_allow_lists(responses).withColumn(
        "move_count", F.size("allowed_moves")
    )


def load_move_cache(spark: SparkSession, data_dir: str, cache_dir: str) -> DataFrame:
    """Load the latest cache revision, falling back to the input table, then to an empty cache."""
    for path in (
        current_revision_path(spark, cache_dir),
        f"{data_dir}/move_cache.parquet",
    ):
        if path and exists(spark, path):
            return spark.read.schema(CACHE_SCHEMA).parquet(path)
    return spark.createDataFrame([], CACHE_SCHEMA)


def move_cache_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert newly resolved slugs into the stored ``move_cache``, leaving existing ones unchanged.

    Returns the stored cache. ``is_new`` flags slugs missing from the input table, so a rerun
    returns the same rows.
    """
    output_dir = output_dir or new_run_dir(spark, "move_cache_refresh")
    cache_dir = f"{output_dir}/move_cache"
    cache = load_move_cache(spark, data_dir, cache_dir)
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    revision_path = next_revision_path(spark, cache_dir)
    with publishing(spark, revision_path) as staging_path:
        build_move_catalog(cache, responses).write.parquet(staging_path)

    stored_cache = spark.read.parquet(revision_path)
    if not exists(spark, f"{data_dir}/move_cache.parquet"):
        return stored_cache.withColumn("is_new", F.lit(True))
    input_cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    existing_slugs = input_cache.select("slug", F.lit(False).alias("is_new"))
    return stored_cache.join(existing_slugs, "slug", "left").fillna({"is_new": True})


def move_cache_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each slug's latest conclusive response into the stored ``move_cache``.

    This corrects stale power values and failed fetches that were cached as missing moves. Returns
    the stored cache with the ``action`` this run took on each slug.
    """
    output_dir = output_dir or new_run_dir(spark, "move_cache_repair")
    cache_dir = f"{output_dir}/move_cache"
    cache = load_move_cache(spark, data_dir, cache_dir)
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    entry = F.struct(*ENTRY_COLUMNS)
    cached_entries = cache.select("slug", entry.alias("cached"))
    latest_entries = resolve_move_entries(responses, latest=True).select(
        "slug", entry.alias("answer")
    )
    # Treat two not-found entries as equal even if their move names differ.
    both_not_found = ~F.col("cached.is_found") & ~F.col("answer.is_found")
    merged_entry = F.when(both_not_found, F.col("cached")).otherwise(
        F.coalesce("answer", "cached")
    )
    upserted = cached_entries.join(latest_entries, "slug", "full").withColumn(
        "entry", merged_entry
    )

    revision_path = next_revision_path(spark, cache_dir)
    with publishing(spark, revision_path) as staging_path:
        upserted.select("slug", "entry.*").write.parquet(staging_path)

    action = (
        F.when(F.isnull("cached"), "inserted")
        .when(entry == F.col("cached"), "kept")
        .otherwise("updated")
    )
    return (
        spark.read.parquet(revision_path)
        .join(cached_entries, "slug", "left")
        .select("slug", *ENTRY_COLUMNS, action.alias("action"))
    )


def parse_cache_files(files: DataFrame) -> DataFrame:
    """Parse the JSON cache files in ``json_text`` into one row per entry.

    A file without entries yields one row with a null slug; ``is_readable`` distinguishes an empty
    cache from a malformed one. ``is_found`` is null for entries without a boolean ``exists`` field.
    """
    fields = {
        name: _strict_cast_variant(F.col("entry")[key], data_type)
        for name, (key, data_type) in ENTRY_FIELDS.items()
    }
    return (
        _with_parsed_json(files, F.col("json_text"), CACHE_FILE_SCHEMA)
        .withColumn("is_readable", F.isnotnull("document"))
        .select("*", F.explode_outer("document").alias("slug", "entry"))
        .withColumns(fields)
        .drop("json_text", "document", "entry")
    )


def cache_file_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge JSON cache files from multiple machines, keeping the earliest entry for each slug.

    Writes the ``imported_catalog`` and ``unreadable_cache_files`` tables, and exports the catalog
    in the cache file format to ``imported_catalog_json``, sharded with one JSON object per file.
    Returns the entries read back from that export, each with the id of its source file.
    """
    output_dir = output_dir or new_run_dir(spark, "cache_file_import")
    entries = parse_cache_files(
        spark.read.parquet(f"{data_dir}/cache_files.parquet")
    ).persist()

    unreadable_files = entries.filter(~F.col("is_readable")).select(
        "cache_file_id", "saved_at"
    )
    unreadable_files.write.parquet(f"{output_dir}/unreadable_cache_files")
    log.info("Skipped %d unreadable cache files", unreadable_files.count())

    earliest_entry = F.min_by(
        F.struct(*ENTRY_COLUMNS, "cache_file_id"), F.struct("saved_at", "cache_file_id")
    )
    (
        entries.filter(F.isnotnull("is_found"))
        .groupBy("slug")
        .agg(earliest_entry.alias("earliest"), F.count("*").alias("file_count"))
        .select("slug", "earliest.*", "file_count")
        .write.parquet(f"{output_dir}/imported_catalog")
    )
    entries.unpersist()

    catalog = spark.read.parquet(f"{output_dir}/imported_catalog")
    shard_count = catalog.count() // ENTRIES_PER_CACHE_FILE + 1
    entry = F.struct(
        *[F.col(name).alias(key) for name, (key, _) in ENTRY_FIELDS.items()]
    )
    entries_by_slug = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("slug", entry)))
    )
    (
        catalog.groupBy(F.pmod(F.xxhash64("slug"), F.lit(shard_count)))
        .agg(
            F.to_json(entries_by_slug, {"ignoreNullFields": "false"}).alias("json_text")
        )
        .select("json_text")
        .write.option("maxRecordsPerFile", 1)
        .text(f"{output_dir}/imported_catalog_json")
    )

    exported_files = spark.read.text(f"{output_dir}/imported_catalog_json").toDF(
        "json_text"
    )
    lineage = catalog.select("slug", "cache_file_id", "file_count")
    return (
        parse_cache_files(exported_files).join(lineage, "slug").select(catalog.columns)
    )


def fetch_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``fetch_backlog``: unresolved moves and species, with creature and failure counts."""
    output_dir = output_dir or new_run_dir(spark, "fetch_backlog")
    creatures = clean_creatures(spark.read.parquet(f"{data_dir}/creatures.parquet"))
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    move_responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")
    species_responses = spark.read.parquet(f"{data_dir}/species_responses.parquet")

    attempt_count = F.count_distinct("response_id").alias("failed_attempts")
    listed_slugs = F.array_distinct(F.transform(move_tokens("moves"), move_slug))
    pending_moves = (
        creatures.select(F.explode(listed_slugs).alias("slug"))
        .groupBy("slug")
        .agg(F.count("*").alias("creature_count"))
        .join(cache, "slug", "left_anti")
        .join(resolve_move_entries(move_responses), "slug", "left_anti")
        .join(move_responses.groupBy("slug").agg(attempt_count), "slug", "left")
        .withColumnRenamed("slug", "lookup_key")
        .select(F.lit("move").alias("kind"), "*")
    )

    resolved_species = resolve_species_allow_lists(species_responses).filter(
        F.isnotnull("response_id")
    )
    species_attempts = species_responses.groupBy(
        lookup_name("species_key").alias("species")
    ).agg(attempt_count)
    pending_species = (
        creatures.groupBy("species")
        .agg(F.count("*").alias("creature_count"))
        .join(resolved_species, "species", "left_anti")
        .join(species_attempts, "species", "left")
        .withColumnRenamed("species", "lookup_key")
        .select(F.lit("species").alias("kind"), "*")
    )

    backlog = pending_moves.unionByName(pending_species).fillna({"failed_attempts": 0})
    backlog.write.parquet(f"{output_dir}/fetch_backlog")
    return spark.read.parquet(f"{output_dir}/fetch_backlog")
