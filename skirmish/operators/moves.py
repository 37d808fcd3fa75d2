"""Jobs on the creatures' move lists: verifying moves, filtering them and deriving battle roles.

Cleaning fills a null move list with the single move 'Unknown', which is then verified like any
other move. The filter jobs read the raw roster, where a null list has no moves.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.combat import STATS
from skirmish.functions.text import (
    move_slug,
    move_tokens,
    roster_name,
    normalize_moves,
    strip,
)
from skirmish.operators.cleaning import clean_creatures
from skirmish.sources.catalog import (
    build_move_catalog,
    resolve_species_allow_lists,
    load_move_cache,
)
from skirmish.sources.storage import new_run_dir, next_revision_path, publishing

log = logging.getLogger(__name__)

Rules = Mapping[str, list[str]]

# Name substrings used to tag moves with zero or null power. The first matching tag is used.
TAG_KEYWORDS = {
    "physical_setup": ["swords-dance", "dragon-dance", "bulk-up"],
    "special_setup": ["nasty-plot", "calm-mind", "quiver-dance"],
    "hazard": ["stealth-rock", "spikes", "toxic-spikes"],
    "pivot": ["u-turn", "volt-switch", "flip-turn"],
}

# Required tags for each role. A creature gets the first role for which it has all the tags.
ROLE_TAGS = {
    "Hazard Setter": ["hazard"],
    "Pivot": ["pivot"],
    "Physical Setup Sweeper": ["physical_setup", "physical_attack"],
    "Special Setup Sweeper": ["special_setup", "special_attack"],
    "Physical Attacker": ["physical_attack"],
    "Special Attacker": ["special_attack"],
}
FALLBACK_ROLE = "Balanced"


def move_list_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the move lists into one row per token, with both normalised lookup keys."""
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")

    raw_tokens = creatures.select(
        "creature_id", F.posexplode(F.split("moves", ",")).alias("index", "piece")
    )
    return raw_tokens.select(
        "creature_id",
        (F.col("index") + 1).alias("token_no"),
        strip("piece").alias("token"),
        move_slug(strip("piece")).alias("slug"),
        normalize_moves("piece").alias("squashed"),
    )


def distinct_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct move token with its mention, creature and species counts."""
    creatures = clean_creatures(spark.read.parquet(f"{data_dir}/creatures.parquet"))

    mentions = creatures.withColumn("token", F.explode(move_tokens("moves")))
    return mentions.groupBy("token").agg(
        move_slug("token").alias("slug"),
        F.count("*").alias("mention_count"),
        F.count_distinct("creature_id").alias("creature_count"),
        F.count_distinct("species").alias("species_count"),
    )


def verify_moves(creatures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up the cleaned roster's moves in the catalog, returning one row per slug.

    An unmatched move uses its lexicographically smallest token as ``move_name``.
    """
    roster_moves = (
        creatures.select(F.explode(move_tokens("moves")).alias("token"))
        .distinct()
        .groupBy(move_slug("token").alias("slug"))
        .agg(F.min("token").alias("spelling"))
    )
    return roster_moves.join(catalog.filter(F.col("is_found")), "slug", "left").select(
        "slug",
        F.coalesce("move_name", "spelling").alias("move_name"),
        F.isnotnull("is_found").alias("is_found"),
        "move_type",
        "damage_class",
        "move_power",
    )


def move_verification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``move_verification`` with each roster move's lookup status and catalog attributes."""
    output_dir = output_dir or new_run_dir(spark, "move_verification_report")
    creatures = clean_creatures(spark.read.parquet(f"{data_dir}/creatures.parquet"))
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    report = verify_moves(creatures, build_move_catalog(cache, responses))
    report.write.parquet(f"{output_dir}/move_verification")
    return spark.read.parquet(f"{output_dir}/move_verification")


def move_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves, mentions and creatures by move status: valid, invalid or unresolved."""
    creatures = clean_creatures(spark.read.parquet(f"{data_dir}/creatures.parquet"))
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    slugs = F.transform(move_tokens("moves"), move_slug)
    is_found = F.col("is_found")
    status = (
        F.when(is_found, "valid").when(~is_found, "invalid").otherwise("unresolved")
    )
    counts = (
        creatures.select("creature_id", F.explode(slugs).alias("slug"))
        .join(build_move_catalog(cache, responses), "slug", "left")
        .groupBy(status.alias("verdict"))
        .agg(
            F.count_distinct("slug").alias("move_count"),
            F.count("*").alias("mention_count"),
            F.count_distinct("creature_id").alias("creature_count"),
        )
    )
    all_statuses = spark.range(1).select(
        F.explode(F.lit(["valid", "invalid", "unresolved"])).alias("verdict")
    )
    return all_statuses.join(counts, "verdict", "left").fillna(0)


def tag_moves(catalog: DataFrame, tag_keywords: Rules = TAG_KEYWORDS) -> DataFrame:
    """Filter the catalog to valid moves and add ``tag``.

    Moves with non-zero power are tagged by damage class, and all others by name keyword.
    """
    class_tag = F.when(F.col("damage_class") == "physical", "physical_attack").when(
        F.col("damage_class") == "special", "special_attack"
    )
    keyword_tag = F.coalesce(
        *[
            F.when(F.col("move_name").contains(keyword), tag)
            for tag, keywords in tag_keywords.items()
            for keyword in keywords
        ]
    )
    tag = F.when(F.col("move_power") != 0, class_tag).otherwise(keyword_tag)
    return catalog.filter(F.col("is_found")).withColumn("tag", tag)


def move_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each valid move as an attack, a setup move, a hazard or a pivot."""
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    tagged = tag_moves(build_move_catalog(cache, responses))
    return tagged.select("slug", "damage_class", "move_power", "tag")


def _role_from_tags(tags_column: str, role_tags: Rules = ROLE_TAGS) -> Column:
    """Return the first role matching a nullable array of tags, or ``FALLBACK_ROLE``."""
    role_matches = [
        F.when(
            F.size(F.array_intersect(tags_column, F.lit(required))) == len(required),
            role,
        )
        for role, required in role_tags.items()
    ]
    return F.coalesce(*role_matches, F.lit(FALLBACK_ROLE))


def assign_roles(
    creatures: DataFrame,
    catalog: DataFrame,
    tag_keywords: Rules = TAG_KEYWORDS,
    role_tags: Rules = ROLE_TAGS,
) -> DataFrame:
    """Add ``parsed_moves`` and ``role`` to the cleaned roster."""
    parsed = creatures.withColumn("parsed_moves", move_tokens("moves"))
    slugs = F.array_distinct(F.transform("parsed_moves", move_slug))
    tags = (
        parsed.select("creature_id", F.explode(slugs).alias("slug"))
        .join(tag_moves(catalog, tag_keywords).filter(F.isnotnull("tag")), "slug")
        .groupBy("creature_id")
        .agg(F.collect_set("tag").alias("tags"))
    )
    tagged = parsed.join(tags, "creature_id", "left")
    return tagged.withColumn("role", _role_from_tags("tags", role_tags)).drop("tags")


def role_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each creature a battle role based on its verified moves.

    Writes ``move_cache`` (including newly resolved moves), ``creature_roles`` (the cleaned roster
    with parsed moves and role) and ``move_verification``. Each run adds a revision to all three,
    so it can reuse the previous run's cache.
    """
    output_dir = output_dir or new_run_dir(spark, "role_classification")
    creatures = clean_creatures(spark.read.parquet(f"{data_dir}/creatures.parquet"))
    cache = load_move_cache(spark, data_dir, f"{output_dir}/move_cache")
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    cache_dir = next_revision_path(spark, f"{output_dir}/move_cache")
    with publishing(spark, cache_dir) as staging_dir:
        build_move_catalog(cache, responses).write.parquet(staging_dir)
    catalog = spark.read.parquet(cache_dir)

    roles_dir = next_revision_path(spark, f"{output_dir}/creature_roles")
    with publishing(spark, roles_dir) as staging_dir:
        assign_roles(creatures, catalog).write.parquet(staging_dir)
    report_dir = next_revision_path(spark, f"{output_dir}/move_verification")
    with publishing(spark, report_dir) as staging_dir:
        verify_moves(creatures, catalog).write.parquet(staging_dir)

    report = spark.read.parquet(report_dir)
    n_valid, n_invalid = report.agg(
        F.count_if("is_found"), F.count_if(~F.col("is_found"))
    ).first()
    log.info("The rosters list %d valid and %d invalid moves", n_valid, n_invalid)
    return spark.read.parquet(roles_dir).select("creature_id", "parsed_moves", "role")


def role_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the roster by role and primary type, with subtotals and a grand total."""
    creatures = clean_creatures(spark.read.parquet(f"{data_dir}/creatures.parquet"))
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    grains = F.lit(["role_type", "role", "type", "total"])
    return (
        assign_roles(creatures, build_move_catalog(cache, responses))
        .fillna({"type1": "None"})
        .withColumn("stat_sum", sum(F.col(stat).cast("double") for stat in STATS))
        .cube("role", "type1")
        .agg(
            grains[F.grouping_id()].alias("grain"),
            F.count("*").alias("creature_count"),
            F.count_distinct("species").alias("species_count"),
            F.avg("stat_sum").alias("mean_stat_sum"),
        )
        .fillna("ALL", subset=["role", "type1"])
        .select(
            "grain", "role", "type1", "creature_count", "species_count", "mean_stat_sum"
        )
    )


def filter_attacking_moves(catalog: DataFrame) -> DataFrame:
    """Return the damaging moves, with ``move_type`` capitalised to match the type chart."""
    move_type = F.col("move_type")
    capitalised = F.concat(
        F.upper(F.left(move_type, F.lit(1))), F.substr(move_type, F.lit(2))
    )
    return catalog.filter(
        F.col("is_found")
        & (F.col("move_power") > 0)
        & F.col("damage_class").isin("physical", "special")
    ).select("slug", capitalised.alias("move_type"), "damage_class", "move_power")


def move_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defending types weak to any of a creature's attacks, and those resisting all."""
    creatures = clean_creatures(spark.read.parquet(f"{data_dir}/creatures.parquet"))
    chart = spark.read.parquet(f"{data_dir}/type_chart.parquet")
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    slugs = F.array_distinct(F.transform(move_tokens("moves"), move_slug))
    creature_attack_types = (
        creatures.select("creature_id", F.explode(slugs).alias("slug"))
        .join(filter_attacking_moves(build_move_catalog(cache, responses)), "slug")
        .groupBy("creature_id")
        .agg(F.sort_array(F.collect_set("move_type")).alias("attack_types"))
    )

    # Compute coverage once per distinct set of attack types. A missing chart entry implies a
    # multiplier of 1, so is_wall requires an entry below 1 for every attack type in the set.
    multiplier = F.col("multiplier")
    defend_type = F.col("defend_type")
    coverage = (
        creature_attack_types.select("attack_types")
        .distinct()
        .withColumn("attack_type", F.explode("attack_types"))
        .join(chart, "attack_type")
        .groupBy("attack_types", defend_type)
        .agg(
            F.bool_or(multiplier > 1).alias("is_hit_hard"),
            (F.count_if(multiplier < 1) == F.size("attack_types")).alias("is_wall"),
        )
        .groupBy("attack_types")
        .agg(
            *[
                F.sort_array(F.collect_list(F.when(F.col(flag), defend_type))).alias(
                    name
                )
                for name, flag in [
                    ("strong_against", "is_hit_hard"),
                    ("walled_by", "is_wall"),
                ]
            ]
        )
    )
    with_coverage = creature_attack_types.join(
        coverage.hint("rebalance"), "attack_types", "left"
    )
    array_columns = ["attack_types", "strong_against", "walled_by"]
    return creatures.join(with_coverage, "creature_id", "left").select(
        "creature_id",
        *[F.coalesce(name, F.array()).alias(name) for name in array_columns],
    )


def with_allow_lists(creatures: DataFrame, species_responses: DataFrame) -> DataFrame:
    """Add the ``name`` join key, ``allowed_moves`` and ``has_allow_list`` to each creature."""
    allow_lists = (
        resolve_species_allow_lists(species_responses)
        .filter(F.col("is_found"))
        .select(F.col("species").alias("name"), "allowed_moves")
        # AQE can split a skewed join key only if both sides are shuffled for the join, so the
        # allow-lists must not reuse the partitioning of their aggregation.
        .hint("rebalance")
    )
    return (
        creatures.withColumn("name", roster_name("species"))
        .join(allow_lists, "name", "left")
        .withColumn("has_allow_list", F.isnotnull("allowed_moves"))
        .withColumn("allowed_moves", F.coalesce("allowed_moves", F.array()))
    )


def filter_legal_slugs(moves_column: str, allow_list_column: str) -> Column:
    """Return the move slugs that are in the allow-list, preserving order and duplicates."""
    slugs = F.transform(move_tokens(moves_column), move_slug)
    return F.filter(slugs, lambda slug: F.array_contains(allow_list_column, slug))


def legal_move_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter each move list by its species' allow-list and write ``filtered_creatures``.

    Moves are compared as slugs, so 'Calm Mind' is kept as 'calm-mind'.
    """
    output_dir = output_dir or new_run_dir(spark, "legal_move_filter")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    species_responses = spark.read.parquet(f"{data_dir}/species_responses.parquet")

    rejected_moves = F.filter(
        move_tokens("moves"),
        lambda token: ~F.array_contains("allowed_moves", move_slug(token)),
    )
    (
        with_allow_lists(creatures, species_responses)
        .withColumn("kept", filter_legal_slugs("moves", "allowed_moves"))
        .select(
            *creatures.columns,
            F.array_join("kept", ", ").alias("filtered_moves"),
            F.size("kept").alias("kept_count"),
            rejected_moves.alias("rejected_moves"),
        )
        .write.parquet(f"{output_dir}/filtered_creatures")
    )
    filtered = spark.read.parquet(f"{output_dir}/filtered_creatures")
    return filtered.select(
        "creature_id", "filtered_moves", "kept_count", "rejected_moves"
    )


def illegal_move_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report roster moves assigned to species that cannot learn them.

    Species without an allow-list are excluded, since all their moves would count as illegal.
    """
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    species_responses = spark.read.parquet(f"{data_dir}/species_responses.parquet")
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    move_responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    slugs = F.array_distinct(
        F.array_remove(F.transform(move_tokens("moves"), move_slug), "")
    )
    violating_species = F.when(
        ~F.array_contains("allowed_moves", F.col("slug")), F.col("name")
    )
    violations = (
        with_allow_lists(creatures, species_responses)
        .filter(F.col("has_allow_list"))
        .withColumn("slug", F.explode(slugs))
        .select("slug", violating_species.alias("offender"))
        .groupBy("slug")
        .agg(
            F.count("*").alias("creature_count"),
            F.count("offender").alias("illegal_count"),
            F.count_distinct("offender").alias("illegal_species"),
        )
        .filter(F.col("illegal_count") > 0)
    )
    return violations.join(
        build_move_catalog(cache, move_responses), "slug", "left"
    ).select(
        "slug",
        F.coalesce("is_found", F.lit(False)).alias("is_found"),
        "creature_count",
        "illegal_count",
        "illegal_species",
        (F.col("illegal_count") / F.col("creature_count")).alias("illegal_share"),
    )


def role_shift_after_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature's role before and after its illegal moves are filtered out."""
    creatures = clean_creatures(spark.read.parquet(f"{data_dir}/creatures.parquet"))
    species_responses = spark.read.parquet(f"{data_dir}/species_responses.parquet")
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    move_responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    # A cleaned move list has at least one token, so the explode drops no creatures.
    mentions = (
        with_allow_lists(creatures, species_responses)
        .withColumn("slug", F.explode(F.transform(move_tokens("moves"), move_slug)))
        .withColumn("is_legal", F.array_contains("allowed_moves", F.col("slug")))
    )
    return (
        mentions.join(
            tag_moves(build_move_catalog(cache, move_responses)), "slug", "left"
        )
        .groupBy("creature_id")
        .agg(
            F.collect_set("tag").alias("all_tags"),
            F.collect_set(F.when(F.col("is_legal"), F.col("tag"))).alias("legal_tags"),
            F.count_if(~F.col("is_legal")).cast("int").alias("removed_count"),
        )
        .select(
            "creature_id",
            _role_from_tags("all_tags").alias("role_before"),
            _role_from_tags("legal_tags").alias("role_after"),
            "removed_count",
        )
    )
