"""Jobs on the two request logs: predicting match outcomes and calculating move damage.

Species names in requests are free text. Each name resolves to the first matching roster row.
The logs contain duplicate rows, and every job counts each request once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.functions.combat import (
    DEFAULT_LEVEL,
    DIFFERENTIAL_WEIGHTS,
    STATS,
    TYPE_SLOTS,
    TypeChart,
    damage,
    defence_stat,
    example_damage,
    fighter_struct,
    same_type_bonus,
    stat_differential,
    type_advantage,
    predict_by_weighted_vote,
    wins_exchange,
)
from skirmish.functions.text import lookup_name, move_slug, move_tokens
from skirmish.operators.cleaning import deduplicate_by_species
from skirmish.operators.moves import filter_attacking_moves
from skirmish.sources.catalog import build_move_catalog

# Sketches with 2^14 buckets estimate distinct counts with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def resolve_names(
    requests: DataFrame,
    creatures: DataFrame,
    p1_column: str,
    p2_column: str,
    how: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Normalise two name columns and join the matching fighter structs as ``p1`` and ``p2``.

    With ``how="inner"`` requests with an unknown name are dropped; with ``"left"`` that side's
    fighter is null. ``requests`` may be a streaming DataFrame.
    """
    has_levels = "creature_level" in creatures.columns
    level = F.zeroifnull("creature_level") if has_levels else F.lit(DEFAULT_LEVEL)
    creatures = creatures.withColumn("creature_level", level.cast("double"))
    # Requests are skewed towards a few species. AQE splits a skewed join key only if both sides
    # are shuffled for the join, and without the rebalance the species side would reuse the
    # partitioning of its aggregation.
    species = deduplicate_by_species(creatures).hint("rebalance")
    fighters = species.select(
        "species", fighter_struct("creature_level", *extra_columns)
    )
    for side, join_key in [("p1", p1_column), ("p2", p2_column)]:
        normalised = requests.withColumn(join_key, lookup_name(join_key))
        requests = normalised.join(fighters.toDF(join_key, side), join_key, how)
    return requests


def request_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both names of every match request to roster rows, and flag unmatched names."""
    requests = spark.read.parquet(f"{data_dir}/match_requests.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")

    matches = requests.select("request_id", "p1_species", "p2_species").distinct()
    status = (
        F.when(F.isnull("p1_id") & F.isnull("p2_id"), "both_unknown")
        .when(F.isnull("p1_id"), "p1_unknown")
        .when(F.isnull("p2_id"), "p2_unknown")
        .otherwise("ok")
    )
    return (
        resolve_names(matches, creatures, "p1_species", "p2_species", "left")
        .select(
            "request_id",
            F.col("p1.creature_id").alias("p1_id"),
            F.col("p2.creature_id").alias("p2_id"),
        )
        .withColumn("status", status)
    )


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair features and the weighted-vote prediction for matches whose names resolve."""
    requests = spark.read.parquet(f"{data_dir}/match_requests.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    matches = requests.select("request_id", "p1_species", "p2_species").distinct()
    p1, p2 = F.col("p1"), F.col("p2")
    multiplier = chart.multiplier(p1, p2)
    return resolve_names(
        matches, creatures, "p1_species", "p2_species", "inner"
    ).select(
        "request_id",
        p1["creature_id"].alias("p1_id"),
        p2["creature_id"].alias("p2_id"),
        multiplier.alias("multiplier"),
        type_advantage(multiplier).alias("type_advantage"),
        stat_differential(p1, p2).alias("stat_differential"),
        *[(p1[stat] - p2[stat]).alias(f"delta_{stat}") for stat in STATS],
        predict_by_weighted_vote(chart, p1, p2).alias("outcome"),
    )


def rule_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often predictions change with swapped sides or fewer stats in the differential."""
    requests = spark.read.parquet(f"{data_dir}/match_requests.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    matches = requests.select("request_id", "p1_species", "p2_species").distinct()
    p1, p2 = F.col("p1"), F.col("p2")
    subset_weights = {
        stat: DIFFERENTIAL_WEIGHTS[stat] for stat in ["hp", "attack", "defence"]
    }
    return (
        resolve_names(matches, creatures, "p1_species", "p2_species", "inner")
        .groupBy(
            predict_by_weighted_vote(chart, p1, p2).alias("outcome"),
            predict_by_weighted_vote(chart, p1, p2, subset_weights).alias(
                "short_outcome"
            ),
            predict_by_weighted_vote(chart, p2, p1).alias("swapped_outcome"),
        )
        .agg(F.count("*").alias("request_count"))
    )


def match_damage_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the damage that each side of a match deals with its example move.

    The example move is physical, has the attacker's primary type and uses its attack stat as power.
    """
    requests = spark.read.parquet(f"{data_dir}/match_requests.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    matches = requests.select("request_id", "p1_species", "p2_species").distinct()
    p1, p2 = F.col("p1"), F.col("p2")
    return resolve_names(
        matches, creatures, "p1_species", "p2_species", "inner"
    ).select(
        "request_id",
        p1["creature_id"].alias("p1_id"),
        p2["creature_id"].alias("p2_id"),
        example_damage(chart, p1, p2).alias("p1_damage"),
        example_damage(chart, p2, p1).alias("p2_damage"),
    )


def _max_move_damage(attacker: Column, defender: Column) -> Column:
    """Return the maximum damage of the moves in the attacker's ``arsenal``.

    The result is null if the defence stat for any move is zero or null.
    """

    def update_max(acc: Column, move: Column) -> Column:
        is_physical = move["damage_class"] == "physical"
        offence = F.when(is_physical, attacker["attack"]).otherwise(
            attacker["sp_attack"]
        )
        defence = defence_stat(defender, is_physical)
        type_multiplier = F.coalesce(
            *[
                F.when(
                    move["move_type"] == defender[slot], defender[f"{slot}_exposure"]
                )
                for slot in TYPE_SLOTS
            ],
            F.lit(1.0),
        )
        move_damage = (
            F.try_divide(move["power"] * offence, defence)
            * type_multiplier
            * same_type_bonus(attacker, move["move_type"])
        )
        return F.when(acc.isNotNull() & (defence != 0), F.greatest(acc, move_damage))

    return F.aggregate(
        F.coalesce(attacker["arsenal"], F.array()), F.lit(0.0), update_max
    )


def best_move_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict matches using each side's highest-damage catalog move instead of the default move."""
    requests = spark.read.parquet(f"{data_dir}/match_requests.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    # Only the highest-power move of each type and damage class can deal the most damage, so the
    # collected array stays small regardless of the length of the move list.
    slugs = F.array_distinct(F.transform(move_tokens("moves"), move_slug))
    species = deduplicate_by_species(creatures)
    strongest_moves = (
        species.select("species", F.explode(slugs).alias("slug"))
        .join(filter_attacking_moves(build_move_catalog(cache, responses)), "slug")
        .groupBy("species", "move_type", "damage_class")
        .agg(F.max("move_power").alias("power"))
        .groupBy("species")
        .agg(
            F.collect_list(F.struct("move_type", "damage_class", "power")).alias(
                "arsenal"
            )
        )
    )
    # In a duel, the type chart applies only to moves matching one of the defender's two types.
    factors = {
        f"{slot}_exposure": chart.look_up(F.col(slot), F.col("type1"))
        for slot in TYPE_SLOTS
    }
    enriched = species.withColumns(factors).join(strongest_moves, "species", "left")

    matches = requests.select("request_id", "p1_species", "p2_species").distinct()
    p1, p2 = F.col("p1"), F.col("p2")
    return (
        resolve_names(
            matches,
            enriched,
            "p1_species",
            "p2_species",
            "inner",
            ["arsenal", *factors],
        )
        .withColumn("p1_hit", _max_move_damage(p1, p2))
        .withColumn("p2_hit", _max_move_damage(p2, p1))
        .withColumn("p1_wins", wins_exchange(p1, p2, F.col("p1_hit"), F.col("p2_hit")))
        .select("request_id", "p1_hit", "p2_hit", "p1_wins")
    )


def approx_popular_matchups(
    spark: SparkSession,
    data_dir: str,
    support_denominator: int = 5000,
    min_requests: int = 3,
) -> DataFrame:
    """Return frequently requested ordered species pairs.

    A pair must have at least ``min_requests`` requests and ``1 / support_denominator`` of the
    total. Counts are exact: deduplication already requires a shuffle, and a frequent-items sketch
    would need a second pass over its result.
    """
    requests = spark.read.parquet(f"{data_dir}/match_requests.parquet")

    species_columns = ["p1_species", "p2_species"]
    pair_counts = (
        requests.dropna(subset=species_columns)
        .select(
            "request_id",
            *[lookup_name(column).alias(column) for column in species_columns],
        )
        .distinct()
        .groupBy(*species_columns)
        .agg(F.count("*").alias("request_count"))
    )
    total = pair_counts.agg(F.sum("request_count")).scalar()
    count = F.col("request_count")
    return pair_counts.filter(
        (count >= min_requests) & (count * support_denominator >= total)
    )


def score_attacks(
    requests: DataFrame, creatures: DataFrame, chart: TypeChart
) -> DataFrame:
    """Add both sides' IDs, ``defender_hp`` and ``damage`` to batch or streaming damage requests.

    Damage is null if a name is unknown, the power is missing or the defence is 0.
    """
    attacker, defender = F.col("p1"), F.col("p2")
    power = F.col("move_power")
    move_type = F.col("move_type")
    is_physical = F.coalesce("is_physical", F.lit(True))
    return resolve_names(requests, creatures, "attacker", "defender", "left").select(
        *requests.columns,
        attacker["creature_id"].alias("attacker_id"),
        defender["creature_id"].alias("defender_id"),
        defender["hp"].alias("defender_hp"),
        damage(chart, attacker, defender, power, move_type, is_physical).alias(
            "damage"
        ),
    )


def expected_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested attack, recording the reason in ``status`` if it cannot be scored."""
    requests = spark.read.parquet(f"{data_dir}/damage_requests.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    status = (
        F.when(F.isnull("attacker_id"), "unknown_attacker")
        .when(F.isnull("defender_id"), "unknown_defender")
        .when(F.isnull("move_power"), "no_power")
        .when(F.isnull("damage"), "zero_defence")
        .otherwise("ok")
    )
    return score_attacks(
        requests.drop("requested_at").distinct(), creatures, chart
    ).select(
        "request_id", "attacker_id", "defender_id", status.alias("status"), "damage"
    )


def attacker_damage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, maximum and exact median damage and knockout count per attacking species."""
    requests = spark.read.parquet(f"{data_dir}/damage_requests.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    # Damage is an integer, so even the most frequent attacker reduces to a small histogram. Taking
    # the median from its cumulative count avoids sorting the attacker's requests in one task.
    histogram = (
        score_attacks(requests.drop("requested_at").distinct(), creatures, chart)
        .filter(F.isnotnull("damage"))
        .groupBy("attacker", "damage")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("damage") >= F.col("defender_hp")).alias("knockouts"),
        )
    )
    attacker_window = Window.partitionBy("attacker")
    midpoint = F.sum("hits").over(attacker_window) / 2
    cumulative = F.sum("hits").over(attacker_window.orderBy("damage"))
    return (
        histogram.withColumn(
            "is_middle", midpoint.between(cumulative - F.col("hits"), cumulative)
        )
        .groupBy("attacker")
        .agg(
            F.sum("hits").alias("request_count"),
            F.sum(F.col("damage") * F.col("hits")).alias("total_damage"),
            F.max("damage").alias("max_damage"),
            F.avg(F.when(F.col("is_middle"), F.col("damage"))).alias("median_damage"),
            F.sum("knockouts").alias("knockout_count"),
        )
    )


def approx_damage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 damage per move type, with a rank error within 0.1%."""
    requests = spark.read.parquet(f"{data_dir}/damage_requests.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    return (
        score_attacks(requests.drop("requested_at").distinct(), creatures, chart)
        .filter(F.isnotnull("damage"))
        .fillna({"move_type": "None"})
        .groupBy("move_type")
        .agg(
            F.count("*").alias("request_count"),
            F.percentile_approx("damage", [0.5, 0.9, 0.99], 2000).alias("percentiles"),
        )
        .select(
            "move_type",
            "request_count",
            F.col("percentiles")[0].alias("p50"),
            F.col("percentiles")[1].alias("p90"),
            F.col("percentiles")[2].alias("p99"),
        )
    )


def move_type_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per move type against immune, resistant, neutral and weak defenders."""
    requests = spark.read.parquet(f"{data_dir}/damage_requests.parquet")
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    # Pre-aggregate to one row per defender and move type to avoid skew in the join.
    attack_counts = (
        requests.select("request_id", "defender", "move_type")
        .distinct()
        .groupBy(lookup_name("defender").alias("species"), "move_type")
        .agg(F.count("*").alias("attacks"))
    )
    defenders = deduplicate_by_species(creatures).select(
        "species", fighter_struct().alias("defender")
    )

    count, factor = F.col("attacks"), F.col("factor")
    conditions = {
        "immune_count": factor == 0,
        "resisted_count": (factor < 1) & (factor != 0),
        "neutral_count": factor == 1,
        "strong_count": factor > 1,
    }
    return (
        attack_counts.join(defenders, "species")
        .withColumn(
            "factor", chart.effectiveness(F.col("move_type"), F.col("defender"))
        )
        .fillna({"move_type": "None"})
        .groupBy("move_type")
        .agg(
            F.sum(count).alias("request_count"),
            *[
                F.sum(count * cond.cast("int")).alias(name)
                for name, cond in conditions.items()
            ],
            (F.sum(count * factor) / F.sum(count)).alias("mean_effectiveness"),
        )
    )


def approx_daily_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attackers and pairs per UTC day, and cumulative distinct pairs.

    A single pass builds daily HyperLogLog sketches, which are unaffected by duplicate rows. The
    cumulative count comes from the union of the daily sketches, so its window processes only one
    row per day.
    """
    requests = spark.read.parquet(f"{data_dir}/damage_requests.parquet")

    epoch_day = F.floor(F.unix_seconds("requested_at") / 86400).cast("int")
    attacker = lookup_name("attacker")
    defender = lookup_name("defender")
    daily_sketches = (
        requests.dropna(subset=["attacker", "defender"])
        .groupBy(F.date_from_unix_date(epoch_day).alias("request_day"))
        .agg(
            F.hll_sketch_agg(F.xxhash64(attacker), HLL_LG_CONFIG_K).alias("attackers"),
            F.hll_sketch_agg(F.xxhash64(attacker, defender), HLL_LG_CONFIG_K).alias(
                "pairs"
            ),
        )
    )
    pairs_to_date = F.hll_union_agg("pairs").over(Window.orderBy("request_day"))
    return daily_sketches.select(
        "request_day",
        F.hll_sketch_estimate("attackers").alias("attacker_count"),
        F.hll_sketch_estimate("pairs").alias("pair_count"),
        F.hll_sketch_estimate(pairs_to_date).alias("pairs_to_date"),
    )
