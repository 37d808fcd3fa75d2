"""Recommend a move for each creature, based on the damage it would deal within its league.

For a given move type and damage class, opponents differ only in defence and type effectiveness.
Each league is therefore pre-aggregated into *defence profiles* with counts, and an attack is scored
once per profile instead of once per opponent. The join is salted to mitigate skew by spreading
large leagues over many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.combat import (
    TypeChart,
    damage_from_defence,
    defence_stat,
    fighter_struct,
)
from skirmish.functions.text import move_slug, move_tokens
from skirmish.operators.moves import filter_attacking_moves, with_allow_lists
from skirmish.sources.catalog import build_move_catalog
from skirmish.sources.storage import ensure_checkpoint_dir

ATTACKS_PER_GROUP = 1024
# Join keys for defence profiles. The move type is wrapped in an array to make the join null-safe.
ATTACK_GROUP_KEYS = ["league_id", "type_key", "is_physical"]


def _has_nonzero_defences(side: Column) -> Column:
    return (side["defence"] != 0) & (side["sp_defence"] != 0)


def with_league_damage(
    attacks: DataFrame, fighters: DataFrame, chart: TypeChart
) -> DataFrame:
    """Add each attack's ``total_damage`` to all other fighters in its league with nonzero defences.

    Both inputs need ``league_id`` and the fighter struct ``own``. ``attacks`` must be deduplicated
    and also have ``move_type``, ``is_physical`` and ``move_power``; all its columns are preserved.
    """
    spark = attacks.sparkSession
    columns = attacks.columns
    ensure_checkpoint_dir(spark)
    fighter = F.col("own")
    move_type = F.col("move_type")
    is_physical = F.col("is_physical")
    keyed_attacks = attacks.withColumn("type_key", F.array(move_type)).checkpoint()
    salt_counts = keyed_attacks.groupBy(ATTACK_GROUP_KEYS).agg(
        F.ceil(F.count("*") / ATTACKS_PER_GROUP).alias("groups")
    )
    defence_profiles = (
        fighters.filter(_has_nonzero_defences(fighter))
        .join(salt_counts.hint("rebalance"), "league_id")
        .withColumn("move_type", F.col("type_key")[0])
        .withColumn("factor", chart.effectiveness(move_type, fighter))
        .groupBy(
            *ATTACK_GROUP_KEYS,
            "groups",
            "factor",
            defence_stat(fighter, is_physical).alias("guard"),
        )
        .count()
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .drop("groups")
    )

    def compute_damage(defence: Column, factor: Column) -> Column:
        power = F.col("move_power")
        return damage_from_defence(
            fighter, defence, factor, power, move_type, is_physical
        ).cast("double")

    # The profile counts include the attacker, so subtract its self-damage from the total.
    self_damage = compute_damage(
        defence_stat(fighter, is_physical), chart.effectiveness(move_type, fighter)
    )
    salted_keys = [*ATTACK_GROUP_KEYS, "group"]
    return (
        keyed_attacks.join(salt_counts.hint("rebalance"), ATTACK_GROUP_KEYS)
        .withColumn(
            "group", F.pmod(F.xxhash64(fighter["creature_id"]), F.col("groups"))
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *salted_keys)
        .join(defence_profiles.hint("merge"), salted_keys)
        .groupBy(*dict.fromkeys([*salted_keys, *columns]))
        .agg(
            F.sum(
                F.col("count") * compute_damage(F.col("guard"), F.col("factor"))
            ).alias("to_all")
        )
        .withColumn(
            "to_itself",
            F.when(_has_nonzero_defences(fighter), self_damage).otherwise(0.0),
        )
        .select(*columns, (F.col("to_all") - F.col("to_itself")).alias("total_damage"))
    )


def best_learnable_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature's best legal attack by mean damage, overall and among its listed moves.

    Opponents are the other creatures in its league with both defences nonzero. Ties are broken by
    ascending slug. Either move is null if the creature has no such attack or no opponents.
    """
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))
    species_responses = spark.read.parquet(f"{data_dir}/species_responses.parquet")
    cache = spark.read.parquet(f"{data_dir}/move_cache.parquet")
    move_responses = spark.read.parquet(f"{data_dir}/move_responses.parquet")

    filled_creatures = creatures.withColumn(
        "creature_level", F.zeroifnull("creature_level").cast("double")
    )
    fighter, slug = F.col("own"), F.col("slug")
    fighters = filled_creatures.select(
        "league_id", fighter_struct("creature_level").alias("own")
    )
    # Moves with the same type, class and power always tie, so keep only the minimum slug.
    attacks = (
        with_allow_lists(filled_creatures, species_responses)
        .select(
            "league_id",
            fighter_struct("creature_level").alias("own"),
            F.transform(move_tokens("moves"), move_slug).alias("listed"),
            "allowed_moves",
        )
        .select(
            "league_id",
            fighter,
            F.inline(
                F.transform(
                    "allowed_moves",
                    lambda move: F.struct(
                        move.alias("slug"),
                        F.array_contains("listed", move).alias("is_listed"),
                    ),
                )
            ),
        )
        .join(
            filter_attacking_moves(build_move_catalog(cache, move_responses)).hint(
                "rebalance"
            ),
            "slug",
        )
        .withColumn("is_physical", F.col("damage_class") == "physical")
        .groupBy("league_id", fighter, "move_type", "is_physical", "move_power")
        .agg(
            F.min(slug).alias("slug"),
            F.min(F.when(F.col("is_listed"), slug)).alias("listed_slug"),
        )
    )

    def best_move_agg(slug_column: str) -> Column:
        sort_key = F.struct(
            (-F.col("total_damage")).alias("shortfall"),
            F.col(slug_column).alias("move"),
        )
        return F.min(F.when(F.col(slug_column).isNotNull(), sort_key))

    best_moves = (
        with_league_damage(attacks, fighters, chart)
        .groupBy(fighter["creature_id"].alias("creature_id"))
        .agg(
            best_move_agg("slug").alias("best"),
            best_move_agg("listed_slug").alias("current"),
        )
    )
    league_sizes = fighters.groupBy("league_id").agg(
        F.count_if(_has_nonzero_defences(fighter)).alias("size")
    )
    opponent_count = F.col("opponent_count")
    output_columns = [
        F.when(opponent_count > 0, value).alias(f"{choice}_{name}")
        for choice in ("best", "current")
        for name, value in [
            ("move", F.col(choice)["move"]),
            ("damage", -F.col(choice)["shortfall"] / opponent_count),
        ]
    ]
    return (
        fighters.join(league_sizes.hint("rebalance"), "league_id")
        .select(
            fighter["creature_id"].alias("creature_id"),
            (F.col("size") - _has_nonzero_defences(fighter).cast("int")).alias(
                "opponent_count"
            ),
        )
        .join(best_moves, "creature_id", "left")
        .select("creature_id", opponent_count, *output_columns)
    )
