"""Round-robin standings under the duel rule, computed without enumerating the pairs.

A pool of n species has n(n-1)/2 duels, too many to materialize. The first mover wins unless the
duel is an *upset*, so a species' win count is the number of opponents it outspeeds, minus its
upset losses, plus its upset wins. A duel is an upset when all three conditions hold:

1. the first mover comes earlier in turn order,
2. its attack is below the threshold needed to knock out the opponent, and
3. it deals less damage, i.e. has a lower damage sort key: attack x bonus x defence / exposure.

Each condition compares one value from each duellist, so counting upsets is a three-dimensional
dominance counting problem, which takes O(n log^2 n) work.

The count runs on *entries*: a duellist has one as first mover and one as second mover. Each holds
the three sort keys (``turn``, ``attack``, ``might``) and the weight of an upset in the duellist's
win count (``worth``). Entries are compared only within a duel group (``heat``). A *build* is a
combination of attack, defence, bonus and exposure.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.combat import (
    DUEL_MOVE_POWER,
    TypeChart,
    duellist_struct,
    fighter_struct,
    default_move_damage,
    wins_duel,
)
from skirmish.operators.cleaning import deduplicate_by_species
from skirmish.operators.ordering import number_rows, with_running_totals

# In an upset, the first mover precedes the second in all three sort orders. In the first two, ties
# sort the second mover first, so they are not upsets. Damage ties are won by the higher id.
UPSET_SORT_KEYS = [
    ["turn", "moves_first", "creature_id"],
    ["attack", "moves_first", "creature_id"],
    ["might", "creature_id", "moves_first"],
]

# Maximum number of rows passed to one call of the in-memory count.
BLOCK_SIZE = 16_384


def _count_upsets_within_blocks(
    blocks: DataFrame, sort_keys: list[list[str]]
) -> DataFrame:
    """Count upsets between entries in the same block (``slab``) using in-memory bitsets."""

    def count_preceding(
        sort_orders: list[np.ndarray], is_counted: np.ndarray
    ) -> np.ndarray:
        """For each row outside ``is_counted``, count rows in it that sort first in every order."""
        num_counted = int(is_counted.sum())
        bit_indices = is_counted.cumsum() - 1
        intersection = ~np.zeros(
            (len(is_counted) - num_counted, num_counted // 64 + 1), dtype=np.uint64
        )
        for order in sort_orders:
            words, bits = np.divmod(bit_indices[order[is_counted[order]]], 64)
            # Row k is the bitset of the first k counted rows.
            prefixes = np.zeros(
                (num_counted + 1, intersection.shape[1]), dtype=np.uint64
            )
            prefixes[np.arange(1, num_counted + 1), words] = 1 << bits.astype(np.uint64)
            np.bitwise_or.accumulate(prefixes, out=prefixes)
            running_count = np.empty_like(order)
            running_count[order] = is_counted[order].cumsum()
            intersection &= prefixes[running_count[~is_counted]]
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)

    def count_block_upsets(block: pd.DataFrame) -> pd.DataFrame:
        group_ids = pd.factorize(block["heat"])[0]
        moves_first = block["moves_first"].to_numpy()
        sort_orders = [
            np.lexsort([*(block[key] for key in reversed(keys)), group_ids])
            for keys in sort_keys
        ]
        # Sorting by group both ascending and descending excludes pairs from different groups.
        sort_orders.append(np.lexsort([~moves_first, -group_ids]))
        upsets = np.empty(len(block), dtype=np.int64)
        upsets[~moves_first] = count_preceding(sort_orders, moves_first)
        upsets[moves_first] = count_preceding(
            [order[::-1] for order in sort_orders], ~moves_first
        )
        return block[["creature_id", "worth"]].assign(upsets=upsets)

    return blocks.groupBy("slab").applyInPandas(
        count_block_upsets, "creature_id long, worth int, upsets long"
    )


def _compute_net_upsets(entries: DataFrame, block_size: int) -> DataFrame:
    """Count upsets within each duel group and sum them per creature, weighted by ``worth``.

    Entries are sorted on the first dimension and split into blocks, which are counted in memory.
    Cross-block pairs are handled at their lowest common ancestor in a binary tree over the blocks.
    Each node becomes a new group of the first movers in its left subtree and the second movers in
    its right, so that dimension's condition already holds. The second dimension is handled the same
    way, and the third with a running count.
    """
    moves_first = F.col("moves_first")
    level = F.col("level")
    partial_counts = []
    for dim in (0, 1):
        numbered, entry_count = number_rows(entries, "heat", *UPSET_SORT_KEYS[dim])
        blocks = numbered.withColumn("slab", F.floor(F.col("position") / block_size))
        partial_counts.append(
            _count_upsets_within_blocks(blocks, UPSET_SORT_KEYS[dim:])
        )
        if entry_count <= block_size:
            break

        multi_block_groups = (
            blocks.groupBy("heat")
            .agg(
                F.min("slab").alias("first_slab"),
                (F.max("slab") - F.min("slab")).alias("span"),
            )
            .where(F.col("span") > 0)
            .hint("rebalance")  # Lets AQE split a skewed group in the join.
        )
        leaf_index = F.col("slab") - F.col("first_slab")
        entries = (
            blocks.join(multi_block_groups, "heat")
            .withColumn(
                "level", F.explode(F.sequence(F.lit(0), F.length(F.bin("span")) - 1))
            )
            .where((F.bit_get(leaf_index, level) == 0) == moves_first)
            .withColumn(
                "heat",
                F.concat_ws(":", "heat", level, F.floor(leaf_index / 2 ** (level + 1))),
            )
            .select(entries.columns)
        )
    else:
        totals = with_running_totals(
            entries,
            ["heat"],
            UPSET_SORT_KEYS[2],
            firsts=moves_first.cast("int"),
            seconds=(~moves_first).cast("int"),
        )
        remaining_second_movers = F.col("seconds_total") - F.col("seconds_so_far")
        upsets = F.when(moves_first, remaining_second_movers).otherwise(
            F.col("firsts_so_far")
        )
        partial_counts.append(
            totals.select("creature_id", "worth", upsets.alias("upsets"))
        )

    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy("creature_id")
        .agg(F.sum(F.col("worth") * F.col("upsets")).alias("net_upsets"))
    )


def _damage_sort_key(duellist: Column) -> Column:
    """Return the damage sort key, or infinity for an immune duellist.

    Of two duellists with positive stats, the one with the higher key deals more damage.
    """
    sort_key = F.try_divide(
        duellist["attack"] * duellist["bonus"] * duellist["defence"],
        duellist["exposure"],
    )
    return F.coalesce(sort_key, F.lit(float("inf")))


def _damage_sort_sign(duellist: Column) -> Column:
    """Return the sort direction of the duellist's damage sort key.

    Normally 1. It is 0 if the duellist neither deals nor takes damage, so damage always ties,
    and -1 if a negative stat reverses the order.
    """
    damage_taken = duellist["exposure"] * duellist["defence"]
    return F.signum(
        F.when(damage_taken != 0, damage_taken).otherwise(duellist["attack"])
    )


def _min_knockout_attack(
    attacker: Column, defender: Column, direction: Column
) -> Column:
    """Return the minimum ``attack * direction`` for a knockout, given the attacker's bonus."""
    damage_factor = DUEL_MOVE_POWER * F.abs(defender["exposure"]) * attacker["bonus"]
    estimate = F.try_divide(defender["hp"] * F.abs(defender["defence"]), damage_factor)
    # Check the nearest integer attack with the damage formula, as rounding could flip the result.
    nearest = F.rint(estimate)
    is_knockout = (
        default_move_damage(attacker.withField("attack", nearest * direction), defender)
        >= defender["hp"]
    )
    return (
        F.when(is_knockout, F.least(estimate, nearest))
        .when(~is_knockout, F.greatest(estimate, nearest + 1e-6))
        .when(defender["hp"] > 0, float("inf"))
        .otherwise(float("-inf"))
    )


def _build_duel_group_entries(duellists: DataFrame) -> DataFrame:
    """Build each duellist's first-mover and second-mover entries for its duel groups.

    The three upset conditions reduce to scalar comparisons once both sides' polarity and bonus are
    fixed, so a pool has one group per ordered pair of (polarity, bonus) categories.

    Damage is compared as doubles, so rounding can break a tie between builds with equal sort keys.
    Each such pair gets two correction groups: "undo" cancels the result based on the sort key, and
    "hits" recounts it using the actual damage.
    """
    duellist = F.col("own")
    first = F.col("first")
    second = F.col("second")
    by_category = duellists.withColumns(
        {
            "squad": F.array(duellist["polarity"], duellist["bonus"]),
            "tie": F.lit(0.0).cast("float"),
        }
    )
    build = F.array(
        duellist["attack"], duellist["defence"], duellist["bonus"], duellist["exposure"]
    )
    by_build = duellists.where(
        (duellist["attack"] != 0) & (duellist["exposure"] != 0)
    ).withColumns({"squad": build, "tie": duellist["might"].cast("float")})
    members = by_category.unionByName(by_build)

    # There are at most six categories, and as many tied builds as a sort key has factorisations.
    representatives = members.groupBy("pool", "tie", "squad").agg(
        F.min(duellist).alias("example")
    )
    sort_sign = first["polarity"] * second["polarity"]
    key_comparison = F.signum(sort_sign * (second["might"] - first["might"]))
    damage_comparison = F.signum(
        default_move_damage(second, first) - default_move_damage(first, second)
    )
    measures = F.when(F.col("tie") == 0, F.lit(["might"])).when(
        key_comparison != damage_comparison, F.lit(["undo", "hits"])
    )
    duel_groups = (
        representatives.toDF("pool", "tie", "first_squad", "first")
        .join(
            representatives.toDF("pool", "tie", "second_squad", "second"),
            ["pool", "tie"],
        )
        .withColumn("measure", F.explode(measures))
        .select(
            "pool",
            "first",
            "second",
            "measure",
            F.posexplode(F.array("first_squad", "second_squad")).alias(
                "mover", "squad"
            ),
        )
    )

    moves_first = F.col("mover") == 0
    measure = F.col("measure")
    direction = F.when(second["polarity"] < 0, -1.0).otherwise(1.0)
    attack_key = F.when(moves_first, duellist["attack"] * direction).otherwise(
        _min_knockout_attack(first, duellist, direction)
    )
    damage_key = (
        F.when(
            measure == "hits",
            default_move_damage(duellist, F.when(moves_first, second).otherwise(first)),
        )
        .when(sort_sign != 0, sort_sign * duellist["might"])
        .otherwise(0.0)
    )
    return members.join(duel_groups, ["pool", "squad"]).select(
        F.concat_ws(":", first["creature_id"], second["creature_id"], measure).alias(
            "heat"
        ),
        "creature_id",
        moves_first.alias("moves_first"),
        F.when(moves_first == (measure == "undo"), 1).otherwise(-1).alias("worth"),
        "turn",
        attack_key.alias("attack"),
        damage_key.alias("might"),
    )


def compute_round_robin_standings(
    species: DataFrame, chart: TypeChart, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count each creature's wins, losses and undecided duels against the rest of its ``pool``.

    The lower creature_id is p1. A duel is undecided if either side has zero defence.
    """
    duellist = F.col("own")
    can_duel = duellist["defence"] != 0
    players = (
        species.withColumn("own", fighter_struct())
        .select(
            "pool",
            "species",
            "creature_id",
            duellist_struct(chart, duellist).alias("own"),
        )
        .withColumn("own", duellist.withField("might", _damage_sort_key(duellist)))
        .withColumn("own", duellist.withField("polarity", _damage_sort_sign(duellist)))
    )
    # On a speed tie, p2 (the higher id) moves first. Turn numbers are global, not per pool.
    turn_order = [can_duel.desc(), duellist["speed"].desc(), F.desc("creature_id")]
    players = number_rows(players, "pool", *turn_order)[0].withColumnRenamed(
        "position", "turn"
    )
    pool_stats = players.groupBy("pool").agg(
        F.max(F.when(can_duel, F.col("turn"))).alias("last_turn"),
        F.count_if(can_duel).alias("duellist_count"),
        F.count("*").alias("player_count"),
    )

    upsets = _compute_net_upsets(
        _build_duel_group_entries(players.where(can_duel)), block_size
    )
    first_move_count = F.col("last_turn") - F.col("turn")
    wins = F.when(can_duel, first_move_count + F.col("net_upsets")).otherwise(0)
    decided_count = F.when(can_duel, F.col("duellist_count") - 1).otherwise(0)
    return (
        players.join(upsets, "creature_id", "left")
        .join(pool_stats.hint("rebalance"), "pool")
        .select(
            "pool",
            "species",
            "creature_id",
            wins.alias("wins"),
            (decided_count - wins).alias("losses"),
            (F.col("player_count") - 1 - decided_count).alias("undecided"),
        )
    )


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return round-robin standings per league, using each species' first row in that league."""
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    species = deduplicate_by_species(creatures, "league_id").withColumnRenamed(
        "league_id", "pool"
    )
    standings = compute_round_robin_standings(species, chart).withColumnRenamed(
        "pool", "league_id"
    )
    ranked = with_running_totals(
        standings, ["league_id"], [F.desc("wins"), "creature_id"], places=F.lit(1)
    )
    return ranked.select(
        *standings.columns, F.col("places_so_far").cast("int").alias("place")
    )


def global_duel_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species' exact duel record against every other species, across all leagues."""
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    species = deduplicate_by_species(creatures).withColumn("pool", F.lit(0))
    return compute_round_robin_standings(species, chart).drop("pool")


def approx_duel_win_rates(
    spark: SparkSession, data_dir: str, sample_size: int = 2500, seed: int = 42
) -> DataFrame:
    """Estimate each species' win rate from duels against a shared random sample of opponents.

    Runs in a single pass. With the default sample size the standard error is at most 0.01,
    regardless of the number of species. Species with zero defence are excluded.
    """
    creatures = spark.read.parquet(f"{data_dir}/creatures.parquet")
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))

    duellist, opponent = F.col("own"), F.col("rival")
    species = (
        deduplicate_by_species(creatures)
        .withColumn("own", fighter_struct())
        .select("species", "creature_id", duellist_struct(chart, duellist).alias("own"))
        .where(duellist["defence"] != 0)
    )
    sampled_opponents = (
        species.orderBy(F.xxhash64(F.lit(seed), "creature_id"))
        .limit(sample_size)
        .agg(F.collect_list(duellist))
        .scalar()
    )
    is_win = F.when(
        duellist["creature_id"] < opponent["creature_id"], wins_duel(duellist, opponent)
    ).when(
        duellist["creature_id"] > opponent["creature_id"],
        ~wins_duel(opponent, duellist),
    )
    return (
        # Each row explodes into one per opponent, so size-based partitioning gives too few tasks.
        species.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "creature_id"
        )
        .withColumn("panel", sampled_opponents)
        .withColumn("rival", F.explode("panel"))
        .groupBy("species", "creature_id")
        .agg(F.zeroifnull(F.avg(is_win.cast("int"))).alias("win_rate"))
    )
