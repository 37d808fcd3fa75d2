"""Combat rules as Column expressions.

A *fighter* is a struct column with one creature's id, name, types and stats. The rules take two
fighters, so the same expression works for requests, recorded battles and generated pairs, and
Catalyst prunes unused fields.

Arithmetic uses doubles and is evaluated in the order written. Outcomes depend on exact ties, so
reordering a formula changes results.
"""

from collections.abc import Mapping
from functools import cached_property, reduce
from operator import add, and_, mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.functions.text import roster_name
from skirmish.operators.ordering import number_rows

STATS = ["hp", "attack", "defence", "sp_attack", "sp_defence", "speed"]
TYPE_SLOTS = ["type1", "type2"]

# Level used when a roster has no level column. A null in an existing column is treated as 0.
DEFAULT_LEVEL = 50

# Weight of each stat's difference in the stat differential.
DIFFERENTIAL_WEIGHTS = {
    "hp": 0.3,
    "attack": 0.4,
    "defence": 0.3,
    "sp_attack": 0.2,
    "sp_defence": 0.2,
    "speed": 0.1,
}
MAX_ADVANTAGE = 4.0
SAME_TYPE_BONUS = 1.5
MEAN_DAMAGE_ROLL = 0.925

# The default physical move that both sides use in a duel.
DUEL_MOVE_TYPE = "Normal"
DUEL_MOVE_POWER = 50.0


class TypeChart:
    """Lookup of effectiveness multipliers by attacking and defending type.

    The chart is normally tiny reference data, so it is embedded in the query plan as a matrix. This
    costs one array lookup per factor instead of up to four joins per pair. Type codes start at 1;
    code 0 represents null or unknown types and has factor 1 for both attack and defence.

    Above ``MAX_EMBEDDED_TYPES``, every lookup by name or code falls back to a join. These lookups
    cannot be used inside a lambda or take another lookup as an argument. In that case only
    ``factors`` collects the full chart, and it raises ``ValueError`` above ``MAX_MATRIX_TYPES``.
    """

    MAX_EMBEDDED_TYPES = 64
    MAX_MATRIX_TYPES = 2048

    def __init__(self, type_chart: DataFrame):
        self._table = type_chart.select("attack_type", "defend_type", "multiplier")
        max_entries = self.MAX_EMBEDDED_TYPES**2
        self._first_entries = self._table.take(max_entries + 1)
        type_count = len({name for entry in self._first_entries for name in entry[:2]})
        self._is_small = (
            len(self._first_entries) <= max_entries
            and type_count <= self.MAX_EMBEDDED_TYPES
        )

    @cached_property
    def _embedded_types(self) -> list[str]:
        return sorted({name for entry in self._first_entries for name in entry[:2]})

    @cached_property
    def _codes(self) -> tuple[DataFrame, int]:
        """The type-to-code lookup table and type count for a large chart."""
        type_name = F.explode(F.array("attack_type", "defend_type")).alias("charted")
        indexed, count = number_rows(
            self._table.select(type_name).distinct(), "charted"
        )
        return (
            indexed.select(
                "charted", (F.col("position") + 1).cast("int").alias("code")
            ),
            count,
        )

    @cached_property
    def _coded_table(self) -> DataFrame:
        codes = self._codes[0]
        return (
            self._table.join(codes.toDF("attack_type", "attack_code"), "attack_type")
            .join(codes.toDF("defend_type", "defend_code"), "defend_type")
            .select("attack_code", "defend_code", "multiplier")
            .checkpoint()
        )

    @cached_property
    def factors(self) -> np.ndarray:
        """The multiplier matrix, indexed by attacking and defending type code."""
        if self._is_small:
            codes = {
                name: code for code, name in enumerate(self._embedded_types, start=1)
            }
            entries = [
                (codes[a], codes[d], multiplier)
                for a, d, multiplier in self._first_entries
            ]
            type_count = len(codes)
        elif (type_count := self._codes[1]) <= self.MAX_MATRIX_TYPES:
            entries = self._coded_table.collect()
        else:
            raise ValueError(
                f"A chart of {type_count} types is too large to be loaded as a matrix"
            )
        factors = np.ones((type_count + 1, type_count + 1))
        for attack_code, defend_code, multiplier in entries:
            factors[attack_code, defend_code] = multiplier
        return factors

    @cached_property
    def _type_list(self) -> Column:
        return F.lit(self._embedded_types).cast("array<string>")

    @cached_property
    def _factor_list(self) -> Column:
        return F.lit(self.factors.ravel())

    @staticmethod
    def _joined(lookup_df: DataFrame, value_col: str, **join_keys: Column) -> Column:
        """Look up a value by key (null if unmatched). Spark plans the subquery as a left join."""
        condition = reduce(
            and_, [F.col(name) == key.outer() for name, key in join_keys.items()]
        )
        return lookup_df.filter(condition).select(F.max(value_col)).scalar()

    def code(self, type_name: Column) -> Column:
        """Return the type's code. Matching is exact, so 'fire' and 'Fire ' are unknown types."""
        if self._is_small:
            return F.zeroifnull(F.array_position(self._type_list, type_name)).cast(
                "int"
            )
        return F.zeroifnull(self._joined(self._codes[0], "code", charted=type_name))

    def factor(self, attack_code: Column, defend_code: Column) -> Column:
        """Look up the multiplier for a pair of type codes."""
        if self._is_small:
            return self._factor_list[attack_code * len(self.factors) + defend_code]
        join_keys = {"attack_code": attack_code, "defend_code": defend_code}
        return F.coalesce(
            self._joined(self._coded_table, "multiplier", **join_keys), F.lit(1.0)
        )

    def product(self, attack_codes: list[Column], defend_codes: list[Column]) -> Column:
        """Multiply the factors of all attacking/defending code pairs, including duplicates."""
        return reduce(
            mul, [self.factor(a, d) for a in attack_codes for d in defend_codes]
        )

    def look_up(self, attack_type: Column, defend_type: Column) -> Column:
        """Look up the multiplier for a pair of type names."""
        if self._is_small:
            return self.factor(self.code(attack_type), self.code(defend_type))
        join_keys = {"attack_type": attack_type, "defend_type": defend_type}
        return F.coalesce(
            self._joined(self._table, "multiplier", **join_keys), F.lit(1.0)
        )

    def effectiveness(self, move_type: Column, defender: Column) -> Column:
        """Return a move's combined multiplier against the defender's two types."""
        return reduce(
            mul, [self.look_up(move_type, defender[slot]) for slot in TYPE_SLOTS]
        )

    def multiplier(self, p1: Column, p2: Column) -> Column:
        """Return the multiplier of p1's types against p2's, ignoring the reverse direction."""
        return reduce(
            mul, [self.look_up(p1[a], p2[d]) for a in TYPE_SLOTS for d in TYPE_SLOTS]
        )


def fighter_struct(*extra_columns: str) -> Column:
    """Build a fighter struct from a creatures row and any extra columns. Null stats default to 0.

    Include ``creature_level`` in ``extra_columns`` when the fighter is the attacker in ``damage``.
    """
    stats = [
        F.coalesce(F.col(stat).cast("double"), F.lit(0.0)).alias(stat) for stat in STATS
    ]
    species = roster_name("species").alias("species")
    return F.struct("creature_id", species, *TYPE_SLOTS, *stats, *extra_columns)


def has_type(fighter: Column, type_name: Column | str) -> Column:
    """Check whether the fighter has the type. Null types never match; the result is never null."""
    return F.coalesce(
        (fighter["type1"] == type_name) | (fighter["type2"] == type_name), F.lit(False)
    )


def same_type_bonus(attacker: Column, move_type: Column | str) -> Column:
    """Return ``SAME_TYPE_BONUS`` if the attacker has the move's type, otherwise 1."""
    return F.when(has_type(attacker, move_type), SAME_TYPE_BONUS).otherwise(1.0)


def type_advantage(multiplier: Column) -> Column:
    """Return log2 of the multiplier, clamped to [-4, 4]. Immunity maps to -4."""
    floored = F.greatest(multiplier, F.lit(2.0**-MAX_ADVANTAGE))
    return F.least(F.log2(floored), F.lit(MAX_ADVANTAGE))


def stat_differential(
    p1: Column, p2: Column, weights: Mapping[str, float] = DIFFERENTIAL_WEIGHTS
) -> Column:
    """Return the weighted sum of the stat differences (p1 minus p2)."""
    return reduce(
        add, [weight * (p1[stat] - p2[stat]) for stat, weight in weights.items()]
    )


def predict_by_weighted_vote(
    chart: TypeChart,
    p1: Column,
    p2: Column,
    weights: Mapping[str, float] = DIFFERENTIAL_WEIGHTS,
) -> Column:
    """Return 1 if a weighted vote of types, stats and speed favours p1, otherwise 0."""
    type_score = type_advantage(chart.multiplier(p1, p2))
    stat_score = F.signum(stat_differential(p1, p2, weights))
    speed_score = F.when(p1["speed"] > p2["speed"], 1.0).otherwise(-1.0)
    return (0.6 * type_score + 0.3 * stat_score + 0.1 * speed_score > 0).cast("int")


def outcome_features(chart: TypeChart, p1: Column, p2: Column) -> dict[str, Column]:
    """Build the outcome model's features for a pair. Shared by training and inference."""
    return {
        "p1_species": p1["species"],
        "p2_species": p2["species"],
        **{f"p1_{stat}": p1[stat] for stat in STATS},
        **{f"p2_{stat}": p2[stat] for stat in STATS},
        "type_advantage": type_advantage(chart.multiplier(p1, p2)),
        "stat_differential": stat_differential(p1, p2),
        "speed_advantage": p1["speed"] - p2["speed"],
    }


def duel_features(chart: TypeChart, p1: Column, p2: Column) -> dict[str, Column]:
    """Build the tournament model's features: raw type multiplier and stat deltas (p1 minus p2)."""
    deltas = {f"delta_{stat}": p1[stat] - p2[stat] for stat in STATS}
    return {"multiplier": chart.multiplier(p1, p2), **deltas}


def defence_stat(defender: Column, is_physical: Column) -> Column:
    """Return ``defence`` for a physical move, otherwise ``sp_defence``."""
    return F.when(is_physical, defender["defence"]).otherwise(defender["sp_defence"])


def damage_from_defence(
    attacker: Column,
    defence: Column,
    effectiveness: Column,
    power: Column,
    move_type: Column,
    is_physical: Column,
) -> Column:
    """Compute ``damage`` from a given defence stat and type effectiveness."""
    offence = F.when(is_physical, attacker["attack"]).otherwise(attacker["sp_attack"])
    level_factor = 2 * attacker["creature_level"] / 5 + 2
    base = F.try_divide(level_factor * power * offence, defence) / 50 + 2
    type_factor = same_type_bonus(attacker, move_type) * effectiveness
    rounded = F.rint(base * (type_factor * MEAN_DAMAGE_ROLL))
    return F.when(base.isNotNull(), F.greatest(rounded, F.lit(1.0))).cast("long")


def damage(
    chart: TypeChart,
    attacker: Column,
    defender: Column,
    power: Column,
    move_type: Column,
    is_physical: Column,
) -> Column:
    """Return a move's expected damage (at least 1), or null if power is null or defence is 0."""
    defence = defence_stat(defender, is_physical)
    effectiveness = chart.effectiveness(move_type, defender)
    return damage_from_defence(
        attacker, defence, effectiveness, power, move_type, is_physical
    )


def example_damage(chart: TypeChart, attacker: Column, defender: Column) -> Column:
    """Compute physical damage using the attacker's type1 as move type and its attack as power."""
    return damage(
        chart, attacker, defender, attacker["attack"], attacker["type1"], F.lit(True)
    )


def duel_type_multiplier(
    chart: TypeChart, defender: Column, move_type: Column
) -> Column:
    """Return the multiplier against type1 if the defender has the move's type, otherwise 1."""
    type1_multiplier = chart.look_up(move_type, defender["type1"])
    return F.when(has_type(defender, move_type), type1_multiplier).otherwise(1.0)


def duellist_struct(chart: TypeChart, fighter: Column) -> Column:
    """Select the fighter fields for a default-move duel, reducing its types to two multipliers."""
    return F.struct(
        *[
            fighter[key].alias(key)
            for key in ["creature_id", "hp", "attack", "defence", "speed"]
        ],
        same_type_bonus(fighter, DUEL_MOVE_TYPE).alias("bonus"),
        duel_type_multiplier(chart, fighter, F.lit(DUEL_MOVE_TYPE)).alias("exposure"),
    )


def default_move_damage(attacker: Column, defender: Column) -> Column:
    """Return the default move's damage between two duellist structs, or null if defence is 0."""
    base = F.try_divide(DUEL_MOVE_POWER * attacker["attack"], defender["defence"])
    return base * defender["exposure"] * attacker["bonus"]


def wins_exchange(
    p1: Column, p2: Column, p1_damage: Column, p2_damage: Column
) -> Column:
    """Check whether p1 wins. A knockout by the faster fighter wins; otherwise higher damage wins.

    Ties in speed and damage go to p2. The result is null if either damage value is null.
    """
    moves_first = p1["speed"] > p2["speed"]
    deals_more_damage = p1_damage > p2_damage
    return F.when(
        deals_more_damage.isNotNull(),
        F.when(moves_first, deals_more_damage | (p1_damage >= p2["hp"])).otherwise(
            deals_more_damage & (p2_damage < p1["hp"])
        ),
    )


def wins_duel(p1: Column, p2: Column) -> Column:
    """Check whether duellist p1 beats p2 when both use the default move."""
    return wins_exchange(
        p1, p2, default_move_damage(p1, p2), default_move_damage(p2, p1)
    )
