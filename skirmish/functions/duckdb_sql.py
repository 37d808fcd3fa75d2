"""The shared rules in DuckDB SQL, as building blocks for each package's ``duckdb_sql``.

Those modules state what the jobs return in the most direct way, pair by pair where a job takes a
shortcut. They expect each input table as a view of its name, and the tests compare the two.
"""

STATS = ["hp", "attack", "defence", "sp_attack", "sp_defence", "speed"]


def strip(text: str) -> str:
    space = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({text}, '^{space}|{space}$', '', 'g')"


def name(species: str) -> str:
    return f"lower({strip(species)})"


def slug(token: str) -> str:
    return f"replace(lower({token}), ' ', '-')"


def format_per_stat(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(stat=stat) for stat in STATS)


def json_value(document: str, path: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" if sql_type == "INTEGER" else f"'{sql_type}'"
    return (
        f"CASE WHEN json_type({document}, '{path}') IN ({json_types}) "
        f"THEN TRY_CAST(json_extract_string({document}, '{path}') AS {sql_type}) END"
    )


def factor(attack_type: str, defend_type: str) -> str:
    return (
        "coalesce((SELECT chart.multiplier FROM type_chart chart "
        f"WHERE chart.attack_type = {attack_type} AND chart.defend_type = {defend_type}), 1)"
    )


def multiplier(p1: str, p2: str) -> str:
    return " * ".join(
        factor(f"{p1}.type{i}", f"{p2}.type{j}") for i in (1, 2) for j in (1, 2)
    )


def advantage(p1: str, p2: str) -> str:
    return f"least(4, log2(greatest({multiplier(p1, p2)}, 0.0625)))"


def differential(p1: str, p2: str, terms: int = 6) -> str:
    weighted = zip([0.3, 0.4, 0.3, 0.2, 0.2, 0.1], STATS[:terms])
    leads = [
        f"{weight}::DOUBLE * ({p1}.{stat} - {p2}.{stat})" for weight, stat in weighted
    ]
    return " + ".join(leads)


def predict_by_weighted_vote(p1: str, p2: str, terms: int = 6) -> str:
    return (
        f"(0.6::DOUBLE * {advantage(p1, p2)} + 0.3::DOUBLE * sign({differential(p1, p2, terms)}) "
        f"+ 0.1::DOUBLE * if({p1}.speed > {p2}.speed, 1, -1) > 0)::INTEGER"
    )


def same_type_bonus(attacker: str, move_type: str) -> str:
    return f"if({move_type} IN ({attacker}.type1, {attacker}.type2), 1.5, 1)::DOUBLE"


def effectiveness(move_type: str, defender: str) -> str:
    return " * ".join(factor(move_type, f"{defender}.type{j}") for j in (1, 2))


def damage(
    attacker: str, defender: str, power: str, move_type: str, is_physical: str
) -> str:
    offence = f"if({is_physical}, {attacker}.attack, {attacker}.sp_attack)"
    defence = f"nullif(if({is_physical}, {defender}.defence, {defender}.sp_defence), 0)"
    base = f"((2 * {attacker}.creature_level / 5 + 2) * {power} * {offence} / {defence} / 50 + 2)"
    by_types = f"{same_type_bonus(attacker, move_type)} * ({effectiveness(move_type, defender)})"
    rounded = f"round_even({base} * ({by_types} * 0.925::DOUBLE), 0)"
    return f"CASE WHEN {base} IS NOT NULL THEN greatest(1, {rounded}) END::BIGINT"


def duel_type_multiplier(defender: str, move_type: str) -> str:
    has_type = f"{move_type} IN ({defender}.type1, {defender}.type2)"
    return f"if({has_type}, {factor(move_type, f'{defender}.type1')}, 1)"


def wins_exchange(p1: str, p2: str, p1_hit: str, p2_hit: str) -> str:
    return f"""CASE WHEN {p1_hit} IS NULL OR {p2_hit} IS NULL THEN NULL
        WHEN {p1}.speed > {p2}.speed AND {p1_hit} >= {p2}.hp THEN true
        WHEN {p1}.speed <= {p2}.speed AND {p2_hit} >= {p1}.hp THEN false
        ELSE {p1_hit} > {p2_hit} END"""


def wins_duel(p1: str, p2: str) -> str:
    hit = "(50 * {0}.attack / nullif({1}.defence, 0) * {1}.exposure * {0}.bonus)"
    return wins_exchange(p1, p2, hit.format(p1, p2), hit.format(p2, p1))


# The roster with names and numbers ready for use, and the first row of each name.
ROSTER_CTE = f"""
roster AS (
    SELECT creature_id, league_id, coalesce({name("species")}, 'unknown') AS species,
           type1, type2, moves, coalesce(creature_level, 0)::DOUBLE AS creature_level,
           {format_per_stat("coalesce({stat}, 0)::DOUBLE AS {stat}")},
           {same_type_bonus("c", "'Normal'")} AS bonus, {duel_type_multiplier("c", "'Normal'")} AS exposure
    FROM creatures c
),
firsts AS (FROM roster QUALIFY creature_id = min(creature_id) OVER (PARTITION BY species))"""

# One row per entry of a move list. A missing list gives the entry 'Unknown', marked as a filler.
TOKENS_CTE = f"""
pieces AS (
    SELECT creature_id, species, moves IS NULL AS is_filler,
           unnest(parts) AS piece, generate_subscripts(parts, 1)::INTEGER AS token_no
    FROM (SELECT *, string_split(coalesce(moves, 'Unknown'), ',') AS parts FROM roster)
),
tokens AS (SELECT *, {strip("piece")} AS token, {slug(strip("piece"))} AS slug FROM pieces)"""
