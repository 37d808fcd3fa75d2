"""DuckDB SQL reference queries that the tests compare with the batch jobs' output."""

from skirmish.functions.duckdb_sql import (
    ROSTER_CTE,
    TOKENS_CTE,
    advantage,
    same_type_bonus,
    damage,
    differential,
    format_per_stat,
    effectiveness,
    duel_type_multiplier,
    factor,
    multiplier,
    name,
    predict_by_weighted_vote,
    wins_duel,
    wins_exchange,
)
from skirmish.sources.duckdb_sql import ALLOW_LIST_CTES, MOVE_CATALOG_CTES

# Cleaning

CREATURE_CLEANING = f"""
SELECT * REPLACE (
    coalesce({name("species")}, 'unknown') AS species, coalesce(type2, 'None') AS type2,
    coalesce(ability1, 'Unknown') AS ability1, coalesce(ability2, 'Unknown') AS ability2,
    coalesce(ability3, 'Unknown') AS ability3, coalesce(egg_type1, 'Unknown') AS egg_type1,
    coalesce(egg_type2, 'Unknown') AS egg_type2, coalesce(moves, 'Unknown') AS moves,
    coalesce(creature_level, 0) AS creature_level, {format_per_stat("coalesce({stat}, 0) AS {stat}")},
    if(NOT isnan(weight), weight, 0) AS weight, if(NOT isnan(height), height, 0) AS height
)
FROM creatures
"""

MISSING_VALUE_PROFILE = f"""
WITH stages AS (
    SELECT 'raw' AS stage, * REPLACE (
        if(isnan(weight), NULL, weight) AS weight, if(isnan(height), NULL, height) AS height
    )
    FROM creatures
    UNION ALL SELECT 'clean', * FROM ({CREATURE_CLEANING})
),
flags AS (SELECT stage, COLUMNS(* EXCLUDE (stage, creature_id, league_id)) IS NULL FROM stages)
SELECT column_name, count(*) FILTER (stage = 'raw') AS row_count,
       count(*) FILTER (is_missing AND stage = 'raw') AS missing_raw,
       count(*) FILTER (is_missing AND stage = 'clean') AS missing_clean
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (stage)) INTO NAME column_name VALUE is_missing)
GROUP BY column_name
"""

FIRST_ROW_PER_SPECIES = f"""
SELECT species, creature_id, type1, type2, {format_per_stat("{stat}")},
       count(*) OVER namesakes AS row_count,
       count(DISTINCT (type1, type2, {format_per_stat("{stat}")})) OVER namesakes AS variant_count
FROM (SELECT * REPLACE (coalesce({name("species")}, 'unknown') AS species) FROM creatures)
WINDOW namesakes AS (PARTITION BY species)
QUALIFY creature_id = min(creature_id) OVER namesakes
"""

# Moves and roles

TAGS_CTE = """
tags AS (
    SELECT slug, damage_class, move_power,
           CASE WHEN move_power <> 0
                THEN if(damage_class IN ('physical', 'special'), damage_class || '_attack', NULL)
                WHEN regexp_matches(move_name, 'swords-dance|dragon-dance|bulk-up')
                THEN 'physical_setup'
                WHEN regexp_matches(move_name, 'nasty-plot|calm-mind|quiver-dance')
                THEN 'special_setup'
                WHEN regexp_matches(move_name, 'stealth-rock|spikes') THEN 'hazard'
                WHEN regexp_matches(move_name, 'u-turn|volt-switch|flip-turn') THEN 'pivot'
           END AS tag
    FROM catalog WHERE is_found
)"""

ROLE_CASE_TEMPLATE = """CASE WHEN 'hazard' IN {0} THEN 'Hazard Setter' WHEN 'pivot' IN {0} THEN 'Pivot'
    WHEN 'physical_setup' IN {0} AND 'physical_attack' IN {0} THEN 'Physical Setup Sweeper'
    WHEN 'special_setup' IN {0} AND 'special_attack' IN {0} THEN 'Special Setup Sweeper'
    WHEN 'physical_attack' IN {0} THEN 'Physical Attacker'
    WHEN 'special_attack' IN {0} THEN 'Special Attacker' ELSE 'Balanced' END"""

ROLES_CTE = f"""{TOKENS_CTE}, {MOVE_CATALOG_CTES}, {TAGS_CTE},
roles AS (
    SELECT creature_id, parsed_moves, {ROLE_CASE_TEMPLATE.format("held")} AS role
    FROM (SELECT creature_id, list(token ORDER BY token_no) AS parsed_moves, list(tag) AS held
          FROM tokens LEFT JOIN tags USING (slug) GROUP BY creature_id)
)"""

ATTACKS_CTE = f"""{TOKENS_CTE}, {MOVE_CATALOG_CTES},
attacks AS (
    SELECT creature_id, upper(move_type[1]) || move_type[2:] AS move_type, move_power,
           damage_class = 'physical' AS is_physical
    FROM tokens JOIN catalog USING (slug)
    WHERE is_found AND move_power > 0 AND damage_class IN ('physical', 'special')
)"""

CHECKED_TOKENS_CTE = f"""{TOKENS_CTE}, {ALLOW_LIST_CTES},
checked AS (
    SELECT tokens.*, response_id, is_found AS has_allow_list,
           coalesce(list_contains(allowed_moves, slug), false) AS is_legal
    FROM tokens LEFT JOIN allow_lists USING (species)
)"""

FILTERED_MOVES_EXPR = "coalesce(string_agg(slug, ', ' ORDER BY token_no) FILTER (is_legal AND NOT is_filler), '')"

MOVE_LIST_TOKENS = f"""
WITH {ROSTER_CTE}, {TOKENS_CTE}
SELECT creature_id, token_no, token, slug, replace(lower(piece), ' ', '') AS squashed
FROM tokens WHERE NOT is_filler
"""

DISTINCT_MOVES = f"""
WITH {ROSTER_CTE}, {TOKENS_CTE}
SELECT token, slug, count(*) AS mention_count, count(DISTINCT creature_id) AS creature_count,
       count(DISTINCT species) AS species_count
FROM tokens GROUP BY ALL
"""

MOVE_VERIFICATION_REPORT = f"""
WITH {ROSTER_CTE}, {TOKENS_CTE}, {MOVE_CATALOG_CTES}
SELECT slug, coalesce(move_name, spelling) AS move_name, coalesce(is_found, false) AS is_found,
       move_type, damage_class, move_power
FROM (SELECT slug, min(token) AS spelling FROM tokens GROUP BY slug)
LEFT JOIN (FROM catalog WHERE is_found) USING (slug)
"""

MOVE_VALIDITY_COUNTS = f"""
WITH {ROSTER_CTE}, {TOKENS_CTE}, {MOVE_CATALOG_CTES}
SELECT verdict, count(DISTINCT slug) AS move_count, count(slug) AS mention_count,
       count(DISTINCT creature_id) AS creature_count
FROM (VALUES ('valid', true), ('invalid', false), ('unresolved', NULL)) verdicts(verdict, meaning)
LEFT JOIN (tokens LEFT JOIN catalog USING (slug)) ON is_found IS NOT DISTINCT FROM meaning
GROUP BY verdict
"""

MOVE_TAGS = f"WITH {MOVE_CATALOG_CTES}, {TAGS_CTE} FROM tags"

ROLE_CLASSIFICATION = f"WITH {ROSTER_CTE}, {ROLES_CTE} FROM roles"

ROLE_TYPE_SUMMARY = f"""
WITH {ROSTER_CTE}, {ROLES_CTE}
SELECT ['role_type', 'role', 'type', 'total'][grouping(own_role, own_type) + 1] AS grain,
       coalesce(own_role, 'ALL') AS role, coalesce(own_type, 'ALL') AS type1,
       count(*) AS creature_count, count(DISTINCT species) AS species_count,
       avg({format_per_stat("{stat}", " + ")}) AS mean_stat_sum
FROM (SELECT *, role AS own_role, coalesce(type1, 'None') AS own_type
      FROM roster JOIN roles USING (creature_id))
GROUP BY CUBE (own_role, own_type) HAVING count(*) > 0
"""

MOVE_COVERAGE = f"""
WITH {ROSTER_CTE}, {ATTACKS_CTE},
targets AS (
    SELECT creature_id, move_type,
           unnest((SELECT list(DISTINCT defend_type) FROM type_chart)) AS target
    FROM attacks WHERE move_type IS NOT NULL
),
best AS (
    SELECT *, max({factor("move_type", "target")}) OVER (PARTITION BY creature_id, target) AS best
    FROM targets
)
SELECT creature_id, list_sort(list_distinct(list(move_type))) AS attack_types,
       list_sort(list_distinct(list(if(best > 1, target, NULL)))) AS strong_against,
       list_sort(list_distinct(list(if(best < 1, target, NULL)))) AS walled_by
FROM roster LEFT JOIN best USING (creature_id) GROUP BY creature_id
"""

LEGAL_MOVE_FILTER = f"""
WITH {ROSTER_CTE}, {CHECKED_TOKENS_CTE}
SELECT creature_id, {FILTERED_MOVES_EXPR} AS filtered_moves,
       (count(*) FILTER (is_legal AND NOT is_filler))::INTEGER AS kept_count,
       coalesce(list(token ORDER BY token_no) FILTER (NOT is_legal AND NOT is_filler), [])
           AS rejected_moves
FROM checked GROUP BY creature_id
"""

ILLEGAL_MOVE_AUDIT = f"""
WITH {ROSTER_CTE}, {CHECKED_TOKENS_CTE}, {MOVE_CATALOG_CTES}
SELECT slug, coalesce(any_value(is_found), false) AS is_found,
       count(DISTINCT creature_id) AS creature_count,
       count(DISTINCT creature_id) FILTER (NOT is_legal) AS illegal_count,
       count(DISTINCT species) FILTER (NOT is_legal) AS illegal_species,
       illegal_count / creature_count AS illegal_share
FROM checked LEFT JOIN catalog USING (slug)
WHERE has_allow_list AND NOT is_filler AND slug <> ''
GROUP BY slug HAVING illegal_count > 0
"""

ROLE_SHIFT_AFTER_FILTER = f"""
WITH {ROSTER_CTE}, {CHECKED_TOKENS_CTE}, {MOVE_CATALOG_CTES}, {TAGS_CTE}
SELECT creature_id, {ROLE_CASE_TEMPLATE.format("held")} AS role_before, {ROLE_CASE_TEMPLATE.format("kept")} AS role_after,
       removed_count
FROM (SELECT creature_id, list(tag) AS held, list(tag) FILTER (is_legal) AS kept,
             (count(*) FILTER (NOT is_legal))::INTEGER AS removed_count
      FROM checked LEFT JOIN tags USING (slug) GROUP BY creature_id)
"""

# Requests

MATCHES_JOIN = f"""(SELECT DISTINCT * FROM match_requests) request
JOIN firsts p1 ON p1.species = {name("p1_species")}
JOIN firsts p2 ON p2.species = {name("p2_species")}"""

SCORED_ATTACKS_CTE = f"""
scored AS (
    SELECT request_id, requested_at, move_power, move_type, a.species AS attacker, d.hp,
           a.creature_id AS attacker_id, d.creature_id AS defender_id,
           {effectiveness("move_type", "d")} AS effectiveness,
           {damage("a", "d", "move_power", "move_type", "is_physical IS NOT false")} AS damage
    FROM (SELECT DISTINCT * FROM damage_requests)
    LEFT JOIN firsts a ON a.species = {name("attacker")}
    LEFT JOIN firsts d ON d.species = {name("defender")}
)"""

REQUEST_NAME_LOOKUP = f"""
WITH {ROSTER_CTE}
SELECT DISTINCT request_id, p1.creature_id AS p1_id, p2.creature_id AS p2_id,
       CASE WHEN p1_id IS NULL AND p2_id IS NULL THEN 'both_unknown'
            WHEN p1_id IS NULL THEN 'p1_unknown' WHEN p2_id IS NULL THEN 'p2_unknown'
            ELSE 'ok' END AS status
FROM match_requests
LEFT JOIN firsts p1 ON p1.species = {name("p1_species")}
LEFT JOIN firsts p2 ON p2.species = {name("p2_species")}
"""

MATCH_FEATURES = f"""
WITH {ROSTER_CTE}
SELECT request_id, p1.creature_id AS p1_id, p2.creature_id AS p2_id,
       {multiplier("p1", "p2")} AS multiplier, {advantage("p1", "p2")} AS type_advantage,
       {differential("p1", "p2")} AS stat_differential,
       {format_per_stat("p1.{stat} - p2.{stat} AS delta_{stat}")}, {predict_by_weighted_vote("p1", "p2")} AS outcome
FROM {MATCHES_JOIN}
"""

RULE_CONSISTENCY_AUDIT = f"""
WITH {ROSTER_CTE}
SELECT *, count(*) AS request_count
FROM (SELECT {predict_by_weighted_vote("p1", "p2")} AS outcome, {predict_by_weighted_vote("p1", "p2", terms=3)} AS short_outcome,
             {predict_by_weighted_vote("p2", "p1")} AS swapped_outcome
      FROM {MATCHES_JOIN})
GROUP BY ALL
"""

MATCH_DAMAGE_EXCHANGE = f"""
WITH {ROSTER_CTE}
SELECT request_id, p1.creature_id AS p1_id, p2.creature_id AS p2_id,
       {damage("p1", "p2", "p1.attack", "p1.type1", "true")} AS p1_damage,
       {damage("p2", "p1", "p2.attack", "p2.type1", "true")} AS p2_damage
FROM {MATCHES_JOIN}
"""

BEST_MOVE_DUELS = f"""
WITH {ROSTER_CTE}, {ATTACKS_CTE},
pairs AS (SELECT request_id, p1.creature_id AS p1_id, p2.creature_id AS p2_id FROM {MATCHES_JOIN}),
hits AS (
    SELECT own_id, other_id,
           move_power * if(is_physical, a.attack, a.sp_attack)
               / nullif(if(is_physical, d.defence, d.sp_defence), 0)
               * {duel_type_multiplier("d", "move_type")} * {same_type_bonus("a", "move_type")} AS hit
    FROM (SELECT p1_id AS own_id, p2_id AS other_id FROM pairs UNION SELECT p2_id, p1_id FROM pairs)
    JOIN roster a ON a.creature_id = own_id AND a.moves IS NOT NULL
    JOIN roster d ON d.creature_id = other_id
    JOIN attacks ON attacks.creature_id = own_id
),
best AS (
    SELECT own_id, other_id, if(count(hit) = count(*), greatest(max(hit), 0), NULL) AS hit
    FROM hits GROUP BY ALL
)
SELECT request_id, if(h1.own_id IS NULL, 0, h1.hit) AS p1_hit,
       if(h2.own_id IS NULL, 0, h2.hit) AS p2_hit,
       {wins_exchange("p1", "p2", "p1_hit", "p2_hit")} AS p1_wins
FROM pairs JOIN roster p1 ON p1.creature_id = p1_id JOIN roster p2 ON p2.creature_id = p2_id
LEFT JOIN best h1 ON h1.own_id = p1_id AND h1.other_id = p2_id
LEFT JOIN best h2 ON h2.own_id = p2_id AND h2.other_id = p1_id
"""

BEST_LEARNABLE_MOVES = f"""
WITH {ROSTER_CTE}, {TOKENS_CTE}, {ALLOW_LIST_CTES}, {MOVE_CATALOG_CTES},
opponents AS (
    SELECT a.creature_id AS own_id, d.creature_id AS other_id
    FROM roster a JOIN roster d ON a.league_id = d.league_id AND a.creature_id <> d.creature_id
    WHERE d.defence <> 0 AND d.sp_defence <> 0
),
candidates AS (
    SELECT creature_id AS own_id, slug, upper(move_type[1]) || move_type[2:] AS move_type,
           move_power, damage_class = 'physical' AS is_physical
    FROM (SELECT creature_id, unnest(allowed_moves) AS slug
          FROM roster JOIN allow_lists USING (species))
    JOIN catalog USING (slug)
    WHERE catalog.is_found AND move_power > 0 AND damage_class IN ('physical', 'special')
),
scores AS (
    SELECT own_id, slug, avg({damage("a", "d", "move_power", "move_type", "is_physical")}) AS score
    FROM candidates JOIN opponents USING (own_id)
    JOIN roster a ON a.creature_id = own_id JOIN roster d ON d.creature_id = other_id
    GROUP BY ALL
),
choices AS (
    SELECT own_id, first(slug ORDER BY score DESC, slug) AS best_move, max(score) AS best_damage,
           first(slug ORDER BY score DESC, slug) FILTER (is_listed) AS current_move,
           max(score) FILTER (is_listed) AS current_damage
    FROM scores LEFT JOIN (
        SELECT DISTINCT creature_id AS own_id, slug, true AS is_listed
        FROM tokens WHERE NOT is_filler
    ) USING (own_id, slug)
    GROUP BY own_id
)
SELECT creature_id, (SELECT count(*) FROM opponents WHERE own_id = creature_id) AS opponent_count,
       best_move, best_damage, current_move, current_damage
FROM roster LEFT JOIN choices ON choices.own_id = creature_id
"""

POPULAR_MATCHUPS = f"""
WITH pairings AS (
    SELECT DISTINCT request_id, {name("p1_species")} AS p1_species,
           {name("p2_species")} AS p2_species
    FROM match_requests WHERE p1_species IS NOT NULL AND p2_species IS NOT NULL
)
SELECT p1_species, p2_species, count(*) AS request_count FROM pairings GROUP BY ALL
HAVING request_count >= greatest(3, (SELECT count(*) FROM pairings) / 5000)
"""

EXPECTED_DAMAGE = f"""
WITH {ROSTER_CTE}, {SCORED_ATTACKS_CTE}
SELECT request_id, attacker_id, defender_id,
       CASE WHEN attacker_id IS NULL THEN 'unknown_attacker'
            WHEN defender_id IS NULL THEN 'unknown_defender'
            WHEN move_power IS NULL THEN 'no_power' WHEN damage IS NULL THEN 'zero_defence'
            ELSE 'ok' END AS status,
       damage
FROM scored
"""

ATTACKER_DAMAGE_SUMMARY = f"""
WITH {ROSTER_CTE}, {SCORED_ATTACKS_CTE}
SELECT attacker, count(*) AS request_count, sum(damage)::BIGINT AS total_damage,
       max(damage) AS max_damage, median(damage) AS median_damage,
       count(*) FILTER (damage >= hp) AS knockout_count
FROM scored WHERE damage IS NOT NULL GROUP BY attacker
"""

MOVE_TYPE_EFFECTIVENESS = f"""
WITH {ROSTER_CTE}, {SCORED_ATTACKS_CTE}
SELECT coalesce(move_type, 'None') AS move_type, count(*) AS request_count,
       count(*) FILTER (effectiveness = 0) AS immune_count,
       count(*) FILTER (effectiveness < 1 AND effectiveness <> 0) AS resisted_count,
       count(*) FILTER (effectiveness = 1) AS neutral_count,
       count(*) FILTER (effectiveness > 1) AS strong_count,
       avg(effectiveness) AS mean_effectiveness
FROM scored WHERE defender_id IS NOT NULL GROUP BY 1
"""

# Rankings

Z_SCORE = "coalesce(({stat} - avg({stat}) OVER ()) / nullif(stddev_pop({stat}) OVER (), 0), 0)"

SCORES_CTE = f"""
scores AS (
    SELECT *, ({format_per_stat("weighted_{stat}", " + ")}) / 6 AS stat_score
    FROM (SELECT *, {format_per_stat(Z_SCORE + " AS weighted_{stat}")} FROM roster)
)"""

MARGIN = f"0.6::DOUBLE * {advantage('p1', 'p2')} + 0.4::DOUBLE * (p1.stat_score - p2.stat_score)"

RANKING_CTES = f"""{SCORES_CTE},
margins AS (
    SELECT p1.creature_id, {MARGIN} AS margin
    FROM scores p1 JOIN scores p2 ON p1.species <> p2.species
),
rates AS (
    SELECT creature_id, species, type1, type2, count(margin) AS opponent_count,
           count(*) FILTER (margin > 0) AS win_count,
           win_count / greatest(opponent_count, 1) AS win_rate,
           0.7::DOUBLE * win_rate + 0.3::DOUBLE * stat_score AS effectiveness_score
    FROM scores LEFT JOIN margins USING (creature_id)
    GROUP BY creature_id, species, type1, type2, stat_score
),
ranking AS (
    SELECT *, row_number() OVER (ORDER BY round(effectiveness_score, 9) DESC, species, creature_id)
                  AS rank
    FROM rates
)"""

USABLE_BATTLES = """(SELECT DISTINCT * FROM battles WHERE p1_won IS NOT NULL AND p1_id <> p2_id)
JOIN roster p1 ON p1.creature_id = p1_id JOIN roster p2 ON p2.creature_id = p2_id"""

APPEARANCES_CTE = f"""
appearances AS (
    SELECT battle_id, fought_at, unnest([p1_id, p2_id]) AS creature_id,
           unnest([p1_won, NOT p1_won]) AS won
    FROM {USABLE_BATTLES}
)"""

STAT_SCORES = f"""
WITH {ROSTER_CTE}, {SCORES_CTE}
SELECT creature_id, {format_per_stat("weighted_{stat}")}, stat_score FROM scores
"""

EFFECTIVENESS_RANKING_EXACT = f"""
WITH {ROSTER_CTE}, {RANKING_CTES}
SELECT * EXCLUDE (type1, type2) FROM ranking
"""

TOP_EFFECTIVE_CREATURES = f"""
WITH {ROSTER_CTE}, {RANKING_CTES}
SELECT rank::INTEGER AS rank, creature_id, species, type1, coalesce(type2, 'None') AS type2,
       win_rate, effectiveness_score
FROM ranking WHERE rank <= 20
"""

TOP_CREATURES_PER_ROLE = f"""
WITH {ROSTER_CTE}, {RANKING_CTES}, {ROLES_CTE}
SELECT role, (row_number() OVER (PARTITION BY role ORDER BY rank))::INTEGER AS place,
       creature_id, species, effectiveness_score, rank AS overall_rank
FROM (FROM ranking JOIN roles USING (creature_id)
      QUALIFY rank = min(rank) OVER (PARTITION BY role, species))
QUALIFY place <= 20
"""

RANKING_BACKTEST = f"""
WITH {ROSTER_CTE}, {RANKING_CTES}, {APPEARANCES_CTE},
records AS (
    SELECT rank, win_rate, count(won) AS fought, count(*) FILTER (won) AS wins
    FROM ranking LEFT JOIN appearances USING (creature_id) GROUP BY ALL
)
SELECT (1 + 10 * (rank - 1) // (SELECT count(*) FROM creatures))::INTEGER AS decile,
       count(*) AS creature_count, avg(win_rate) AS mean_win_rate,
       sum(fought)::BIGINT AS appearances, sum(wins)::BIGINT AS recorded_wins,
       sum(wins) / nullif(sum(fought), 0) AS recorded_win_rate
FROM records GROUP BY 1
"""

BEST_COUNTERS = f"""
WITH {ROSTER_CTE}, {SCORES_CTE},
species AS (FROM scores SEMI JOIN firsts USING (creature_id)),
margins AS (
    SELECT p2.species, p1.species AS counter_species, p1.creature_id, {MARGIN} AS margin
    FROM species p1 JOIN species p2 ON p1.species <> p2.species
)
SELECT species,
       (row_number() OVER (PARTITION BY species ORDER BY round(margin, 9) DESC, creature_id))
           ::INTEGER AS place,
       counter_species, margin
FROM margins QUALIFY place <= 3
"""

TYPE_PROFILE_MATCHUPS = f"""
WITH pairs AS (
    SELECT p1.creature_id, {multiplier("p1", "p2")} AS product, {advantage("p1", "p2")} AS advantage
    FROM creatures p1 JOIN creatures p2 ON p1.creature_id <> p2.creature_id
)
SELECT coalesce(type1, 'None') AS type1, coalesce(type2, 'None') AS type2,
       count(DISTINCT creature_id) AS creature_count,
       count(*) FILTER (advantage > 0) AS favourable_pairs,
       count(*) FILTER (advantage = 0) AS neutral_pairs,
       count(*) FILTER (advantage < 0) AS unfavourable_pairs,
       count(*) FILTER (product = 0) AS immune_pairs, avg(advantage) AS mean_advantage
FROM creatures LEFT JOIN pairs USING (creature_id) GROUP BY 1, 2
"""

# Recorded battles

RULE_PREDICTIONS_CTE = f"""
votes AS (
    SELECT fought_at, p1_won::INTEGER AS actual, {predict_by_weighted_vote("p1", "p2")} AS predicted
    FROM {USABLE_BATTLES}
)"""

HEAD_TO_HEAD_RECORDS = f"""
WITH {ROSTER_CTE}
SELECT species_a, species_b, count(*) AS battle_count,
       count(*) FILTER (winner = species_a) AS wins_a,
       count(*) FILTER (winner = species_b) AS wins_b,
       timezone('UTC', max(fought_at)) AS last_fought_at,
       last(winner ORDER BY fought_at, battle_id) AS last_winner
FROM (SELECT battle_id, fought_at, least(p1.species, p2.species) AS species_a,
             greatest(p1.species, p2.species) AS species_b,
             if(p1_won, p1.species, p2.species) AS winner
      FROM {USABLE_BATTLES} WHERE p1.species <> p2.species)
GROUP BY species_a, species_b
"""

BALANCED_CLASS_WEIGHTS = f"""
WITH {ROSTER_CTE}
SELECT battle_id, p1_won::INTEGER AS outcome,
       count(*) OVER () / (count(DISTINCT p1_won) OVER () * count(*) OVER (PARTITION BY p1_won))
           AS class_weight
FROM {USABLE_BATTLES}
"""

BATTLE_FEATURE_ENCODING = f"""
WITH {ROSTER_CTE},
examples AS (
    SELECT battle_id, p1.species AS p1_name, p2.species AS p2_name,
           row_number() OVER (ORDER BY fought_at DESC, battle_id DESC)
               > ceil(count(*) OVER () / 5) AS is_train,
           {advantage("p1", "p2")} AS z_type_advantage,
           {differential("p1", "p2")} AS z_stat_differential,
           p1.speed - p2.speed AS z_speed_advantage,
           p1.hp AS z_p1_hp, p1.attack AS z_p1_attack, p1.defence AS z_p1_defence,
           p2.hp AS z_p2_hp, p2.attack AS z_p2_attack, p2.defence AS z_p2_defence
    FROM {USABLE_BATTLES}
)
SELECT battle_id, if(is_train, 'train', 'test') AS split,
       (COLUMNS('^z_') - avg(COLUMNS('^z_')) FILTER (is_train) OVER ())
           / ifnull(nullif(stddev_pop(COLUMNS('^z_')) FILTER (is_train) OVER (), 0), 1),
       p1_slot, p2_slot
FROM examples
LEFT JOIN (SELECT DISTINCT p1_name, dense_rank() OVER (ORDER BY p1_name) - 1 AS p1_slot
           FROM examples WHERE is_train) USING (p1_name)
LEFT JOIN (SELECT DISTINCT p2_name, dense_rank() OVER (ORDER BY p2_name) - 1 AS p2_slot
           FROM examples WHERE is_train) USING (p2_name)
"""

RULE_CONFUSION_MATRIX = f"""
WITH {ROSTER_CTE}, {RULE_PREDICTIONS_CTE}
SELECT actual, predicted, count(fought_at) AS battle_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN votes USING (actual, predicted) GROUP BY ALL
"""

RULE_CLASSIFICATION_REPORT = f"""
WITH {ROSTER_CTE}, {RULE_PREDICTIONS_CTE},
counts AS (
    SELECT label, count(*) FILTER (actual = predicted) AS hits,
           count(*) FILTER (predicted = label) AS calls, count(*) FILTER (actual = label) AS support
    FROM (VALUES (0), (1)) labels(label) LEFT JOIN votes ON label IN (actual, predicted)
    GROUP BY label
),
classes AS (
    SELECT label::VARCHAR AS label, hits / greatest(calls, 1) AS precision_score,
           hits / greatest(support, 1) AS recall_score,
           2 * hits / greatest(calls + support, 1) AS f1_score, support
    FROM counts
)
FROM classes
UNION ALL SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(COLUMNS('_score') * support) / greatest(sum(support), 1),
                 sum(support)::BIGINT
          FROM classes
UNION ALL SELECT 'accuracy', sum(hits) / greatest(sum(support), 1) AS share, share, share,
                 sum(support)::BIGINT
          FROM counts
"""

# Duels

FIRST_ROW_PER_LEAGUE_SPECIES = """(
    FROM roster QUALIFY creature_id = min(creature_id) OVER (PARTITION BY league_id, species)
)"""

STANDINGS_CTES = f"""
duels AS (
    SELECT p1.creature_id AS p1_id, p2.creature_id AS p2_id, {wins_duel("p1", "p2")} AS p1_wins
    FROM players p1 JOIN players p2 ON p1.pool = p2.pool AND p1.creature_id < p2.creature_id
),
results AS (
    SELECT unnest([p1_id, p2_id]) AS player_id, unnest([p1_wins, NOT p1_wins]) AS won FROM duels
),
standings AS (
    SELECT pool, species, creature_id, count(*) FILTER (won) AS wins,
           count(*) FILTER (NOT won) AS losses, count(player_id) - count(won) AS undecided
    FROM players LEFT JOIN results ON player_id = creature_id GROUP BY ALL
)"""

DUEL_TRAINING_SET = f"""
WITH {ROSTER_CTE}, players AS {FIRST_ROW_PER_LEAGUE_SPECIES}
SELECT p1.league_id, p1.creature_id AS p1_id, p2.creature_id AS p2_id,
       {multiplier("p1", "p2")} AS multiplier, {format_per_stat("p1.{stat} - p2.{stat} AS delta_{stat}")},
       {wins_duel("p1", "p2")} AS p1_wins
FROM players p1 JOIN players p2 ON p1.league_id = p2.league_id AND p1.creature_id < p2.creature_id
"""

LEAGUE_STANDINGS = f"""
WITH {ROSTER_CTE}, players AS (SELECT league_id AS pool, * FROM {FIRST_ROW_PER_LEAGUE_SPECIES}), {STANDINGS_CTES}
SELECT pool AS league_id, * EXCLUDE (pool),
       (row_number() OVER (PARTITION BY pool ORDER BY wins DESC, creature_id))::INTEGER AS place
FROM standings
"""

GLOBAL_DUEL_STANDINGS = f"""
WITH {ROSTER_CTE}, players AS (SELECT 0 AS pool, * FROM firsts), {STANDINGS_CTES}
SELECT * EXCLUDE (pool) FROM standings
"""

LEAGUE_KNOCKOUTS = f"""
WITH RECURSIVE {ROSTER_CTE},
matches AS (
    SELECT league_id, 0 AS round_no,
           row_number() OVER (PARTITION BY league_id ORDER BY creature_id) AS match_no,
           creature_id AS p1_id, creature_id AS p2_id, creature_id AS winner_id,
           count(*) OVER (PARTITION BY league_id) AS field
    FROM roster
    UNION ALL
    SELECT pairs.league_id, round_no + 1, pair_no, first_id, second_id,
           if({wins_duel("p1", "p2")}, first_id, second_id), (field + 1) // 2
    FROM (SELECT league_id, round_no, field, (match_no + 1) // 2 AS pair_no,
                 arg_min(winner_id, match_no) AS first_id, arg_max(winner_id, match_no) AS second_id
          FROM matches WHERE field > 1 GROUP BY ALL) pairs
    JOIN roster p1 ON p1.creature_id = first_id JOIN roster p2 ON p2.creature_id = second_id
)
SELECT * EXCLUDE (field) FROM matches WHERE p1_id <> p2_id
"""
