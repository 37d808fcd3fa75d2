"""DuckDB reference queries for testing the streaming tables once all input is processed."""

from skirmish.functions.duckdb_sql import ROSTER_CTE, name
from skirmish.operators.duckdb_sql import (
    APPEARANCES_CTE,
    CHECKED_TOKENS_CTE,
    FILTERED_MOVES_EXPR,
    MATCHES_JOIN,
    SCORED_ATTACKS_CTE,
    RULE_PREDICTIONS_CTE,
)
from skirmish.sources.duckdb_sql import MOVE_CATALOG_CTES

DAMAGE_SCORING = f"""
WITH {ROSTER_CTE}, {SCORED_ATTACKS_CTE}
SELECT request_id, timezone('UTC', requested_at) AS requested_at, damage FROM scored
"""

HOURLY_DAMAGE = f"""
WITH {ROSTER_CTE}, {SCORED_ATTACKS_CTE}
SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour_start,
       coalesce(move_type, 'None') AS move_type, count(*) AS request_count,
       count(damage) AS scored_count, coalesce(sum(damage), 0)::BIGINT AS total_damage
FROM scored GROUP BY 1, 2
"""

UNKNOWN_NAMES = f"""
WITH {ROSTER_CTE},
mentions AS (
    SELECT true AS is_match, requested_at, unnest([p1_species, p2_species]) AS typed
    FROM (SELECT DISTINCT * FROM match_requests)
    UNION ALL
    SELECT false, requested_at, unnest([attacker, defender])
    FROM (SELECT DISTINCT * FROM damage_requests)
)
SELECT {name("typed")} AS requested_name, count(*) FILTER (is_match) AS match_mentions,
       count(*) FILTER (NOT is_match) AS damage_mentions,
       timezone('UTC', min(requested_at)) AS first_seen,
       timezone('UTC', max(requested_at)) AS last_seen
FROM mentions ANTI JOIN firsts ON species = {name("typed")} WHERE typed IS NOT NULL GROUP BY 1
"""

LIVE_MOVE_CACHE = f"WITH {MOVE_CATALOG_CTES} FROM catalog"

LEGAL_MOVES = f"""
WITH {ROSTER_CTE}, {CHECKED_TOKENS_CTE}
SELECT creature_id, response_id, {FILTERED_MOVES_EXPR} AS filtered_moves
FROM checked GROUP BY creature_id, response_id
"""

BATTLE_STANDINGS = f"""
WITH {ROSTER_CTE}, {APPEARANCES_CTE},
forms AS (
    SELECT creature_id, count(*) AS battle_count, count(*) FILTER (won) AS win_count,
           string_split(string_agg(if(won, 'W', 'L'), '' ORDER BY fought_at, battle_id), 'L')
               AS runs,
           timezone('UTC', max(fought_at)) AS last_fought_at
    FROM appearances GROUP BY creature_id
)
SELECT creature_id, battle_count, win_count, length(list_max(runs)) AS longest_streak,
       length(runs[-1]) AS current_streak, last_fought_at
FROM forms
"""

REQUEST_RESULTS = f"""
WITH {ROSTER_CTE}
SELECT request_id, battle_id, p1_id, p2_id, p1_won,
       (epoch_us(fought_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM {MATCHES_JOIN}
JOIN battles ON p1_id = p1.creature_id AND p2_id = p2.creature_id
WHERE p1_won IS NOT NULL AND p1_id <> p2_id
  AND fought_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fought_at, battle_id) = 1
"""

ROLLING_RULE_ACCURACY = f"""
WITH {ROSTER_CTE}, {RULE_PREDICTIONS_CTE}
SELECT date_trunc('day', timezone('UTC', fought_at)) - to_days(days_back) AS window_start,
       count(*) AS battle_count, count(*) FILTER (actual = predicted) AS correct_count,
       correct_count / battle_count AS accuracy
FROM (SELECT *, unnest(range(7)) AS days_back FROM votes) GROUP BY 1
"""
