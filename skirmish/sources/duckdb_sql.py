"""DuckDB reference queries that the tests use to validate the catalog jobs' output."""

from skirmish.functions.duckdb_sql import ROSTER_CTE, TOKENS_CTE, json_value, name

ENTRY_COLUMNS = (
    "is_found, move_name, move_type, damage_class, move_power, move_priority"
)

MOVE_CATALOG_CTES = f"""
move_fields AS (
    SELECT response_id, fetched_at, slug, http_status,
           {json_value("doc", "$.name", "VARCHAR")} AS move_name,
           {json_value("doc", "$.type.name", "VARCHAR")} AS move_type,
           {json_value("doc", "$.damage_class.name", "VARCHAR")} AS damage_class,
           {json_value("doc", "$.power", "INTEGER")} AS move_power,
           {json_value("doc", "$.priority", "INTEGER")} AS move_priority,
           move_name || move_type || damage_class IS NOT NULL AS is_found
    FROM (SELECT DISTINCT *, if(http_status = 200 AND json_valid(body), body, NULL) AS doc
          FROM move_responses)
),
move_answers AS (
    SELECT * REPLACE (coalesce(move_name, slug) AS move_name),
           row_number() OVER (PARTITION BY slug ORDER BY fetched_at, response_id) AS answer_no,
           count(*) OVER (PARTITION BY slug) AS answer_count
    FROM move_fields WHERE is_found OR http_status = 404
),
catalog AS (
    SELECT slug, {ENTRY_COLUMNS}, NULL::BIGINT AS response_id FROM move_cache
    UNION ALL
    SELECT slug, {ENTRY_COLUMNS}, response_id FROM move_answers ANTI JOIN move_cache USING (slug)
    WHERE answer_no = 1
)"""

ALLOW_LIST_CTES = f"""
species_bodies AS (
    SELECT DISTINCT response_id, fetched_at, {name("species_key")} AS species, http_status,
           if(http_status = 200 AND json_valid(body), body, NULL) AS doc
    FROM species_responses
),
allow_lists AS (
    SELECT species, response_id, http_status = 200 AS is_found,
           coalesce(list_sort(list_distinct([
               {json_value("entry", "$.move.name", "VARCHAR")}
               FOR entry IN json_extract(doc, '$.moves[*]')
           ])), []) AS allowed_moves
    FROM species_bodies WHERE http_status = 404 OR json_type(doc, '$.moves') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY species ORDER BY fetched_at, response_id) = 1
)"""

MOVE_RESPONSE_PARSING = f"""
WITH {MOVE_CATALOG_CTES}
SELECT response_id, asked.slug,
       CASE WHEN asked.is_found THEN 'found' WHEN asked.http_status = 200 THEN 'bad_body'
            WHEN asked.http_status = 404 THEN 'not_found' ELSE 'failed' END AS verdict,
       hit.move_name, hit.move_type, hit.damage_class, hit.move_power, hit.move_priority
FROM move_fields asked LEFT JOIN (FROM move_fields WHERE is_found) hit USING (response_id)
"""

SPECIES_ALLOW_LISTS = f"""
WITH {ALLOW_LIST_CTES}
SELECT species, response_id, is_found, coalesce(allowed_moves, []) AS allowed_moves,
       coalesce(len(allowed_moves), 0)::INTEGER AS move_count
FROM (SELECT DISTINCT species FROM species_bodies) LEFT JOIN allow_lists USING (species)
"""

MOVE_CACHE_REFRESH = f"""
WITH {MOVE_CATALOG_CTES}
SELECT slug, {ENTRY_COLUMNS}, response_id IS NOT NULL AS is_new FROM catalog
"""

MOVE_CACHE_REPAIR = f"""
WITH {MOVE_CATALOG_CTES},
differing AS (
    SELECT slug, {ENTRY_COLUMNS} FROM move_answers WHERE answer_no = answer_count
    EXCEPT SELECT slug, {ENTRY_COLUMNS} FROM move_cache
),
changed AS (
    SELECT d.*, if(c.slug IS NULL, 'inserted', 'updated') AS action
    FROM differing d LEFT JOIN move_cache c ON c.slug = d.slug
    WHERE c.slug IS NULL OR c.is_found OR d.is_found
)
FROM changed
UNION ALL SELECT slug, {ENTRY_COLUMNS}, 'kept' FROM move_cache ANTI JOIN changed USING (slug)
"""

CACHE_FILE_IMPORT = f"""
WITH files AS (SELECT *, if(json_valid(json_text), json_text, NULL) AS doc FROM cache_files),
entries AS (
    SELECT e.key AS slug,
           {json_value("e.value", "$.exists", "BOOLEAN")} AS is_found,
           {json_value("e.value", "$.name", "VARCHAR")} AS move_name,
           {json_value("e.value", "$.type", "VARCHAR")} AS move_type,
           {json_value("e.value", "$.damage_class", "VARCHAR")} AS damage_class,
           {json_value("e.value", "$.power", "INTEGER")} AS move_power,
           {json_value("e.value", "$.priority", "INTEGER")} AS move_priority,
           cache_file_id, saved_at
    FROM files, json_each(doc) e WHERE json_type(doc) = 'OBJECT'
)
SELECT * EXCLUDE (saved_at), count(*) OVER (PARTITION BY slug) AS file_count
FROM entries WHERE is_found IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY slug ORDER BY saved_at, cache_file_id) = 1
"""

FETCH_BACKLOG = f"""
WITH {ROSTER_CTE}, {TOKENS_CTE}, {MOVE_CATALOG_CTES}, {ALLOW_LIST_CTES}
SELECT 'move' AS kind, slug AS lookup_key, count(DISTINCT creature_id) AS creature_count,
       count(DISTINCT response_id) AS failed_attempts
FROM tokens ANTI JOIN catalog USING (slug) LEFT JOIN move_fields USING (slug) GROUP BY slug
UNION ALL
SELECT 'species', species, count(DISTINCT creature_id), count(DISTINCT response_id)
FROM roster ANTI JOIN allow_lists USING (species) LEFT JOIN species_bodies USING (species)
GROUP BY species
"""
