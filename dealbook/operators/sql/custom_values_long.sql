-- Every kept custom value of current leads, distinct contacts and distinct companies, in
-- entry and value order; unknown field ids and empty JSON values (null, "", 0, false, [], {}) dropped.
WITH lr AS (
    SELECT *, row_number() OVER (PARTITION BY branch, id
                                 ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, page DESC NULLS LAST) AS rn
    FROM leads
),
recs AS (
    SELECT 'leads' AS entity, branch, id, custom_fields_values AS cfv FROM lr WHERE rn = 1
    UNION ALL SELECT 'contacts', branch, id, custom_fields_values FROM (SELECT DISTINCT * FROM contacts)
    UNION ALL SELECT 'companies', branch, id, custom_fields_values FROM (SELECT DISTINCT * FROM companies)
),
e AS (SELECT entity, branch, id, unnest(cfv) AS e, generate_subscripts(cfv, 1) - 1 AS entry_pos FROM recs),
v AS (
    SELECT entity, branch, id, entry_pos, e.field_id AS field_id,
           unnest(e."values") AS v, generate_subscripts(e."values", 1) - 1 AS value_pos
    FROM e
),
k AS (
    SELECT *, v.value AS raw, v.enum_id AS enum_id,
           CASE WHEN v.value IS NULL THEN 'NULL' WHEN NOT json_valid(v.value) THEN 'VARCHAR'
                ELSE json_type(v.value::JSON) END AS kind
    FROM v
),
cat AS (SELECT DISTINCT ON (branch, entity, id) * FROM field_catalogue)
SELECT k.entity, k.branch, k.id AS entity_id, CAST(k.entry_pos AS INTEGER) AS entry_pos,
       CAST(k.value_pos AS INTEGER) AS value_pos, k.field_id, cat.name AS field_name,
       upper(cat.type) AS field_type, k.raw AS value, k.enum_id
FROM k JOIN cat ON cat.branch = k.branch AND cat.entity = k.entity AND cat.id = k.field_id
WHERE NOT (
    k.kind = 'NULL'
    OR (k.kind = 'VARCHAR' AND COALESCE(json_extract_string(k.raw, '$'), k.raw) = '')
    OR (k.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(k.raw AS DOUBLE) = 0)
    OR (k.kind = 'BOOLEAN' AND trim(k.raw) = 'false')
    OR (k.kind = 'ARRAY' AND json_array_length(k.raw) = 0)
    OR (k.kind = 'OBJECT' AND len(json_keys(k.raw)) = 0)
)
