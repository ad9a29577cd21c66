-- Paid and planned payment slots of every current lead from its kept custom values:
-- first date value (epoch seconds, UTC+3) and first amount value per slot.
WITH lr AS (
    SELECT *, row_number() OVER (PARTITION BY branch, id
                                 ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, page DESC NULLS LAST) AS rn
    FROM leads
),
e AS (SELECT branch, id, responsible_user_id, unnest(custom_fields_values) AS e, generate_subscripts(custom_fields_values, 1) - 1 AS entry_pos FROM lr WHERE rn = 1),
v AS (
    SELECT branch, id, responsible_user_id, entry_pos, e.field_id AS field_id,
           unnest(e."values") AS v, generate_subscripts(e."values", 1) - 1 AS value_pos
    FROM e
),
k AS (
    SELECT *, v.value AS raw,
           CASE WHEN v.value IS NULL THEN 'NULL' WHEN NOT json_valid(v.value) THEN 'VARCHAR'
                ELSE json_type(v.value::JSON) END AS kind
    FROM v
),
cat AS (SELECT DISTINCT ON (branch, entity, id) * FROM field_catalogue WHERE entity = 'leads'),
kept AS (
    SELECT k.*, cat.name AS field_name,
           CASE WHEN k.kind = 'VARCHAR' THEN COALESCE(json_extract_string(k.raw, '$'), k.raw) ELSE k.raw END AS txt
    FROM k JOIN cat ON cat.branch = k.branch AND cat.id = k.field_id
    WHERE NOT (
        k.kind = 'NULL'
        OR (k.kind = 'VARCHAR' AND COALESCE(json_extract_string(k.raw, '$'), k.raw) = '')
        OR (k.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(k.raw AS DOUBLE) = 0)
        OR (k.kind = 'BOOLEAN' AND trim(k.raw) = 'false')
        OR (k.kind = 'ARRAY' AND json_array_length(k.raw) = 0)
        OR (k.kind = 'OBJECT' AND len(json_keys(k.raw)) = 0)
    )
    AND regexp_full_match(cat.name, '(Дата|Сумма)( план)? оплаты (\d+)')
),
slots AS (
    SELECT *, regexp_extract(field_name, '^(Дата|Сумма)', 1) AS role,
           CASE WHEN field_name LIKE '% план %' THEN 'planned' ELSE 'paid' END AS kind_name,
           CAST(regexp_extract(field_name, '(\d+)$', 1) AS INTEGER) AS slot
    FROM kept
),
firsts AS (
    SELECT branch, id, responsible_user_id, kind_name AS kind, slot,
           arg_min(CASE WHEN role = 'Дата' THEN txt END, entry_pos * 1000000 + value_pos) FILTER (WHERE role = 'Дата') AS d_txt,
           arg_min(CASE WHEN role = 'Сумма' THEN txt END, entry_pos * 1000000 + value_pos) FILTER (WHERE role = 'Сумма') AS a_txt,
           arg_min(CASE WHEN role = 'Сумма' THEN kind END, entry_pos * 1000000 + value_pos) FILTER (WHERE role = 'Сумма') AS a_kind
    FROM slots
    GROUP BY ALL
),
ledger AS (
    SELECT branch, id, responsible_user_id, kind, slot,
           CASE WHEN regexp_full_match(d_txt, '\s*[+-]?\d{1,18}\s*') THEN
                CASE WHEN CAST(trim(d_txt) AS BIGINT) < 0 THEN DATE '2011-11-11'
                     ELSE DATE '1970-01-01' + CAST(floor((CAST(trim(d_txt) AS BIGINT) + 10800) / 86400) AS INTEGER) END
           END AS pay_date,
           CASE WHEN a_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(a_txt AS DECIMAL(18, 2))
                WHEN a_kind = 'VARCHAR' AND regexp_full_match(trim(a_txt), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN TRY_CAST(trim(a_txt) AS DECIMAL(18, 2)) END AS amount
    FROM firsts
)
SELECT branch, id, kind, slot, pay_date, amount FROM ledger
