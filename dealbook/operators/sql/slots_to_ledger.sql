-- The exports' numbered payment and planned-payment columns as a long ledger, one row per
-- export row and slot with a non-blank date or amount.
WITH e AS (
    SELECT 'east' AS branch, row_number() OVER () AS rid, * FROM export_east
    UNION ALL BY NAME
    SELECT 'west' AS branch, -row_number() OVER () AS rid, * FROM export_west
),
cells AS (
    UNPIVOT (SELECT branch, rid, id, COLUMNS('^lead_(Data|Summa|Tip)_(plan_)?oplaty_\d+$') FROM e)
    ON COLUMNS(* EXCLUDE (branch, rid, id)) INTO NAME col VALUE cell
),
s AS (
    SELECT branch, rid, CAST(id AS BIGINT) AS id,
           CASE WHEN col LIKE '%_plan_%' THEN 'planned' ELSE 'paid' END AS kind,
           CAST(regexp_extract(col, '_(\d+)$', 1) AS INTEGER) AS slot,
           max(CASE WHEN col LIKE 'lead_Data_%' THEN cell END) AS d,
           max(CASE WHEN col LIKE 'lead_Summa_%' THEN cell END) AS a,
           max(CASE WHEN col LIKE 'lead_Tip_%' THEN cell END) AS t
    FROM cells
    GROUP BY ALL
)
SELECT branch, id, kind, slot,
       CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS pay_date,
       CASE WHEN regexp_full_match(trim(a), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(a) AS DECIMAL(18, 2)) END AS amount,
       CASE WHEN kind = 'paid' THEN t END AS pay_type
FROM s
WHERE d IS NOT NULL OR a IS NOT NULL
