-- Export rows with a payment dated 2024-03-29: paid, planned, non-zero payment count, price.
WITH e AS (
    SELECT row_number() OVER () AS rid, *
    FROM (SELECT * FROM export_east UNION ALL BY NAME SELECT * FROM export_west)
),
cells AS (
    UNPIVOT (SELECT rid, COLUMNS('^lead_(Data|Summa)_(plan_)?oplaty_\d+$') FROM e)
    ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE cell
),
slots AS (
    SELECT rid,
           regexp_extract(col, '_(\d+)$', 1) AS slot,
           col LIKE '%_plan_%' AS planned,
           max(CASE WHEN col LIKE 'lead_Data_%' THEN cell END) AS d,
           COALESCE(max(CASE WHEN col LIKE 'lead_Summa_%' AND regexp_full_match(trim(cell), '[+-]?(\d+(\.\d*)?|\.\d+)')
                             THEN TRY_CAST(trim(cell) AS DECIMAL(18, 2)) END), 0) AS a
    FROM cells
    GROUP BY ALL
),
m AS (
    SELECT rid,
           SUM(CASE WHEN NOT planned AND starts_with(d, '2024-03-29') THEN a ELSE 0 END) AS paid_amount,
           SUM(CASE WHEN planned AND starts_with(d, '2024-03-29') THEN a ELSE 0 END) AS planned_amount,
           COUNT(CASE WHEN NOT planned AND starts_with(d, '2024-03-29') AND a <> 0 THEN 1 END) AS payment_count,
           bool_or(NOT planned AND COALESCE(starts_with(d, '2024-03-29'), false)) AS paid_today
    FROM slots
    GROUP BY rid
)
SELECT CAST(e.id AS BIGINT) AS id, e.responsible_user, e.lead_PervichkaVtorichka AS segment,
       CAST(m.paid_amount AS DECIMAL(18, 2)) AS paid_amount,
       CAST(m.planned_amount AS DECIMAL(18, 2)) AS planned_amount,
       CAST(m.payment_count AS BIGINT) AS payment_count,
       COALESCE(TRY_CAST(e.price AS DOUBLE), 0) AS price
FROM e JOIN m USING (rid)
WHERE m.paid_today AND e.lead_PervichkaVtorichka IN ('Первичка', 'Вторичка')
