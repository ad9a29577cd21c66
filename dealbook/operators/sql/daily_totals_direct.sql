-- Parity daily totals for 2024-03-29: per roster manager and segment with created leads,
-- n, largest payment count, floor conversion, n x paid and n x planned.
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
           SUM(CASE WHEN NOT planned AND starts_with(d, '2024-03-29') THEN a ELSE 0 END) AS paid,
           SUM(CASE WHEN planned AND starts_with(d, '2024-03-29') THEN a ELSE 0 END) AS planned,
           COUNT(CASE WHEN NOT planned AND starts_with(d, '2024-03-29') AND a <> 0 THEN 1 END) AS cnt,
           bool_or(NOT planned AND COALESCE(starts_with(d, '2024-03-29'), false)) AS paid_today
    FROM slots
    GROUP BY rid
),
managers AS (SELECT DISTINCT "user" AS responsible_user FROM roster),
cohort AS (
    SELECT responsible_user, lead_PervichkaVtorichka AS segment, COUNT(*) AS n
    FROM e
    WHERE starts_with(created_at, '2024-03-29')
      AND lead_PervichkaVtorichka IN ('Первичка', 'Вторичка')
      AND responsible_user IN (SELECT responsible_user FROM managers)
    GROUP BY ALL
),
payers AS (
    SELECT e.responsible_user, e.lead_PervichkaVtorichka AS segment,
           SUM(m.paid) AS sum_paid, SUM(m.planned) AS sum_planned, MAX(m.cnt) AS max_cnt
    FROM e JOIN m USING (rid)
    WHERE m.paid_today AND e.lead_PervichkaVtorichka IN ('Первичка', 'Вторичка')
    GROUP BY ALL
)
SELECT c.responsible_user, c.segment,
       CAST(c.n AS BIGINT) AS leads,
       CAST(COALESCE(p.max_cnt, 0) AS BIGINT) AS sales,
       floor(CAST(COALESCE(p.max_cnt, 0) AS DOUBLE) / c.n * 1000) / 10 AS conversion,
       CAST(COALESCE(p.sum_paid, 0) * c.n AS DECIMAL(18, 2)) AS revenue,
       CAST(COALESCE(p.sum_planned, 0) * c.n AS DECIMAL(18, 2)) AS planned
FROM cohort c LEFT JOIN payers p USING (responsible_user, segment)
