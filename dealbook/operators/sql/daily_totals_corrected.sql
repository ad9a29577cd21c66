-- Daily totals for 2024-03-29 with each payment counted once; managers with payers but
-- no created lead are included.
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
rows_of_day AS (
    SELECT e.responsible_user, e.lead_PervichkaVtorichka AS segment,
           starts_with(e.created_at, '2024-03-29') AS created,
           COALESCE(m.paid_today, false) AS paid_today,
           m.paid, m.planned, m.cnt
    FROM e LEFT JOIN m USING (rid)
    WHERE e.lead_PervichkaVtorichka IN ('Первичка', 'Вторичка')
      AND e.responsible_user IN (SELECT "user" FROM roster)
),
g AS (
    SELECT responsible_user, segment,
           COUNT(CASE WHEN created THEN 1 END) AS leads,
           COUNT(CASE WHEN paid_today AND cnt > 0 THEN 1 END) AS sales,
           SUM(CASE WHEN paid_today THEN paid ELSE 0 END) AS revenue,
           SUM(CASE WHEN paid_today THEN planned ELSE 0 END) AS planned
    FROM rows_of_day
    WHERE created OR paid_today
    GROUP BY ALL
)
SELECT responsible_user, segment,
       CAST(leads AS BIGINT) AS leads,
       CAST(sales AS BIGINT) AS sales,
       CASE WHEN leads = 0 THEN 0.0 ELSE floor(CAST(sales AS DOUBLE) / leads * 1000) / 10 END AS conversion,
       CAST(revenue AS DECIMAL(18, 2)) AS revenue,
       CAST(planned AS DECIMAL(18, 2)) AS planned
FROM g
