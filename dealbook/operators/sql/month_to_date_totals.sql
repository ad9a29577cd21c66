-- Parity daily totals for every day from 2024-03-01 to 2024-03-29, per roster manager and segment
-- with a created lead that day.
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
managers AS (SELECT DISTINCT "user" AS responsible_user FROM roster),
days AS (
    SELECT rid,
           CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
           planned, a
    FROM slots
),
per_day AS (
    SELECT rid, day,
           SUM(CASE WHEN NOT planned THEN a ELSE 0 END) AS paid,
           SUM(CASE WHEN planned THEN a ELSE 0 END) AS planned_sum,
           COUNT(CASE WHEN NOT planned AND a <> 0 THEN 1 END) AS cnt,
           bool_or(NOT planned) AS has_paid
    FROM days
    WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-29'
    GROUP BY ALL
),
rows_m AS (
    SELECT rid, responsible_user, lead_PervichkaVtorichka AS segment,
           CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(created_at, 1, 10), '%Y-%m-%d') AS DATE) END AS created_day
    FROM e
    WHERE lead_PervichkaVtorichka IN ('Первичка', 'Вторичка')
      AND responsible_user IN (SELECT responsible_user FROM managers)
),
cohort AS (
    SELECT created_day AS date, responsible_user, segment, COUNT(*) AS n
    FROM rows_m WHERE created_day BETWEEN DATE '2024-03-01' AND DATE '2024-03-29'
    GROUP BY ALL
),
payers AS (
    SELECT p.day AS date, r.responsible_user, r.segment,
           SUM(p.paid) AS sum_paid, SUM(p.planned_sum) AS sum_planned, MAX(p.cnt) AS max_cnt
    FROM per_day p JOIN rows_m r USING (rid)
    WHERE p.has_paid
    GROUP BY ALL
)
SELECT c.date, c.responsible_user, c.segment,
       CAST(c.n AS BIGINT) AS leads,
       CAST(COALESCE(p.max_cnt, 0) AS BIGINT) AS sales,
       floor(CAST(COALESCE(p.max_cnt, 0) AS DOUBLE) / c.n * 1000) / 10 AS conversion,
       CAST(COALESCE(p.sum_paid, 0) * c.n AS DECIMAL(18, 2)) AS revenue,
       CAST(COALESCE(p.sum_planned, 0) * c.n AS DECIMAL(18, 2)) AS planned
FROM cohort c LEFT JOIN payers p USING (date, responsible_user, segment)
