-- Parity snapshot rows of 2024-03-29: every created lead of a roster manager and segment paired
-- with every paying lead of that manager and segment, or alone when there is none.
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
    SELECT CAST(e.id AS BIGINT) AS id, e.responsible_user, e.lead_PervichkaVtorichka AS segment,
           COALESCE(TRY_CAST(e.price AS DOUBLE), 0) AS price, e.etap_sdelki, e.contacts_0_responsible_user,
           e.klinika, e.lead_Klinika AS lead_klinika, e.lead_Konsdoktor_perv_doktor,
           CASE WHEN regexp_matches(e.lead_Data_1oj_konsultatsii, '^\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(substr(e.lead_Data_1oj_konsultatsii, 1, 10), '%Y-%m-%d') AS DATE) END
             AS lead_Data_1oj_konsultatsii,
           COUNT(*) OVER (PARTITION BY e.responsible_user, e.lead_PervichkaVtorichka) AS n
    FROM e
    WHERE starts_with(e.created_at, '2024-03-29')
      AND e.lead_PervichkaVtorichka IN ('Первичка', 'Вторичка')
      AND e.responsible_user IN (SELECT responsible_user FROM managers)
),
payers AS (
    SELECT CAST(e.id AS BIGINT) AS id, e.responsible_user, e.lead_PervichkaVtorichka AS segment,
           COALESCE(TRY_CAST(e.price AS DOUBLE), 0) AS price, e.etap_sdelki, e.contacts_0_responsible_user,
           e.klinika, e.lead_Klinika AS lead_klinika, e.lead_Konsdoktor_perv_doktor,
           CASE WHEN regexp_matches(e.lead_Data_1oj_konsultatsii, '^\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(substr(e.lead_Data_1oj_konsultatsii, 1, 10), '%Y-%m-%d') AS DATE) END
             AS lead_Data_1oj_konsultatsii, m.paid, m.planned, m.cnt
    FROM e JOIN m USING (rid)
    WHERE m.paid_today AND e.lead_PervichkaVtorichka IN ('Первичка', 'Вторичка')
      AND e.responsible_user IN (SELECT responsible_user FROM managers)
)
SELECT DATE '2024-03-29' AS date,
       COALESCE(p.id, c.id) AS id,
       c.responsible_user,
       c.segment AS lead_PervichkaVtorichka,
       CAST(COALESCE(p.paid, 0) AS DOUBLE) AS oplata_summa,
       CAST(COALESCE(p.planned, 0) AS DOUBLE) AS oplata_credit_summa,
       CAST(COALESCE(p.cnt, 0) AS BIGINT) AS leads_with_summa,
       CAST(c.n AS BIGINT) AS leads_count,
       floor(CAST(COALESCE(p.cnt, 0) AS DOUBLE) / c.n * 1000) / 10 AS conversion,
       COALESCE(p.price, c.price) AS price,
       COALESCE(p.etap_sdelki, c.etap_sdelki) AS etap_sdelki,
       COALESCE(p.contacts_0_responsible_user, c.contacts_0_responsible_user) AS contacts_0_responsible_user,
       COALESCE(p.klinika, c.klinika) AS klinika,
       COALESCE(p.lead_klinika, c.lead_klinika) AS lead_klinika,
       COALESCE(p.lead_Konsdoktor_perv_doktor, c.lead_Konsdoktor_perv_doktor) AS lead_Konsdoktor_perv_doktor,
       COALESCE(p.lead_Data_1oj_konsultatsii, c.lead_Data_1oj_konsultatsii) AS lead_Data_1oj_konsultatsii
FROM cohort c
LEFT JOIN payers p ON p.responsible_user = c.responsible_user AND p.segment = c.segment
