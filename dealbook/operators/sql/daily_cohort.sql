-- Leads created on 2024-03-29 by roster managers, per segment, with the count per manager and segment.
WITH e AS (
    SELECT * FROM export_east UNION ALL BY NAME SELECT * FROM export_west
),
c AS (
    SELECT CAST(id AS BIGINT) AS id, responsible_user, lead_PervichkaVtorichka AS segment
    FROM e
    WHERE starts_with(created_at, '2024-03-29')
      AND lead_PervichkaVtorichka IN ('Первичка', 'Вторичка')
      AND responsible_user IN (SELECT "user" FROM roster)
)
SELECT id, responsible_user, segment,
       COUNT(*) OVER (PARTITION BY responsible_user, segment) AS leads_count
FROM c
