-- Leads landed more than once: rows, distinct updated_at versions, exact repeats.
WITH a AS (SELECT branch, id, COUNT(*) AS landed_rows, COUNT(DISTINCT updated_at) AS versions FROM leads GROUP BY ALL),
d AS (SELECT branch, id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM leads) GROUP BY ALL)
SELECT a.branch, a.id, a.landed_rows, a.versions, a.landed_rows - d.distinct_rows AS exact_repeats
FROM a JOIN d USING (branch, id)
WHERE a.landed_rows > 1
