-- Per expected branch: landed rows, last landing and whether it landed on 2024-04-01 (UTC+3).
WITH b(branch) AS (VALUES ('east'), ('west')),
s AS (SELECT branch, COUNT(*) AS landed_rows, MAX(landed_at) AS last_landed_at FROM leads GROUP BY branch)
SELECT b.branch, COALESCE(s.landed_rows, 0) AS landed_rows, s.last_landed_at,
       COALESCE(DATE '1970-01-01' + CAST(floor((epoch(s.last_landed_at) + 10800) / 86400) AS INTEGER)
                = DATE '2024-04-01', false) AS fresh
FROM b LEFT JOIN s USING (branch)
