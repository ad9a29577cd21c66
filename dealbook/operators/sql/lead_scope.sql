-- Leads of the daily extract: rows visible at the 2024-04-01 00:00 UTC cutoff, latest version
-- per branch and id, pipeline among the branch's pipelines.
WITH v AS (SELECT * FROM leads WHERE created_at <= 1711929600 AND updated_at <= 1711929600),
r AS (
    SELECT *, row_number() OVER (PARTITION BY branch, id
                                 ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, page DESC NULLS LAST) AS rn
    FROM v
)
SELECT branch, id, updated_at, landed_at, page, pipeline_id
FROM r
WHERE rn = 1 AND EXISTS (SELECT 1 FROM pipelines p WHERE p.branch = r.branch AND p.id = r.pipeline_id)
