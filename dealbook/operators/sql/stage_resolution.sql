-- Pipeline and stage names of each current lead; unknown pipeline keeps its id as text.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY branch, id
                                 ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, page DESC NULLS LAST) AS rn
    FROM leads
),
p AS (SELECT DISTINCT ON (branch, id) branch, id, name FROM pipelines),
s AS (
    SELECT DISTINCT ON (branch, pipeline_id, status_id) branch, pipeline_id, st.id AS status_id, st.name AS status_name
    FROM (SELECT branch, id AS pipeline_id, unnest(_embedded.statuses) AS st FROM pipelines)
)
SELECT r.branch, r.id,
       CASE WHEN r.pipeline_id IS NULL OR r.pipeline_id = 0 THEN NULL
            WHEN p.id IS NOT NULL THEN p.name ELSE CAST(r.pipeline_id AS VARCHAR) END AS pipeline,
       CASE WHEN r.pipeline_id IS NULL OR r.pipeline_id = 0 OR p.id IS NULL
              OR r.status_id IS NULL OR r.status_id = 0 THEN NULL ELSE s.status_name END AS stage
FROM r
LEFT JOIN p ON p.branch = r.branch AND p.id = r.pipeline_id
LEFT JOIN s ON s.branch = r.branch AND s.pipeline_id = r.pipeline_id AND s.status_id = r.status_id
WHERE r.rn = 1
