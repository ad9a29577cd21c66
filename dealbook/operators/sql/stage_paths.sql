-- How many leads of a branch went through exactly these stages, and how long their steps took.
WITH v AS (SELECT * FROM leads UNION ALL SELECT * FROM lead_updates),
p AS (SELECT DISTINCT ON (branch, id) branch, id, name FROM pipelines),
s AS (
    SELECT DISTINCT ON (branch, id, sid) branch, id, sid, sname
    FROM (SELECT branch, id, unnest(_embedded.statuses).id AS sid, unnest(_embedded.statuses).name AS sname FROM pipelines)
),
named AS (
    SELECT v.branch, v.id, v.updated_at, v.landed_at, v.page,
           coalesce(p.name, v.pipeline_id::VARCHAR) || ' / ' || coalesce(s.sname, v.status_id::VARCHAR) AS stage
    FROM v LEFT JOIN p ON p.branch = v.branch AND p.id = v.pipeline_id AND v.pipeline_id <> 0
    LEFT JOIN s ON s.branch = v.branch AND s.id = v.pipeline_id AND s.sid = v.status_id AND v.status_id <> 0
),
entered AS (
    SELECT *, lag(stage) OVER (PARTITION BY branch, id ORDER BY updated_at, landed_at, page) AS before FROM named
),
stays AS (
    SELECT branch, id, stage,
           row_number() OVER w AS step,
           (lead(updated_at) OVER w - updated_at) / 3600.0 AS hours
    FROM entered WHERE before IS NULL OR before <> stage
    WINDOW w AS (PARTITION BY branch, id ORDER BY updated_at, landed_at, page)
),
paths AS (SELECT branch, id, string_agg(stage, ' > ' ORDER BY step) AS path FROM stays GROUP BY branch, id)
SELECT branch, path, step, stage, count(*) AS leads, avg(hours) AS mean_hours
FROM stays JOIN paths USING (branch, id)
GROUP BY branch, path, step, stage
