-- Core fields of each in-scope lead with business dates (UTC+3), tag list and no branch label.
WITH v AS (SELECT * FROM leads WHERE created_at <= 1711929600 AND updated_at <= 1711929600),
r AS (
    SELECT *, row_number() OVER (PARTITION BY branch, id
                                 ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, page DESC NULLS LAST) AS rn
    FROM v
),
s AS (SELECT * FROM r WHERE rn = 1 AND EXISTS (SELECT 1 FROM pipelines p WHERE p.branch = r.branch AND p.id = r.pipeline_id))
SELECT branch, id, name, price, responsible_user_id,
       CASE WHEN created_at IS NULL OR created_at = 0 THEN NULL WHEN created_at < 0 THEN DATE '2011-11-11'
            ELSE DATE '1970-01-01' + CAST(floor((created_at + 10800) / 86400) AS INTEGER) END AS created_date,
       CASE WHEN updated_at IS NULL OR updated_at = 0 THEN NULL WHEN updated_at < 0 THEN DATE '2011-11-11'
            ELSE DATE '1970-01-01' + CAST(floor((updated_at + 10800) / 86400) AS INTEGER) END AS updated_date,
       CASE WHEN closed_at IS NULL OR closed_at = 0 THEN NULL WHEN closed_at < 0 THEN DATE '2011-11-11'
            ELSE DATE '1970-01-01' + CAST(floor((closed_at + 10800) / 86400) AS INTEGER) END AS closed_date,
       pipeline_id, status_id,
       CASE WHEN len(COALESCE(_embedded.tags, [])) > 0
            THEN array_to_string(list_transform(_embedded.tags, lambda t: COALESCE(t.name, '')), ', ') END AS tags,
       list_transform(COALESCE(_embedded.contacts, []), lambda c: c.id) AS contact_ids,
       list_transform(COALESCE(_embedded.companies, []), lambda c: c.id) AS company_ids,
       CAST(NULL AS VARCHAR) AS branch_label
FROM s
