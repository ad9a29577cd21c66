-- Current leads failing reference checks: owner missing or unknown, pipeline unknown, status not in
-- the lead's pipeline, created or updated after the 2024-04-01 00:00 UTC cutoff, listed contacts without a record.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY branch, id
                                 ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, page DESC NULLS LAST) AS rn
    FROM leads
),
cur AS (SELECT * FROM r WHERE rn = 1),
st AS (SELECT DISTINCT branch, id AS pipeline_id, unnest(_embedded.statuses).id AS status_id FROM pipelines),
listed AS (SELECT branch, id, unnest(list_transform(_embedded.contacts, lambda c: c.id)) AS contact_id FROM cur),
missing AS (
    SELECT l.branch, l.id, COUNT(*) AS n
    FROM listed l
    WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.branch = l.branch AND c.id = l.contact_id)
    GROUP BY ALL
),
flags AS (
    SELECT cur.branch, cur.id,
           cur.responsible_user_id = 0
             OR NOT EXISTS (SELECT 1 FROM crm_users u WHERE u.branch = cur.branch AND u.id = cur.responsible_user_id) AS owner_missing,
           NOT EXISTS (SELECT 1 FROM pipelines p WHERE p.branch = cur.branch AND p.id = cur.pipeline_id) AS pipeline_missing,
           NOT EXISTS (SELECT 1 FROM st WHERE st.branch = cur.branch AND st.pipeline_id = cur.pipeline_id
                                          AND st.status_id = cur.status_id) AS status_missing,
           cur.created_at > 1711929600 OR cur.updated_at > 1711929600 AS after_cutoff,
           COALESCE(missing.n, 0) AS missing_contacts
    FROM cur LEFT JOIN missing USING (branch, id)
)
SELECT * FROM flags
WHERE owner_missing OR pipeline_missing OR status_missing OR after_cutoff OR missing_contacts > 0
