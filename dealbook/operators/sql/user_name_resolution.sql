-- Owner, creator and updater display names of each current lead, by branch and user id.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY branch, id
                                 ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, page DESC NULLS LAST) AS rn
    FROM leads
),
u AS (SELECT DISTINCT ON (branch, id) branch, id, name FROM crm_users)
SELECT r.branch, r.id, o.name AS owner_name, c.name AS creator_name, w.name AS updater_name
FROM r
LEFT JOIN u o ON o.branch = r.branch AND o.id = r.responsible_user_id
LEFT JOIN u c ON c.branch = r.branch AND c.id = r.created_by
LEFT JOIN u w ON w.branch = r.branch AND w.id = r.updated_by
WHERE r.rn = 1
