-- Each current lead's contacts in list order; id 0 and nulls for a missing record,
-- one placeholder row for an empty list.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY branch, id
                                 ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, page DESC NULLS LAST) AS rn
    FROM leads
),
ex AS (
    SELECT branch, id,
           CASE WHEN len(COALESCE(_embedded.contacts, [])) = 0 THEN [NULL::BIGINT]
                ELSE list_transform(_embedded.contacts, lambda c: c.id) END AS ids
    FROM r WHERE rn = 1
),
pos AS (SELECT branch, id, ids, unnest(range(len(ids))) AS pos FROM ex),
c AS (SELECT DISTINCT * FROM contacts),
u AS (SELECT DISTINCT ON (branch, id) branch, id, name FROM crm_users)
SELECT p.branch, p.id, CAST(p.pos AS INTEGER) AS pos,
       COALESCE(c.id, 0) AS contact_id, c.name AS contact_name, u.name AS contact_owner_name
FROM pos p
LEFT JOIN c ON c.branch = p.branch AND c.id = p.ids[p.pos + 1]
LEFT JOIN u ON u.branch = c.branch AND u.id = c.responsible_user_id
