-- Each distinct contact's companies in list order; id 0 and nulls for a missing record,
-- one placeholder row for an empty list.
WITH ex AS (
    SELECT branch, id AS contact_id,
           CASE WHEN len(COALESCE(_embedded.companies, [])) = 0 THEN [NULL::BIGINT]
                ELSE list_transform(_embedded.companies, lambda c: c.id) END AS ids
    FROM (SELECT DISTINCT * FROM contacts)
),
pos AS (SELECT branch, contact_id, ids, unnest(range(len(ids))) AS pos FROM ex),
c AS (SELECT DISTINCT * FROM companies),
u AS (SELECT DISTINCT ON (branch, id) branch, id, name FROM crm_users)
SELECT p.branch, p.contact_id, CAST(p.pos AS INTEGER) AS pos,
       COALESCE(c.id, 0) AS company_id, c.name AS company_name, u.name AS company_owner_name
FROM pos p
LEFT JOIN c ON c.branch = p.branch AND c.id = p.ids[p.pos + 1]
LEFT JOIN u ON u.branch = c.branch AND u.id = c.responsible_user_id
