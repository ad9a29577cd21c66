-- Display names (surrounding white space removed) held by several users.
WITH u AS (SELECT DISTINCT ON (branch, id) branch, id, name FROM crm_users)
SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
       COUNT(*) AS users, COUNT(DISTINCT name) AS spellings, COUNT(DISTINCT branch) AS branches
FROM u
GROUP BY 1
HAVING COUNT(*) > 1
