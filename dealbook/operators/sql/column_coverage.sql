-- Every column name of either export (exact comparison) and which branch lacks it.
WITH e AS (SELECT column_name AS "column" FROM (DESCRIBE export_east)),
w AS (SELECT column_name AS "column" FROM (DESCRIBE export_west)),
a AS (SELECT "column" FROM e UNION SELECT "column" FROM w)
SELECT a."column",
       a."column" IN (SELECT "column" FROM e) AS in_east,
       a."column" IN (SELECT "column" FROM w) AS in_west,
       CASE WHEN a."column" NOT IN (SELECT "column" FROM e) THEN 'east'
            WHEN a."column" NOT IN (SELECT "column" FROM w) THEN 'west' END AS missing_in
FROM a
