-- Repeated index values and maximal runs of missing indexes in the snapshot history.
WITH c AS (SELECT "index", COUNT(*) AS n FROM snapshot_history GROUP BY ALL),
g AS (SELECT "index", lead("index") OVER (ORDER BY "index") AS nxt FROM c)
SELECT 'repeat' AS kind, "index" AS first_index, "index" AS last_index, n AS rows FROM c WHERE n > 1
UNION ALL
SELECT 'gap', "index" + 1, nxt - 1, 0 FROM g WHERE nxt > "index" + 1
