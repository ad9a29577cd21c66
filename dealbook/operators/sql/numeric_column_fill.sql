-- Export columns whose non-blank cells are all decimal numbers, with blank counts and
-- whether every number is whole.
WITH ee AS (SELECT id AS _id, * FROM export_east),
ew AS (SELECT id AS _id, * FROM export_west),
ue AS (UNPIVOT ee ON COLUMNS(* EXCLUDE (_id)) INTO NAME "column" VALUE cell),
uw AS (UNPIVOT ew ON COLUMNS(* EXCLUDE (_id)) INTO NAME "column" VALUE cell),
c AS (
    SELECT 'export_east' AS "table", _id AS id, "column", cell FROM ue
    UNION ALL
    SELECT 'export_west', _id, "column", cell FROM uw
),
cols AS (
    SELECT 'export_east' AS "table", column_name AS "column", (SELECT COUNT(*) FROM export_east) AS n_rows FROM (DESCRIBE export_east)
    UNION ALL
    SELECT 'export_west', column_name, (SELECT COUNT(*) FROM export_west) FROM (DESCRIBE export_west)
),
filled AS (
    SELECT cols."table", cols."column", cols.n_rows, COUNT(c.cell) AS n_filled
    FROM cols LEFT JOIN c USING ("table", "column")
    GROUP BY ALL
)
SELECT f."table", f."column", f.n_rows - f.n_filled AS blanks,
       bool_and(regexp_full_match(c.cell, '[+-]?(\d+(\.0*)?|\.0+)')) AS all_whole
FROM filled f JOIN c USING ("table", "column")
GROUP BY ALL
HAVING bool_and(regexp_full_match(c.cell, '[+-]?(\d+(\.\d*)?|\.\d+)'))
