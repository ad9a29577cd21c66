-- Inferred type of every export column: the highest class among its cells
-- (Int64 < Float64 < String < Boolean < Date; a blank cell is String).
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
),
cell_rank AS (SELECT "table", "column", max(CASE WHEN regexp_full_match(cell, '[0-9]+') THEN 1
                WHEN regexp_full_match(cell, '\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*') THEN 2
                WHEN regexp_matches(cell, '^\d{4}-\d{2}-\d{2}') THEN 5
                WHEN lower(cell) IN ('true', 'false') THEN 4
                ELSE 3 END) AS r FROM c GROUP BY ALL),
inferred AS (
    SELECT f."table", f."column",
           CASE WHEN contains(upper(f."column"), '_DATA_') THEN 'Date'
                ELSE CASE greatest(COALESCE(cr.r, 0), CASE WHEN f.n_filled < f.n_rows THEN 3 ELSE 0 END)
                     WHEN 1 THEN 'Int64' WHEN 2 THEN 'Float64' WHEN 3 THEN 'String' WHEN 4 THEN 'Boolean' ELSE 'Date' END
           END AS inferred_type
    FROM filled f LEFT JOIN cell_rank cr USING ("table", "column")
)
SELECT "table", "column", inferred_type FROM inferred
