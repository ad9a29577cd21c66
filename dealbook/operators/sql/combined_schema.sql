-- Combined table columns: walk export_east then export_west in column order; an exact name joins the
-- earlier column, a case-only different spelling becomes name__2, __3, ...; sources in walk order; the
-- Spark type settles (equal types stay, Int64 with Float64 gives DoubleType, other mixes StringType).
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
),
walk AS (
    SELECT 'export_east' AS "table", column_name AS "column", row_number() OVER () AS pos FROM (DESCRIBE export_east)
    UNION ALL
    SELECT 'export_west', column_name, 100000 + row_number() OVER () FROM (DESCRIBE export_west)
),
firsts AS (SELECT "column", min(pos) AS first_pos FROM walk GROUP BY ALL),
spelled AS (
    SELECT "column", first_pos,
           row_number() OVER (PARTITION BY lower("column") ORDER BY first_pos) AS spelling
    FROM firsts
),
typed AS (
    SELECT w."column", w."table", w.pos,
           CASE i.inferred_type WHEN 'Int64' THEN 'LongType' WHEN 'Float64' THEN 'DoubleType'
                WHEN 'String' THEN 'StringType' WHEN 'Boolean' THEN 'BooleanType' ELSE 'DateType' END AS t
    FROM walk w JOIN inferred i USING ("table", "column")
),
grouped AS (
    SELECT "column",
           list(t."table" || '.' || t."column" ORDER BY t.pos) AS sources,
           CASE WHEN COUNT(DISTINCT t.t) = 1 THEN min(t.t)
                WHEN COUNT(DISTINCT t.t) = 2 AND bool_and(t.t IN ('LongType', 'DoubleType')) THEN 'DoubleType'
                ELSE 'StringType' END AS spark_type
    FROM typed t GROUP BY "column"
)
SELECT CASE WHEN s.spelling = 1 THEN s."column" ELSE s."column" || '__' || CAST(s.spelling AS VARCHAR) END AS "column",
       g.sources, g.spark_type
FROM spelled s JOIN grouped g USING ("column")
