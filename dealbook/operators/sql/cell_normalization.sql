-- Non-blank export cells changed by normalisation: a leading yyyy-MM-dd, yyyy/MM/dd or
-- yyyy.MM.dd date becomes yyyy-MM-dd; otherwise a whole decimal loses its zero fraction.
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
n AS (
    SELECT *,
           try_strptime(translate(regexp_extract(cell, '^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2})', 1), '/.', '--'),
                        '%Y-%m-%d') AS d
    FROM c
)
SELECT "table", id, "column", cell AS before, after
FROM (
    SELECT *,
           CASE WHEN d IS NOT NULL THEN strftime(d, '%Y-%m-%d')
                WHEN regexp_full_match(cell, '[+-]?\d+\.0+') THEN CAST(CAST(TRY_CAST(cell AS DECIMAL(38, 2)) AS DECIMAL(38, 0)) AS VARCHAR)
                ELSE cell END AS after
    FROM n
)
WHERE after <> before
