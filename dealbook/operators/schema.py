"""Typing, aligning and normalising the wide text exports.

The exports hold every cell as text. The loader infers a type per column from
all its cells, loads the branch table with it, and unions the branches into
one combined table whose columns are aligned by name. Two column names that
differ only by case are distinct columns (case-only twins); Spark resolves
names case-insensitively, so twins get a suffix before any union.

Cell-level work unpivots the wide rows into (column, cell) pairs - a narrow
operation - and aggregates per column, which Spark combines map-side, so the
cost is linear in cells with one small shuffle of per-column partials.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.functions.dates import iso_date_prefix
from dealbook.functions.numbers import DECIMAL_TEXT, FLOAT_TEXT

# Inferred types and their rank; a column takes the highest rank among its cells.
TYPE_RANK = {"Int64": 1, "Float64": 2, "String": 3, "Boolean": 4, "Date": 5}
SPARK_TYPE = {
    "Int64": "LongType",
    "Float64": "DoubleType",
    "String": "StringType",
    "Boolean": "BooleanType",
    "Date": "DateType",
}
SPARK_DDL = {
    "LongType": "bigint",
    "DoubleType": "double",
    "StringType": "string",
    "BooleanType": "boolean",
    "DateType": "date",
}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cells(df: DataFrame, table: str, id_col: str = "id") -> DataFrame:
    """(table, id, column, cell) for every cell of a wide text table;
    repeated rows give repeated cells. Built as one SQL expression so that
    wide tables plan quickly."""
    keyed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    items = ", ".join(
        f"named_struct('column', {_literal(c)}, 'cell', CAST(_c{i} AS string))" for i, c in enumerate(df.columns)
    )
    return keyed.select(
        F.lit(table).alias("table"),
        F.col(f"_c{df.columns.index(id_col)}").cast("string").alias("id"),
        F.expr(f"inline(array({items}))"),
    )


def cell_rank(column: F.Column, cell: F.Column) -> F.Column:
    """Rank of one cell's class (see TYPE_RANK); the first rule that matches wins."""
    return (
        F.when(F.upper(column).contains("_DATA_"), F.lit(TYPE_RANK["Date"]))
        .when(cell.rlike(r"^[0-9]+$"), F.lit(TYPE_RANK["Int64"]))
        .when(cell.rlike(FLOAT_TEXT), F.lit(TYPE_RANK["Float64"]))
        .when(cell.rlike(r"^\d{4}-\d{2}-\d{2}"), F.lit(TYPE_RANK["Date"]))
        .when(F.lower(cell).isin("true", "false"), F.lit(TYPE_RANK["Boolean"]))
        .otherwise(F.lit(TYPE_RANK["String"]))
    )


def rank_name(rank: F.Column) -> F.Column:
    out = None
    for name, r in TYPE_RANK.items():
        out = F.when(rank == r, F.lit(name)) if out is None else out.when(rank == r, F.lit(name))
    return out


def infer_types(tables: dict) -> DataFrame:
    """(table, column, inferred_type) over every cell of each table."""
    parts = [cells(df, name) for name, df in tables.items()]
    all_cells = reduce(lambda a, b: a.unionByName(b), parts)
    ranked = all_cells.groupBy("table", "column").agg(F.max(cell_rank(F.col("column"), F.col("cell"))).alias("rank"))
    return ranked.select("table", "column", rank_name(F.col("rank")).alias("inferred_type"))


def column_coverage(tables: dict) -> DataFrame:
    """Every column name of either table (exact comparison) and which lacks it.
    Reads only the table schemas."""
    names = list(tables)
    spark = next(iter(tables.values())).sparkSession
    seen = {}
    for name, df in tables.items():
        for c in df.columns:
            seen.setdefault(c, set()).add(name)
    rows = []
    for c, owners in seen.items():
        flags = [n in owners for n in names]
        missing = [n for n in names if n not in owners]
        rows.append((c, *flags, missing[0] if len(missing) == 1 else None))
    schema = "column string, " + ", ".join(f"in_{n} boolean" for n in names) + ", missing_in string"
    return spark.createDataFrame(rows, schema)


def case_distinct_names(names: list) -> list:
    """Rename later case-only twins name + '__2', '__3', ... so that a table
    can hold them under case-insensitive resolution."""
    seen, out = {}, []
    for n in names:
        k = n.lower()
        seen[k] = seen.get(k, 0) + 1
        out.append(n if seen[k] == 1 else f"{n}__{seen[k]}")
    return out


def combined_columns(tables: dict, types: dict) -> list:
    """Combined column plan: [(output name, [(table, column)], spark type)].

    Walk the tables in order and each table's columns in order. An exact name
    joins the earlier column; a name equal to an earlier spelling only when
    case is ignored becomes name + '__2', '__3', ... . `types` maps
    (table, column) to the inferred type name.
    """
    plan = {}
    order = []
    spellings = {}
    for table, df in tables.items():
        for c in df.columns:
            if c in plan:
                plan[c]["sources"].append((table, c))
                continue
            key = c.lower()
            spellings.setdefault(key, [])
            if spellings[key]:
                out = f"{c}__{len(spellings[key]) + 1}"
            else:
                out = c
            spellings[key].append(c)
            plan[c] = {"name": out, "sources": [(table, c)]}
            order.append(c)
    result = []
    for c in order:
        srcs = plan[c]["sources"]
        kinds = {SPARK_TYPE[types[s]] for s in srcs}
        if len(kinds) == 1:
            spark_type = kinds.pop()
        elif kinds == {"LongType", "DoubleType"}:
            spark_type = "DoubleType"
        else:
            spark_type = "StringType"
        result.append((plan[c]["name"], srcs, spark_type))
    return result


def collect_types(inferred: DataFrame) -> dict:
    """(table, column) -> inferred type. One row per column, so this is
    schema-sized metadata, not data."""
    return {(r["table"], r["column"]): r["inferred_type"] for r in inferred.collect()}


def combined_schema(tables: dict) -> DataFrame:
    """One row per combined column: output name, 'table.column' sources and
    the settled Spark type."""
    plan = combined_columns(tables, collect_types(infer_types(tables)))
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, [f"{t}.{c}" for t, c in srcs], st) for name, srcs, st in plan]
    return spark.createDataFrame(rows, "column string, sources array<string>, spark_type string")


def typed_value(cell: F.Column, inferred: str) -> F.Column:
    """A text cell loaded as its column's inferred type; cells that do not
    fit load as null."""
    if inferred == "Int64":
        return F.when(cell.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(cell).try_cast("bigint"))
    if inferred == "Float64":
        return F.when(cell.rlike(FLOAT_TEXT), F.trim(cell).try_cast("double"))
    if inferred == "Boolean":
        low = F.lower(cell)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if inferred == "Date":
        return iso_date_prefix(cell)
    return cell


def fits(cell: F.Column, inferred: F.Column) -> F.Column:
    """Whether a non-blank cell fits its column's inferred type."""
    return (
        F.when(inferred == "Int64", cell.rlike(r"^\s*[+-]?\d+\s*$") & F.trim(cell).try_cast("bigint").isNotNull())
        .when(inferred == "Float64", cell.rlike(FLOAT_TEXT))
        .when(inferred == "Boolean", F.lower(cell).isin("true", "false"))
        .when(inferred == "Date", iso_date_prefix(cell).isNotNull())
        .otherwise(F.lit(True))
    )


def typed_table(df: DataFrame, table: str, types: dict) -> DataFrame:
    """Load a text table with its inferred column types. Columns are read by
    position, so names that differ only by case stay apart."""
    keyed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return keyed.select(
        *[typed_value(F.col(f"_c{i}"), types[(table, c)]).alias(c) for i, c in enumerate(df.columns)]
    )


def typed_load_rejects(tables: dict) -> DataFrame:
    """Non-blank cells that do not fit their column's inferred type."""
    inferred = infer_types(tables)
    all_cells = reduce(lambda a, b: a.unionByName(b), [cells(df, name) for name, df in tables.items()])
    joined = all_cells.filter(F.col("cell").isNotNull()).join(inferred, ["table", "column"])
    return joined.filter(~fits(F.col("cell"), F.col("inferred_type"))).select(
        "table", "id", "column", "inferred_type", "cell"
    )


def numeric_column_fill(tables: dict) -> DataFrame:
    """Columns whose non-blank cells are all decimal numbers: blanks to fill
    with 0 and whether every number is whole."""
    all_cells = reduce(lambda a, b: a.unionByName(b), [cells(df, name) for name, df in tables.items()])
    blank = F.col("cell").isNull()
    stats = all_cells.groupBy("table", "column").agg(
        F.count(F.when(~blank, F.lit(1))).alias("filled"),
        F.count(F.when(blank, F.lit(1))).alias("blanks"),
        F.bool_and(F.when(~blank, F.col("cell").rlike(DECIMAL_TEXT))).alias("all_numeric"),
        F.bool_and(F.when(~blank, F.col("cell").rlike(r"^[+-]?(\d+(\.0*)?|\.0+)$"))).alias("all_whole"),
    )
    return stats.filter((F.col("filled") > 0) & F.col("all_numeric")).select(
        "table", "column", F.col("blanks").cast("long"), "all_whole"
    )


def normalized_cell(cell: F.Column) -> F.Column:
    """Cell as the export writes it: a leading yyyy-MM-dd, yyyy/MM/dd or
    yyyy.MM.dd date becomes yyyy-MM-dd; else a whole decimal loses its
    fraction; else unchanged."""
    m = F.regexp_extract(cell, r"^(\d{4})([-/.])(\d{2})\2(\d{2})", 0)
    as_date = F.try_to_date(F.translate(m, "/.", "--"), "yyyy-MM-dd")
    whole = cell.rlike(r"^[+-]?\d+\.0+$")
    int_text = F.regexp_replace(F.regexp_replace(cell, r"\.0+$", ""), r"^\+", "")
    int_text = F.when(int_text.rlike(r"^-0+$"), F.lit("0")).otherwise(
        F.regexp_replace(int_text, r"^(-?)0+(\d)", "$1$2")
    )
    return F.when((m != "") & as_date.isNotNull(), F.date_format(as_date, "yyyy-MM-dd")).when(whole, int_text).otherwise(cell)


def normalized_cell_sql(cell: str) -> str:
    """SQL text of `normalized_cell` for a text expression `cell`."""
    m = f"regexp_extract({cell}, r'^(\\d{{4}})([-/.])(\\d{{2}})\\2(\\d{{2}})', 0)"
    as_date = f"try_to_date(translate({m}, '/.', '--'), 'yyyy-MM-dd')"
    int_text = f"regexp_replace(regexp_replace({cell}, r'\\.0+$', ''), r'^\\+', '')"
    int_clean = f"IF({int_text} RLIKE r'^-0+$', '0', regexp_replace({int_text}, r'^(-?)0+(\\d)', '$1$2'))"
    return (
        f"CASE WHEN {m} <> '' AND {as_date} IS NOT NULL THEN date_format({as_date}, 'yyyy-MM-dd') "
        f"WHEN {cell} RLIKE r'^[+-]?\\d+\\.0+$' THEN {int_clean} ELSE {cell} END"
    )


def cell_normalization(tables: dict) -> DataFrame:
    """Non-blank cells that normalisation changes, with before and after."""
    all_cells = reduce(lambda a, b: a.unionByName(b), [cells(df, name) for name, df in tables.items()])
    out = all_cells.filter(F.col("cell").isNotNull()).select(
        "table", "id", "column", F.col("cell").alias("before"), normalized_cell(F.col("cell")).alias("after")
    )
    return out.filter(F.col("before") != F.col("after"))


def aligned_union(tables: dict, types: dict | None = None) -> DataFrame:
    """Union typed branch tables by column name into the combined table:
    null for missing columns, case-only twins kept apart, clashing types
    settled (long with double gives double, other mixes give text)."""
    if types is None:
        types = collect_types(infer_types(tables))
    plan = combined_columns(tables, types)
    parts = [_select_plan(df, table, plan, types) for table, df in tables.items()]
    # Every part has the plan's columns in the plan's order.
    return reduce(lambda a, b: a.union(b), parts)


def _select_plan(raw: DataFrame, table: str, plan: list, types: dict) -> DataFrame:
    """One branch table projected onto the combined plan. Columns are first
    renamed by position to their unique plan names, so twins inside one table
    never clash. A column whose branches clash in type keeps its cells as
    written (text)."""
    out_name = {}
    for name, srcs, _ in plan:
        for t, c in srcs:
            if t == table:
                out_name[c] = name
    renamed = raw.toDF(*[out_name[c] for c in raw.columns])
    exprs = []
    for name, srcs, spark_type in plan:
        src = next((c for t, c in srcs if t == table), None)
        ddl = SPARK_DDL[spark_type]
        if src is None:
            exprs.append(F.lit(None).cast(ddl).alias(name))
            continue
        cell = F.col(f"`{name}`")
        if spark_type == "StringType":
            value = cell if types[(table, src)] == "String" else cell.cast("string")
        else:
            value = typed_value(cell, types[(table, src)]).cast(ddl)
        exprs.append(value.alias(name))
    return renamed.select(*exprs)
