"""Positional flatten of the enriched lead tree into the wide export row.

Nested keys and 0-based list positions are joined by '_' (contacts_0_name,
contacts_0_companies_0_id, companies_0_company_INN, ...), with as many
positions as the longest list in the data. Custom cells become one column
per catalogue field name (its identifier), in catalogue order. Cells are text
as the export writes them: dates as yyyy-MM-dd, whole numbers without a
fraction, and id 0 for a position a lead does not fill.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.functions.numbers import DECIMAL_TEXT
from dealbook.operators import custom_fields as cf
from dealbook.operators.schema import case_distinct_names, normalized_cell_sql

CORE = [
    "id",
    "name",
    "price",
    "responsible_user",
    "created_at",
    "created_by",
    "updated_at",
    "updated_by",
    "closed_at",
    "tags",
    "pipeline",
    "status_id",
]


def list_widths(tree: DataFrame) -> dict:
    """Per branch, the positions to spread: the longest lists that the tree holds."""
    inner = F.array_max(F.transform("contacts", lambda c: F.size(c["companies"])))
    longest = tree.groupBy("branch").agg(
        F.max(F.size("contacts")).alias("contacts"),
        F.max(F.size("companies")).alias("companies"),
        F.max(inner).alias("contact_companies"),
    )
    return {r["branch"]: {c: r[c] or 1 for c in longest.columns[1:]} for r in longest.collect()}


NO_WIDTHS = {"contacts": 1, "companies": 1, "contact_companies": 1}


def field_columns(catalogue: DataFrame) -> dict:
    """Per branch and entity kind, the custom column identifiers with their declared
    types, in catalogue order. The catalogue is field metadata (tens to hundreds of
    rows)."""
    kinds = [cf.column_fields(catalogue, e).withColumn("entity", F.lit(e)) for e in cf.ENTITY_PREFIX]
    found = {}
    for r in reduce(DataFrame.unionByName, kinds).orderBy("sort", "field_id").collect():
        found.setdefault(r["branch"], {e: {} for e in cf.ENTITY_PREFIX})[r["entity"]][r["column"]] = r["field_type"]
    return found


def numbers_filled(flat: DataFrame, fields: dict) -> DataFrame:
    """Blank prices and blank cells of numeric fields (as `field_columns` gives
    them) become 0 where the rest of their column are numbers, so that one
    missing price does not turn the loaded column into text."""
    declared = ["price"] + [c for columns in fields.values() for c, kind in columns.items() if kind == "NUMERIC"]
    numbers = [c for c in flat.columns if any(c == d or c.endswith("_" + d) for d in declared)]
    all_numbers = flat.agg(*[F.bool_and(F.col(f"`{c}`").rlike(DECIMAL_TEXT)).alias(c) for c in numbers]).first()
    return flat.withColumns({c: F.coalesce(f"`{c}`", F.lit("0")) for c in numbers if all_numbers[c]})


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _text(expr: str) -> str:
    return normalized_cell_sql(f"CAST({expr} AS string)")


def _company_sql(prefix: str, item: str, company_fields) -> list:
    cols = [
        f"CAST(coalesce({item}.id, 0) AS string) AS {_q(prefix + '_id')}",
        f"{item}.name AS {_q(prefix + '_name')}",
        f"{item}.responsible_user AS {_q(prefix + '_responsible_user')}",
    ]
    cols += [f"try_element_at({item}.custom, {_lit(f)}) AS {_q(prefix + '_' + f)}" for f in company_fields]
    return cols


def flatten(tree: DataFrame, widths: dict, fields: dict) -> DataFrame:
    """One wide text row per tree, built as SQL text in a single projection;
    `widths` and `fields` as `list_widths` and `field_columns` give them."""
    out = [f"{_text(_q(c))} AS {_q(c)}" for c in CORE]
    for i in range(widths["contacts"]):
        c = f"try_element_at(contacts, {i + 1})"
        p = f"contacts_{i}"
        out += [
            f"CAST(coalesce({c}.id, 0) AS string) AS {_q(p + '_id')}",
            f"{c}.name AS {_q(p + '_name')}",
            f"{c}.responsible_user AS {_q(p + '_responsible_user')}",
        ]
        out += [f"try_element_at({c}.custom, {_lit(f)}) AS {_q(p + '_' + f)}" for f in fields["contacts"]]
        for j in range(widths["contact_companies"]):
            out += _company_sql(f"{p}_companies_{j}", f"try_element_at({c}.companies, {j + 1})", fields["companies"])
    out.append("etap_sdelki")
    for j in range(widths["companies"]):
        out += _company_sql(f"companies_{j}", f"try_element_at(companies, {j + 1})", fields["companies"])
    out += [f"try_element_at(custom, {_lit(f)}) AS {_q(f)}" for f in fields["leads"]]
    out.append("klinika")
    names = case_distinct_names([_unquote(e) for e in out])
    # Positional rename keeps case-only twins (utm_source / UTM_SOURCE) apart.
    return tree.selectExpr(*out).toDF(*names)


def _unquote(expr: str) -> str:
    if " AS `" in expr:
        return expr.rsplit(" AS `", 1)[1][:-1].replace("``", "`")
    return expr
