"""Custom field values: catalogue matching, empty-value filter, phone digits,
coercion to the wide export's text cell, the per-field pivot and the payment
ledger.

Every record (lead, contact, company) carries its custom values as
array<struct<field_id, field_name, field_code, values: array<struct<value, enum_id>>>>
where `value` is raw JSON text. Values are exploded, matched to the branch's
catalogue and classified one by one. Cells and payments then group them by
record and field, under the partitioning the records already have.

Kept values: a value is dropped when its JSON is null, "", 0, false, [] or {}
(the text "0" is kept), and values of fields missing from the catalogue are
dropped. Phone values (the entry's own name or code contains PHONE or ТЕЛЕФОН)
become their digits; a non-text phone value becomes '' when it has an enum id.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealbook.functions.dates import business_date_of_text
from dealbook.functions.numbers import MONEY, shortest_number, whole_part
from dealbook.functions.text import identifier

# Column-name prefix of each entity kind's custom fields.
ENTITY_PREFIX = {"leads": "lead", "contacts": "contact", "companies": "company"}

# Catalogue field names of the payment ledger: date and amount of paid and
# planned slots N.
LEDGER_FIELD = r"^(Дата|Сумма)( план)? оплаты (\d+)$"


def _prefix_expr(entity_col: str = "entity") -> F.Column:
    out = None
    for entity, prefix in ENTITY_PREFIX.items():
        cond = F.col(entity_col) == entity
        out = F.when(cond, F.lit(prefix)) if out is None else out.when(cond, F.lit(prefix))
    return out


def distinct_fields(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows equal in (branch, entity, id) are copies."""
    return catalogue.dropDuplicates(["branch", "entity", "id"])


def catalogue_scan(catalogue: DataFrame) -> DataFrame:
    """One definition per field: prefixed name, upper-cased type and 0-based
    arrival position (rank of sort within branch and entity)."""
    cat = distinct_fields(catalogue)
    w = Window.partitionBy("branch", "entity").orderBy("sort", "id")
    return cat.select(
        "branch",
        "entity",
        F.col("id").alias("field_id"),
        F.concat(_prefix_expr(), F.lit("_"), F.col("name")).alias("prefixed_name"),
        F.upper("type").alias("field_type"),
        (F.row_number().over(w) - 1).cast("int").alias("position"),
    )


def identifiers(catalogue: DataFrame) -> DataFrame:
    """Latin column identifier of every catalogue field."""
    scan = catalogue_scan(catalogue)
    return scan.select("branch", "entity", "field_id", identifier(F.col("prefixed_name")).alias("column_name"))


# ---- SQL text of the per-value and per-field rules ---------------------------

# JSON kind of a raw value from the first character of its trimmed text `t`;
# text that is not valid JSON counts as a string. Cheap tests keep the
# expression light.
_KIND = """CASE WHEN {t} IS NULL OR {t} = 'null' THEN 'null'
     WHEN {t} = 'true' OR {t} = 'false' THEN 'boolean'
     WHEN left({t}, 1) = '"' THEN 'string'
     WHEN left({t}, 1) = '[' AND right({t}, 1) = ']' THEN 'array'
     WHEN left({t}, 1) = '{{' AND right({t}, 1) = '}}' THEN 'object'
     WHEN (left({t}, 1) BETWEEN '0' AND '9' OR left({t}, 1) = '-') AND try_cast({t} AS double) IS NOT NULL
          THEN IF(instr({t}, '.') > 0 OR instr({t}, 'e') > 0 OR instr({t}, 'E') > 0, 'decimal', 'integer')
     ELSE 'string' END"""

# Printed text: strings unescaped (a real JSON parse only when the string has
# escapes), booleans as True/False, numbers in their shortest form, the rest as
# written.
_TEXT = """CASE {kind}
     WHEN 'string' THEN CASE
         WHEN NOT (left({t}, 1) = '"' AND right({t}, 1) = '"' AND length({t}) >= 2) THEN {raw}
         WHEN instr({t}, '\\\\') = 0 THEN substring({t}, 2, length({t}) - 2)
         ELSE coalesce(try_variant_get(try_parse_json({t}), '$', 'string'), {raw}) END
     WHEN 'boolean' THEN IF({t} = 'true', 'True', 'False')
     WHEN 'integer' THEN {number}
     WHEN 'decimal' THEN {number}
     ELSE {t} END"""


_PHONE = """(upper(coalesce({name}, '')) LIKE '%PHONE%' OR upper(coalesce({name}, '')) LIKE '%ТЕЛЕФОН%'
     OR upper(coalesce({code}, '')) LIKE '%PHONE%' OR upper(coalesce({code}, '')) LIKE '%ТЕЛЕФОН%')"""


def entity_fields(catalogue: DataFrame, entity: str) -> DataFrame:
    """The catalogue fields of one entity kind: branch, field_id, field_name,
    field_type (upper case)."""
    return (
        distinct_fields(catalogue)
        .filter(F.col("entity") == entity)
        .select("branch", F.col("id").alias("field_id"), F.col("name").alias("field_name"), F.upper("type").alias("field_type"))
    )


# Empty JSON values from the trimmed text alone: null, "", 0 (any zero number
# form), false, [] and {}. Only cheap tests, because the optimizer may copy a
# filter condition into several places.
_EMPTY_TEXT = (
    "({t} IS NULL OR {t} IN ('', 'null', '\"\"', 'false') "
    "OR {t} RLIKE r'^-?0(\\.0+)?([eE][+-]?\\d+)?$' "
    "OR {t} RLIKE r'^\\[\\s*\\]$' OR {t} RLIKE r'^\\{{\\s*\\}}$')"
)


def classified_values(records: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per record, entry and value, with the columns of the value's
    field in `fields` (as `entity_fields` gives them; more columns may follow).

    `kept` tells the values that count; a record without values has one row.
    `kind`, `text`, `number` (shortest text of a number or numeric text) and
    `day` (its business date) are those of the value, or of a phone's digits.
    """
    lookup = fields.withColumnRenamed("branch", "_field_branch")
    keys = record_keys(records)
    entries = records.withColumn("_rec", F.xxhash64(*records.columns)).select(
        *keys, F.posexplode_outer("custom_fields_values").alias("entry_pos", "_e")
    )
    matched = entries.join(
        lookup, (F.col("branch") == F.col("_field_branch")) & (F.col("_e.field_id") == F.col("field_id")), "left"
    )
    has_enum = "(_v.enum_id IS NOT NULL AND _v.enum_id <> 0)"
    json_number = F.col("_kind").isin("integer", "decimal")
    values = (
        matched.select("*", F.posexplode_outer("_e.values").alias("value_pos", "_v"))
        .withColumn("_t", F.expr("trim(_v.value)"))
        .withColumn("kept", F.expr(f"field_id IS NOT NULL AND _v IS NOT NULL AND NOT {_EMPTY_TEXT.format(t='_t')}"))
        .withColumn("_kind", F.expr(_KIND.format(t="_t")))
        .withColumn("_number", F.when(json_number, shortest_number(F.col("_t"))))
        .withColumn("_text", F.expr(_TEXT.format(kind="_kind", t="_t", raw="_v.value", number="_number")))
        .withColumn("is_phone", F.expr(_PHONE.format(name="_e.field_name", code="_e.field_code")))
        .withColumn(
            "digits",
            F.expr(
                f"CASE WHEN is_phone AND _kind = 'string' THEN regexp_replace(_text, r'\\P{{Nd}}', '') "
                f"WHEN is_phone AND NOT {has_enum} THEN _v.value END"
            ),
        )
        .withColumn("kind", F.expr(f"IF(is_phone AND {has_enum}, 'string', _kind)"))
        .withColumn("text", F.expr("IF(is_phone AND kind = 'string', coalesce(digits, ''), _text)"))
        .withColumn("number", F.when(F.col("kind") == "string", shortest_number(F.col("text"))).otherwise(F.col("_number")))
    )
    # A JSON number may carry a fraction of a second; digits in a text may not.
    seconds = F.when(F.col("kind") == "decimal", F.floor(F.col("number").try_cast("decimal(38,6)")).cast("string"))
    return values.select(
        *keys,
        "kept",
        "entry_pos",
        "value_pos",
        *[c for c in lookup.columns if c != "_field_branch"],
        F.col("_v.value").alias("value"),
        F.col("_v.enum_id").alias("enum_id"),
        "is_phone",
        "digits",
        "kind",
        "text",
        "number",
        business_date_of_text(F.coalesce(seconds, F.col("text"))).alias("day"),
    )


def record_keys(records: DataFrame) -> list:
    """Columns that identify a record once its values are exploded: all but
    the value array, and a hash of the whole record."""
    return [c for c in records.columns if c != "custom_fields_values"] + ["_rec"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Exact repeats removed, then partitioned by (branch, id) so the later
    grouping of custom values needs no shuffle of its own.

    De-duplicating first lets partial aggregation collapse copies map-side:
    a record landed a million times costs one row per task, not one task."""
    return records.distinct().repartition("branch", "id")


# ---- export cells ------------------------------------------------------------


def cell_values() -> list:
    """Aggregates over the values of one record's field that `export_cell` reads."""
    value = F.struct("entry_pos", "value_pos", "kind", "text", "number", F.col("day").cast("string").alias("day"))
    return [
        F.array_sort(F.collect_list(F.when(F.col("kept"), value))).alias("_values"),
        F.bool_and(F.when(F.col("kept"), F.col("kind") == "string")).alias("_all_text"),
    ]


def export_cell() -> F.Column:
    """The export's text cell of one field: by its declared type; when that
    does not apply, by its name."""
    declared, name = F.col("field_type"), F.upper("field_name")
    first = F.try_element_at("_values", F.lit(1))
    joined = F.array_join("_values.text", ", ")
    flag = F.when(first["text"] == "True", "1").otherwise("0")
    is_number = first["kind"].isin("integer", "decimal")
    whole = F.when(is_number, whole_part(first["number"])).when(first["kind"] == "boolean", flag)
    numeric = F.coalesce(whole, first["number"])
    return (
        F.when(declared.isin("SELECT", "MULTISELECT") & F.col("_all_text"), joined)
        .when(declared.isin("TEXT", "TEXTAREA"), first["text"])
        .when(declared.isin("DATE", "DATE_TIME"), first["day"])
        .when((declared == "NUMERIC") & numeric.isNotNull(), numeric)
        .when(declared == "CHECKBOX", "True")
        .when(name.contains("ДАТА"), F.nullif(F.array_join("_values.day", ", ", ""), F.lit("")))
        .when(name.contains("СУММА"), F.when(first["kind"] == "boolean", flag).otherwise(first["number"]))
        .when(name.contains("ТЕЛЕФОН") | name.contains("PHONE"), first["text"])
        .otherwise(F.coalesce(whole, joined))
    )


def field_cells(records: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per record and field with its `cell`; a record may have one more
    row, with a null field and cell."""
    found = [c for c in fields.columns if c != "branch"]
    grouped = classified_values(records, fields).groupBy(*record_keys(records), *found).agg(*cell_values())
    return grouped.withColumn("cell", F.when(F.size("_values") > 0, export_cell())).withColumn(
        "field_id", F.when(F.size("_values") > 0, F.col("field_id"))
    )


def with_cell_map(
    records: DataFrame, fields: DataFrame, key: str, written: Callable[[F.Column], F.Column] = lambda cell: cell
) -> DataFrame:
    """Replace the value array by `custom`: map<`key` of the field, its cell as
    `written` gives it>. `key` is a column of `fields`, unique within a branch."""
    entry = F.struct(F.col(key), written(F.col("cell")).alias("cell"))
    return (
        field_cells(records, fields)
        .groupBy(*record_keys(records))
        .agg(F.map_from_entries(F.collect_list(F.when(F.col("field_id").isNotNull(), entry))).alias("custom"))
        .drop("_rec")
    )


# ---- long forms --------------------------------------------------------------


def _kept(records: DataFrame, catalogue: DataFrame, entity: str) -> DataFrame:
    rows = classified_values(records, entity_fields(catalogue, entity)).filter("kept")
    return rows.select(
        F.lit(entity).alias("entity"),
        "branch",
        F.col("id").alias("entity_id"),
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("value_pos").cast("int").alias("value_pos"),
        "field_id",
        "field_name",
        "field_type",
        "value",
        "enum_id",
        "is_phone",
        "digits",
    )


def custom_values_long(records: dict, catalogue: DataFrame) -> DataFrame:
    """Kept values of every record kind: {entity: records}."""
    return _union([_kept(df, catalogue, entity).drop("is_phone", "digits") for entity, df in records.items()])


def phone_digits(records: dict, catalogue: DataFrame) -> DataFrame:
    phones = _union([_kept(df, catalogue, entity).filter("is_phone") for entity, df in records.items()])
    return phones.select("entity", "branch", "entity_id", "entry_pos", "value_pos", "digits")


def coerced_cells(records: dict, catalogue: DataFrame) -> DataFrame:
    """One text cell per record and field (see `export_cell`)."""
    parts = []
    for entity, df in records.items():
        cells = field_cells(df, entity_fields(catalogue, entity)).filter(F.col("field_id").isNotNull())
        parts.append(cells.select(F.lit(entity).alias("entity"), "branch", F.col("id").alias("entity_id"), "field_id", "cell"))
    return _union(parts)


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- pivot -------------------------------------------------------------------


def last_field_per_name(catalogue: DataFrame, entity: str) -> DataFrame:
    """Per branch and distinct field name (case counts): the field that comes
    last in catalogue order, with its column identifier."""
    cat = distinct_fields(catalogue).filter(F.col("entity") == entity)
    last = cat.groupBy("branch", F.col("name").alias("field_name")).agg(
        F.max_by(F.struct("id", "type"), F.struct("sort", "id")).alias("_last")
    )
    return last.select(
        "branch",
        F.col("_last.id").alias("field_id"),
        "field_name",
        F.upper("_last.type").alias("field_type"),
        identifier(F.concat(F.lit(ENTITY_PREFIX[entity] + "_"), F.col("field_name"))).alias("column"),
    )


def column_fields(catalogue: DataFrame, entity: str) -> DataFrame:
    """The fields whose cells the wide export shows: per branch and column
    identifier, the last in catalogue order. `sort` is the field's place."""
    cat = distinct_fields(catalogue).filter(F.col("entity") == entity)
    column = identifier(F.concat(F.lit(ENTITY_PREFIX[entity] + "_"), F.col("name")))
    last = cat.groupBy("branch", column.alias("column")).agg(F.max(F.struct("sort", "id", "name", "type")).alias("_last"))
    return last.select(
        "branch",
        F.col("_last.id").alias("field_id"),
        F.col("_last.name").alias("field_name"),
        F.upper("_last.type").alias("field_type"),
        "column",
        F.col("_last.sort").alias("sort"),
    )


def fields_by_branch(fields: DataFrame) -> DataFrame:
    """One row per branch: `_fields`, an array of its fields' column and field id."""
    return fields.groupBy(F.col("branch").alias("_field_branch")).agg(
        F.collect_list(F.struct("column", "field_id")).alias("_fields")
    )


def pivot_cells(records: DataFrame, catalogue: DataFrame, entity: str) -> DataFrame:
    """Long-form pivot: one row per record and distinct catalogue field name
    of its branch, with the cell of the last field of that name, null when the
    record has no kept value there."""
    fields = last_field_per_name(catalogue, entity)
    cells = with_cell_map(records, fields, "field_id")
    joined = cells.join(fields_by_branch(fields), F.col("branch") == F.col("_field_branch"))
    return joined.select("*", F.inline("_fields")).select(
        *[c for c in cells.columns if c != "custom"], "column", F.try_element_at("custom", "field_id").alias("cell")
    )


# ---- payment ledger ------------------------------------------------------------


def payment_fields(catalogue: DataFrame) -> DataFrame:
    """The lead fields that hold payments, with `payment` ('paid' or
    'planned'), `slot` and whether they hold the date."""
    name = F.col("field_name")
    return entity_fields(catalogue, "leads").filter(name.rlike(LEDGER_FIELD)).select(
        "*",
        F.when(name.contains(" план "), "planned").otherwise("paid").alias("payment"),
        F.regexp_extract(name, LEDGER_FIELD, 3).cast("int").alias("slot"),
        name.startswith("Дата").alias("holds_date"),
    )


def slot_values() -> list:
    """Aggregates over one lead's slot: its first date and first amount."""
    at = F.struct("entry_pos", "value_pos", "day", F.col("number").try_cast(MONEY).alias("amount"))
    return [
        F.min(F.when(F.col("kept") & F.col("holds_date"), at))["day"].alias("pay_date"),
        F.min(F.when(F.col("kept") & ~F.col("holds_date"), at))["amount"].alias("amount"),
    ]


def payment_ledger(leads: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per lead, kind ('paid' or 'planned') and slot with a kept date
    or amount value, beside the other columns of the given lead rows."""
    values = classified_values(leads, payment_fields(catalogue)).filter("kept")
    slots = values.groupBy(*record_keys(leads), "payment", "slot").agg(*slot_values())
    return slots.withColumnRenamed("payment", "kind").drop("_rec")
