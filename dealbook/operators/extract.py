"""The branch extract in long form: one row per lead and column, blanks in
all-number columns filled, and the column types that the load will use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.functions.dates import business_date
from dealbook.functions.numbers import DECIMAL_TEXT
from dealbook.operators import custom_fields as cf
from dealbook.operators.lookups import resolve_stages, user_names
from dealbook.operators.schema import cell_rank, normalized_cell, rank_name
from dealbook.session import stored


def extract_pipelines(pipelines: DataFrame, chosen: dict | None = None) -> DataFrame:
    """(branch, pipeline_id) pairs of the extract: the given ids per branch; by
    default east's main pipelines and all of the others."""
    if chosen is None:
        pipelines = pipelines.filter((F.col("branch") != "east") | F.col("is_main"))
    else:
        wanted = F.lit(False)
        for branch, ids in chosen.items():
            wanted |= (F.col("branch") == branch) & F.col("id").isin(*ids)
        pipelines = pipelines.filter(wanted)
    return pipelines.select("branch", F.col("id").alias("pipeline_id")).distinct()


def extract_entries(leads: DataFrame, users: DataFrame, pipelines: DataFrame, catalogue: DataFrame, label: F.Column) -> DataFrame:
    """branch, id and entries, an array of column and cell: every column of the
    extract as text, null where it is blank. leads: one row per lead, with all its fields."""
    named = user_names(
        resolve_stages(leads, pipelines),
        users,
        {"responsible_user_id": "_owner", "created_by": "_creator", "updated_by": "_updater"},
    )
    day = lambda c: business_date(F.col(c)).cast("string")
    tags = F.array_join(F.col("_embedded.tags.name"), ", ", "")
    own = {
        "name": F.col("name"),
        "price": F.col("price").cast("string"),
        "status_id": F.col("status_id").cast("string"),
        "created_at": day("created_at"),
        "updated_at": day("updated_at"),
        "closed_at": day("closed_at"),
        "tags": F.when(F.size("_embedded.tags") > 0, tags),
        "responsible_user": F.col("_owner"),
        "created_by": F.col("_creator"),
        "updated_by": F.col("_updater"),
        "pipeline": F.col("pipeline"),
        "etap_sdelki": F.col("stage"),
        "klinika": label,
    }
    written = lambda cell: F.nullif(normalized_cell(cell), F.lit(""))
    entries = F.array(*[F.struct(F.lit(c).alias("column"), written(cell).alias("cell")) for c, cell in own.items()])
    core = named.select("branch", "id", entries.alias("_own"))
    fields = cf.last_field_per_name(catalogue, "leads")
    custom = cf.with_cell_map(leads.select("branch", "id", "custom_fields_values"), fields, "field_id", written)
    # The blank cells come last, so that no join or grouping carries them.
    both = core.join(custom, ["branch", "id"], "left").join(cf.fields_by_branch(fields), F.col("branch") == F.col("_field_branch"), "left")
    cell = lambda field: F.try_element_at("custom", field["field_id"])
    listed = F.transform("_fields", lambda field: F.struct(field["column"].alias("column"), cell(field).alias("cell")))
    return both.select("branch", "id", F.when(F.col("_fields").isNull(), F.col("_own")).otherwise(F.concat("_own", listed)).alias("entries"))


def filled(cells: DataFrame) -> DataFrame:
    """cells with `inferred_type`, and '0' for the blanks of each branch's columns
    that otherwise hold only decimal numbers. Fractions stay as they are.

    Two passes over the stored cells: one for a few figures per column, one that
    writes. A column's type is that of its cells once they are filled.
    """
    cells = stored(cells.sparkSession, cells, "extract-cells")
    column, cell = F.col("column"), F.col("cell")
    figures = cells.groupBy("branch", "column").agg(
        F.coalesce(F.bool_and(cell.rlike(DECIMAL_TEXT)), F.lit(False)).alias("fills"),
        F.max(cell_rank(column, cell)).alias("rank"),
        F.max(cell_rank(column, F.coalesce(cell, F.lit("0")))).alias("filled_rank"),
    )
    rank = F.when(F.col("fills"), F.col("filled_rank")).otherwise(F.col("rank"))
    figures = figures.select("branch", "column", "fills", rank_name(rank).alias("inferred_type"))
    return cells.join(figures, ["branch", "column"]).select(
        "branch", "id", "column", F.when(cell.isNull() & F.col("fills"), "0").otherwise(cell).alias("cell"), "inferred_type"
    )
