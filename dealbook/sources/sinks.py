"""Writers: table replacement, quarantine tables and the delimited export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"


def replace_table(df: DataFrame, path: str, sort_by=None) -> DataFrame:
    """Replace the table at `path` with df, rows clustered by `sort_by`
    within each file (no global sort), and return the written table."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Append rejected rows to a quarantine table and return what it holds."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def _quoted(c: str) -> F.Column:
    cell = F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    return F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))


def export_csv(df: DataFrame, path: str) -> None:
    """Write df as ';'-separated text with every cell quoted (a blank cell is
    ""), UTF-8 with a byte-order mark and a header line at the start of every
    part file, so each part is a complete export file."""
    header = BOM + ";".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    lines = df.select(
        F.concat_ws(";", *[_quoted(c) for c in df.columns]).alias("line"),
        # The lower 33 bits count the rows of a task, which writes one file.
        (F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0).alias("first"),
    )
    with_header = F.when(F.col("first"), F.array(F.lit(header), F.col("line"))).otherwise(F.array("line"))
    if df.isEmpty():
        df.sparkSession.createDataFrame([(header,)], "value string").write.mode("overwrite").text(path)
    else:
        lines.select(F.explode(with_header).alias("value")).write.mode("overwrite").text(path)


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by `export_csv`: every column as text, quoted
    line breaks kept, blank cells as null."""
    raw = (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    cols = [c.lstrip(BOM) for c in raw.columns]
    raw = raw.toDF(*cols)
    return raw.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in cols])


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """The managers' report list: a ';'-separated file with one header line and
    columns by position (user, clinic, chat_id, monthly_plan); cells may be
    quoted. `line_no` follows the order of the lines, for rules such as "the
    last line counts"."""
    cells = spark.read.csv(
        path, "user string, clinic string, chat_id string, monthly_plan string", sep=";", header=True, quote='"', escape='"', multiLine=True
    )
    return cells.select(
        (F.monotonically_increasing_id() + 2).alias("line_no"),
        "user",
        "clinic",
        F.trim("chat_id").try_cast("bigint").alias("chat_id"),
        F.trim("monthly_plan").try_cast("double").alias("monthly_plan"),
    )
