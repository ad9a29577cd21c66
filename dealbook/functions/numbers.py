"""Numeric parsing of text cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; a leading-dot fraction such as .5 counts.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Python-style float text: optional sign, decimal or exponent form, surrounding
# spaces, and the words nan / inf / infinity in any case.
FLOAT_TEXT = (
    r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
)
MONEY = "decimal(18,2)"


def is_decimal_text(cell: Column) -> Column:
    return cell.rlike(DECIMAL_TEXT)


def is_float_text(cell: Column) -> Column:
    return cell.rlike(FLOAT_TEXT)


def decimal_or_null(cell: Column, dtype: str = MONEY) -> Column:
    """A text cell read as a decimal number; blank or non-numeric gives null."""
    return F.when(is_decimal_text(F.trim(cell)), F.trim(cell).try_cast(dtype))


def decimal_or_zero(cell: Column, dtype: str = MONEY) -> Column:
    return F.coalesce(decimal_or_null(cell, dtype), F.lit(0).cast(dtype))


def number_or_zero(cell: Column) -> Column:
    """A text cell read as a double, 0 when blank or not a number."""
    return F.coalesce(
        F.when(is_float_text(cell), F.trim(cell).try_cast("double")), F.lit(0.0)
    )


def shortest_number(text: Column) -> Column:
    """The text of a number without plus sign, exponent and needless zeros:
    '+012.50' gives '12.5'. Other text gives null. A number with an exponent
    stays as written where it has over 20 whole or 18 decimal digits."""
    t = F.trim(text)
    exact = t.try_cast("decimal(38,18)")
    plain = F.when(
        t.rlike("[eE]") & (exact.cast("double") == t.try_cast("double")), F.call_function("format_number", exact, F.lit("0." + "#" * 18))
    ).otherwise(t)
    # In turn: a zero before a leading point, no zeros before the number, none
    # after its fraction, no minus before zero.
    for pattern, kept in [
        (r"^\+?(-?)\.", "$10."),
        (r"^\+?(-?)0*(?=\d)", "$1"),
        (r"(\.\d*[1-9])0+$|\.0*$", "$1"),
        (r"^-0$", "0"),
    ]:
        plain = F.regexp_replace(plain, pattern, kept)
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), plain)


def whole_part(number: Column) -> Column:
    """A number's text (as `shortest_number` gives it) without its fraction."""
    return F.regexp_replace(number, r"^-(0)\..*$|\..*$", "$1")
