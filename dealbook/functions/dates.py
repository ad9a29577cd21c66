"""Business-date expressions.

The CRM stores times as epoch seconds (UTC). Reports work in the business day,
which is UTC+3 by default. Negative stamps are a known CRM defect and map to a
fixed marker date.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date the CRM export writes for a negative (corrupt) epoch stamp.
NEGATIVE_STAMP_DATE = datetime.date(2011, 11, 11)
# Latest epoch second that still maps to a year-9999 date.
_MAX_EPOCH = 253402300799
_ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}"


def _epoch_to_date(seconds: Column, offset_hours: int) -> Column:
    shifted = seconds + F.lit(offset_hours * 3600)
    days = F.floor(shifted / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def business_date(epoch: Column, offset_hours: int = 3) -> Column:
    """Epoch seconds (a number) to the business date.

    Null or 0 means "not set" and gives null; a negative stamp gives
    2011-11-11; stamps beyond year 9999 give null.
    """
    s = epoch.cast("long")
    return (
        F.when(s.isNull() | (s == 0), F.lit(None).cast("date"))
        .when(s < 0, F.lit(NEGATIVE_STAMP_DATE))
        .when(s > _MAX_EPOCH, F.lit(None).cast("date"))
        .otherwise(_epoch_to_date(s, offset_hours))
    )


def business_date_of_text(text: Column, offset_hours: int = 3) -> Column:
    """Epoch seconds written as integer text (as a custom value holds it).

    Unlike `business_date`, the text "0" is a real stamp (1970-01-01).
    Anything that is not an optionally signed integer gives null.
    """
    is_int = text.rlike(r"^\s*[+-]?\d{1,18}\s*$")
    s = F.when(is_int, F.trim(text).try_cast("long"))
    return (
        F.when(s.isNull(), F.lit(None).cast("date"))
        .when(s < 0, F.lit(NEGATIVE_STAMP_DATE))
        .when(s > _MAX_EPOCH, F.lit(None).cast("date"))
        .otherwise(_epoch_to_date(s, offset_hours))
    )


def iso_date_prefix(cell: Column) -> Column:
    """The date a text cell begins with, written yyyy-MM-dd; null when the
    cell does not begin with a valid date (2024-13-45 and 15.03.2024 give null)."""
    return F.when(
        cell.rlike(_ISO_PREFIX), F.try_to_date(F.substring(cell, 1, 10), "yyyy-MM-dd")
    )


def cell_is_day(cell: Column, day: datetime.date) -> Column:
    """True when a text cell begins with `day` written yyyy-MM-dd.

    Expressed as a prefix test so that Parquet can push it down."""
    return F.coalesce(cell.startswith(day.isoformat()), F.lit(False))


def day_prefix_filter(cell: Column, day: datetime.date) -> Column:
    """Filter form of `cell_is_day`: a bare prefix test (null fails a filter
    anyway), which Parquet receives as a pushed StringStartsWith."""
    return cell.startswith(day.isoformat())



def to_day(value) -> datetime.date:
    """Accept a date, datetime or yyyy-MM-dd text."""
    if isinstance(value, datetime.datetime):
        return value.date()
    if isinstance(value, datetime.date):
        return value
    return datetime.date.fromisoformat(str(value))


def month_of(day) -> tuple[datetime.date, datetime.date]:
    """The first and last day of the day's calendar month."""
    first = to_day(day).replace(day=1)
    return first, (first + datetime.timedelta(days=31)).replace(day=1) - datetime.timedelta(days=1)
