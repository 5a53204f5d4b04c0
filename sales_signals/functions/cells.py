"""Column expressions that read workbook cell text into typed values.

Everything here is a built-in Spark expression, so it runs inside
whole-stage codegen on the executors; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer cell text once trimmed: optional minus, digits, then optionally a
# point followed only by zeros ("12", "-3", "12.0").
INTEGER_TEXT = r"^-?[0-9]+(\.0*)?$"
# Spreadsheet day serial, optionally with a time-of-day fraction.
DAY_SERIAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"
# ISO calendar date text.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Day zero of the two spreadsheet date systems.
EPOCH_1900 = "1899-12-30"
EPOCH_1904 = "1904-01-01"
# Last day that a DATE holds.
LAST_DATE = "9999-12-31"


def trimmed(col: Column) -> Column:
    """Strip leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def integer_text_valid(col: Column) -> Column:
    """True when the text is an integer that fits in a BIGINT."""
    return F.coalesce(
        trimmed(col).rlike(INTEGER_TEXT) & parse_integer(col).isNotNull(),
        F.lit(False),
    )


def parse_integer(col: Column) -> Column:
    """Integer cell text to BIGINT; null when invalid or out of range."""
    t = trimmed(col)
    whole = F.regexp_extract(t, r"^(-?[0-9]+)", 1)
    return F.when(t.rlike(INTEGER_TEXT), whole.try_cast("bigint"))


def parse_sale_date(col: Column, date_system: Column) -> Column:
    """Cell text to DATE.

    Day serials count whole days from 1899-12-30, or from 1904-01-01 when the
    workbook uses the 1904 date system; a time fraction is ignored.  ISO text
    must name a real calendar day.  Anything else gives null.
    """
    whole_days = F.regexp_extract(col, r"^([0-9]+)", 1).try_cast("int")
    epoch = F.when(date_system == 1904, F.lit(EPOCH_1904).cast("date")).otherwise(
        F.lit(EPOCH_1900).cast("date")
    )
    last_day = F.date_diff(F.lit(LAST_DATE).cast("date"), epoch)
    return (
        F.when(col.rlike(DAY_SERIAL_TEXT) & (whole_days <= last_day), F.date_add(epoch, whole_days))
        .when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))
    )


def year_text(date_col: Column) -> Column:
    """Four-digit year of a date as a string."""
    return F.date_format(date_col, "yyyy")


def month_text(date_col: Column) -> Column:
    """Two-digit month ('01' to '12') of a date as a string."""
    return F.date_format(date_col, "MM")
