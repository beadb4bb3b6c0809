"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.model import (
    EXPORT_DATETIME_FORMAT,
    EXPORT_DATETIME_REGEX,
    MONEY,
    SMALLINT_MAX,
    SMALLINT_MIN,
)

# Price bands of the price cube: below LOW is 'low', from HIGH up is 'high'.
PRICE_BAND_LOW = 5
PRICE_BAND_HIGH = 30


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_blanks(c: str | Column) -> Column:
    """Drop trailing blanks, as a blank-padded key compares."""
    return F.rtrim(col(c))


def money(c: str | Column) -> Column:
    """A double amount as decimal(12,2), rounded half up to cents; null if it does not fit."""
    return col(c).try_cast(MONEY)


def in_smallint_range(c: str | Column) -> Column:
    return col(c).between(SMALLINT_MIN, SMALLINT_MAX)


def out_of_smallint_range(c: str | Column) -> Column:
    """True for a non-null integer outside the model's 16-bit range."""
    return col(c).isNotNull() & ~in_smallint_range(c)


def too_long(c: str | Column, limit: int) -> Column:
    """True when text, right-trimmed, has more than `limit` characters."""
    return F.char_length(F.rtrim(col(c))) > F.lit(limit)


def export_datetime_to_date(c: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss.SSS' text to a date; null when not a real date."""
    text = col(c)
    parsed = F.try_to_timestamp(text, F.lit(EXPORT_DATETIME_FORMAT))
    return F.when(text.rlike(EXPORT_DATETIME_REGEX), F.to_date(parsed))


def bad_export_datetime(c: str | Column) -> Column:
    """True for non-null text that is not a real date in the export format."""
    return col(c).isNotNull() & export_datetime_to_date(c).isNull()


HEX_PHOTO_REGEX = r"^0x([0-9A-Fa-f]{2})*$"


def decode_hex_photo(c: str | Column) -> Column:
    """'0x' followed by hex digit pairs, decoded to bytes; null for anything else."""
    text = col(c)
    return F.when(text.rlike(HEX_PHOTO_REGEX), F.unhex(F.substring(text, 3, 1 << 30)))


def bad_hex_photo(c: str | Column) -> Column:
    return col(c).isNotNull() & ~col(c).rlike(HEX_PHOTO_REGEX)


def price_band(price: str | Column) -> Column:
    """'low' below 5, 'high' from 30, otherwise 'medium' (a null price too)."""
    p = col(price)
    return (
        F.when(p < PRICE_BAND_LOW, F.lit("low"))
        .when(p >= PRICE_BAND_HIGH, F.lit("high"))
        .otherwise(F.lit("medium"))
    )


def year_month_key(d: str | Column) -> Column:
    """Year digits then the unpadded month number: '20157', '201510'; null in, null out."""
    day = col(d)
    return F.concat(F.year(day).cast("string"), F.month(day).cast("string"))


def line_value(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity, no discount; null if either is null."""
    return col(price) * col(quantity)


def sum_or_zero(c: Column, data_type: str) -> Column:
    """Sum that is 0 rather than null when every input is null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(data_type)


def normal_name(c: str | Column) -> Column:
    """Surrounding white space removed, then lower case: for forgiving name matches."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))
