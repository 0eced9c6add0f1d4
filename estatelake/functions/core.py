"""Scalar column helpers: trimming, null-safe ratios, calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Leading/trailing white space as Unicode defines it: ASCII white space, the
# space/line/paragraph separators (ideographic space U+3000, no-break space,
# en/em spaces, ...), the information separators U+001C-U+001F and NEL U+0085.
_BLANKS = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
           "\u2028\u2029\u202f\u205f\u3000")


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode blanks included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(_BLANKS))


def trim_string_columns(df: DataFrame, only: list[str] | None = None) -> DataFrame:
    """Trim every string column (or the named ones), keeping column order."""
    names = only if only is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    return df.select(
        *[trim_blanks(f.name).alias(f.name) if f.name in names else F.col(f.name)
          for f in df.schema.fields]
    )


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when either side is NULL or den is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(
        num.isNotNull() & den.isNotNull() & (den != 0),
        num.cast("double") / den.cast("double"),
    )


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a DATE."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def month_number(c: Column | str) -> Column:
    """year * 12 + month, for whole-month differences."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def as_date(value: str | dt.date) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def days_between(later: str | dt.date, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to the literal date ``later``."""
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(as_date(later), earlier)
