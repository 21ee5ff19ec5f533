"""Decoding of dates and datetimes as MySQL change logs send them.

Numbers are counts from the Unix epoch (days for DATE, milliseconds for DATETIME(0-3),
microseconds for DATETIME(4-6)).  They are decoded as zone-free arithmetic on
``TIMESTAMP_NTZ '1970-01-01 00:00:00'``, so results never depend on the session time
zone and keep full precision (``from_unixtime`` would drop milliseconds and shift by
zone).  Text is recognised in a fixed list of formats; anything else, including MySQL
zero dates, decodes to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .payload import trim_blanks

# Text formats recognised for DATETIME and TIMESTAMP values.  The ISO form must carry
# an offset (or Z) and is converted to UTC; the US form is taken as written.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ssXXX"
ISO_WITH_OFFSET_FRACTION = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
US_DATETIME = "MM/dd/yyyy HH:mm:ss"
ISO_DATE = "yyyy-MM-dd"
#: The first and last millisecond of years 1 to 9999.
YEARS_IN_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def millis_to_datetime(col: str | Column) -> Column:
    """Epoch milliseconds to a zone-free timestamp; negative values go before 1970, null outside years 1 to 9999."""
    millis = _c(col)
    return F.when(millis.between(*YEARS_IN_MILLIS), F.timestamp_add("MILLISECOND", millis, _epoch_ntz()))


def micros_to_datetime(col: str | Column) -> Column:
    """Epoch microseconds to a zone-free timestamp, null outside years 1 to 9999."""
    micros = _c(col)
    low, high = YEARS_IN_MILLIS
    return F.when(micros.between(low * 1000, high * 1000 + 999), F.timestamp_add("MICROSECOND", micros, _epoch_ntz()))


def millis_to_instant(col: str | Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP, null outside years 1 to 9999."""
    return F.when(_c(col).between(*YEARS_IN_MILLIS), F.timestamp_millis(_c(col)))


def days_to_date(col: str | Column) -> Column:
    """Epoch days to a calendar date, independent of time zone (null when out of range)."""
    days = _c(col)
    in_range = days.between(-(2**31), 2**31 - 1)
    return F.when(in_range, F.date_from_unix_date(days.cast("int")))


def instant_to_utc_ntz(ts: Column) -> Column:
    """A TIMESTAMP (an instant) as the zone-free UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def parse_instant_text(col: str | Column) -> Column:
    """ISO text with an offset or ``Z`` as a TIMESTAMP (an instant)."""
    t = trim_blanks(_c(col))
    return F.coalesce(F.try_to_timestamp(t, F.lit(ISO_WITH_OFFSET)),
                      F.try_to_timestamp(t, F.lit(ISO_WITH_OFFSET_FRACTION)))


def parse_datetime_text(col: str | Column) -> Column:
    """DATETIME text: ISO with an offset and whole seconds (converted to UTC) or ``MM/dd/yyyy HH:mm:ss``."""
    t = trim_blanks(_c(col))
    # Parsing the US form with an appended "Z" reads it as UTC, so converting the
    # instant back to UTC wall-clock time returns the text as written.
    us = F.try_to_timestamp(F.concat(t, F.lit(" Z")), F.lit(US_DATETIME + " X"))
    return F.coalesce(instant_to_utc_ntz(F.try_to_timestamp(t, F.lit(ISO_WITH_OFFSET))), instant_to_utc_ntz(us))


def parse_date_text(col: str | Column) -> Column:
    """DATE text ``yyyy-MM-dd``; zero dates and anything else give null."""
    t = trim_blanks(_c(col))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, ISO_DATE))
