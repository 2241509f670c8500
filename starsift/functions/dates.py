"""Date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
# Epoch seconds of 0001-01-01T00:00:00 and 9999-12-31T23:59:59 UTC.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_MONTH_DAY_YEAR_PATTERN = r"\A\d{1,2} \d{1,2}, \d{4}\z"


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    days = F.floor(seconds / _SECONDS_PER_DAY).try_cast("int")
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), F.date_from_unix_date(days))


def review_month(written: Column) -> Column:
    """Extract the month from a date like ``05 5, 2014``; null if malformed or invalid."""
    month = F.substring_index(written, " ", 1)
    day = F.substring_index(F.substring_index(written, ",", 1), " ", -1)
    year = F.substring_index(written, " ", -1)
    date = F.concat_ws("-", year, month, day).try_cast("date")
    return F.when(
        written.rlike(_MONTH_DAY_YEAR_PATTERN) & (year != "0000"), F.month(date)
    )


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would use the session time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(moment), F.month(moment), F.day(moment), F.hour(moment), zero, zero
    )
