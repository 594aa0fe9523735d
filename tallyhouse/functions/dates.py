"""Calendar labels and business-day arithmetic.

Source timestamps are timezone-naive and are never converted to instants here, so results are
independent of the session time zone, even within a daylight saving time gap.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# The Unix epoch, 1970-01-01, is a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month containing ``day``."""
    return F.trunc(day, "month")


def period_start(day: ColumnOrName) -> Column:
    """Return the earliest date in the same week and month as ``day``.

    All dates in such a period have the same calendar labels, so jobs group by this single date and
    derive the labels after aggregation.
    """
    return F.greatest(week_start(day), month_start(day))


def week_label(day: ColumnOrName) -> Column:
    """Format the week's Monday as ``yyyy-MM-dd``."""
    return week_start(day).cast("string")


def month_label(day: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring(as_column(day).cast("string"), 1, 7)


def second_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def second_number(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since 0001-01-01, a compact key equivalent to ``second_label``."""
    return (as_column(timestamp) - timestamp_ntz_literal(datetime.min)).cast("bigint")


def calendar_columns(day: ColumnOrName) -> dict[str, Column]:
    """Build the reporting calendar columns. ``year`` is the calendar year, not the ISO year."""
    year_month = month_label(day)
    return {
        "year": F.substring(year_month, 1, 4),
        "month": F.substring(year_month, 6, 2),
        "year_month": year_month,
        "quarter": F.quarter(day),
        "week_iso": week_label(day),
        "week_number": F.weekofyear(day),
    }


def workday_number(timestamp: ColumnOrName) -> Column:
    """Count business days (Monday to Friday) from a reference Monday to the timestamp's date.

    A business-day duration is the difference of two such ordinals. Durations over many date pairs
    can therefore be summed by aggregating each side separately, without joining the pairs.
    """
    days = F.unix_date(day_of(timestamp)) + _EPOCH_WEEKDAY
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))).cast(
        "int"
    )


def business_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count business days from the date of ``start`` (inclusive) to that of ``end`` (exclusive).

    Friday to Saturday is 1 and Saturday to Monday is 0. The result is negative if ``end`` comes
    first and null if either is null. Holidays count as business days.
    """
    return workday_number(end) - workday_number(start)


def add_business_days(timestamp: ColumnOrName, days: ColumnOrName) -> Column:
    """Add ``days`` business days to the timestamp's date, first rolling weekends to Monday.

    Return null if the result overflows the supported date range.
    """
    workday = workday_number(timestamp) + as_column(days).cast("bigint")
    epoch_day = F.floor(workday / 5) * 7 + F.pmod(workday, F.lit(5)) - _EPOCH_WEEKDAY
    return F.date_from_unix_date(epoch_day.try_cast("int"))


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, so 23:00 to 01:00 the next day is 1."""
    return F.datediff(day_of(end), day_of(start))
