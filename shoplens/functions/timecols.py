"""Time expressions that do not depend on the session time zone.

Days and hours are counted from the Unix epoch in UTC, and the text form
of a time is ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever time zone the session
is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = 86_400_000

TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_TEXT = r"^-?[0-9]+$"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def hour_start(ts: Column) -> Column:
    """Start of the epoch-aligned hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def parse_utc_seconds(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a UTC time; null unless the text is exactly that."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    parsed = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                  part(15, 2), part(18, 2).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(TIME_TEXT), parsed)


def format_utc_seconds(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")


# Day numbers of 0001-01-01 and 9999-12-31, the range of the SQL DATE type.
FIRST_DAY = -719_162
LAST_DAY = 2_932_896


def epoch_millis_to_date(millis: Column) -> Column:
    """UTC date of an epoch-millisecond instant; null outside 0001-01-01 to 9999-12-31."""
    days = F.floor(millis / MILLIS_PER_DAY)
    return F.date_from_unix_date(
        F.when((days >= FIRST_DAY) & (days <= LAST_DAY), days.cast("int")))


def date_to_epoch_millis(day: Column) -> Column:
    """Epoch milliseconds of a date's UTC midnight."""
    return F.unix_date(day).cast("bigint") * MILLIS_PER_DAY
