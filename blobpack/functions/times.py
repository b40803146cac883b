"""UTC date arithmetic and run folder names, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from blobpack.functions import ColumnOrName, as_column

# A run folder is named IToSeq<ddMMyyyyHHmmss>.
RUN_PREFIX = "IToSeq"
RUN_TIME_FORMAT = "%d%m%Y%H%M%S"
RUN_FOLDER_PATTERN = RUN_PREFIX + r"[0-9]{4}(?!0000)[0-9]{8}[0-5][0-9]"

_HOUR = 3600
_DAY = 24 * _HOUR


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / _DAY).cast("int"))


def utc_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / _HOUR) * _HOUR)


def add_duration(time: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration. Spark's interval arithmetic would apply the session's DST rules."""
    return F.timestamp_micros(
        F.unix_micros(time) + duration // timedelta(microseconds=1)
    )


def run_folder(time: ColumnOrName) -> Column:
    """Return the folder name for a run started at ``time``."""
    second_of_day = F.pmod(F.unix_seconds(time), F.lit(_DAY))
    return F.format_string(
        RUN_PREFIX + "%s%02d%02d%02d",
        F.date_format(utc_date(time), "ddMMyyyy"),
        F.floor(second_of_day / _HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def run_time(folder: ColumnOrName = "folder") -> Column:
    """Parse the timestamp in a run folder name; return null for an invalid name or date."""

    def parse_int(offset: int, length: int = 2) -> Column:
        return F.substring(folder, len(RUN_PREFIX) + offset + 1, length).try_cast("int")

    day = parse_int(0)
    month = parse_int(2)
    year = parse_int(4, 4)
    hour = parse_int(8)
    minute = parse_int(10)
    second = parse_int(12)
    time = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    return F.when(as_column(folder).rlike(rf"^{RUN_FOLDER_PATTERN}\z"), time)
