"""UTC date and timestamp conversions, computed arithmetically to be time zone independent."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotlens.functions.text import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
# yyyy-MM-dd, then optionally a time with optional seconds, fraction and zone.
TIMESTAMP_PATTERN = (
    "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[ T]{_HOUR_MINUTE_PATTERN}(?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)


def epoch_seconds(value: dt.date | dt.datetime) -> int:
    """Convert a Python date or datetime to epoch seconds, treating naive values as UTC."""
    time_tuple = (
        value.utctimetuple() if isinstance(value, dt.datetime) else value.timetuple()
    )
    return calendar.timegm(time_tuple)


def epoch_to_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def text_to_epoch(text: ColumnOrName) -> Column:
    """Parse an ISO-like string to integer epoch seconds; null if malformed or out of range."""
    text = as_column(text)

    def parse_field(position: int) -> Column:
        """Parse the two digits at ``position``, or return 0 past the end of the string."""
        return F.concat(F.lit("0"), text.substr(position, 2)).try_cast("long")

    days = F.unix_date(text.substr(1, 10).try_cast("date")).cast("long")
    minutes = parse_field(12) * 60 + parse_field(15)
    seconds = F.when(text.substr(17, 1) == ":", parse_field(18)).otherwise(0)
    offset = parse_field(-5) * 60 + parse_field(-2)
    sign = F.when(F.length(text) > 16, text.substr(-6, 1))
    signed_offset = F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    timestamp = days * SECONDS_PER_DAY + (minutes - signed_offset) * 60 + seconds
    return F.when(text.rlike(TIMESTAMP_PATTERN), timestamp)


def text_to_date(text: ColumnOrName) -> Column:
    """Parse an ISO-like string to a UTC date; null if malformed or out of range."""
    return epoch_to_date(text_to_epoch(text))
