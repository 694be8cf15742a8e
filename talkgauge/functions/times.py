"""UTC time functions whose results do not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from talkgauge.functions.numbers import floor_div, floor_to

_CANONICAL_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z\z"
# Matches either the extended format (all separators) or the basic format (no separators).
_GENERAL_ISO_PATTERN = (
    r"\A(?=\d{4}-\d\d-\d\dT\d\d:\d\d(?!\d)|\d{8}T\d{4}(?!:))"
    r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, timedelta(days=1)).cast("int"))


def period_index(ts: Column, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor_div(F.unix_micros(ts), to_microseconds(period))


def period_start(ts: Column, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its period. Periods are aligned to midnight UTC."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), to_microseconds(period)))


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date-time, returning null for anything else, such as a bare date.

    Offsets are honoured, a missing zone defaults to UTC, and precision is truncated to microseconds.
    Spark's cast accepts more than ISO 8601 and reads zoneless times in the session time zone, so the
    text is validated and normalised first. The canonical format, ending in ``Z``, is cast directly.
    """
    extended_format = F.regexp_replace(
        text, _GENERAL_ISO_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    with_seconds = F.replace(extended_format, F.lit(":."), F.lit(":00."))
    with_zone = F.regexp_replace(with_seconds, r"\.\d*\z", "$0Z")
    normalized = F.when(text.rlike(_CANONICAL_ISO_PATTERN), text).when(
        text.rlike(_GENERAL_ISO_PATTERN), with_zone
    )
    return normalized.try_cast("timestamp")
