"""Time expressions that do not depend on the session time zone.

Positions and events carry UTC instants; calendar days and hours are taken
in UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_trunc(ts: Column, micros: int) -> Column:
    """Truncate a timestamp to a whole multiple of ``micros`` since 1970 (UTC)."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def utc_hour(ts: Column) -> Column:
    return utc_trunc(ts, MICROS_PER_HOUR)


def utc_minute(ts: Column) -> Column:
    return utc_trunc(ts, 60_000_000)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


#: A strict ISO-8601 UTC instant such as 2024-01-05T12:34:56.123456Z.
ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-]00:?00)$"


def parse_iso_utc(text: Column) -> Column:
    """Parse an ISO-8601 UTC instant; NULL for anything else (dates alone, words, zones)."""
    return F.when(text.rlike(ISO_UTC), F.try_to_timestamp(text))


def parse_date_time_text(date_text: Column, time_text: Column) -> Column:
    """UTC instant from 'yyyy-MM-dd' and 'HH:mm:ss[.SSSSSS]' text; NULL when unparseable."""
    joined = F.concat(date_text, F.lit("T"), time_text, F.lit("Z"))
    return parse_iso_utc(joined)
