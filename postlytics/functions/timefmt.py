"""Time labels and codecs, all in UTC whatever the session time zone.

Hour labels are computed with integer arithmetic on epoch seconds, which is
both zone-independent and cheaper than a date formatter. Parsing and
formatting of text dates state the zone explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English 12-hour date text as the feed's serializer writes it. Parsing
# accepts unpadded and zero-padded day and hour, in any letter case.
CREATED_AT_PATTERN = "MMM d, yyyy h:mm:ss a"
# ISO-8601 instant with microseconds in UTC.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# Narrow no-break space, which some serializers put before AM/PM.
NARROW_NO_BREAK_SPACE = "\u202f"


def epoch_pane(ts: Column, seconds: int = 1) -> Column:
    """Index of the epoch-aligned ``seconds``-long interval holding ``ts``."""
    secs = F.unix_seconds(ts)
    return F.floor(secs / F.lit(seconds)).cast("bigint") if seconds != 1 else secs


def hour_label(ts: Column) -> Column:
    """``ts`` as ``yyyy-MM-dd HH`` in UTC (24-hour clock); null stays null."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")
    return F.concat(day.cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"))


def _utc_wall_clock(ts: Column) -> Column:
    """Shift ``ts`` so that formatting in the session zone prints UTC."""
    return F.to_utc_timestamp(ts, F.current_timezone())


_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def parse_created_at(text: Column) -> Column:
    """Timestamp from English 12-hour text read in UTC; null when unreadable."""
    spaced = F.regexp_replace(text, NARROW_NO_BREAK_SPACE, " ")
    return F.try_to_timestamp(F.concat(spaced, F.lit(" +0000")), F.lit(CREATED_AT_PATTERN + " Z"))


def format_created_at(ts: Column) -> Column:
    """``ts`` as English 12-hour text in UTC, e.g. ``May 17, 2026 8:03:07 PM``."""
    return F.date_format(_utc_wall_clock(ts), CREATED_AT_PATTERN)


def format_iso_instant(ts: Column) -> Column:
    """``ts`` as an ISO-8601 UTC instant with microseconds."""
    return F.date_format(_utc_wall_clock(ts), ISO_INSTANT_PATTERN)


def parse_iso_instant(text: Column) -> Column:
    """Timestamp from an ISO-8601 date and time, in UTC unless it names a zone; null for other text."""
    zoned = F.when(text.rlike(_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_DATE_TIME), zoned.try_cast("timestamp"))
