"""Timestamp parsing, clocks and calendar labels as native column expressions.

All expressions assume a UTC session (see ``fleetpulse.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO-8601 date and time: date, 'T' or one space, time, an optional
# fraction of up to six digits and an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_TIMESTAMP_REGEX = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)

# Zones the reports use: the export clock is a fixed offset with no daylight
# saving, the dashboard shows Rome wall time with daylight saving.
EXPORT_OFFSET_HOURS = 2
DASHBOARD_ZONE = "Europe/Rome"

# Label formats, keyed by the grain they name.
LABEL_FORMATS = {
    "hour_block": "yyyy-MM-dd HH:00:00",
    "minute_block": "yyyy-MM-dd HH:mm",
    "dashboard_hour": "yyyy-MM-dd HH:00",
    "day": "yyyy-MM-dd",
    "minute_of_day": "HH:mm",
    "second": "yyyy-MM-dd HH:mm:ss",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around text: every character that Unicode counts as such.
WHITE_SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_space(c) -> Column:
    """Remove surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _instant(text: Column) -> Column:
    has_offset = (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def parse_timestamp(c) -> Column:
    """Text to a UTC instant, null unless the text is a full ISO-8601 timestamp.

    Each row is parsed on its own.  The regular expression decides the
    layout (so a time alone or a year alone never picks up today's or
    January's date); the cast then rejects impossible dates and times.
    Text without an offset gets 'Z', so the result never depends on the
    session time zone.  White space is removed only from text that doesn't
    match as it is, since that costs more than the parse.
    """
    given, stripped = _col(c), strip_space(c)
    return F.when(given.rlike(ISO_TIMESTAMP_REGEX), _instant(given)).when(
        stripped.rlike(ISO_TIMESTAMP_REGEX), _instant(stripped)
    )


def parse_timestamp_strict(c) -> Column:
    """Like ``parse_timestamp`` but fails the job on the first invalid text."""
    parsed = parse_timestamp(c)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid timestamp text: "), F.coalesce(_col(c), F.lit("NULL"))))
    ).cast("timestamp")


def export_clock(ts, hours: int = EXPORT_OFFSET_HOURS) -> Column:
    """Wall time on a fixed-offset clock: the UTC time shifted by ``hours``."""
    return _col(ts) + F.make_dt_interval(hours=F.lit(hours))


def to_zone(ts, zone: str = DASHBOARD_ZONE) -> Column:
    """Wall time in a named zone, with daylight saving, read as UTC fields."""
    return F.from_utc_timestamp(_col(ts), zone)


def label(ts, grain: str) -> Column:
    """Format a wall time with one of ``LABEL_FORMATS``."""
    return F.date_format(_col(ts), LABEL_FORMATS[grain])


def weekday_name(ts) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(ts), "EEEE")


def weekday_num(ts) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts)).cast("int")


def floor_minute(ts) -> Column:
    return F.date_trunc("minute", _col(ts))


def iso_utc(ts) -> Column:
    """ISO-8601 text with microseconds and the UTC offset written out."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def iso_utc_short(ts) -> Column:
    """Like ``iso_utc``, but without a fraction on whole seconds."""
    return F.regexp_replace(iso_utc(ts), r"\.000000", "")


def offset_text(ts, hours: int = EXPORT_OFFSET_HOURS) -> Column:
    """Export-clock time as text that states its true offset."""
    sign = "+" if hours >= 0 else "-"
    suffix = f"{sign}{abs(hours):02d}:00"
    return F.concat(F.date_format(export_clock(ts, hours), "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(suffix))
