"""Clock and zone helpers.

Every instant is kept as ``TIMESTAMP_NTZ`` holding UTC. Civil (wall) time is
derived with ``convert_timezone`` naming both zones explicitly, so no result
depends on the session time zone. Formatting is built from field extraction
on NTZ values, which is also zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Los_Angeles"
DEFAULT_ZONE_LABELS = ("PST", "PDT")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def civil_to_utc(col, zone: str = DEFAULT_ZONE) -> Column:
    """Civil wall time in ``zone`` to a UTC instant.

    An ambiguous autumn time takes the earlier instant; a time in the spring
    gap moves forward by the length of the gap.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _c(col))


def utc_to_civil(col, zone: str = DEFAULT_ZONE) -> Column:
    """UTC instant to the civil wall time of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(col))


def add_seconds(col, seconds) -> Column:
    seconds = F.lit(seconds) if isinstance(seconds, (int, float)) else seconds
    return F.timestamp_add("SECOND", seconds, _c(col))


def add_minutes(col, minutes) -> Column:
    minutes = F.lit(minutes) if isinstance(minutes, (int, float)) else minutes
    return F.timestamp_add("MINUTE", minutes, _c(col))


def diff_micros(start, end) -> Column:
    """``end - start`` in microseconds for two NTZ instants."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def epoch_seconds(col) -> Column:
    """Seconds since 1970-01-01 00:00 of an NTZ instant (no zone involved)."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(col))


def time_bucket(col, seconds: int) -> Column:
    """Number of the stretch of ``seconds`` that an NTZ instant lies in."""
    if seconds % 86400 == 0:  # whole days need no difference of instants, which costs far more
        return F.floor(F.unix_date(_c(col).cast("date")) / (seconds // 86400))
    return F.floor(epoch_seconds(col) / seconds)


def utc_offset_minutes(ts_utc, zone: str = DEFAULT_ZONE) -> Column:
    """Civil minus UTC at the instant, in minutes (-420 for PDT)."""
    c = _c(ts_utc)
    return F.timestamp_diff("MINUTE", c, utc_to_civil(c, zone)).cast("int")


def is_daylight(ts_utc, zone: str = DEFAULT_ZONE) -> Column:
    """True when ``zone`` is on daylight time at the UTC instant.

    Standard time is the smaller of the offsets in force in mid January and
    mid July of the same year, which holds in either hemisphere.
    """
    c = _c(ts_utc)
    year = F.year(c)
    jan = F.make_timestamp_ntz(year, F.lit(1), F.lit(15), F.lit(12), F.lit(0), F.lit(0))
    jul = F.make_timestamp_ntz(year, F.lit(7), F.lit(15), F.lit(12), F.lit(0), F.lit(0))
    standard = F.least(utc_offset_minutes(jan, zone), utc_offset_minutes(jul, zone))
    return utc_offset_minutes(c, zone) > standard


def zone_label(ts_utc, zone: str = DEFAULT_ZONE, labels=DEFAULT_ZONE_LABELS) -> Column:
    """``PST`` or ``PDT`` (the given labels) at the instant; null for null."""
    c = _c(ts_utc)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        is_daylight(c, zone), F.lit(labels[1])).otherwise(F.lit(labels[0]))


def civil_date(ts_utc, zone: str = DEFAULT_ZONE) -> Column:
    return F.to_date(utc_to_civil(ts_utc, zone))


def _p2(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_ymd(col) -> Column:
    """``yyyyMMdd`` of a date or NTZ timestamp."""
    c = _c(col)
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), _p2(F.month(c)), _p2(F.dayofmonth(c)))


def format_ymdhm(col) -> Column:
    """``yyyyMMddHHmm`` of an NTZ timestamp."""
    c = _c(col)
    return F.concat(format_ymd(c), _p2(F.hour(c)), _p2(F.minute(c)))


def format_mdy(col) -> Column:
    """``MM-dd-yyyy`` of a date or NTZ timestamp."""
    c = _c(col)
    return F.concat_ws("-", _p2(F.month(c)), _p2(F.dayofmonth(c)), F.lpad(F.year(c).cast("string"), 4, "0"))


def format_hm(col) -> Column:
    """``HH:mm`` of an NTZ timestamp."""
    c = _c(col)
    return F.concat_ws(":", _p2(F.hour(c)), _p2(F.minute(c)))


def parse_clock_seconds(col) -> Column:
    """Seconds after midnight of ``H:MM``, ``HH:MM`` or ``HH:MM:SS`` text; null otherwise.

    One pattern test per value, then its digits by their places: cheap enough for every reading.
    """
    c = F.trim(_c(col))
    ok = c.rlike(r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$")
    hour = F.substring_index(c, ":", 1)
    after = F.length(hour) + 2
    seconds = F.nullif(c.substr(after + 3, F.lit(2)), F.lit(""))
    secs = (hour.cast("int") * 3600 + c.substr(after, F.lit(2)).cast("int") * 60
            + F.coalesce(seconds.cast("int"), F.lit(0)))
    return F.when(ok, secs)


def combine_date_time(date_col, time_col) -> Column:
    """Civil (or logger-clock) wall time from a date and a time-of-day text."""
    d = _c(date_col)
    return add_seconds(d.cast("timestamp_ntz"), parse_clock_seconds(time_col))


def spans_offset_change(first_ts, last_ts, zone: str = DEFAULT_ZONE) -> Column:
    """True when the civil UTC offset differs anywhere in ``[first_ts, last_ts]``.

    Offsets are probed weekly plus at the last instant; every standard or
    daylight period lasts months, so a weekly probe cannot step over one.
    """
    f, l = _c(first_ts), _c(last_ts)
    probes = F.array_append(F.sequence(f, l, F.expr("INTERVAL 7 DAYS")), l)
    first_off = utc_offset_minutes(f, zone)
    return F.exists(probes, lambda x: utc_offset_minutes(x, zone) != first_off)
