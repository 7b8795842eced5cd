"""Date and time column functions.

Calendar values are computed from epoch arithmetic where the rule is a
fixed offset (UTC, UTC+8), so results do not depend on the session time
zone.  Text parsing uses the ``try_`` family: text that does not fit gives
NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds."""
    return F.timestamp_seconds(F.floor(_col(ms) / 1000))


def epoch_seconds_date(secs: Column | str, offset_seconds: int = 0) -> Column:
    """Calendar date of epoch seconds at a fixed UTC offset."""
    return F.date_from_unix_date(F.floor((_col(secs) + offset_seconds) / SECONDS_PER_DAY).cast("int"))


def epoch_seconds_hour(secs: Column | str, offset_seconds: int = 0) -> Column:
    return F.floor(F.pmod(_col(secs) + offset_seconds, SECONDS_PER_DAY) / 3600)


def epoch_seconds_minute(secs: Column | str, offset_seconds: int = 0) -> Column:
    return F.floor(F.pmod(_col(secs) + offset_seconds, 3600) / 60)


def timestamp_epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.floor(F.unix_micros(_col(ts)) / 1_000_000)


def iso_date_to_utc_midnight(text: Column | str) -> Column:
    """ISO date text ``yyyy-MM-dd`` to the timestamp of midnight UTC that day."""
    days = F.unix_date(F.try_to_date(_col(text), "yyyy-MM-dd"))
    return F.timestamp_seconds(days.cast("long") * SECONDS_PER_DAY)


_WALL_CLOCK = r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})$"


def parse_wall_clock(text: Column | str) -> Column:
    """Local wall-clock text ``yyyy-MM-dd H:mm`` to a zoneless timestamp.

    The hour may have one or two digits.  Text of another shape or an
    impossible date or time gives NULL.
    """
    t = _col(text)
    y, mo, d, h, mi = (F.regexp_extract(t, _WALL_CLOCK, i).cast("int") for i in range(1, 6))
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0))
    return F.when(t.rlike(_WALL_CLOCK), ts)


def parse_english_date(text: Column | str, pattern: str = "MMM dd yyyy") -> Column:
    """Date text with an English month abbreviation, NULL when it does not fit."""
    return F.try_to_date(_col(text), pattern)


_MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_MONTH_DAY_YEAR_TIME = r"^([A-Za-z]{3}) (\d{2}) (\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def parse_month_day_year_time(text: Column | str) -> Column:
    """``MMM dd yyyy HH:mm:ss`` text to a zoneless timestamp of the printed time.

    The offset that follows in exported sale dates is ignored; text that
    does not fit gives NULL.
    """
    t = _col(text)
    mon, d, y, h, mi, s = (F.regexp_extract(t, _MONTH_DAY_YEAR_TIME, i) for i in range(1, 7))
    month = F.array_position(F.array(*[F.lit(m.lower()) for m in _MONTH_ABBREVIATIONS]), F.lower(mon))
    ts = F.try_make_timestamp_ntz(
        y.cast("int"), month.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), s.cast("int")
    )
    return F.when(t.rlike(_MONTH_DAY_YEAR_TIME) & (month > 0), ts)


def fixed_offset_clock_parts(ts: Column | str, offset_hours: int) -> dict[str, Column]:
    """ISO date text, hour and minute of an instant at a fixed UTC offset."""
    secs = timestamp_epoch_seconds(ts)
    offset = offset_hours * 3600
    return {
        "current_date": epoch_seconds_date(secs, offset).cast("string"),
        "current_hour": epoch_seconds_hour(secs, offset).cast("bigint"),
        "current_minute": epoch_seconds_minute(secs, offset).cast("bigint"),
    }
