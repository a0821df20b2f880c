"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2}):?(\d{2})?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset(zone: str) -> int | None:
    """Milliseconds east of UTC for a fixed offset such as ``'+08:00'``.

    Returns ``None`` for a region name such as ``'Asia/Shanghai'``.
    """
    if zone in ("UTC", "Z", "GMT"):
        return 0
    m = _OFFSET.match(zone.strip())
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    minutes = int(m.group(2)) * 60 + int(m.group(3) or 0)
    return sign * minutes * 60_000


def epoch_ms_to_day(col: Column | str, zone: str = "UTC") -> Column:
    """Calendar day of an epoch-milliseconds value, seen in ``zone``.

    Fixed offsets are applied arithmetically, so values with any number of
    digits (including 12-digit values before 2001-09-09) convert correctly
    and the session time zone plays no part.  Region names go through
    ``from_utc_timestamp`` and follow daylight-saving rules.
    """
    c = _col(col).cast("long")
    offset = parse_offset(zone)
    if offset is not None:
        days = F.floor(F.try_add(c, F.lit(offset)) / F.lit(_MS_PER_DAY)).try_cast("int")
        return F.date_from_unix_date(days)
    session_wall = F.timestamp_millis(c).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone), session_wall))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; the same day gives 0."""
    return F.datediff(_col(end), _col(start))


def epoch_seconds_year(col: Column | str) -> Column:
    """UTC calendar year of epoch seconds held as text; null when not a whole number."""
    secs = F.try_cast(F.trim(_col(col)), "long") if hasattr(F, "try_cast") else _col(col).try_cast("long")
    days = F.floor(secs / F.lit(86_400)).try_cast("int")
    return F.year(F.date_from_unix_date(days))
