"""Time columns and time bounds.

Point times are instants (``TIMESTAMP``).  Writers may give a time as epoch
seconds or as a naive wall-clock datetime meaning UTC; both become an instant
at a chosen precision.  Query bounds are an instant, epoch seconds, a
``timedelta`` or a signed duration such as ``-10h`` counted from *now*.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds per duration unit: seconds, minutes, hours, days, weeks.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}

# Forms of a textual bound; each must match the whole argument.
DURATION_PATTERN = r"(-?)([0-9]+)([smhdw])"
EPOCH_PATTERN = r"[0-9]+"
RFC3339_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"

# Last microsecond of the year 9999, the end of the timestamps that can be read back.
LAST_MICROS = 253_402_300_799_999_999

PRECISIONS = {"s": 1_000_000, "us": 1}


def wall_clock_utc_micros(wall: Column) -> Column:
    """Microseconds since the epoch of a naive wall-clock datetime read as UTC.

    The difference of two ``TIMESTAMP_NTZ`` values involves no time zone, so
    the result does not depend on the session time zone.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_diff("MICROSECOND", epoch, wall.cast("timestamp_ntz"))


def normalize_time(epoch_seconds: Column | None, wall: Column | None, precision: str = "s") -> Column:
    """An instant from epoch seconds, else from a naive UTC datetime, truncated to ``precision``.

    ``precision`` is ``s`` (truncate down to the whole second) or ``us``.
    """
    step = PRECISIONS[precision]
    micros = F.lit(None).cast("bigint")
    if wall is not None:
        micros = wall_clock_utc_micros(wall)
        if step > 1:
            micros = micros - F.pmod(micros, F.lit(step))
    if epoch_seconds is not None:
        micros = F.when(epoch_seconds.isNull(), micros).otherwise(F.try_multiply(epoch_seconds.cast("bigint"), F.lit(1_000_000)))
    return instant(micros)


def instant(micros: Column) -> Column:
    """The instant of epoch microseconds, null when it lies after the year 9999 or as far before 1970."""
    return F.when(F.abs(micros) <= LAST_MICROS, F.timestamp_micros(micros))


def epoch_instant(seconds: Column) -> Column:
    """The instant of epoch seconds, null when no timestamp can hold it."""
    return instant(F.try_multiply(seconds.cast("bigint"), F.lit(1_000_000)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def bound_column(arg: Column, now: Column) -> Column:
    """Instant named by a textual bound, or null when it is unreadable.

    Readable forms: a duration (optional minus, digits, one lower-case unit
    ``s m h d w``) counted from ``now``; an RFC 3339 instant; epoch seconds as
    plain digits.  Anything else, including spaces and capitals, is unreadable.
    """
    unit_seconds = F.create_map(*[x for u, s in UNIT_SECONDS.items() for x in (F.lit(u), F.lit(s))])
    duration, epoch, rfc3339 = (f"^(?:{p})\\z" for p in (DURATION_PATTERN, EPOCH_PATTERN, RFC3339_PATTERN))
    sign = F.when(F.regexp_extract(arg, duration, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    amount = F.regexp_extract(arg, duration, 2).try_cast("bigint")
    unit = unit_seconds[F.regexp_extract(arg, duration, 3)]
    offset_micros = F.try_multiply(F.try_multiply(amount, unit), F.lit(1_000_000) * sign)
    from_duration = instant(F.try_add(F.unix_micros(now), offset_micros))
    from_epoch = epoch_instant(arg.try_cast("bigint"))
    from_rfc3339 = F.try_to_timestamp(arg)
    return (
        F.when(arg.rlike(duration), from_duration)
        .when(arg.rlike(epoch), from_epoch)
        .when(arg.rlike(rfc3339), from_rfc3339)
    )


_DURATION_RE = re.compile(DURATION_PATTERN)
_EPOCH_RE = re.compile(EPOCH_PATTERN)


def resolve_bound(bound, now: dt.datetime) -> dt.datetime:
    """Resolve a bound given by a caller to an aware UTC datetime.

    ``bound`` is a ``datetime`` (naive means UTC), epoch seconds as ``int``, a
    ``timedelta`` or a string in one of the forms :func:`bound_column` reads.
    """
    if isinstance(bound, dt.datetime):
        return bound if bound.tzinfo else bound.replace(tzinfo=dt.timezone.utc)
    if isinstance(bound, dt.timedelta):
        return now + bound
    if isinstance(bound, int) and not isinstance(bound, bool):
        return dt.datetime.fromtimestamp(bound, dt.timezone.utc)
    if isinstance(bound, str):
        m = _DURATION_RE.fullmatch(bound)
        if m:
            seconds = int(m.group(2)) * UNIT_SECONDS[m.group(3)]
            return now + dt.timedelta(seconds=-seconds if m.group(1) else seconds)
        if _EPOCH_RE.fullmatch(bound):
            return dt.datetime.fromtimestamp(int(bound), dt.timezone.utc)
        if re.fullmatch(RFC3339_PATTERN, bound):
            return dt.datetime.fromisoformat(bound.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    raise ValueError(f"unreadable time bound: {bound!r}")


def utc_now() -> dt.datetime:
    """The current instant, rounded down to the second, as an aware UTC datetime."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def from_epoch(seconds: int) -> dt.datetime:
    """Aware UTC datetime of epoch seconds."""
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)
