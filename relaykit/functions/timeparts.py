"""Time-zone independent time arithmetic on epoch microseconds.

Spark's ``to_date``/``date_trunc``/``window`` follow the session time zone.  The
relay's days, hours and status ticks are UTC and aligned to the epoch, so they
are computed here from ``unix_micros`` with exact integer arithmetic; the
results do not depend on ``spark.sql.session.timeZone`` and stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
          "hour": 3_600_000_000, "day": 86_400_000_000}

_INTERVAL = re.compile(r"^\s*(\d+)\s*([a-z]+?)s?\s*$")


def interval_micros(every: str | int) -> int:
    """Parse '5 seconds', '1 minute', '2 hours' (or a number of microseconds)."""
    if isinstance(every, int):
        n = every
    else:
        m = _INTERVAL.match(every.lower())
        if not m or m.group(2) not in MICROS:
            raise ValueError(f"cannot parse interval {every!r}")
        n = int(m.group(1)) * MICROS[m.group(2)]
    if n <= 0:
        raise ValueError("interval must be positive")
    return n


def floor_div(x: Column, y: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    # x - pmod(x, y) is a multiple of y, so integral division is exact.
    return F.call_function("div", x - F.pmod(x, F.lit(y)), F.lit(y))


def floor_ts(ts: Column, step_micros: int) -> Column:
    """Start of the epoch-aligned bucket of width ``step_micros`` holding ``ts``."""
    x = F.unix_micros(ts)
    return F.timestamp_micros(x - F.pmod(x, F.lit(step_micros)))


def next_tick(ts: Column, step_micros: int) -> Column:
    """Smallest epoch-aligned tick strictly after ``ts``."""
    x = F.unix_micros(ts)
    return F.timestamp_micros(x - F.pmod(x, F.lit(step_micros)) + F.lit(step_micros))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS["day"]).cast("int"))


def utc_hour(ts: Column) -> Column:
    return floor_ts(ts, MICROS["hour"])


def utc_minute(ts: Column) -> Column:
    return floor_ts(ts, MICROS["minute"])


def diff_micros(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def instant_micros(seconds: Column, nanos: Column) -> Column:
    """Microseconds since the epoch of ``seconds`` plus ``nanos``, rounded down."""
    return seconds * F.lit(1_000_000) + floor_div(nanos.cast("bigint"), 1_000)


def normalize_instant(seconds: Column, nanos: Column) -> tuple[Column, Column]:
    """Carry nanos outside 0..999,999,999 into seconds; returns (seconds, nanos)."""
    n = nanos.cast("bigint")
    return seconds + floor_div(n, 1_000_000_000), F.pmod(n, F.lit(1_000_000_000)).cast("int")


def rfc3339_utc(seconds: Column, nanos: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` in UTC, fraction without trailing zeros.

    ``nanos`` must already lie in 0..999,999,999.  Built from integer parts so
    that nanosecond digits survive (Spark timestamps keep only microseconds).
    """
    day = floor_div(seconds, 86_400)
    sod = F.pmod(seconds, F.lit(86_400))
    date_txt = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    hh = F.lpad(F.call_function("div", sod, F.lit(3600)).cast("string"), 2, "0")
    mm = F.lpad(F.pmod(F.call_function("div", sod, F.lit(60)), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(sod, F.lit(60)).cast("string"), 2, "0")
    frac = F.regexp_replace(F.lpad(nanos.cast("string"), 9, "0"), "0+$", "")
    frac_txt = F.when(nanos == 0, F.lit("")).otherwise(F.concat(F.lit("."), frac))
    return F.concat(date_txt, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, frac_txt, F.lit("Z"))
