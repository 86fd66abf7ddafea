"""Route keys and time buckets.

All time arithmetic is done on epoch microseconds, so buckets are aligned to
the epoch and independent of the session time zone, and the expressions stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewatch.config import TICK_SECONDS, WINDOW_SECONDS

# Separator between the parts of a route key, as in ``LONDON::PARIS::2024-01-05``.
KEY_SEPARATOR = "::"
# Format of the travel date inside a route key and inside JSON messages.
DATE_FORMAT = "yyyy-MM-dd"
# The five payload fields that identify an offer inside an alert.
FLIGHT_FIELDS = ("airline", "src", "dest", "date", "price")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_key(src: str | Column = "src", dest: str | Column = "dest",
              date: str | Column = "date") -> Column:
    """``SRC::DEST::yyyy-MM-dd``; codes are copied exactly and the key is directional.

    ``concat`` (not ``concat_ws``) so that a missing part makes the key null
    instead of silently shortening it.
    """
    return F.concat(_col(src), F.lit(KEY_SEPARATOR), _col(dest), F.lit(KEY_SEPARATOR),
                    F.date_format(_col(date), DATE_FORMAT))


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def shift_seconds(ts: str | Column, seconds: int) -> Column:
    """Move a timestamp by a whole number of seconds (negative moves back)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(seconds * 1_000_000))


def window_start(ts: str | Column = "ts", seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the tumbling, epoch-aligned, half-open event-time window."""
    return floor_time(ts, seconds)


def tick_start(arrival: str | Column = "arrival_ts", seconds: int = TICK_SECONDS) -> Column:
    """Start of the commit tick a record arrives in."""
    return floor_time(arrival, seconds)


def tick_end(arrival: str | Column = "arrival_ts", seconds: int = TICK_SECONDS) -> Column:
    """End of the commit tick a record arrives in: the time its update leaves.

    A record with ``emit_ts - tick <= arrival_ts < emit_ts`` belongs to the
    tick ending at ``emit_ts``.
    """
    return shift_seconds(floor_time(arrival, seconds), seconds)


def flight_struct(prefix: str = "") -> Column:
    """The offer payload as one struct, the unit of distinctness in alerts."""
    return F.struct(*[F.col(f"{prefix}{name}").alias(name) for name in FLIGHT_FIELDS])
