"""Time conversions that never depend on the session time zone.

Landed timestamps are epoch milliseconds and trade times are instants; the
exchange reasons in Tokyo wall-clock dates.  Going through a session-zone cast
would shift results when a cluster runs in another zone, so every conversion
starts from epoch numbers and a ``TIMESTAMP_NTZ`` epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch_ntz() -> Column:
    # Built from text: a Python datetime literal would pass through the session zone.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_local(ms: Column | str, tz: str) -> Column:
    """Wall-clock time in ``tz`` of the instant ``ms`` milliseconds after the
    epoch, as ``TIMESTAMP_NTZ`` with the millisecond fraction kept."""
    utc_wall = F.timestamp_add("MILLISECOND", _col(ms), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def instant_to_local(ts: Column | str, tz: str) -> Column:
    """Wall-clock time in ``tz`` of an instant (``TIMESTAMP``), as
    ``TIMESTAMP_NTZ`` with microseconds kept."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_date(ts: Column | str, tz: str) -> Column:
    """Date in ``tz`` of an instant."""
    return F.to_date(instant_to_local(ts, tz))


def day_start_instant(day: Column | str, tz: str, plus_days: int = 0) -> Column:
    """The instant (``TIMESTAMP``) of 00:00 in ``tz`` on ``day + plus_days``."""
    local_midnight = F.date_add(_col(day), plus_days).cast("timestamp_ntz")
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), local_midnight)
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), utc_wall)
    return F.timestamp_micros(micros)


def years_before(day: Column | str, years: int) -> Column:
    """``day`` minus whole years keeping month and day; February 29 becomes
    February 28 in a year without it."""
    return F.add_months(_col(day), -12 * years)
