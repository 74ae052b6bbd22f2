"""Wall-clock times that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(instant: Column, zone: str) -> Column:
    """The local time in `zone` at an instant, to the second.

    It is counted from the epoch, not converted through session-local time, which has no
    separate values for the hour that repeats when clocks go back.
    """
    since = F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit("1970-01-01").cast("timestamp_ntz") + since)
