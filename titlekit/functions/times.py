"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps that fall
in a daylight-saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import extract, floor, lit, make_dt_interval


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return timestamp - make_dt_interval(secs=_seconds_into_minute(timestamp))


def truncate_to_second(timestamp: Column) -> Column:
    """Truncate a timestamp to the second."""
    return timestamp - make_dt_interval(secs=_seconds_into_minute(timestamp) % 1)


def elapsed_millis(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(18, 6)") * 1000).cast("bigint")


def _seconds_into_minute(timestamp: Column) -> Column:
    return extract(lit("second"), timestamp)
