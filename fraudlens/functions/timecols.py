"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Payment times carry no zone. Casting them to a zoned timestamp would pass
them through the session time zone and move times inside a daylight-saving
gap, so these helpers work on the interval since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free timestamp, as bigint."""
    interval = _c(ts) - F.expr(_EPOCH)
    return (interval.cast("decimal(20,6)") * F.lit(1_000_000)).cast("bigint")


def minute_start(ts: Column | str) -> Column:
    """The timestamp with its seconds and fraction dropped, zone-free."""
    t = _c(ts)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), t))


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a zone-free timestamp."""
    return F.trunc(_c(ts).cast("date"), "month").cast("timestamp_ntz")
