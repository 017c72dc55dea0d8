"""Zone-independent conversion between wall-clock times and instants.

Tables store zone-less wall-clock timestamps (`timestamp_ntz`), but event-time
watermarks and `window()` need instants (`timestamp`).  Reading the wall clock
as UTC gives an instant whose hour and day boundaries are exactly those of the
wall clock, whatever the session time zone, and converting back uses epoch
microseconds, which also do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estate.functions.rules import as_col

_EPOCH = "1970-01-01 00:00:00"


def wall_clock_instant(c) -> Column:
    """The instant at which UTC clocks show wall-clock time `c` (timestamp_ntz -> timestamp)."""
    t = as_col(c)
    return F.make_timestamp_ltz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                                F.date_part(F.lit("SECOND"), t), F.lit("UTC"))


def instant_wall_clock(c) -> Column:
    """The UTC wall-clock time of instant `c` (timestamp -> timestamp_ntz); inverse of `wall_clock_instant`."""
    micros = F.unix_micros(as_col(c))
    secs = (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.to_timestamp_ntz(F.lit(_EPOCH)) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
