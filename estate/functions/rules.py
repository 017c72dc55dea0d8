"""Column expressions for the declared business rules.

All are built-in Spark expressions, evaluated inside whole-stage codegen; none
is a Python UDF.  Regular expressions are anchored with \\A and \\z because a
`$` would also accept a trailing newline.
"""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone numbers: ddd-ddd-dddd with a first digit from 1 to 9, ASCII digits only.
PHONE_PATTERN = r"\A[1-9][0-9]{2}-[0-9]{3}-[0-9]{4}\z"
# Times of day: HH:mm:ss with HH 00-23, mm and ss 00-59.
TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_ok(c) -> Column:
    """True for a valid phone, False otherwise, never NULL."""
    return F.coalesce(as_col(c).rlike(PHONE_PATTERN), F.lit(False))


def time_ok(c) -> Column:
    """True for a readable HH:mm:ss time of day, False otherwise (NULL gives False)."""
    return F.coalesce(as_col(c).rlike(TIME_PATTERN), F.lit(False))


def seconds_of_day(c) -> Column:
    """Seconds since midnight of an HH:mm:ss text; NULL when unreadable."""
    t = as_col(c)
    secs = (F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 4, 2).cast("int") * 60
            + F.substring(t, 7, 2).cast("int"))
    return F.when(time_ok(t), secs)


def contract_running(contract_end, as_of: dt.date) -> Column:
    """True when the contract ends strictly after `as_of`; an unknown end is not running."""
    return F.coalesce(as_col(contract_end) > F.lit(as_of), F.lit(False))


def alike(c) -> Column:
    """A text without trailing spaces and with A-Z as a-z: equal for texts that differ in nothing else."""
    return F.translate(F.rtrim(as_col(c)), string.ascii_uppercase, string.ascii_lowercase)


def month_start(c) -> Column:
    return F.trunc(as_col(c), "month")


def key_text(cols: list[str]) -> Column:
    """A row key as text: the key columns cast to string, joined by '|'."""
    parts = [F.col(c).cast("string") for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
