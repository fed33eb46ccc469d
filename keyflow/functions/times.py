"""Time expressions: ISO-8601 text with an offset to UTC instants, and back.

Accepted form: ``yyyy-MM-ddTHH:mm``, optional ``:ss``, optional 1 to 9
fraction digits, then ``Z`` or ``+HH:MM`` / ``-HH:MM``, then optionally a
``[zone id]`` suffix. The offset fixes the instant; the zone suffix is
ignored. Anything else (no offset, a space for ``T``, a date alone, words)
gives null. Instants are cut, not rounded, to milliseconds.

All helpers work on epoch arithmetic or explicit offsets, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole accepted form; group 1 is the part before an optional [zone] suffix.
TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:\d{2}))"
    r"(?:\[[^\[\]]+\])?\z"
)

# Parser for group 1 of TIME_PATTERN; fraction digits may number 1 to 9.
PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"

_MS_PER_DAY = 86_400_000


def instant_from_text(text: Column) -> Column:
    """UTC instant of an accepted time text, cut to milliseconds; else null.

    Invalid calendar values (month 13, February 30, hour 25) are null too.
    """
    body = F.regexp_extract(text, TIME_PATTERN, 1)
    parsed = F.try_to_timestamp(F.nullif(body, F.lit("")), F.lit(PARSE_FORMAT))
    return F.date_trunc("millisecond", parsed)


def utc_day(instant: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_millis(instant) / F.lit(_MS_PER_DAY)).cast("int"))


def iso_utc_text(instant: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, omitting a zero fraction.

    2024-01-01T10:00:00Z and 2024-01-01T16:00:00.500Z are examples. Built from
    epoch milliseconds, so the session time zone plays no part.
    """
    ms = F.unix_millis(instant)
    day = F.date_from_unix_date(F.floor(ms / F.lit(_MS_PER_DAY)).cast("int"))
    of_day = F.pmod(ms, F.lit(_MS_PER_DAY))
    hh = F.lpad((of_day / 3_600_000).cast("int").cast("string"), 2, "0")
    mi = F.lpad(F.pmod((of_day / 60_000).cast("long"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod((of_day / 1000).cast("long"), F.lit(60)).cast("string"), 2, "0")
    frac = F.pmod(of_day, F.lit(1000))
    frac_text = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"))
    )
    return F.when(
        instant.isNotNull(),
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, frac_text, F.lit("Z")),
    )
