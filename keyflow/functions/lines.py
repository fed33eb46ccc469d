"""Column expressions for delimited ``user,colour`` preference lines.

A line is split at every comma, with no trimming or unquoting, and trailing
empty fields are dropped (so ``fay,`` has one field). A line that is null or
keeps fewer than two fields is rejected; one whose second field is not an
allowed colour, compared exactly, is filtered; every other line is accepted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The colours a preference line may choose, compared exactly (case, spaces
# and control characters matter).
ALLOWED_COLOURS = ("red", "blue", "green")

# Outcomes of a preference line, in the order they are tested.
LINE_OUTCOMES = ("null_value", "missing_colour", "filtered", "accepted")

# At least two fields remain after trailing empty fields are dropped exactly
# when something other than a comma follows the first comma.
_TWO_FIELDS = r"(?s)^[^,]*,.*[^,]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(value: Column | str = "value") -> Column:
    """All comma-separated fields, empty ones kept."""
    return F.split(_col(value), ",", -1)


def first_field(value: Column | str = "value") -> Column:
    """The user: the first field exactly as written (may be empty)."""
    return F.get(fields(value), 0)


def second_field(value: Column | str = "value") -> Column:
    """The colour: the second field exactly as written; later fields are ignored."""
    return F.get(fields(value), 1)


def has_two_fields(value: Column | str = "value") -> Column:
    """True when at least two fields remain after trailing empties are dropped."""
    return _col(value).rlike(_TWO_FIELDS)


def line_outcome(value: Column | str = "value", allowed: Sequence[str] = ALLOWED_COLOURS) -> Column:
    """``null_value``, ``missing_colour``, ``filtered`` or ``accepted``."""
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(~has_two_fields(v), F.lit("missing_colour"))
        .when(~second_field(v).isin(list(allowed)), F.lit("filtered"))
        .otherwise(F.lit("accepted"))
    )


def lower_user(user: Column | str) -> Column:
    """Locale-independent lower case, with no trimming and no Unicode normalization."""
    return F.lower(_col(user))
