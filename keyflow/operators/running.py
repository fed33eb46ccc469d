"""Running aggregates and previous values per key, safe under key skew.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so one account holding a third of a log would become one task
holding a third of the data. Here each key's rows are cut into chunks of
consecutive log positions (``seq`` ranges): windows run per (key, chunk),
each chunk's totals are computed from those rows, a small window over the
chunk totals gives every chunk the total of the chunks before it, and a join
adds that prefix back. No task ever holds more than one chunk of a key.

The chunk width comes from the densest part of the log, so a chunk holds at
most about ``rows_per_chunk`` records of the whole log, and therefore of any
one key, also when positions have gaps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of log records per chunk of positions.
DEFAULT_ROWS_PER_CHUNK = 1_000_000
# Parts of equal record count in which the density of positions is measured.
_PARTS = 100

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
# How chunk totals of each kind combine into a prefix.
_PREFIX = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def chunk_width(log: DataFrame, seq: str = "seq", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> Column:
    """Width of a ``seq`` range holding about ``rows_per_chunk`` records.

    Approximate quantiles cut the log into parts of equal record count. The
    part that spans the fewest positions sets the width, so a distant position
    or a gap does not widen the chunks of the rest.

    A scalar subquery over the ``seq`` column of ``log``: it runs once, as
    part of the query that uses it, and nothing runs while the plan is built.
    """
    cuts = F.percentile_approx(seq, [i / _PARTS for i in range(_PARTS + 1)], 10_000)
    spans = F.zip_with(F.slice(cuts, 2, _PARTS), F.slice(cuts, 1, _PARTS), lambda high, low: high - low)
    densest = F.array_min(F.filter(spans, lambda span: span > 0)).cast("double")
    width = F.ceil(F.least(densest * _PARTS * rows_per_chunk / F.count(seq), F.lit(float(1 << 62))))
    return log.agg(F.greatest(F.lit(1), F.coalesce(width, F.lit(1))).cast("long")).scalar()


def chunk_of(seq: Column | str, width: int | Column) -> Column:
    """The chunk a log position belongs to."""
    c = F.col(seq) if isinstance(seq, str) else seq
    w = width if isinstance(width, Column) else F.lit(width)
    return F.floor(c / w).cast("long")


def _keyed(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows with every ``by`` column set.

    The rows feed both the per-chunk windows and the chunk totals. Filtering
    null keys up front keeps the two branches identical, so Spark computes
    the input (and its shuffle) once and reuses it, instead of parsing the
    log a second time for the totals.
    """
    cond = None
    for c in by:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    width: int | Column,
    aggs: Mapping[str, tuple[str, str]],
    inclusive: bool = True,
    seq: str = "seq",
    stored: bool = False,
) -> DataFrame:
    """Add running aggregates per ``by`` in ``order`` (which starts with ``seq``).

    ``aggs`` maps an output column to ``(kind, source column)`` with kind one
    of ``sum``, ``count``, ``max``, ``min``. With ``inclusive`` the current
    row counts; otherwise only earlier rows do. A sum or count over no rows is
    0; a max or min over no rows is null. Rows with a null ``by`` column have
    no group and are dropped. With ``stored``, ``df`` is cheap to read twice, and
    chunk totals come from a second read instead of from the windows.
    """
    by = list(by)
    chunk = "_chunk"
    rows = _keyed(df, by).withColumn(chunk, chunk_of(seq, width))
    totals = rows.groupBy(*by, chunk).agg(*[_AGG[kind](src).alias(f"_ct_{name}") for name, (kind, src) in aggs.items()])
    in_chunk = Window.partitionBy(*by, chunk).orderBy(*order)
    upto_here = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_here = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    for name, (kind, src) in aggs.items():
        rows = rows.withColumn(f"_inc_{name}", _AGG[kind](src).over(upto_here))
        exclusive = _AGG[kind](src).over(before_here)
        rows = rows.withColumn(f"_in_{name}", F.col(f"_inc_{name}") if inclusive else exclusive)

    # A chunk's totals are its last row's inclusive running values. Reading
    # them from the window output (rather than re-aggregating the input) keeps
    # the totals on the windowed rows' partitioning and shuffle.
    if not stored:
        last = F.struct(*order)
        totals = rows.groupBy(*by, chunk).agg(
            *[F.max_by(F.col(f"_inc_{name}"), last).alias(f"_ct_{name}") for name in aggs]
        )
    before = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *by,
        chunk,
        *[_PREFIX[kind](f"_ct_{name}").over(before).alias(f"_pre_{name}") for name, (kind, _) in aggs.items()],
    )
    out = rows.join(prefix, on=[*by, chunk], how="left")
    for name, (kind, _) in aggs.items():
        pre, cur = F.col(f"_pre_{name}"), F.col(f"_in_{name}")
        if kind in ("sum", "count"):
            zero = F.lit(0)
            value = F.coalesce(pre, zero) + F.coalesce(cur, zero)
        elif kind == "max":
            value = F.greatest(pre, cur)
        else:
            value = F.least(pre, cur)
        out = out.withColumn(name, value)
    return out.drop(chunk, *[c for n in aggs for c in (f"_inc_{n}", f"_in_{n}", f"_pre_{n}")])


def previous_value(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    width: int | Column,
    value: str,
    out: str,
    seq: str = "seq",
) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row of the same ``by`` group.

    Null for a group's first row, and whenever the previous row's value is
    null. Ties in ``order`` are not allowed. Rows with a null ``by`` column
    are dropped.
    """
    by = list(by)
    chunk = "_chunk"
    rows = _keyed(df, by).withColumn(chunk, chunk_of(seq, width))
    in_chunk = Window.partitionBy(*by, chunk).orderBy(*order)
    rows = rows.withColumn("_lag", F.lag(value).over(in_chunk)).withColumn(
        "_first", F.row_number().over(in_chunk) == 1
    )
    # The chunk's last value is read next to a window output, so the totals
    # stay on the windowed rows' partitioning and shuffle.
    newest = F.struct(F.col(value).alias("v"), F.col("_first").alias("f"))
    last = rows.groupBy(*by, chunk).agg(F.max_by(newest, F.struct(*order)).getField("v").alias("_last"))
    chunks = Window.partitionBy(*by).orderBy(chunk)
    prior = last.select(*by, chunk, F.lag("_last").over(chunks).alias("_prior"))
    return (
        rows.join(prior, on=[*by, chunk], how="left")
        .withColumn(out, F.when(F.col("_first"), F.col("_prior")).otherwise(F.col("_lag")))
        .drop(chunk, "_lag", "_first", "_prior")
    )
