"""Folding each key's records in order with any rule, a segment of the log at a time.

Some rules depend on every earlier record of a key, such as a withdrawal that
is refused when the balance does not cover it. They cannot be split within a key. The
log is therefore cut into segments of bounded size. A segment is folded by key
in parallel, written, and hands each key's state to the next one. However long a
key's history is, no task gets more of it than one segment holds, and
a lost executor repeats one segment at most.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Records in a segment.
SEGMENT_RECORDS = 50_000_000
_MAX_CUTS = 10_000


class Rule(NamedTuple):
    """How a record changes its key's state.

    ``step(state, record)`` gets two tuples and returns the new state and what
    it reports about the record, or None. ``state`` and ``report`` name and
    type the fields of these tuples; ``start`` is the state before the first record.
    """

    state: T.StructType
    start: tuple
    step: Callable[[tuple, tuple], tuple[tuple, tuple | None]]
    report: T.StructType


def segment_cuts(rows: DataFrame, records: int = SEGMENT_RECORDS) -> list[int]:
    """Last positions of segments with about ``records`` rows each; the last segment has none."""
    parts = min(-(-rows.count() // records), _MAX_CUTS)
    if parts < 2:
        return []
    cuts = rows.select(F.percentile_approx("seq", [i / parts for i in range(1, parts)], 10 * _MAX_CUTS)).first()[0]
    return sorted(set(cuts))


def _folded(rule: Rule, schema: T.StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = to_arrow_schema(schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal.getcontext().prec = 38
        known, key, state = False, None, rule.start
        names, reports = rule.state.fieldNames(), rule.report.fieldNames()
        for batch in batches:
            out: list[tuple] = []
            keys, seqs, states, *columns = (c.to_pylist() for c in batch.columns)
            for k, seq, saved, *record in zip(keys, seqs, states, *columns):
                if not known or k != key:
                    if known:
                        out.append((key, None, dict(zip(names, state)), None))
                    known, key, state = True, k, rule.start
                if seq is None:
                    state = tuple(saved.values())
                    continue
                state, report = rule.step(state, (seq, *record))
                if report is not None:
                    out.append((key, seq, None, dict(zip(reports, report))))
            yield from _batch(out, types)
        if known:
            yield from _batch([(key, None, dict(zip(names, state)), None)], types)

    return fold


def _batch(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def fold_by_key(rows: DataFrame, rule: Rule, out: str, cuts: Sequence[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fold ``rows`` (``key, seq`` and the record's other columns) in order of ``seq``.

    Returns each key's last state (``key`` and the fields of the state) and all
    reports (``seq, key`` and their fields), read from what is written below ``out``.
    Each ``seq`` must come once. Without ``cuts``, segments are chosen by ``segment_cuts``.
    """
    spark = rows.sparkSession
    others = [c for c in rows.columns if c not in ("key", "seq")]
    schema = T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()),
         T.StructField("state", rule.state), T.StructField("report", rule.report)]
    )
    cuts = segment_cuts(rows) if cuts is None else cuts
    written = spark.createDataFrame([], schema)
    folders = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = rows if low is None else rows.filter(F.col("seq") > low)
        part = part if high is None else part.filter(F.col("seq") <= high)
        part = part.select("key", "seq", F.lit(None).cast(rule.state).alias("state"), *others)
        carried = written.filter(F.col("state").isNotNull()).select("key", F.lit(None).cast("long").alias("seq"), "state")
        part = part.unionByName(carried, allowMissingColumns=True)
        ordered = part.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("seq"))
        folders.append(f"{out}/{len(folders)}")
        ordered.mapInArrow(_folded(rule, schema), schema).write.parquet(folders[-1])
        written = spark.read.schema(schema).parquet(folders[-1])
    states = written.filter(F.col("state").isNotNull()).select("key", "state.*")
    reports = spark.read.schema(schema).parquet(*folders).filter(F.col("report").isNotNull())
    return states, reports.select("seq", "key", "report.*")
