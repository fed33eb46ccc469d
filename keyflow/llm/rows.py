"""Helpers shared by the corpus operators: appending columns in Arrow batches, and words.

``append_columns`` is the way most operators run Python: Spark partitions the
rows and streams Arrow record batches through a function that adds columns.
Input columns pass through untouched, so no join is needed to bring a result
back to its document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# A function over the chosen input arrays of one batch; gives one array or
# list for each new column.
BatchFunction = Callable[..., list]


def append_columns(df: DataFrame, inputs: list[str], new: str, prepare: Callable[[], BatchFunction]) -> DataFrame:
    """Append columns computed from ``inputs``, batch by batch.

    ``new`` is a DDL string such as ``"n_words long, kept boolean"``.
    ``prepare`` is called once per task and returns the function for its
    batches, so models and lookup tables are built once. A new column replaces
    an input column of the same name, whatever its letter case.
    """
    fields = T.StructType.fromDDL(new)
    taken = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    schema = T.StructType(kept + fields.fields)
    # Inputs travel under names of their own, since a new column may replace one.
    sent = df.select(
        *[F.col(f"`{f.name}`") for f in kept], *[F.col(f"`{c}`").alias(f"__in_{i}") for i, c in enumerate(inputs)]
    )
    n_kept = len(kept)
    types = [to_arrow_schema(T.StructType([f])).field(0).type for f in fields]
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            columns = batch.columns
            made = compute(*columns[n_kept:])
            arrays = [x.cast(t) if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays(columns[:n_kept] + arrays, names=names)

    return sent.mapInArrow(run, schema)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the quarter of documents on which models are tested, never trained.

    The choice depends on the id alone: CRC-32 of the id as text leaves the
    remainder 2 when divided by 4.
    """
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def ascii_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs without ASCII white space.

    ``bytes.split`` splits at exactly the six characters space, tab, line
    feed, vertical tab, form feed and carriage return, so other Unicode spaces
    stay inside words.
    """
    return text.encode("utf-8", "surrogatepass").split() if text else []
