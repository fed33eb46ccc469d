"""Dropping replayed records in a stream, with one bit of state for each position.

Positions are cut into ranges. Each range has a bit map of the positions seen
so far, compressed, so a full range takes a few dozen bytes and one with gaps
little more than a byte a record. Records may arrive in any order and after any time.

A state function costs much for each row it takes. So the records of a range
that stand together are packed into one row first, and unpacked afterwards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

# Positions in a range; a bit map of 64 KB before compression.
RANGE = 1 << 19


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the records of a batch that are in the same range."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ranges = batch.column("seq").to_numpy(zero_copy_only=False) // RANGE
        order = np.argsort(ranges, kind="stable")
        found, starts = np.unique(ranges[order], return_index=True)
        packs = [_packed(batch.take(pa.array(part))) for part in np.split(order, starts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(packs, pa.binary())], names=["range", "records"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0):
            yield _unpacked(data.as_py())


def new_positions(key: tuple, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit the records of one range whose ``seq`` was never seen, and mark them."""
    bits = np.zeros(RANGE, bool)
    if state.exists:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool)
    changed = False
    for pdf in pdfs:
        kept = []
        for data in pdf["records"]:
            rows = _unpacked(data)
            places, first = np.unique(rows.column("seq").to_numpy(zero_copy_only=False) % RANGE, return_index=True)
            new = ~bits[places]
            bits[places] = True
            if new.any():
                kept.append(_packed(rows.take(pa.array(np.sort(first[new])))))
        if kept:
            changed = True
            yield pd.DataFrame({"records": kept})
    if changed:
        state.update((zlib.compress(np.packbits(bits).tobytes(), 1),))


def drop_replays(stream: DataFrame) -> DataFrame:
    """Rows of ``stream`` whose ``seq`` comes for the first time; needs a ``seq`` that is never null.

    Project to the columns you need first: every column passes through Python.
    """
    packs = stream.mapInArrow(_pack, "range long, records binary")
    kept = packs.groupBy("range").applyInPandasWithState(
        new_positions, "records binary", "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return kept.mapInArrow(_unpack, stream.schema)
