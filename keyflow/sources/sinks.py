"""Idempotent sinks: batch folders, newest-per-key snapshots and their folding.

A sink root holds one folder per batch, ``batch-<n>``. Every write of a
batch goes to a fresh ``attempt-<id>`` inside it, and Spark's committer
marks a finished attempt with ``_SUCCESS``. Readers take one finished
attempt per batch and ignore unfinished ones, so a crashed write is
invisible and writing a batch again changes nothing. Nothing is ever
deleted or overwritten.

A snapshot is read as the newest row per key across finished batches.
Folding writes that newest-per-key table as ``fold-<n>`` (covering batches up
to ``n``), after which readers start from the fold instead of every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH = "batch-"
_FOLD = "fold-"
_ATTEMPT = "attempt-"
_NUMBERS = "finished"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, sink tables and intermediate logs below it, so it
    must be reachable from every executor (HDFS, S3 and the like on a
    cluster).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{_BATCH}{batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch as a new attempt; returns the attempt folder."""
    target = f"{batch_path(root, batch_id)}/{_ATTEMPT}{uuid.uuid4().hex}"
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)
    return target


def append_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch of a log that ``appended_batches`` follows; returns the attempt folder."""
    written = write_batch(df, root, batch_id)
    number = df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("number"))
    number.coalesce(1).write.mode("append").parquet(f"{root}/{_NUMBERS}")
    return written


def appended_batches(spark: SparkSession, root: str) -> DataFrame:
    """A stream with the ``number`` of every finished batch of a log, each once, for ``finished_batch``.

    A batch that was written again after a crash is announced again, with the
    same rows. The log may still be empty.
    """
    fs, path = _fs(spark, f"{root}/{_NUMBERS}")
    fs.mkdirs(path)
    return spark.readStream.schema("number long").parquet(f"{root}/{_NUMBERS}").dropDuplicates(["number"])


def _numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The numbers of all batch or fold folders, from one listing of the root."""
    return sorted(int(name[len(prefix):]) for name in _children(spark, root) if name.startswith(prefix))


def _attempt(spark: SparkSession, folder: str) -> str | None:
    """One finished attempt in a batch or fold folder."""
    for name in sorted(a for a in _children(spark, folder) if a.startswith(_ATTEMPT)):
        if exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def latest_fold(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str | None]:
    """Number and folder of the newest finished fold, below ``before`` if given; -1 and None without one."""
    for n in reversed(_numbers(spark, root, _FOLD)):
        if before is None or n < before:
            found = _attempt(spark, f"{root}/{_FOLD}{n:012d}")
            if found:
                return n, found
    return -1, None


def finished_batch(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The finished attempt folder of one batch, or None."""
    return _attempt(spark, batch_path(root, batch_id))


def newest_batch(spark: SparkSession, root: str) -> str | None:
    """The finished attempt folder of the last batch that has one."""
    for n in reversed(_numbers(spark, root, _BATCH)):
        found = finished_batch(spark, root, n)
        if found:
            return found
    return None


def finished_batches(spark: SparkSession, root: str, after: int = -1) -> dict[int, str]:
    """Batch number -> a finished attempt folder, for batches above ``after``; others are not opened."""
    found = {n: finished_batch(spark, root, n) for n in _numbers(spark, root, _BATCH) if n > after}
    return {n: path for n, path in found.items() if path}


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "batch_id"] + [T.StructField("batch_id", T.LongType())])


def read_batches(spark: SparkSession, root: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """All rows of finished batches numbered above ``after``, with ``batch_id``.

    One scan over the list of finished attempt folders.
    """
    full = _with_batch(schema)
    paths = [path for _, path in sorted(finished_batches(spark, root, after).items())]
    if not paths:
        # Known to be empty when a join is planned, so the other side is not shuffled by its key.
        return spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in full.fields])
    return spark.read.schema(full).parquet(*paths)


def newest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row that is largest in ``order``; partial per task, then merged."""
    data = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*data), F.struct(*order))
    return rows.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in data])


def read_snapshot(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str] = ("batch_id",),
    before: int | None = None,
) -> DataFrame:
    """The newest row per key over the latest finished fold and the batches after it.

    With ``before``, only batches numbered below it count, which is the
    state a batch numbered ``before`` started from.
    """
    upto, fold = latest_fold(spark, root, before)
    rows = read_batches(spark, root, schema, after=upto)
    if fold:
        rows = spark.read.schema(_with_batch(schema)).parquet(fold).unionByName(rows)
    if before is not None:
        rows = rows.filter(F.col("batch_id") < F.lit(before))
    return newest_per_key(rows, keys, order).drop("batch_id")


def fold_snapshot(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str] = ("batch_id",),
    upto: int | None = None,
) -> int | None:
    """Fold finished batches (up to ``upto`` when given) into ``fold-<n>``; returns ``n``.

    Returns None when there is nothing to fold. Old batch folders stay in
    place; readers skip those the fold covers.
    """
    newest, fold = latest_fold(spark, root)
    batches = [n for n in finished_batches(spark, root, after=newest) if upto is None or n <= upto]
    if not batches:
        return newest if fold else None
    last = max(batches)
    rows = read_batches(spark, root, schema, after=newest)
    if fold:
        rows = spark.read.schema(_with_batch(schema)).parquet(fold).unionByName(rows)
    rows = rows.filter(F.col("batch_id") <= last)
    folded = newest_per_key(rows, keys, order)
    target = f"{root}/{_FOLD}{last:012d}/{_ATTEMPT}{uuid.uuid4().hex}"
    folded.write.mode("errorifexists").parquet(target)
    return last
