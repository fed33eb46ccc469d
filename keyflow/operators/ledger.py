"""Operators over transaction logs: validation, balances and their history.

An accepted transaction belongs to the account named by the record key,
exactly as written. Balances hold the number of accepted transactions, the
exact decimal sum of their amounts and the latest transaction instant; a
late transaction changes count and amount but never moves the time back.
Repeated payloads under different ``seq`` are separate transactions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.payloads import TRANSACTION_OUTCOMES, parsed_transactions
from keyflow.functions.times import utc_day
from keyflow.operators.preferences import outcome_counts
from keyflow.operators.running import running_aggregates
from keyflow.sources.logs import distinct_records, fail_on, spread

# Every column ``parsed_records`` can return.
PARSED_COLUMNS = ("seq", "key", "ts", "outcome", "name", "amount", "amount_f32", "time_text", "instant")
# What balances and their history need.
BALANCE_COLUMNS = ("seq", "key", "outcome", "amount", "instant")


def parsed_records(
    log: DataFrame, columns: Sequence[str] = PARSED_COLUMNS, keep_value: bool = False, on_error: str = "reject"
) -> DataFrame:
    """One row per record with its outcome and the decoded ``columns`` asked for.

    Payloads are decoded before copies collapse, so the shuffle on ``seq``
    carries a few typed columns instead of the raw JSON text (unless
    ``keep_value`` asks for the payload, as reject tables do). Ask only for
    the columns a report needs: every column kept is part of the shuffle.

    ``on_error="fail"`` stops the job at a null payload or an unusable time
    instead of setting the record aside; undecodable payloads, unknown fields
    and null keys are still set aside.
    """
    cols = list(dict.fromkeys(["seq", "outcome", *columns] + (["value"] if keep_value else [])))
    parsed = parsed_transactions(spread(log))
    if on_error == "fail":
        parsed = fail_on(parsed, ("null_value", "bad_time"), "transaction cannot be applied")
    return distinct_records(parsed.select(*cols))


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted transactions only."""
    return parsed.filter(F.col("outcome") == "accepted")


def json_ingest(parsed: DataFrame) -> DataFrame:
    """``seq, key, name, amount, time``: every record whose payload decodes.

    An amount beyond decimal(18,2) stops the job and names the record's position.
    """
    too_large = F.raise_error(F.concat(F.lit("amount beyond decimal(18,2) at seq "), F.col("seq").cast("string")))
    amount = F.coalesce(F.col("amount").try_cast("decimal(18,2)"), too_large.cast("decimal(18,2)"))
    return parsed.filter(F.col("outcome").isin("null_key", "bad_time", "accepted")).select(
        "seq", "key", "name", amount.alias("amount"), F.col("time_text").alias("time")
    )


def normalize_times(parsed: DataFrame) -> DataFrame:
    """``seq, time_text, time``: decoded time texts and their UTC instants."""
    decoded = F.col("outcome").isin("null_key", "bad_time", "accepted")
    return parsed.filter(decoded & F.col("time_text").isNotNull()).select(
        "seq", "time_text", F.col("instant").alias("time")
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """``seq, key, value, reason`` for every record set aside; needs ``value``."""
    return parsed.filter(F.col("outcome") != "accepted").select(
        "seq", "key", "value", F.col("outcome").alias("reason")
    )


def audit(parsed: DataFrame) -> DataFrame:
    """Records per outcome (accepted and each reason), zeros included."""
    return outcome_counts(parsed, TRANSACTION_OUTCOMES)


def balances(txns: DataFrame) -> DataFrame:
    """``key, count, amount, time`` per account with an accepted transaction.

    Count, sum and max aggregate partially on the map side, so a busy
    account sends one partial row per task into the shuffle.
    """
    return txns.groupBy("key").agg(
        F.count("*").alias("count"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.max("instant").alias("time"),
    )


def with_time_floor(bal: DataFrame, floor: str) -> DataFrame:
    """Balances whose time never falls below ``floor`` (an ISO instant with offset)."""
    return bal.withColumn("time", F.greatest(F.col("time"), F.lit(floor).cast("timestamp")))


def balance_changelog(txns: DataFrame, width: int | Column) -> DataFrame:
    """``seq, key, count, amount, time``: each account's balance after every transaction."""
    run = running_aggregates(
        txns,
        ["key"],
        ["seq"],
        width,
        {"count": ("count", "seq"), "amount": ("sum", "amount"), "time": ("max", "instant")},
    )
    return run.select(
        "seq", "key", F.col("count").cast("bigint").alias("count"),
        F.col("amount").cast("decimal(28,2)").alias("amount"), "time",
    )


def late_transactions(txns: DataFrame, width: int | Column) -> DataFrame:
    """``seq, key, time, latest_before`` for transactions older than one seen before."""
    run = running_aggregates(
        txns, ["key"], ["seq"], width, {"latest_before": ("max", "instant")}, inclusive=False
    )
    return run.filter(F.col("instant") < F.col("latest_before")).select(
        "seq", "key", F.col("instant").alias("time"), "latest_before"
    )


def overdraft_events(txns: DataFrame, width: int | Column) -> DataFrame:
    """``seq, key, amount_before, amount_after`` where a balance turns negative."""
    run = running_aggregates(txns, ["key"], ["seq"], width, {"amount_after": ("sum", "amount")})
    run = run.withColumn("amount_before", F.col("amount_after") - F.col("amount"))
    return run.filter((F.col("amount_before") >= 0) & (F.col("amount_after") < 0)).select(
        "seq",
        "key",
        F.col("amount_before").cast("decimal(28,2)").alias("amount_before"),
        F.col("amount_after").cast("decimal(28,2)").alias("amount_after"),
    )


def account_daily_activity(txns: DataFrame) -> DataFrame:
    """``key, day, count, net, debits`` per account and UTC day of the transaction time."""
    negative = F.when(F.col("amount") < 0, F.col("amount")).otherwise(F.lit(0))
    return txns.groupBy("key", utc_day(F.col("instant")).alias("day")).agg(
        F.count("*").alias("count"),
        F.sum("amount").cast("decimal(28,2)").alias("net"),
        F.sum(negative).cast("decimal(28,2)").alias("debits"),
    )


def account_statements(txns: DataFrame) -> DataFrame:
    """Weekly statements: ``key, week, count, opening, credits, debits, closing``.

    A transaction belongs to the UTC week of its own time; ``week`` is that
    week's Monday. The window over an account sees one row per week.
    """
    week = F.trunc(utc_day(F.col("instant")), "week").alias("week")
    zero = F.lit(0).cast("decimal(28,2)")
    weekly = txns.groupBy("key", week).agg(
        F.count("*").alias("count"),
        F.sum(F.greatest("amount", zero)).cast("decimal(28,2)").alias("credits"),
        F.sum(F.least("amount", zero)).cast("decimal(28,2)").alias("debits"),
    )
    earlier = Window.partitionBy("key").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("credits") + F.col("debits")).over(earlier), zero).cast("decimal(28,2)")
    closing = (F.col("opening") + F.col("credits") + F.col("debits")).cast("decimal(28,2)")
    return weekly.withColumn("opening", opening).select(
        "key", "week", "count", "opening", "credits", "debits", closing.alias("closing")
    )


def account_name_variants(txns: DataFrame) -> DataFrame:
    """``key, names, records`` for accounts whose transactions carry two or more names."""
    return (
        txns.groupBy("key")
        .agg(F.countDistinct("name").alias("names"), F.count("*").alias("records"))
        .filter(F.col("names") >= 2)
    )


def top_accounts(bal: DataFrame, n: int = 10) -> DataFrame:
    """``rank, key, count, amount`` of the ``n`` busiest accounts.

    Ties go to the smaller key in code-point order. ``orderBy().limit()`` plans
    as a per-task top-n followed by one small merge.
    """
    order = [F.col("count").desc(), F.col("key").asc()]
    top = bal.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "key", "count", "amount"
    )


def _sorted_fold(value: str, latest: str | None, step: np.ufunc, dtype, initial):
    """A ``mapInPandas`` function folding rows sorted by (key, seq), one row out per key.

    Rows arrive sorted across Arrow batches and a key may span batches, so
    its running state carries over. Each key's values are combined in order
    with ``step`` at ``dtype`` precision, rounding after every step
    (``ufunc.accumulate`` is strictly sequential); ``latest`` keeps a max.
    """

    def table(rows: list[dict]) -> pd.DataFrame:
        columns = {c: [r[c] for r in rows] for c in ("key", "count", "folded")}
        if latest:
            columns["latest"] = pd.array([r["latest"] for r in rows], dtype="Int64")
        return pd.DataFrame(columns)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: dict | None = None
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for key, grp in pdf.groupby("key", sort=False):
                values = grp[value].to_numpy(dtype=dtype)
                if carry is not None and carry["key"] == key:
                    start, count, last = carry["folded"], carry["count"], carry.get("latest")
                else:
                    if carry is not None:
                        out.append(carry)
                    start, count, last = dtype(initial), 0, None
                folded = step.accumulate(np.concatenate([[start], values]).astype(dtype), dtype=dtype)[-1]
                carry = {"key": key, "count": count + len(grp), "folded": dtype(folded)}
                if latest:
                    seen = grp[latest].dropna()
                    if len(seen):
                        top = int(seen.max())
                        last = top if last is None or top > last else last
                    carry["latest"] = last
            if out:
                yield table(out)
        if carry is not None:
            yield table([carry])

    return fold


def ordered_fold(
    rows: DataFrame,
    value: str,
    value_type: str,
    step: np.ufunc = np.add,
    dtype=np.float32,
    initial=0,
    latest: str | None = None,
) -> DataFrame:
    """``key, count, folded[, latest]``: each key's ``value`` folded in ``seq`` order.

    ``step`` is a NumPy ufunc applied at ``dtype`` precision from
    ``initial``, so the result is exactly what a record-at-a-time fold in
    that arithmetic gives. ``latest`` names a column whose maximum is kept
    as well. A fold that is not associative cannot be split, so each key is
    folded in order by one task. Rows are hash-partitioned by key and sorted
    within partitions, and each task streams its sorted rows through Arrow
    batches with a carried value, holding one batch in memory however long
    a history is.
    """
    # Instants travel as microseconds, since pandas timestamps end in the year 2262.
    cols = ["key", "seq", value] + ([F.unix_micros(latest).alias(latest)] if latest else [])
    schema = f"key string, count bigint, folded {value_type}" + (", latest bigint" if latest else "")
    ordered = rows.select(*cols).repartition("key").sortWithinPartitions("key", "seq")
    folded = ordered.mapInPandas(_sorted_fold(value, latest, step, dtype, initial), schema)
    return folded.withColumn("latest", F.timestamp_micros("latest")) if latest else folded


def keyed_fold_float(txns: DataFrame) -> DataFrame:
    """``key, count, amount (float), time``: amounts added in ``seq`` order in 32-bit floats."""
    folded = ordered_fold(txns, "amount_f32", "float", np.add, np.float32, 0, latest="instant")
    return folded.select("key", "count", F.col("folded").alias("amount"), F.col("latest").alias("time"))
