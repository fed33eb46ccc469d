"""Controls over accounts: refused overdrafts, corrected statements and unusual amounts.

All take accepted transactions with one row per ``seq``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.times import utc_day
from keyflow.operators.folds import Rule, fold_by_key
from keyflow.operators.ledger import account_statements
from keyflow.operators.running import running_aggregates

_MONEY = T.DecimalType(28, 2)


def _book(state: tuple, record: tuple) -> tuple[tuple, tuple | None]:
    """Book a record, or refuse and report it if the balance does not cover it."""
    booked, refused, balance, refused_amount, latest = state
    _, amount, instant = record
    if amount < 0 and balance + amount < 0:
        return (booked, refused + 1, balance, refused_amount + amount, latest), (amount, balance)
    return (booked + 1, refused, balance + amount, refused_amount, instant if latest is None else max(latest, instant)), None


NO_OVERDRAFT = Rule(
    T.StructType()
    .add("booked", T.LongType()).add("refused", T.LongType()).add("balance", _MONEY)
    .add("refused_amount", _MONEY).add("time_us", T.LongType()),
    (0, 0, Decimal("0.00"), Decimal("0.00"), None),
    _book,
    T.StructType().add("amount", _MONEY).add("balance_before", _MONEY),
)


def no_overdraft_ledger(txns: DataFrame, out: str, cuts: Sequence[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Each account's ledger without overdrafts, and the refused withdrawals.

    Accounts start at 0 and take their transactions in order of ``seq``. A
    withdrawal that the balance does not cover is refused for good. The ledger has
    ``key, booked, refused, balance, refused_amount, time``, the refused records ``seq, key, amount,
    balance_before``.
    """
    # Instants travel as microseconds, since Python dates end in the year 9999.
    rows = txns.select("key", "seq", "amount", F.unix_micros("instant").alias("time_us"))
    ledger, refused = fold_by_key(rows, NO_OVERDRAFT, out, cuts)
    return ledger.withColumn("time", F.timestamp_micros("time_us")).drop("time_us"), refused


def statement_corrections(txns: DataFrame) -> DataFrame:
    """Weekly statements that late transactions made wrong: ``key, week, late, issued, closing``.

    A statement is issued at the end of its week and covers what had arrived by
    then; needs ``ts``. A late transaction changes all statements from the week it belongs to up to
    the week before it arrived, so it adds to the first and is taken off after the last. The
    window over an account sees one row per week.
    """
    own, arrived = F.trunc(utc_day(F.col("instant")), "week"), F.trunc(utc_day(F.col("ts")), "week")
    edge = "struct<week:date,late:bigint,amount:decimal(28,2)>"
    edges = F.array(
        F.struct(own, F.lit(1), "amount").cast(edge), F.struct(arrived, F.lit(-1), -F.col("amount")).cast(edge)
    )
    late = txns.filter(arrived > own).select("key", F.inline(edges)).groupBy("key", "week").agg(
        F.sum("late").alias("late"), F.sum("amount").alias("amount")
    )
    statements = account_statements(txns).select("key", "week", "closing")
    upto = Window.partitionBy("key").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weeks = statements.join(late, ["key", "week"], "full_outer")
    weeks = weeks.select("key", "week", "closing", F.sum("late").over(upto).alias("late"), F.sum("amount").over(upto).alias("amount"))
    issued = (F.col("closing") - F.col("amount")).cast("decimal(28,2)")
    return weeks.filter(F.col("closing").isNotNull() & (F.col("late") > 0)).select(
        "key", "week", "late", issued.alias("issued"), "closing"
    )


def unusual_transactions(txns: DataFrame, width: int | Column, earlier: int = 30, deviations: int = 5) -> DataFrame:
    """Transactions far larger than all earlier ones of their account: ``seq, key, amount, mean, deviation``.

    A size is unusual if it lies more than ``deviations`` standard deviations
    above the mean of the sizes before it, of which there must be ``earlier`` at
    least. Sums are exact. A rough test in floating point leaves few candidates, and
    whole numbers of any length decide these.
    """
    size = (F.abs("amount") * 100).cast("decimal(30,0)")
    rows = txns.select("seq", "key", "amount", size.alias("size"), (size * size).cast("decimal(38,0)").alias("square"))
    run = running_aggregates(
        rows, ["key"], ["seq"], width, {"n": ("count", "seq"), "total": ("sum", "size"), "squares": ("sum", "square")}, inclusive=False
    ).filter(F.col("n") >= earlier)
    mean = F.col("total").cast("double") / F.col("n")
    deviation = F.sqrt(F.greatest(F.col("squares").cast("double") / F.col("n") - mean * mean, F.lit(0.0)))
    near = run.filter(F.col("size").cast("double") >= mean + deviations * deviation - 1e-5 * (mean + deviation))

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for seq, key, amount, size, n, total, squares in batch.itertuples(index=False):
                n, total = int(n), int(total)
                above, spread = n * int(size) - total, n * int(squares) - total * total
                if above > 0 and above * above > deviations**2 * spread:
                    found.append((seq, key, amount, total / n / 100, math.sqrt(spread) / n / 100))
            yield pd.DataFrame(found, columns=["seq", "key", "amount", "mean", "deviation"])

    return near.select("seq", "key", "amount", "size", "n", "total", "squares").mapInPandas(
        decide, "seq bigint, key string, amount decimal(28,2), mean double, deviation double"
    )
