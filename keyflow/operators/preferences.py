"""Operators over preference logs: lines of ``user,colour``.

The incoming record key is ignored; the user is the first field exactly as
written (``Ana`` and ``ana`` differ unless a query says otherwise). A user's
current colour is the colour of their accepted line with the largest
``seq``; filtered and rejected lines never change it.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import lines
from keyflow.operators.running import previous_value, running_aggregates
from keyflow.operators.tables import compact, holder_counts
from keyflow.sources.logs import distinct_records, fail_on


def classified_lines(log: DataFrame, allowed: Sequence[str] = lines.ALLOWED_COLOURS) -> DataFrame:
    """Every record with ``user``, ``colour`` and ``outcome``.

    Copies stay. Callers drop the columns and rows they do not need first, so
    that little is shuffled to remove them.
    """
    return log.select(
        "seq",
        "key",
        "value",
        "ts",
        lines.first_field("value").alias("user"),
        lines.second_field("value").alias("colour"),
        lines.line_outcome("value", allowed).alias("outcome"),
    )


def allowlist_filter(log: DataFrame, allowed: Sequence[str] = lines.ALLOWED_COLOURS) -> DataFrame:
    """Records whose second field is exactly an allowed colour, as stored."""
    kept = classified_lines(log, allowed).filter(F.col("outcome") == "accepted")
    return distinct_records(kept.select("seq", "key", "value"))


def accepted_choices(
    log: DataFrame,
    allowed: Sequence[str] = lines.ALLOWED_COLOURS,
    dedup: bool = True,
    on_error: str = "reject",
    times: bool = False,
) -> DataFrame:
    """``seq, user, colour`` of accepted lines, and ``ts`` when ``times`` are asked for.

    Only these columns cross the shuffle that collapses copies.
    Callers whose results ignore repeats (latest choice, distinct colours)
    pass ``dedup=False`` and skip that shuffle. ``on_error="fail"`` stops the
    job at a line that cannot be split, instead of setting it aside.
    """
    columns = ["seq", "user", "colour"] + (["ts"] if times else [])
    rows = log.select(
        "seq",
        "ts",
        lines.first_field("value").alias("user"),
        lines.second_field("value").alias("colour"),
        lines.line_outcome("value", allowed).alias("outcome"),
    )
    if on_error == "fail":
        rows = fail_on(rows, ("null_value", "missing_colour"), "preference line cannot be split")
    rows = rows.filter(F.col("outcome") == "accepted").select(*columns)
    return distinct_records(rows) if dedup else rows


def project_key_value(log: DataFrame, allowed: Sequence[str] = lines.ALLOWED_COLOURS) -> DataFrame:
    """Accepted lines as records keyed by user, with the colour as value."""
    return accepted_choices(log, allowed).select("seq", F.col("user").alias("key"), F.col("colour").alias("value"))


def rekey(log: DataFrame, allowed: Sequence[str] = lines.ALLOWED_COLOURS) -> DataFrame:
    """Accepted lines keyed by their lower-cased user; the line is unchanged."""
    kept = classified_lines(log, allowed).filter(F.col("outcome") == "accepted")
    return distinct_records(kept.select("seq", lines.lower_user("user").alias("key"), "value"))


def preference_rejects(log: DataFrame) -> DataFrame:
    """Lines that cannot be split into user and colour, with their reason."""
    rejected = classified_lines(log).filter(F.col("outcome").isin("null_value", "missing_colour"))
    return distinct_records(rejected.select("seq", "key", "value", F.col("outcome").alias("reason")))


def without_deleted_users(log: DataFrame, choices: DataFrame) -> DataFrame:
    """The preference log without any line of users whose newest record in the choice topic deletes them.

    A line belongs to the text before its first comma, whatever follows. Records
    without a value belong to nobody and stay, as does every other record.
    """
    deleted = compact(choices).filter(F.col("value").isNull()).select(F.col("key").alias("_user"))
    user = F.substring_index("value", ",", 1)
    return distinct_records(log).join(deleted, user == F.col("_user"), "left_anti")


def outcome_counts(outcomes: DataFrame, names: Sequence[str], column: str = "outcome") -> DataFrame:
    """``outcome, records`` for each name in ``names``, zeros included.

    One global aggregate with a partial count per task, then an unpivot of the
    single result row: no join and no table of names.
    """
    counts = outcomes.agg(
        *[F.count_if(F.col(column) == F.lit(n)).alias(f"n{i}") for i, n in enumerate(names)]
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("outcome"), F.col(f"n{i}").cast("bigint").alias("records")) for i, n in enumerate(names)]
    )
    return counts.select(F.inline(pairs))


def line_audit(log: DataFrame) -> DataFrame:
    """Records per outcome: null_value, missing_colour, filtered, accepted."""
    return outcome_counts(distinct_records(classified_lines(log).select("seq", "outcome")), lines.LINE_OUTCOMES)


def current_choice(choices: DataFrame, user: Column | str = "user") -> DataFrame:
    """``user, colour, seq``: each user's latest accepted choice.

    ``max_by`` aggregates partially before the shuffle, so a user who writes a
    third of the log sends one row per task, not a third of the log.
    """
    u = F.col(user) if isinstance(user, str) else user
    latest = F.max_by(F.struct("colour", "seq"), F.col("seq"))
    return (
        choices.groupBy(u.alias("user"))
        .agg(latest.alias("c"))
        .select("user", F.col("c.colour").alias("colour"), F.col("c.seq").alias("seq"))
    )


def colour_counts(choices: DataFrame, user: Column | str = "user") -> DataFrame:
    """``colour, count``: users whose current colour it is, 0 kept.

    Every colour on an accepted line gets a row, so a colour all users left
    stays at 0. The log is read once.
    """
    u = F.col(user) if isinstance(user, str) else user
    return holder_counts(choices.select("seq", u.alias("user"), "colour"), "user", "colour")


def choice_deltas(choices: DataFrame, width: int | Column) -> DataFrame:
    """``seq, user, colour, delta``: each choice leaves the old colour, enters the new.

    A repeated colour still gives both rows. The previous choice comes from
    the skew-safe previous-value operator.
    """
    prev = previous_value(choices, ["user"], ["seq"], width, "colour", "previous")
    pair = F.array(
        F.struct(F.col("previous").alias("colour"), F.lit(-1).alias("delta")),
        F.struct(F.col("colour").alias("colour"), F.lit(1).alias("delta")),
    )
    return (
        prev.select("seq", "user", F.inline(pair))
        .filter(F.col("colour").isNotNull())
        .select("seq", "user", "colour", F.col("delta").cast("int").alias("delta"))
    )


def count_changelog(deltas: DataFrame, width: int | Column, group: str = "colour") -> DataFrame:
    """``seq, delta, <group>, count``: the group's count after every delta.

    Order within a group is ``(seq, delta)``, so a retraction precedes the
    entry made by the same record. Only a handful of groups exist, so the
    running sum is chunked by ``seq`` range rather than one task per group.
    """
    run = running_aggregates(
        deltas, [group], ["seq", "delta"], width, {"count": ("sum", "delta")}
    )
    return run.select("seq", "delta", group, F.col("count").cast("bigint").alias("count"))


def colour_switch_matrix(choices: DataFrame, width: int | Column) -> DataFrame:
    """``from_colour, to_colour, switches``; first choices have a null ``from_colour``."""
    prev = previous_value(choices, ["user"], ["seq"], width, "colour", "from_colour")
    return prev.groupBy("from_colour", F.col("colour").alias("to_colour")).agg(
        F.count("*").alias("switches")
    )


def user_churn(choices: DataFrame, width: int | Column) -> DataFrame:
    """``user, choices, changes, colour`` per user with an accepted line."""
    prev = previous_value(choices, ["user"], ["seq"], width, "colour", "previous")
    changed = F.col("previous").isNotNull() & (F.col("previous") != F.col("colour"))
    return prev.groupBy("user").agg(
        F.count("*").alias("choices"),
        F.count_if(changed).cast("bigint").alias("changes"),
        F.max_by("colour", "seq").alias("colour"),
    )


def choice_history(choices: DataFrame, width: int | Column) -> DataFrame:
    """One row per stay, a run of lines in which a user keeps one colour.

    Needs ``seq, user, colour, ts``. Gives ``user, colour, from_seq, to_seq,
    valid_from, valid_to, lines``: the first line of the stay and of the next
    one, which is null while the stay lasts. Stays are numbered per user and
    meet their successor by number, so no task holds a user's whole history.
    """
    prev = previous_value(choices, ["user"], ["seq"], width, "colour", "previous")
    begins = F.when(F.col("previous").isNull() | (F.col("previous") != F.col("colour")), 1)
    numbered = running_aggregates(
        prev.withColumn("begins", begins), ["user"], ["seq"], width, {"stay": ("count", "begins")}
    )
    stays = numbered.groupBy("user", "stay").agg(
        F.min(F.struct("seq", "ts", "colour")).alias("first"), F.count("*").alias("lines")
    )
    following = stays.select(
        "user", (F.col("stay") - 1).alias("stay"), F.col("first.seq").alias("to_seq"), F.col("first.ts").alias("valid_to")
    )
    return stays.join(following, ["user", "stay"], "left").select(
        "user", "first.colour", F.col("first.seq").alias("from_seq"), "to_seq",
        F.col("first.ts").alias("valid_from"), "valid_to", "lines",
    )


def flapping_users(choices: DataFrame, width: int | Column, more_than: int = 3, hours: int = 24) -> DataFrame:
    """``user, changes, window_start`` of users who changed colour too often within some hours.

    Needs ``seq, user, colour, ts``. ``changes`` is the highest number of
    changes within ``hours`` from any change on, ``window_start`` the earliest
    change that reaches it. Changes are counted per user and time slot, and
    each also visits the slot before its own, so a restless user's history
    is spread over tasks.
    """
    span = hours * 3_600_000_000
    prev = previous_value(choices, ["user"], ["seq"], width, "colour", "previous")
    changes = prev.filter(F.col("previous") != F.col("colour")).select("user", "ts", F.unix_micros("ts").alias("at"))
    own = F.floor(F.col("at") / span)
    visits = changes.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("slot"))
    ahead = Window.partitionBy("user", "slot").orderBy("at").rangeBetween(0, span - 1)
    counted = visits.withColumn("changes", F.count("*").over(ahead)).filter("slot = own")
    best = F.max(F.struct("changes", (-F.col("at")).alias("minus_at"), "ts"))
    return (
        counted.groupBy("user").agg(best.alias("best"))
        .select("user", "best.changes", F.col("best.ts").alias("window_start"))
        .filter(F.col("changes") > more_than)
    )


def colour_reach(choices: DataFrame) -> DataFrame:
    """``colour, users, lines``: distinct users who ever chose each colour."""
    return choices.groupBy("colour").agg(
        F.countDistinct("user").alias("users"), F.count("*").alias("lines")
    )


def approx_colour_reach(choices: DataFrame, lg_k: int = 14) -> DataFrame:
    """``colour, users`` with HyperLogLog sketch estimates in fixed memory per colour.

    2^``lg_k`` buckets give a relative standard error of about 0.8% at 14.
    Sketches merge across tasks, and could be kept and merged across days.
    """
    user = F.concat(F.lit("="), F.col("user"))  # sketches skip empty text, which is a user too
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_k))
    return choices.groupBy("colour").agg(estimate.cast("bigint").alias("users"))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    import unicodedata

    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def case_variant_users(choices: DataFrame) -> DataFrame:
    """``user_norm, spellings, lines``: users written in several spellings.

    The normal form is Unicode NFC, then lower case. Spark has no Unicode
    normalization built in, so a vectorized UDF applies it, but only to the
    distinct spellings left after a partial aggregation, not to every line.
    """
    spellings = choices.groupBy("user").agg(F.count("*").alias("lines"))
    normal = spellings.withColumn("user_norm", F.lower(_nfc(F.col("user"))))
    return (
        normal.groupBy("user_norm")
        .agg(F.count("*").alias("spellings"), F.sum("lines").cast("bigint").alias("lines"))
        .filter(F.col("spellings") >= 2)
    )
