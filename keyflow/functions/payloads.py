"""Column expressions that decode and validate JSON transaction payloads.

A payload decodes when it begins with one complete JSON object whose
top-level fields are among ``name``, ``amount`` and ``time``; text after the
first object is ignored. Single quotes, trailing commas, arrays, empty text
and truncated objects do not decode. ``amount`` may be a JSON number or a
numeric string; missing or null means 0.

Reasons a record is set aside, tested in this order: ``null_value``,
``malformed_json``, ``unknown_field``, ``null_key`` and ``bad_time``.
Everything runs in the JVM (``from_json``, ``json_object_keys``), inside
whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.times import instant_from_text

# Top-level fields a transaction payload may carry.
TRANSACTION_FIELDS = ("name", "amount", "time")

# Reject reasons for transaction records, in the order they are tested.
REJECT_REASONS = ("null_value", "malformed_json", "unknown_field", "null_key", "bad_time")

# Outcomes of a transaction record: accepted or one of the reject reasons.
TRANSACTION_OUTCOMES = ("accepted",) + REJECT_REASONS

# Decoded shape. The amount is taken as text and converted afterwards, so
# rounding to cents, or to the nearest 32-bit float, happens once. A quoted
# amount arrives as written; Spark renders a JSON number through a double, so
# the digits of a number are taken from the payload itself.
PAYLOAD_SCHEMA = "name string, amount string, time string, _corrupt string"

_NUMBER = r'"amount"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)'

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(value: Column | str = "value") -> Column:
    """The payload as a struct ``name, amount, time, _corrupt``.

    The struct is null for empty text; ``_corrupt`` holds the raw text when
    the payload is not a JSON object or a field has the wrong type.
    """
    return F.from_json(_col(value), PAYLOAD_SCHEMA, _JSON_OPTIONS)


def parsed_transactions(log: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Decode a transaction log into typed columns and one outcome per record.

    Adds ``name``, ``amount`` (decimal(28,2), half away from zero),
    ``amount_f32`` (nearest 32-bit float), ``time_text`` (as written),
    ``instant`` (UTC, cut to milliseconds) and ``outcome`` (``accepted`` or
    the first reject reason that applies). The decoded columns are null when
    the payload does not decode. An amount with more than 26 digits before the
    point stops the job and names the record's position. Each payload is decoded once and its keys listed once;
    the later projections reuse those columns.
    """
    known = F.array(*[F.lit(f) for f in TRANSACTION_FIELDS])
    # The decoded payload comes out of a generator, which filters on the
    # outcome cannot be pushed below; otherwise Catalyst would inline the
    # decoding into every pushed-down predicate and decode each payload
    # several times.
    once = F.array(F.struct(decode(value).alias("_d"), F.json_object_keys(F.col(value)).alias("_k")))
    staged = log.select("*", F.inline(once))
    text, written = F.col("_d.amount"), F.regexp_extract(F.col(value), _NUMBER, 1)
    # The same number as decoded, unless the payload holds several amounts.
    same = written.try_cast("double") == text.try_cast("double")
    text = F.when(same, written).otherwise(text)
    staged = staged.select(
        "*", F.inline(F.array(F.struct(instant_from_text(F.col("_d.time")).alias("_t"), text.alias("_a"))))
    )
    size = F.abs(F.col("_a").try_cast("double"))
    numeric = F.col("_a").isNull() | F.coalesce(size < float("inf"), F.lit(False))
    ok = F.col("_d").isNotNull() & F.col("_d._corrupt").isNull() & F.col("_k").isNotNull() & numeric
    outcome = (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(~ok, F.lit("malformed_json"))
        .when(F.size(F.array_except(F.col("_k"), known)) > 0, F.lit("unknown_field"))
        .when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col("_t").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("accepted"))
    )
    decoded = F.col("outcome").isin("unknown_field", "null_key", "bad_time", "accepted")
    return (
        staged.withColumn("outcome", outcome)
        .withColumn("name", F.when(decoded, F.col("_d.name")))
        .withColumn("amount", F.when(decoded, F.coalesce(cents(F.col("_a")), _too_large(log))))
        .withColumn("amount_f32", F.when(decoded, float32(F.col("_a"))))
        .withColumn("time_text", F.when(decoded & _is_text(F.col(value), F.col("_d.time")), F.col("_d.time")))
        .withColumn("instant", F.when(decoded, F.col("_t")))
        .drop("_d", "_k", "_t", "_a")
    )


def _is_text(value: Column, time: Column) -> Column:
    """False where ``time`` was a JSON number, truth value, array or object."""
    other = time.rlike(r"^(?:[-+0-9.eE]+|true|false|[\[{].*)\z")
    return ~other | value.rlike(r'"time"\s*:\s*"')


def _too_large(log: DataFrame) -> Column:
    """Stops the job at an amount that no total could hold."""
    place = F.col("seq").cast("string") if "seq" in log.columns else F.lit("unknown")
    return F.raise_error(F.concat(F.lit("amount too large at seq "), place)).cast("decimal(28,2)")


def cents(amount: Column) -> Column:
    """The amount, given as text, rounded half away from zero to 2 decimals; missing is 0."""
    return F.coalesce(amount, F.lit("0")).try_cast("decimal(28,2)")


def float32(amount: Column) -> Column:
    """The amount, given as text, as the nearest 32-bit float; missing is 0."""
    return F.coalesce(amount, F.lit("0")).try_cast("float")
