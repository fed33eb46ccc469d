"""Wire forms of published records: UTF-8 keys, JSON values, binary counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.times import iso_utc_text


def utf8(text: Column) -> Column:
    """The UTF-8 bytes of a string."""
    return F.encode(text, "UTF-8")


def big_endian_long(n: Column) -> Column:
    """A 64-bit integer as 8 big-endian two's-complement bytes (3 is 0x0000000000000003).

    ``hex`` of a bigint already prints the two's-complement form of negative
    numbers in 16 digits, so only positive numbers need padding.
    """
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def balance_json(count: Column, amount: Column, instant: Column, pretty: bool = False) -> Column:
    """A balance as a JSON object with ``count``, ``amount`` and ``time`` (UTC text).

    ``pretty`` indents the object over several lines; consumers compare parsed
    values, so whitespace and number spelling carry no meaning.
    """
    body = F.to_json(
        F.struct(
            count.cast("bigint").alias("count"),
            amount.alias("amount"),
            iso_utc_text(instant).alias("time"),
        ),
        {"pretty": "true"} if pretty else {},
    )
    return body
