"""Payload validation against a plain Python statement of the rules, on generated payloads.

Every payload here is generated for the test.
"""

from __future__ import annotations

import datetime
import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from keyflow.functions.payloads import parsed_transactions
from keyflow.sources.logs import LOG_SCHEMA

UTC = datetime.timezone.utc


@st.composite
def times(draw):
    """(text, instant or None) for valid and broken time texts."""
    day = draw(st.datetimes(min_value=datetime.datetime(2020, 1, 1), max_value=datetime.datetime(2030, 1, 1)))
    offset = draw(st.sampled_from([0, 0, 330, -360, 60]))
    digits = draw(st.sampled_from([None, 0, 1, 3, 6, 9]))
    local = day.replace(microsecond=day.microsecond - day.microsecond % 1000 if digits is None else day.microsecond)
    text = local.strftime("%Y-%m-%dT%H:%M")
    if digits is not None:
        text += local.strftime(":%S")
        if digits:
            text += f"{local.microsecond:06d}{'000'}"[:digits].join([".", ""])
    zone = "Z" if offset == 0 and draw(st.booleans()) else f"{'+' if offset >= 0 else '-'}{abs(offset) // 60:02d}:{abs(offset) % 60:02d}"
    text += zone + draw(st.sampled_from(["", "", "[Europe/Paris]"]))
    secs = local.second if digits is not None else 0
    micro = int(f"{local.microsecond:06d}"[: min(digits or 0, 3)].ljust(3, "0")) * 1000 if digits else 0
    instant = local.replace(second=secs, microsecond=micro) - datetime.timedelta(minutes=offset)
    broken = draw(st.sampled_from([None, None, None, "2024-01-01", "yesterday", "2024-01-01T10:00:00", "2024-13-01T00:00Z", 5]))
    return (text, instant) if broken is None else (broken, None)


AMOUNTS = st.one_of(
    st.integers(-10**9, 10**9),
    st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(float),
    st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False).map(str),
    st.sampled_from([None, "abc", True]),
)


@st.composite
def payloads(draw):
    obj = {}
    if draw(st.booleans()):
        obj["name"] = draw(st.text(max_size=5))
    missing_amount = draw(st.booleans())
    if not missing_amount:
        obj["amount"] = draw(AMOUNTS)
    time_text, instant = draw(times())
    if draw(st.integers(0, 9)):
        obj["time"] = time_text
    else:
        instant = None
    if draw(st.integers(0, 9)) == 0:
        obj["memo"] = "x"
    text = json.dumps(obj, indent=draw(st.sampled_from([None, 2])))
    damage = draw(st.sampled_from(["none"] * 6 + ["truncate", "comma", "array", "twice", "quotes", "empty", "null"]))
    return obj, instant, damage, {
        "none": text,
        "truncate": text[: max(0, len(text) - 2)],
        "comma": text[:-1] + ",}" if obj else "{,}",
        "array": f"[{text}]",
        "twice": text + text,
        "quotes": text.replace('"', "'") if obj else "{'a':1}",
        "empty": "",
        "null": None,
    }[damage]


def expected(key, obj, instant, damage):
    if damage == "null":
        return ("null_value", None, None)
    if damage in ("truncate", "comma", "array", "quotes", "empty"):
        return ("malformed_json", None, None)
    amount = obj.get("amount")
    if isinstance(amount, bool) or amount == "abc":
        return ("malformed_json", None, None)
    if set(obj) - {"name", "amount", "time"}:
        return ("unknown_field", None, None)
    if key is None:
        return ("null_key", None, None)
    if instant is None:
        return ("bad_time", None, None)
    cents = Decimal(str(amount if amount is not None else 0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return ("accepted", cents, instant.replace(tzinfo=None))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), payloads()), min_size=1, max_size=30))
def test_outcomes_follow_the_rules(spark, cases):
    now = datetime.datetime(2026, 3, 1)
    rows = [(i, key, value, now) for i, (key, (_, _, _, value)) in enumerate(cases)]
    parsed = parsed_transactions(spark.createDataFrame(rows, LOG_SCHEMA)).orderBy("seq").collect()
    got = [(r["outcome"], r["amount"] if r["outcome"] == "accepted" else None, r["instant"] if r["outcome"] == "accepted" else None) for r in parsed]
    want = [expected(key, obj, instant, damage) for key, (obj, instant, damage, _) in cases]
    assert got == want
