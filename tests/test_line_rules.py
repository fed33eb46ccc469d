"""Line splitting rules against a plain Python statement of them, on generated lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions import lines

ALPHABET = st.sampled_from(["red", "blue", "green", "Red", "r", "e", "d", ",", ",", " ", "\r", '"', "é", "a"])
LINE = st.one_of(st.none(), st.lists(ALPHABET, max_size=8).map("".join))


def expected(value):
    """Split at every comma, drop trailing empty fields, then classify."""
    if value is None:
        return ("null_value", None, None)
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return ("missing_colour", None, None)
    if fields[1] not in lines.ALLOWED_COLOURS:
        return ("filtered", None, None)
    return ("accepted", fields[0], fields[1])


@settings(max_examples=15, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40))
def test_outcomes_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    outcome = lines.line_outcome("value")
    got = df.select(
        outcome.alias("o"),
        F.when(outcome == "accepted", lines.first_field("value")).alias("u"),
        F.when(outcome == "accepted", lines.second_field("value")).alias("c"),
    ).collect()
    assert [tuple(r) for r in got] == [expected(v) for v in values]
