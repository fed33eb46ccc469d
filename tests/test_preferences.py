"""Preference lines: splitting, filtering, current choices and their counts.

The lines below are made up for the test; they cover each rule once.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.operators import preferences as P

LINES = [
    (0, None, "ana,red"),
    (1, None, "bo,blue"),
    (2, None, "ana,green"),
    (3, None, "cy,yellow"),
    (4, None, "Ana,green"),
    (5, None, "bo,blue"),
    (6, "junk", "bo,green,extra"),
    (7, None, "ana,purple"),
    (8, None, "di,Red"),
    (9, None, "di, red"),
    (10, "", ",blue"),
    (11, None, "ed,,red"),
    (12, None, "fay"),
    (13, None, "fay,"),
    (14, None, ""),
    (15, None, None),
    (16, None, ",,"),
    (17, None, "gu,red\r"),
    (5, None, "bo,blue"),  # a replayed copy of seq 5
]


def _dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_outcomes_and_rejects(make_log):
    log = make_log(LINES)
    audit = _dict(P.line_audit(log), "outcome", "records")
    assert audit == {"null_value": 1, "missing_colour": 4, "filtered": 6, "accepted": 7}
    rejects = {r["seq"]: r["reason"] for r in P.preference_rejects(log).collect()}
    assert rejects == {12: "missing_colour", 13: "missing_colour", 14: "missing_colour", 15: "null_value", 16: "missing_colour"}


def test_current_counts_keep_emptied_colours(make_log):
    log = make_log(LINES)
    counts = _dict(P.colour_counts(P.accepted_choices(log, dedup=False)), "colour", "count")
    assert counts == {"blue": 1, "green": 3, "red": 0}
    lowered = P.colour_counts(P.accepted_choices(log, dedup=False), F.lower(F.col("user")))
    assert _dict(lowered, "colour", "count") == {"blue": 1, "green": 2, "red": 0}


def test_project_and_rekey(make_log):
    log = make_log(LINES)
    kv = {r["seq"]: (r["key"], r["value"]) for r in P.project_key_value(log).collect()}
    assert kv[6] == ("bo", "green") and kv[10] == ("", "blue") and kv[4] == ("Ana", "green")
    rk = {r["seq"]: (r["key"], r["value"]) for r in P.rekey(log).collect()}
    assert rk[4] == ("ana", "Ana,green") and rk[6] == ("bo", "bo,green,extra")


def test_changelog_retracts_before_entering(make_log):
    log = make_log(LINES)
    choices = P.accepted_choices(log)
    for width in (1, 3, 1000):
        rows = P.count_changelog(P.choice_deltas(choices, width), width).orderBy("seq", "delta").collect()
        got = [(r["seq"], r["delta"], r["colour"], r["count"]) for r in rows]
        assert got == [
            (0, 1, "red", 1),
            (1, 1, "blue", 1),
            (2, -1, "red", 0),
            (2, 1, "green", 1),
            (4, 1, "green", 2),
            (5, -1, "blue", 0),
            (5, 1, "blue", 1),
            (6, -1, "blue", 0),
            (6, 1, "green", 3),
            (10, 1, "blue", 1),
        ]


def test_switches_and_churn(make_log):
    log = make_log(LINES)
    choices = P.accepted_choices(log)
    m = {(r["from_colour"], r["to_colour"]): r["switches"] for r in P.colour_switch_matrix(choices, 2).collect()}
    assert m == {(None, "red"): 1, (None, "blue"): 2, ("red", "green"): 1, (None, "green"): 1, ("blue", "blue"): 1, ("blue", "green"): 1}
    churn = {r["user"]: (r["choices"], r["changes"], r["colour"]) for r in P.user_churn(choices, 2).collect()}
    assert churn["bo"] == (3, 1, "green") and churn["ana"] == (2, 1, "green")


def test_case_variants_fold_case_and_composition(make_log):
    # Made-up users: one name composed, decomposed and upper-cased.
    composed, decomposed, upper = "Jos\u00e9", "Jose\u0301", "JOS\u00c9"
    log = make_log([(0, None, f"{composed},red"), (1, None, f"{decomposed},blue"), (2, None, f"{upper},red"), (3, None, "kim,red")])
    rows = P.case_variant_users(P.accepted_choices(log)).collect()
    assert [(r["user_norm"], r["spellings"], r["lines"]) for r in rows] == [("jos\u00e9", 3, 3)]


def test_colour_reach(make_log):
    log = make_log(LINES)
    reach = {r["colour"]: (r["users"], r["lines"]) for r in P.colour_reach(P.accepted_choices(log)).collect()}
    assert reach == {"red": (1, 1), "blue": (2, 3), "green": (3, 3)}


def test_fail_mode_stops_at_an_unsplittable_line(make_log):
    import pytest

    log = make_log([(0, None, "ana,red"), (1, None, "fay,")])
    with pytest.raises(Exception, match="missing_colour at seq 1"):
        P.colour_counts(P.accepted_choices(log, on_error="fail")).collect()
