"""Sketch-based reports against exact answers computed from the same tables."""

from __future__ import annotations

import bisect

import duckdb
import pytest

from keyflow.plans import batch
from keyflow.plans import duckdb_sql as sql


@pytest.fixture(scope="module")
def tables(data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("transaction_log", "preference_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_colour_reach_estimates_within_five_percent(spark, tables):
    folder, con = tables
    exact = {c: u for c, u, _ in con.execute(sql.COLOUR_REACH_SQL).fetchall()}
    est = {r["colour"]: r["users"] for r in batch.approx_colour_reach(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_distinct_accounts_within_two_percent(spark, tables):
    folder, con = tables
    exact = len(con.execute(sql.ACCOUNT_BALANCES_SQL).fetchall())
    est = batch.approx_distinct_accounts(spark, folder).first()["accounts"]
    assert abs(est - exact) <= 0.02 * exact


def test_percentiles_sit_within_one_percent_of_rank(spark, tables):
    folder, con = tables
    amounts = sorted(r[0] for r in con.execute(f"WITH {sql._TRANSACTIONS} SELECT amount FROM acc").fetchall())
    n = len(amounts)
    for row in batch.approx_amount_percentiles(spark, folder).collect():
        lo, hi = bisect.bisect_left(amounts, row["amount"]) + 1, bisect.bisect_right(amounts, row["amount"])
        assert lo <= hi, "the estimate must be one of the amounts"
        target = row["p"] * n
        assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n or lo <= target <= hi


def test_heavy_accounts_bounds(spark, tables):
    folder, con = tables
    counts = dict(con.execute(f"WITH {sql._TRANSACTIONS} SELECT key, count(*) FROM acc GROUP BY key").fetchall())
    n = sum(counts.values())
    got = {r["key"]: r["records"] for r in batch.approx_heavy_accounts(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[k] >= 0.005 * n and abs(got[k] - counts[k]) <= 0.005 * n for k in got)
