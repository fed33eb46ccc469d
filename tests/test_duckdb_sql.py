"""Every batch report against its DuckDB restatement, on real and odd tables."""

from __future__ import annotations

import datetime
import decimal
from functools import partial

import duckdb
import pytest

from keyflow.plans import batch, jobs
from keyflow.plans import duckdb_sql as sql

TABLES = ("transaction_log", "preference_log", "choice_updates", "balance_store_log", "consumer_commits", "task_state_log", "site_texts")

CASES = {
    "account_balances": (batch.account_balances, sql.ACCOUNT_BALANCES_SQL),
    "account_statements": (batch.account_statements, sql.ACCOUNT_STATEMENTS_SQL),
    "statement_corrections": (batch.statement_corrections, sql.STATEMENT_CORRECTIONS_SQL),
    "unusual_transactions": (batch.unusual_transactions, sql.UNUSUAL_TRANSACTIONS_SQL),
    "forget_deleted_users": (jobs.forget_deleted_users, sql.FORGET_DELETED_USERS_SQL),
    "host_quality": (batch.host_quality, sql.HOST_QUALITY_SQL),
    "store_drift": (batch.store_drift, sql.STORE_DRIFT_SQL),
    "choice_history": (batch.choice_history, sql.CHOICE_HISTORY_SQL),
    "choice_flapping_users": (batch.choice_flapping_users, sql.CHOICE_FLAPPING_USERS_SQL),
    "json_ingest": (batch.json_ingest, sql.JSON_INGEST_SQL),
    "json_rejects": (batch.json_rejects, sql.JSON_REJECTS_SQL),
    "transaction_audit": (batch.transaction_audit, sql.TRANSACTION_AUDIT_SQL),
    "normalize_times": (batch.normalize_times, sql.NORMALIZE_TIMES_SQL),
    "balance_changelog": (batch.balance_changelog, sql.BALANCE_CHANGELOG_SQL),
    "late_transactions": (batch.late_transactions, sql.LATE_TRANSACTIONS_SQL),
    "overdraft_events": (batch.overdraft_events, sql.OVERDRAFT_EVENTS_SQL),
    "top_accounts_by_activity": (batch.top_accounts_by_activity, sql.TOP_ACCOUNTS_BY_ACTIVITY_SQL),
    "account_daily_activity": (batch.account_daily_activity, sql.ACCOUNT_DAILY_ACTIVITY_SQL),
    "account_name_variants": (batch.account_name_variants, sql.ACCOUNT_NAME_VARIANTS_SQL),
    "arrival_delay_stats": (batch.arrival_delay_stats, sql.ARRIVAL_DELAY_STATS_SQL),
    "balances_as_of": (batch.balances_as_of, sql.BALANCES_AS_OF_SQL),
    "balance_time_floor": (batch.balance_time_floor, sql.BALANCE_TIME_FLOOR_SQL),
    "key_skew_report": (batch.key_skew_report, sql.KEY_SKEW_REPORT_SQL),
    "duplicate_payloads": (batch.duplicate_payloads, sql.DUPLICATE_PAYLOADS_SQL),
    "replay_dedup": (batch.replay_dedup, sql.REPLAY_DEDUP_SQL),
    "keyed_fold": (batch.keyed_fold, sql.KEYED_FOLD_SQL),
    "allowlist_filter": (batch.allowlist_filter, sql.ALLOWLIST_FILTER_SQL),
    "project_key_value": (batch.project_key_value, sql.PROJECT_KEY_VALUE_SQL),
    "rekey": (batch.rekey, sql.REKEY_SQL),
    "preference_rejects": (batch.preference_rejects, sql.PREFERENCE_REJECTS_SQL),
    "preference_line_audit": (batch.preference_line_audit, sql.PREFERENCE_LINE_AUDIT_SQL),
    "current_counts": (batch.current_counts, sql.PREFERENCE_COUNTS_SQL),
    "counts_as_of": (batch.counts_as_of, sql.COUNTS_AS_OF_SQL),
    "normalized_user_counts": (batch.normalized_user_counts, sql.NORMALIZED_USER_COUNTS_SQL),
    "current_choice_by_user": (batch.current_choice_by_user, sql.CURRENT_CHOICE_BY_USER_SQL),
    "choice_deltas": (batch.choice_deltas, sql.CHOICE_DELTAS_SQL),
    "count_changelog": (batch.count_changelog, sql.COUNT_CHANGELOG_SQL),
    "colour_switch_matrix": (batch.colour_switch_matrix, sql.COLOUR_SWITCH_MATRIX_SQL),
    "user_churn": (batch.user_churn, sql.USER_CHURN_SQL),
    "colour_reach": (batch.colour_reach, sql.COLOUR_REACH_SQL),
    "case_variant_users": (batch.case_variant_users, sql.CASE_VARIANT_USERS_SQL),
    "log_scan": (batch.log_scan, sql.LOG_SCAN_SQL),
    "latest_by_key": (batch.latest_by_key, sql.LATEST_BY_KEY_SQL),
    "regroup_deltas": (batch.regroup_deltas, sql.REGROUP_DELTAS_SQL),
    "choice_topic_counts": (batch.choice_topic_counts, sql.CHOICE_TOPIC_COUNTS_SQL),
    "latest_commit": (batch.latest_commit, sql.LATEST_COMMIT_SQL),
    "consumer_lag": (batch.consumer_lag, sql.CONSUMER_LAG_SQL),
    "balance_store_restore": (jobs.balance_store_restore, sql.BALANCE_STORE_RESTORE_SQL),
    "balance_resume_from_store": (jobs.balance_resume_from_store, sql.BALANCE_RESUME_FROM_STORE_SQL),
    "compact_choice_topic": (jobs.compact_choice_topic, sql.COMPACT_CHOICE_TOPIC_SQL),
    "json_export": (jobs.json_export, sql.JSON_EXPORT_SQL),
    "balance_changelog_export": (jobs.balance_changelog_export, sql.BALANCE_CHANGELOG_EXPORT_SQL),
    "count_wire_export": (jobs.count_wire_export, sql.COUNT_WIRE_EXPORT_SQL),
    "balance_job": (jobs.balance_job, sql.ACCOUNT_BALANCES_SQL),
    "preference_count_job": (jobs.preference_count_job, sql.PREFERENCE_COUNTS_SQL),
    "keyed_choice_counts": (partial(jobs.keyed_choice_counts, buckets=8), sql.PREFERENCE_COUNTS_SQL),
    "log_sink": (jobs.log_sink, sql.PROJECT_KEY_VALUE_SQL),
    "snapshot_sink": (jobs.snapshot_sink, sql.BALANCE_SNAPSHOT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, tables, name):
    folder, con = tables
    fn, query = CASES[name]
    assert _rows(fn(spark, folder).collect()) == _rows(con.execute(query).fetchall())
