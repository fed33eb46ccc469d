"""Batch jobs over a folder of log tables, one function per report.

Each function takes a Spark session and the folder holding the tables
(``transaction_log``, ``preference_log``, ``choice_updates``,
``balance_store_log``, ``consumer_commits``) and returns a DataFrame. Jobs
that publish tables write them below a new run folder under
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.payloads import parsed_transactions
from keyflow.operators import controls, ledger, logstats, preferences, store, tables, texts
from keyflow.operators.running import chunk_width
from keyflow.sources.logs import (
    committed_position,
    current_commits,
    distinct_records,
    read_commits,
    read_log,
    scan_from_commit,
    table_path,
)

# Parameters of the reports below.
PREFERENCE_APP = "colours_v1"
BALANCE_APP = "balances_v4"
AS_OF_CUT = "2026-03-15T00:00:00Z"
TIME_FLOOR = "2026-03-20T00:00:00Z"


def transactions(spark: SparkSession, base: str) -> DataFrame:
    """The transaction log, as stored."""
    return read_log(spark, table_path(base, "transaction_log"))


def preference_log(spark: SparkSession, base: str) -> DataFrame:
    """The preference log, as stored."""
    return read_log(spark, table_path(base, "preference_log"))


def choice_updates(spark: SparkSession, base: str) -> DataFrame:
    """The compacted choice topic, as stored."""
    return read_log(spark, table_path(base, "choice_updates"))


def _accepted_transactions(spark: SparkSession, base: str, columns=ledger.BALANCE_COLUMNS) -> DataFrame:
    return ledger.accepted(ledger.parsed_records(transactions(spark, base), columns))


# Logs and positions


def log_scan(spark: SparkSession, base: str) -> DataFrame:
    """The preference log past the colour application's committed position."""
    commits = read_commits(spark, table_path(base, "consumer_commits"))
    return scan_from_commit(preference_log(spark, base), commits, PREFERENCE_APP, "preference_log").select(
        "seq", "key", "value", "ts"
    )


def replay_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The transaction log with replayed copies collapsed to one row per seq."""
    return distinct_records(transactions(spark, base))


def latest_commit(spark: SparkSession, base: str) -> DataFrame:
    """The current committed position of every application on every log."""
    return current_commits(read_commits(spark, table_path(base, "consumer_commits")))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Records each application has yet to process on each log, and since when."""
    commits = latest_commit(spark, base)
    logs = {name: read_log(spark, table_path(base, name)) for name in ("transaction_log", "preference_log", "choice_updates")}
    return logstats.consumer_lag(commits, logs)


def key_skew_report(spark: SparkSession, base: str) -> DataFrame:
    """Account keys holding at least 1% of the transaction log's records."""
    return logstats.key_skew_report(distinct_records(transactions(spark, base).select("seq", "key")))


def duplicate_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Producer retries: the same key and payload under several positions."""
    return logstats.duplicate_payloads(distinct_records(transactions(spark, base).select("seq", "key", "value")))


# Transactions


def json_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Decoded transaction payloads: name, amount rounded to cents, time text as written."""
    cols = ("key", "name", "amount", "time_text")
    return ledger.json_ingest(ledger.parsed_records(transactions(spark, base), cols))


def json_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Transaction records set aside, with the raw payload and the first reason that applies."""
    return ledger.rejects(ledger.parsed_records(transactions(spark, base), ("key",), keep_value=True))


def transaction_audit(spark: SparkSession, base: str) -> DataFrame:
    """Records per outcome: accepted and each reject reason, zeros included."""
    return ledger.audit(ledger.parsed_records(transactions(spark, base), ()))


def normalize_times(spark: SparkSession, base: str) -> DataFrame:
    """Decoded time texts with the UTC instant they denote, null where the form is not accepted."""
    return ledger.normalize_times(ledger.parsed_records(transactions(spark, base), ("time_text", "instant")))


def account_balances(spark: SparkSession, base: str) -> DataFrame:
    """Count, exact amount total and latest instant per account."""
    return ledger.balances(_accepted_transactions(spark, base))


def balance_time_floor(spark: SparkSession, base: str) -> DataFrame:
    """Balances whose time never falls below a fixed floor."""
    return ledger.with_time_floor(account_balances(spark, base), TIME_FLOOR)


def balances_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Balances from the records the broker had stored by the cut."""
    log = transactions(spark, base).filter(F.col("ts") <= F.lit(AS_OF_CUT).cast("timestamp"))
    return ledger.balances(ledger.accepted(ledger.parsed_records(log, ledger.BALANCE_COLUMNS)))


def balance_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Each account's balance after every accepted transaction."""
    log = transactions(spark, base)
    return ledger.balance_changelog(ledger.accepted(ledger.parsed_records(log, ledger.BALANCE_COLUMNS)), chunk_width(log))


def keyed_fold(spark: SparkSession, base: str) -> DataFrame:
    """Balances folded in log order with 32-bit float arithmetic."""
    return ledger.keyed_fold_float(_accepted_transactions(spark, base, ("key", "amount_f32", "instant")))


def late_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Accepted transactions older than a time already seen for the account."""
    log = transactions(spark, base)
    return ledger.late_transactions(ledger.accepted(ledger.parsed_records(log, ledger.BALANCE_COLUMNS)), chunk_width(log))


def overdraft_events(spark: SparkSession, base: str) -> DataFrame:
    """Transactions that take a balance from zero or more to below zero."""
    log = transactions(spark, base)
    return ledger.overdraft_events(ledger.accepted(ledger.parsed_records(log, ledger.BALANCE_COLUMNS)), chunk_width(log))


def top_accounts_by_activity(spark: SparkSession, base: str) -> DataFrame:
    """The ten accounts with the most accepted transactions, with their balances."""
    return ledger.top_accounts(account_balances(spark, base), 10)


def account_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per account and UTC day of the transaction time: count, net amount and debits."""
    return ledger.account_daily_activity(_accepted_transactions(spark, base))


def account_statements(spark: SparkSession, base: str) -> DataFrame:
    """Weekly statements per account: opening balance, money in, money out, closing balance."""
    return ledger.account_statements(_accepted_transactions(spark, base))


def statement_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Weekly statements made wrong by transactions that arrived after they were issued."""
    return controls.statement_corrections(_accepted_transactions(spark, base, (*ledger.BALANCE_COLUMNS, "ts")))


def unusual_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions far larger than what their account moved before."""
    return controls.unusual_transactions(_accepted_transactions(spark, base), chunk_width(transactions(spark, base)))


def host_quality(spark: SparkSession, base: str) -> DataFrame:
    """How often the texts of each web host fail the quality rules."""
    return texts.host_quality(spark.read.parquet(table_path(base, "site_texts")))


def store_drift(spark: SparkSession, base: str) -> DataFrame:
    """Each account's saved balance at the committed position against the log up to there."""
    position = committed_position(read_commits(spark, table_path(base, "consumer_commits")), BALANCE_APP, "transaction_log")
    covered = F.col("seq") <= F.lit(position).cast("long")  # nothing is covered before the first commit
    saved = spark.read.parquet(table_path(base, "task_state_log")).filter(covered)
    log = ledger.parsed_records(transactions(spark, base).filter(covered), ledger.BALANCE_COLUMNS)
    return store.drift(store.saved_by_task(saved), ledger.balances(ledger.accepted(log)))


def account_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose accepted transactions carry two or more holder names."""
    return ledger.account_name_variants(_accepted_transactions(spark, base, ("key", "name")))


def arrival_delay_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of arrival: accepted records, those over an hour late, and the largest delay."""
    return logstats.arrival_delay_stats(_accepted_transactions(spark, base, ("key", "ts", "instant")))


def approx_distinct_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of accounts with an accepted transaction."""
    return logstats.approx_distinct_accounts(ledger.accepted(parsed_transactions(transactions(spark, base))))


def approx_amount_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of accepted amounts."""
    return logstats.approx_amount_percentiles(_accepted_transactions(spark, base, ("amount",)))


def approx_heavy_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts holding about 1% or more of accepted transactions, with their counts."""
    return logstats.heavy_accounts(_accepted_transactions(spark, base, ("key",)))


# Preferences


def allowlist_filter(spark: SparkSession, base: str) -> DataFrame:
    """Preference records whose second field is exactly an allowed colour."""
    return preferences.allowlist_filter(preference_log(spark, base))


def project_key_value(spark: SparkSession, base: str) -> DataFrame:
    """Accepted preference lines as records keyed by user, valued by colour."""
    return preferences.project_key_value(preference_log(spark, base))


def rekey(spark: SparkSession, base: str) -> DataFrame:
    """Accepted preference lines keyed by their lower-cased user."""
    return preferences.rekey(preference_log(spark, base))


def preference_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Preference lines that cannot be split into user and colour, with the reason."""
    return preferences.preference_rejects(preference_log(spark, base))


def preference_line_audit(spark: SparkSession, base: str) -> DataFrame:
    """Preference records per outcome, zeros included."""
    return preferences.line_audit(preference_log(spark, base))


def current_counts(spark: SparkSession, base: str) -> DataFrame:
    """Users per colour by their latest allowed choice, emptied colours at 0."""
    return preferences.colour_counts(preferences.accepted_choices(preference_log(spark, base), dedup=False))


def counts_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Users per colour from the records the broker had stored by the cut."""
    log = preference_log(spark, base).filter(F.col("ts") <= F.lit(AS_OF_CUT).cast("timestamp"))
    return preferences.colour_counts(preferences.accepted_choices(log, dedup=False))


def normalized_user_counts(spark: SparkSession, base: str) -> DataFrame:
    """Users per colour where users differing only in letter case are one user."""
    choices = preferences.accepted_choices(preference_log(spark, base), dedup=False)
    return preferences.colour_counts(choices, F.lower(F.col("user")))


def current_choice_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Each user's current colour and the position of the line that set it."""
    return preferences.current_choice(preferences.accepted_choices(preference_log(spark, base), dedup=False))


def choice_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted choice as a retraction of the old colour and an entry to the new."""
    log = preference_log(spark, base)
    return preferences.choice_deltas(preferences.accepted_choices(log), chunk_width(log))


def count_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Each colour's user count after every retraction and entry."""
    log = preference_log(spark, base)
    width = chunk_width(log)
    return preferences.count_changelog(preferences.choice_deltas(preferences.accepted_choices(log), width), width)


def colour_switch_matrix(spark: SparkSession, base: str) -> DataFrame:
    """How often users move from one colour to another; first choices come from null."""
    log = preference_log(spark, base)
    return preferences.colour_switch_matrix(preferences.accepted_choices(log), chunk_width(log))


def user_churn(spark: SparkSession, base: str) -> DataFrame:
    """Per user: accepted choices, changes of colour, and the current colour."""
    log = preference_log(spark, base)
    return preferences.user_churn(preferences.accepted_choices(log), chunk_width(log))


def choice_history(spark: SparkSession, base: str) -> DataFrame:
    """Who preferred which colour from when to when."""
    log = preference_log(spark, base)
    return preferences.choice_history(preferences.accepted_choices(log, times=True), chunk_width(log))


def choice_flapping_users(spark: SparkSession, base: str) -> DataFrame:
    """Users whose colour changed more than three times within 24 hours of broker time."""
    log = preference_log(spark, base)
    return preferences.flapping_users(preferences.accepted_choices(log, times=True), chunk_width(log))


def colour_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per colour: distinct users who ever chose it, and the lines choosing it."""
    return preferences.colour_reach(preferences.accepted_choices(preference_log(spark, base)))


def approx_colour_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per colour: estimated distinct users who ever chose it."""
    return preferences.approx_colour_reach(preferences.accepted_choices(preference_log(spark, base), dedup=False))


def case_variant_users(spark: SparkSession, base: str) -> DataFrame:
    """Users written in several spellings that differ only in case or Unicode composition."""
    return preferences.case_variant_users(preferences.accepted_choices(preference_log(spark, base)))


# Compacted choice topic


def latest_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The compacted choice topic as a table: live keys with their newest value."""
    return tables.latest_by_key(choice_updates(spark, base))


def regroup_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Each choice update as a leave of the old value and an entry to the new."""
    log = choice_updates(spark, base)
    return tables.regroup_deltas(log, chunk_width(log))


def choice_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Keys now holding each value of the choice topic, zeros included."""
    return tables.value_counts(choice_updates(spark, base))
