"""The batch reports restated as DuckDB SQL, as an independent check.

Each constant computes one report straight from the raw tables, registered
as views under their own names (``transaction_log``, ``preference_log``,
``choice_updates``, ``balance_store_log``, ``consumer_commits``) in a
session whose time zone is UTC. The SQL shares no code with the Spark
operators: payloads are validated with DuckDB's own JSON functions and a
search for the first complete object, times with its own timestamp cast.
Tests run both and compare the rows.
"""

from __future__ import annotations

# Accepted time text; group 1 is the part before an optional [zone] suffix.
_TIME_RE = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:\d{2}))(?:\[[^\[\]]+\])?$"

# One row per seq of the transaction log, with outcome and decoded fields.
_TRANSACTIONS = rf"""
rec AS (
  SELECT DISTINCT ON (seq) seq, key, value, ts FROM transaction_log ORDER BY seq
),
cand AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN NULL
      WHEN json_valid(value) AND ltrim(value) LIKE '{{%' THEN value
      ELSE list_filter(
        list_transform(
          list_filter(range(1, length(value) + 1), lambda i: substr(value, i, 1) = '}}'),
          lambda i: substr(value, 1, i)),
        lambda s: ltrim(s) LIKE '{{%' AND json_valid(s))[1]
    END AS obj0
  FROM rec
),
obj AS (
  SELECT *,
    CASE WHEN obj0 IS NOT NULL AND NOT regexp_matches(obj0, ',\s*[\]}}]') THEN obj0::JSON END AS obj
  FROM cand
),
fields AS (
  SELECT seq, key, value, ts, obj0, obj,
    json_keys(obj) AS keys,
    json_type(obj, '$.amount') AS amount_type,
    json_extract_string(obj, '$.amount') AS amount_text,
    json_type(obj, '$.time') AS time_type,
    json_extract_string(obj, '$.time') AS time_text,
    json_extract_string(obj, '$.name') AS name
  FROM obj
),
typed AS (
  SELECT *,
    CASE
      WHEN amount_type IS NULL OR amount_type = 'NULL' THEN 0::DECIMAL(38,18)
      WHEN amount_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(amount_text AS DECIMAL(38,18))
    END AS amount_exact,
    CASE WHEN time_type = 'VARCHAR' AND regexp_matches(time_text, '{_TIME_RE}')
      THEN date_trunc('millisecond', TRY_CAST(regexp_extract(time_text, '{_TIME_RE}', 1) AS TIMESTAMPTZ))
    END AS instant_tz
  FROM fields
),
parsed AS (
  SELECT seq, key, value, ts, name, time_text,
    -- JSON numbers are read as doubles, so the digits come from the text.
    CASE WHEN amount_type = 'VARCHAR' THEN TRY_CAST(amount_text AS DECIMAL(28,2))
      WHEN amount_exact IS NOT NULL THEN coalesce(
        TRY_CAST(nullif(regexp_extract(obj0, '"amount"\s*:\s*([-+0-9.eE]+)', 1), '') AS DECIMAL(28,2)), 0)
    END AS amount,
    timezone('UTC', instant_tz) AS instant,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN obj IS NULL OR amount_exact IS NULL THEN 'malformed_json'
      WHEN len(list_filter(keys, lambda k: k NOT IN ('name', 'amount', 'time'))) > 0 THEN 'unknown_field'
      WHEN key IS NULL THEN 'null_key'
      WHEN instant_tz IS NULL THEN 'bad_time'
      ELSE 'accepted'
    END AS outcome
  FROM typed
),
acc AS (SELECT * FROM parsed WHERE outcome = 'accepted')
"""

# One row per seq of the preference log, split into user and colour.
_LINES = r"""
lines AS (
  SELECT seq, key, value, ts,
    string_split(value, ',')[1] AS usr,
    string_split(value, ',')[2] AS colour,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN NOT regexp_matches(value, '(?s)^[^,]*,.*[^,]') THEN 'missing_colour'
      WHEN string_split(value, ',')[2] NOT IN ('red', 'blue', 'green') THEN 'filtered'
      ELSE 'accepted'
    END AS outcome
  FROM (SELECT DISTINCT ON (seq) seq, key, value, ts FROM preference_log ORDER BY seq)
),
ch AS (SELECT seq, usr, colour FROM lines WHERE outcome = 'accepted')
"""

_BALANCES = """
SELECT key, count(*)::BIGINT AS count, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, max(instant) AS time
FROM acc GROUP BY key
"""

ACCOUNT_BALANCES_SQL = f"WITH {_TRANSACTIONS} {_BALANCES}"

JSON_INGEST_SQL = f"""WITH {_TRANSACTIONS}
SELECT seq, key, name, amount, time_text AS time FROM parsed
WHERE outcome IN ('null_key', 'bad_time', 'accepted')
"""

JSON_REJECTS_SQL = f"""WITH {_TRANSACTIONS}
SELECT seq, key, value, outcome AS reason FROM parsed WHERE outcome <> 'accepted'
"""

TRANSACTION_AUDIT_SQL = f"""WITH {_TRANSACTIONS}
SELECT o.outcome, count(p.seq)::BIGINT AS records
FROM (VALUES ('accepted'), ('null_value'), ('malformed_json'), ('unknown_field'), ('null_key'), ('bad_time')) o(outcome)
LEFT JOIN parsed p USING (outcome) GROUP BY o.outcome
"""

NORMALIZE_TIMES_SQL = f"""WITH {_TRANSACTIONS}
SELECT seq, time_text, instant AS time FROM parsed
WHERE outcome IN ('null_key', 'bad_time', 'accepted') AND time_text IS NOT NULL
"""

BALANCE_CHANGELOG_SQL = f"""WITH {_TRANSACTIONS}
SELECT seq, key,
  count(*) OVER w::BIGINT AS count,
  CAST(sum(amount) OVER w AS DECIMAL(28,2)) AS amount,
  max(instant) OVER w AS time
FROM acc WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATE_TRANSACTIONS_SQL = f"""WITH {_TRANSACTIONS},
r AS (SELECT seq, key, instant,
  max(instant) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM acc)
SELECT seq, key, instant AS time, latest_before FROM r WHERE instant < latest_before
"""

OVERDRAFT_EVENTS_SQL = f"""WITH {_TRANSACTIONS},
r AS (SELECT seq, key, amount,
  sum(amount) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
  FROM acc)
SELECT seq, key, CAST(after - amount AS DECIMAL(28,2)) AS amount_before, CAST(after AS DECIMAL(28,2)) AS amount_after
FROM r WHERE after - amount >= 0 AND after < 0
"""

TOP_ACCOUNTS_BY_ACTIVITY_SQL = f"""WITH {_TRANSACTIONS}, b AS ({_BALANCES})
SELECT CAST(row_number() OVER (ORDER BY count DESC, key ASC) AS INTEGER) AS rank, key, count, amount
FROM b ORDER BY count DESC, key ASC LIMIT 10
"""

ACCOUNT_DAILY_ACTIVITY_SQL = f"""WITH {_TRANSACTIONS}
SELECT key, CAST(instant AS DATE) AS day, count(*)::BIGINT AS count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS net,
  CAST(sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS debits
FROM acc GROUP BY key, CAST(instant AS DATE)
"""

ACCOUNT_STATEMENTS_SQL = f"""WITH {_TRANSACTIONS},
w AS (
  SELECT key, CAST(date_trunc('week', instant) AS DATE) AS week, count(*) AS n, sum(amount) AS net,
    sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS credits, sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS debits
  FROM acc GROUP BY ALL
)
SELECT key, week, n::BIGINT AS count,
  CAST(sum(net) OVER upto - net AS DECIMAL(28,2)) AS opening,
  CAST(credits AS DECIMAL(28,2)) AS credits, CAST(debits AS DECIMAL(28,2)) AS debits,
  CAST(sum(net) OVER upto AS DECIMAL(28,2)) AS closing
FROM w WINDOW upto AS (PARTITION BY key ORDER BY week)
"""

STATEMENT_CORRECTIONS_SQL = f"""WITH {_TRANSACTIONS},
a AS (SELECT key, amount, instant, timezone('UTC', ts) AS arrived FROM acc),
w AS (SELECT DISTINCT key, CAST(date_trunc('week', instant) AS DATE) AS week FROM a)
SELECT w.key, w.week, count(*) FILTER (WHERE a.arrived >= w.week + 7)::BIGINT AS late,
  CAST(coalesce(sum(a.amount) FILTER (WHERE a.arrived < w.week + 7), 0) AS DECIMAL(28,2)) AS issued,
  CAST(sum(a.amount) AS DECIMAL(28,2)) AS closing
FROM w JOIN a ON a.key = w.key AND a.instant < w.week + 7
GROUP BY ALL HAVING count(*) FILTER (WHERE a.arrived >= w.week + 7) > 0
"""

UNUSUAL_TRANSACTIONS_SQL = f"""WITH {_TRANSACTIONS},
s AS (SELECT seq, key, amount, CAST(abs(amount) * 100 AS HUGEINT) AS size FROM acc),
r AS (
  SELECT *, count(*) OVER e AS n, CAST(sum(size) OVER e AS HUGEINT) AS total,
    CAST(sum(size * size) OVER e AS HUGEINT) AS squares
  FROM s WINDOW e AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, key, amount, total / n / 100 AS mean, sqrt(n * squares - total * total) / n / 100 AS deviation
FROM r WHERE n >= 30 AND n * size > total
  AND (n * size - total) * (n * size - total) > 25 * (n * squares - total * total)
"""

FORGET_DELETED_USERS_SQL = """
SELECT DISTINCT seq, key, value, timezone('UTC', ts) AS ts FROM preference_log
WHERE value IS NULL OR split_part(value, ',', 1) NOT IN (
  SELECT key FROM choice_updates WHERE key IS NOT NULL GROUP BY key
  HAVING list(value ORDER BY seq DESC)[1] IS NULL)
"""

HOST_QUALITY_SQL = r"""
WITH t AS (
  SELECT text, lower(regexp_replace(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host,
    list_filter(regexp_split_to_array(text, '\s+'), lambda w: w <> '') AS words,
    list_filter(list_transform(string_split(text, chr(10)), lambda x: trim(x)), lambda x: x <> '') AS lines
  FROM site_texts
),
m AS (
  SELECT host, text, len(words) AS n, length(array_to_string(words, '')) AS letters, len(lines) AS n_lines,
    length(text) - length(replace(text, '#', '')) AS hashes, length(text) - length(replace(text, '…', '')) AS dots,
    len(list_filter(lines, lambda x: x[1] IN ('-', '•'))) AS items,
    len(list_filter(lines, lambda x: ends_with(x, '…') OR ends_with(x, '...'))) AS broken,
    len(list_filter(words, lambda w: regexp_matches(w, '\p{L}'))) AS lettered,
    len(list_filter(['the', 'be', 'to', 'of', 'and', 'that', 'have', 'with'],
      lambda w: list_contains(list_transform(words, lambda v: lower(v)), w))) AS common
  FROM t WHERE host <> ''
),
f AS (
  SELECT host, text IS NULL OR n < 50 OR n > 100000 OR letters < 3 * n OR letters > 10 * n OR 10 * hashes > n OR 10 * dots > n
    OR 10 * items > 9 * n_lines OR 10 * broken > 3 * n_lines OR 10 * lettered < 8 * n OR common < 2 AS fails FROM m
)
SELECT host, count(*)::BIGINT AS texts, count(*) FILTER (WHERE fails)::BIGINT AS failed,
  (count(*) FILTER (WHERE fails) + 10 * (SELECT avg(fails::INT) FROM f)) / (count(*) + 10) AS rate
FROM f GROUP BY host
"""

SETTLED_PAYMENTS_SQL = f"""WITH {_TRANSACTIONS.replace("transaction_log", "(SELECT seq, key, value, ts FROM payment_log)")},
ids AS (SELECT DISTINCT seq, txn_id FROM payment_log),
p AS (
  SELECT acc.*, row_number() OVER (PARTITION BY coalesce(txn_id, -seq - 1) ORDER BY seq) AS place,
    count(*) OVER (PARTITION BY coalesce(txn_id, -seq - 1)) - 1 AS resends
  FROM acc JOIN ids USING (seq)
)
SELECT key, count(*)::BIGINT AS count, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, max(instant) AS time, sum(resends)::BIGINT AS resends
FROM p WHERE place = 1 GROUP BY key
"""

ACCOUNT_NAME_VARIANTS_SQL = f"""WITH {_TRANSACTIONS}
SELECT key, count(DISTINCT name)::BIGINT AS names, count(*)::BIGINT AS records
FROM acc GROUP BY key HAVING count(DISTINCT name) >= 2
"""

ARRIVAL_DELAY_STATS_SQL = f"""WITH {_TRANSACTIONS},
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
  epoch_ms(date_trunc('millisecond', timezone('UTC', ts))) - epoch_ms(instant) AS delay FROM acc)
SELECT day, count(*)::BIGINT AS records, count(*) FILTER (WHERE delay > 3600000)::BIGINT AS over_hour,
  max(delay)::BIGINT AS max_delay_ms
FROM d GROUP BY day
"""

BALANCES_AS_OF_SQL = (
    ACCOUNT_BALANCES_SQL.replace(
        "SELECT DISTINCT ON (seq) seq, key, value, ts FROM transaction_log ORDER BY seq",
        "SELECT DISTINCT ON (seq) seq, key, value, ts FROM transaction_log "
        "WHERE ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00' ORDER BY seq",
    )
)

BALANCE_TIME_FLOOR_SQL = f"""WITH {_TRANSACTIONS}, b AS ({_BALANCES})
SELECT key, count, amount, greatest(time, TIMESTAMP '2026-03-20 00:00:00') AS time FROM b
"""

KEY_SKEW_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT ON (seq) seq, key FROM transaction_log ORDER BY seq),
k AS (SELECT key, count(*) AS records FROM rec GROUP BY key)
SELECT key, records::BIGINT AS records, records / (SELECT count(*) FROM rec)::DOUBLE AS share
FROM k WHERE key IS NOT NULL AND records / (SELECT count(*) FROM rec)::DOUBLE >= 0.01
"""

DUPLICATE_PAYLOADS_SQL = """
WITH rec AS (SELECT DISTINCT ON (seq) seq, key, value FROM transaction_log ORDER BY seq)
SELECT key, value, count(*)::BIGINT AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM rec WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, value HAVING count(*) >= 2
"""

REPLAY_DEDUP_SQL = """
SELECT DISTINCT ON (seq) seq, key, value, timezone('UTC', ts) AS ts FROM transaction_log ORDER BY seq
"""

# Preferences

ALLOWLIST_FILTER_SQL = f"WITH {_LINES} SELECT seq, key, value FROM lines WHERE outcome = 'accepted'"

PROJECT_KEY_VALUE_SQL = f"WITH {_LINES} SELECT seq, usr AS key, colour AS value FROM ch"

REKEY_SQL = f"WITH {_LINES} SELECT seq, lower(usr) AS key, value FROM lines WHERE outcome = 'accepted'"

PREFERENCE_REJECTS_SQL = f"""WITH {_LINES}
SELECT seq, key, value, outcome AS reason FROM lines WHERE outcome IN ('null_value', 'missing_colour')
"""

PREFERENCE_LINE_AUDIT_SQL = f"""WITH {_LINES}
SELECT o.outcome, count(l.seq)::BIGINT AS records
FROM (VALUES ('null_value'), ('missing_colour'), ('filtered'), ('accepted')) o(outcome)
LEFT JOIN lines l USING (outcome) GROUP BY o.outcome
"""

_COUNTS = """
cur AS (SELECT usr, arg_max(colour, seq) AS colour FROM ch GROUP BY usr),
held AS (SELECT colour, count(*) AS n FROM cur GROUP BY colour)
SELECT c.colour, coalesce(h.n, 0)::BIGINT AS count
FROM (SELECT DISTINCT colour FROM ch) c LEFT JOIN held h USING (colour)
"""

PREFERENCE_COUNTS_SQL = f"WITH {_LINES}, {_COUNTS}"

COUNTS_AS_OF_SQL = PREFERENCE_COUNTS_SQL.replace(
    "FROM preference_log ORDER BY seq",
    "FROM preference_log WHERE ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00' ORDER BY seq",
)

NORMALIZED_USER_COUNTS_SQL = f"""WITH {_LINES},
cur AS (SELECT lower(usr) AS u, arg_max(colour, seq) AS colour FROM ch GROUP BY lower(usr)),
held AS (SELECT colour, count(*) AS n FROM cur GROUP BY colour)
SELECT c.colour, coalesce(h.n, 0)::BIGINT AS count
FROM (SELECT DISTINCT colour FROM ch) c LEFT JOIN held h USING (colour)
"""

CURRENT_CHOICE_BY_USER_SQL = f"""WITH {_LINES}
SELECT usr AS "user", arg_max(colour, seq) AS colour, max(seq) AS seq FROM ch GROUP BY usr
"""

_PREVIOUS = """
prev AS (SELECT seq, usr, colour, lag(colour) OVER (PARTITION BY usr ORDER BY seq) AS previous FROM ch)
"""

CHOICE_DELTAS_SQL = f"""WITH {_LINES}, {_PREVIOUS}
SELECT seq, usr AS "user", previous AS colour, -1 AS delta FROM prev WHERE previous IS NOT NULL
UNION ALL
SELECT seq, usr AS "user", colour, 1 AS delta FROM prev
"""

COUNT_CHANGELOG_SQL = f"""WITH {_LINES}, {_PREVIOUS},
d AS (
  SELECT seq, previous AS colour, -1 AS delta FROM prev WHERE previous IS NOT NULL
  UNION ALL SELECT seq, colour, 1 AS delta FROM prev
)
SELECT seq, delta, colour,
  sum(delta) OVER (PARTITION BY colour ORDER BY seq, delta ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM d
"""

COLOUR_SWITCH_MATRIX_SQL = f"""WITH {_LINES}, {_PREVIOUS}
SELECT previous AS from_colour, colour AS to_colour, count(*)::BIGINT AS switches FROM prev GROUP BY ALL
"""

USER_CHURN_SQL = f"""WITH {_LINES}, {_PREVIOUS}
SELECT usr AS "user", count(*)::BIGINT AS choices,
  count(*) FILTER (WHERE previous IS NOT NULL AND previous <> colour)::BIGINT AS changes,
  arg_max(colour, seq) AS colour
FROM prev GROUP BY usr
"""

_TIMED = """
timed AS (
  SELECT seq, ts, usr, colour, lag(colour) OVER (PARTITION BY usr ORDER BY seq) AS previous
  FROM lines WHERE outcome = 'accepted'
)
"""

CHOICE_HISTORY_SQL = f"""WITH {_LINES}, {_TIMED},
n AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR previous <> colour THEN 1 ELSE 0 END) OVER (PARTITION BY usr ORDER BY seq) AS stay
  FROM timed
),
s AS (
  SELECT usr, stay, min(colour) AS colour, min(seq) AS from_seq, arg_min(ts, seq) AS valid_from, count(*) AS n
  FROM n GROUP BY usr, stay
)
SELECT usr AS "user", colour, from_seq, lead(from_seq) OVER w AS to_seq,
  timezone('UTC', valid_from) AS valid_from, timezone('UTC', lead(valid_from) OVER w) AS valid_to, n::BIGINT AS lines
FROM s WINDOW w AS (PARTITION BY usr ORDER BY from_seq)
"""

CHOICE_FLAPPING_USERS_SQL = f"""WITH {_LINES}, {_TIMED},
c AS (SELECT seq, usr, ts FROM timed WHERE previous <> colour),
n AS (
  SELECT a.seq, a.usr, a.ts, count(*) AS changes
  FROM c a JOIN c b ON a.usr = b.usr AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 24 HOUR
  GROUP BY ALL
),
m AS (SELECT usr, max(changes) AS changes FROM n GROUP BY usr HAVING max(changes) > 3)
SELECT m.usr AS "user", m.changes::BIGINT AS changes, timezone('UTC', min(n.ts)) AS window_start
FROM m JOIN n ON n.usr = m.usr AND n.changes = m.changes GROUP BY ALL
"""

COLOUR_REACH_SQL = f"""WITH {_LINES}
SELECT colour, count(DISTINCT usr)::BIGINT AS users, count(*)::BIGINT AS lines FROM ch GROUP BY colour
"""

CASE_VARIANT_USERS_SQL = f"""WITH {_LINES},
s AS (SELECT usr, count(*) AS n FROM ch GROUP BY usr)
SELECT lower(nfc_normalize(usr)) AS user_norm, count(*)::BIGINT AS spellings, sum(n)::BIGINT AS lines
FROM s GROUP BY lower(nfc_normalize(usr)) HAVING count(*) >= 2
"""

LOG_SCAN_SQL = """
WITH c AS (
  SELECT arg_max(committed_seq, (generation, committed_at)) AS p FROM consumer_commits
  WHERE app_id = 'colours_v1' AND topic = 'preference_log'
)
SELECT DISTINCT ON (seq) seq, key, value, timezone('UTC', ts) AS ts FROM preference_log
WHERE seq > coalesce((SELECT p FROM c), -9223372036854775808) ORDER BY seq
"""

# Compacted choice topic

_NEWEST = """
newest AS (
  SELECT key, seq, value, ts FROM choice_updates WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
)
"""

COMPACT_CHOICE_TOPIC_SQL = f"WITH {_NEWEST} SELECT seq, key, value, timezone('UTC', ts) AS ts FROM newest"

LATEST_BY_KEY_SQL = f"WITH {_NEWEST} SELECT key, value, seq FROM newest WHERE value IS NOT NULL"

REGROUP_DELTAS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, key, value FROM choice_updates WHERE key IS NOT NULL ORDER BY seq),
p AS (SELECT seq, key, value, lag(value) OVER (PARTITION BY key ORDER BY seq) AS previous FROM r)
SELECT seq, key, previous AS "group", -1 AS delta FROM p WHERE previous IS NOT NULL
UNION ALL
SELECT seq, key, value AS "group", 1 AS delta FROM p WHERE value IS NOT NULL
"""

CHOICE_TOPIC_COUNTS_SQL = f"""WITH {_NEWEST},
held AS (SELECT value, count(*) AS n FROM newest WHERE value IS NOT NULL GROUP BY value)
SELECT v.value, coalesce(h.n, 0)::BIGINT AS count
FROM (SELECT DISTINCT value FROM choice_updates WHERE key IS NOT NULL AND value IS NOT NULL) v
LEFT JOIN held h USING (value)
"""

# Commits and saved state

LATEST_COMMIT_SQL = """
SELECT app_id, topic,
  arg_max(committed_seq, (generation, committed_at)) AS committed_seq,
  timezone('UTC', arg_max(committed_at, (generation, committed_at))) AS committed_at,
  max(generation)::INTEGER AS generation
FROM consumer_commits GROUP BY app_id, topic
"""

CONSUMER_LAG_SQL = f"""
WITH c AS ({LATEST_COMMIT_SQL}),
logs AS (
  SELECT DISTINCT 'transaction_log' AS topic, seq, ts FROM transaction_log
  UNION ALL SELECT DISTINCT 'preference_log', seq, ts FROM preference_log
  UNION ALL SELECT DISTINCT 'choice_updates', seq, ts FROM choice_updates
)
SELECT c.app_id, c.topic, count(l.seq)::BIGINT AS pending, timezone('UTC', min(l.ts)) AS oldest_pending
FROM c LEFT JOIN logs l ON l.topic = c.topic AND l.seq > c.committed_seq
GROUP BY c.app_id, c.topic
"""

_STORE = """
store AS (
  SELECT key, value, seq FROM balance_store_log WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
),
restored AS (
  SELECT key, seq,
    TRY_CAST(json_extract_string(value::JSON, '$.count') AS BIGINT) AS count,
    CAST(TRY_CAST(json_extract_string(value::JSON, '$.amount') AS DECIMAL(38,18)) AS DECIMAL(28,2)) AS amount,
    timezone('UTC', TRY_CAST(json_extract_string(value::JSON, '$.time') AS TIMESTAMPTZ)) AS time
  FROM store
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
)
"""

BALANCE_STORE_RESTORE_SQL = f"""WITH {_STORE}
SELECT key, count, amount, time, seq FROM restored
WHERE count IS NOT NULL AND amount IS NOT NULL AND time IS NOT NULL
"""

BALANCE_SNAPSHOT_SQL = f"""WITH {_TRANSACTIONS}
SELECT key, max(seq) AS seq, count(*)::BIGINT AS count, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
  max(instant) AS time
FROM acc GROUP BY key
"""

BALANCE_RESUME_FROM_STORE_SQL = (
    f"""WITH {_TRANSACTIONS}, {_STORE},
r AS (SELECT * FROM restored WHERE count IS NOT NULL AND amount IS NOT NULL AND time IS NOT NULL),
n AS ({_BALANCES})
SELECT coalesce(r.key, n.key) AS key,
  (coalesce(r.count, 0) + coalesce(n.count, 0))::BIGINT AS count,
  CAST(coalesce(r.amount, 0) + coalesce(n.amount, 0) AS DECIMAL(28,2)) AS amount,
  greatest(r.time, n.time) AS time
FROM r FULL OUTER JOIN n ON r.key = n.key
""".replace(
        "SELECT DISTINCT ON (seq) seq, key, value, ts FROM transaction_log ORDER BY seq",
        "SELECT DISTINCT ON (seq) seq, key, value, ts FROM transaction_log WHERE seq > coalesce(("
        "SELECT arg_max(committed_seq, (generation, committed_at)) FROM consumer_commits "
        "WHERE app_id = 'balances_v4' AND topic = 'transaction_log'), -9223372036854775808) ORDER BY seq",
    )
)

KEYED_FOLD_SQL = f"""WITH {_TRANSACTIONS},
f AS (
  SELECT p.seq, p.key, p.instant, f.amount_text, f.amount_type
  FROM acc p JOIN fields f USING (seq)
)
SELECT key, count(*)::BIGINT AS count,
  list_reduce(
    list_prepend(0::FLOAT, list(
      CASE WHEN amount_type IS NULL OR amount_type = 'NULL' THEN 0::FLOAT ELSE CAST(amount_text AS FLOAT) END
      ORDER BY seq)),
    lambda a, b: (a + b)::FLOAT) AS amount,
  max(instant) AS time
FROM f GROUP BY key
"""

_ISO_TEXT = (
    "CASE WHEN epoch_ms({t}) % 1000 = 0 THEN strftime({t}, '%Y-%m-%dT%H:%M:%SZ') "
    "ELSE strftime({t}, '%Y-%m-%dT%H:%M:%S.%gZ') END"
)

JSON_EXPORT_SQL = f"""WITH {_TRANSACTIONS}, b AS ({_BALANCES})
SELECT key, '{{"count":' || count || ',"amount":' || amount || ',"time":"' || {_ISO_TEXT.format(t="time")} || '"}}' AS value
FROM b
"""

BALANCE_CHANGELOG_EXPORT_SQL = f"""WITH {_TRANSACTIONS},
c AS (
  SELECT seq, key, count(*) OVER w AS count, CAST(sum(amount) OVER w AS DECIMAL(28,2)) AS amount, max(instant) OVER w AS time
  FROM acc WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, key, '{{"count":' || count || ',"amount":' || amount || ',"time":"' || {_ISO_TEXT.format(t="time")} || '"}}' AS value
FROM c
"""

COUNT_WIRE_EXPORT_SQL = f"""WITH counts AS ({PREFERENCE_COUNTS_SQL})
SELECT encode(colour) AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM counts
"""

_COMMITTED = (
    "(SELECT arg_max(committed_seq, (generation, committed_at)) FROM consumer_commits "
    "WHERE app_id = 'balances_v4' AND topic = 'transaction_log')"
)

STORE_DRIFT_SQL = f"""WITH {_TRANSACTIONS},
l AS (SELECT key, count(*) AS n, sum(amount) AS amount FROM acc WHERE seq <= {_COMMITTED} GROUP BY key),
newest AS (
  SELECT key, task, value FROM task_state_log WHERE seq <= {_COMMITTED}
  QUALIFY row_number() OVER (PARTITION BY key, task ORDER BY seq DESC) = 1
),
d AS (
  SELECT key,
    TRY_CAST(json_extract_string(value::JSON, '$.count') AS BIGINT) AS n,
    CAST(TRY_CAST(json_extract_string(value::JSON, '$.amount') AS DECIMAL(38,18)) AS DECIMAL(28,2)) AS amount,
    json_extract_string(value::JSON, '$.time') AS time
  FROM newest WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
s AS (
  SELECT key, sum(n) AS n, sum(amount) AS amount FROM d
  WHERE n IS NOT NULL AND amount IS NOT NULL AND time IS NOT NULL GROUP BY key
)
SELECT coalesce(s.key, l.key) AS key,
  coalesce(s.n, 0)::BIGINT AS saved_count, coalesce(l.n, 0)::BIGINT AS log_count,
  (coalesce(s.n, 0) - coalesce(l.n, 0))::BIGINT AS count_diff,
  CAST(coalesce(s.amount, 0) AS DECIMAL(28,2)) AS saved_amount, CAST(coalesce(l.amount, 0) AS DECIMAL(28,2)) AS log_amount,
  CAST(coalesce(s.amount, 0) - coalesce(l.amount, 0) AS DECIMAL(28,2)) AS amount_diff
FROM s FULL OUTER JOIN l ON s.key = l.key
"""
