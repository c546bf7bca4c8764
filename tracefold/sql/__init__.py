"""Expected-result SQL: what each job returns, stated in DuckDB SQL over the input tables.

The tables are views named ``log_records``, ``log_files``, ``raised_errors``,
``kv_dump``, ``events`` and ``documents``. Zoned timestamps are read in UTC
explicitly, so the queries do not depend on the session time zone.
Each constant is one complete query; the shared pieces below are text
fragments that the constants are assembled from.
"""

from __future__ import annotations


def java_hash(text: str) -> str:
    """Signed 32-bit Java string hash of ``text`` over UTF-16 code units; null stays null."""
    return f"""CASE WHEN {text} IS NULL THEN NULL ELSE CAST((list_reduce(
  list_prepend(0::BIGINT, flatten(list_transform(regexp_extract_all({text}, '(?s).'),
    lambda ch: CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)::BIGINT]
      ELSE [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] END))),
  lambda h, u: (h * 31 + u) % 4294967296) + 2147483648) % 4294967296 - 2147483648 AS INTEGER) END"""


def format_12h(ts: str) -> str:
    """Producer date text: 12-hour clock without AM/PM."""
    return f"strftime({ts}, '%Y-%m-%d %I:%M:%S,%g')"


def format_24h(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d %H:%M:%S,%g')"


_LENIENT = r"^(\d{1,4})-(\d{1,4})-(\d{1,4}) (\d{1,6}):(\d{1,8}):(\d{1,8}),(\d{1,9})"


def parse_lenient_12h(text: str) -> str:
    """Lenient 12-hour reading: digit groups, hour 12 as 0, fields roll over; null when no match."""
    g = f"regexp_extract({text}, '{_LENIENT}', ['y','mo','d','h','mi','s','ms'])"
    return f"""(CASE WHEN regexp_matches({text}, '{_LENIENT}') THEN make_timestamp(
  epoch_us(make_date(CAST({g}.y AS INTEGER), 1, 1) + to_months(CAST({g}.mo AS INTEGER) - 1) + to_days(CAST({g}.d AS INTEGER) - 1))
  + (CASE WHEN CAST({g}.h AS BIGINT) = 12 THEN 0 ELSE CAST({g}.h AS BIGINT) END) * 3600000000
  + CAST({g}.mi AS BIGINT) * 60000000 + CAST({g}.s AS BIGINT) * 1000000 + CAST({g}.ms AS BIGINT) * 1000) END)"""


def parse_strict_24h(text: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}},\\d{{3}}') "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S,%g') END)"
    )


# Landed messages, identical rows once, malformed dropped, split and fingerprinted.
FILE_ENTRIES = f"""file_rows AS (SELECT DISTINCT seq, message, file_name, file_modified FROM log_files),
file_msgs AS (SELECT seq, message FROM file_rows WHERE message IS NOT NULL AND strpos(message, ']') > 0),
file_split AS (SELECT seq, split_part(message, ']', 1) AS date_key, substr(message, strpos(message, ']') + 1) AS body FROM file_msgs),
entries AS (SELECT seq, date_key, body, {java_hash('body')} AS fingerprint FROM file_split)"""

# Broker records of the log topics, one per (topic, partition, offset), split and fingerprinted.
BROKER_ENTRIES = f"""recs AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, decode(value) AS message
  FROM log_records WHERE topic IN ('logs', 'logs-retry')),
broker_msgs AS (SELECT * FROM recs WHERE message IS NOT NULL AND strpos(message, ']') > 0),
broker_split AS (SELECT topic, "partition", "offset", ts, split_part(message, ']', 1) AS date_key,
  substr(message, strpos(message, ']') + 1) AS body FROM broker_msgs),
entries AS (SELECT ("offset", topic, "partition") AS seq, ts, date_key, body, {java_hash('body')} AS fingerprint FROM broker_split)"""

STORE_ROWS = """occ AS (SELECT date_key, arg_max(fingerprint, seq) AS fingerprint, max(seq) AS last_seq FROM entries GROUP BY date_key),
dic AS (SELECT fingerprint, arg_max(body, seq) AS body, max(seq) AS last_seq FROM entries GROUP BY fingerprint),
store AS (SELECT 'log:' || date_key AS key, CAST(fingerprint AS VARCHAR) AS value FROM occ
  UNION ALL SELECT 'hashes:' || CAST(fingerprint AS VARCHAR) AS key, body AS value FROM dic)"""

# The store built from landed messages, as key-value rows.
STORE_FROM_LANDED_FILES = f"WITH {FILE_ENTRIES},\n{STORE_ROWS}\nSELECT key, value FROM store"

# The store built from broker records, as key-value rows.
STORE_FROM_BROKER_RECORDS = f"WITH {BROKER_ENTRIES},\n{STORE_ROWS}\nSELECT key, value FROM store"

EVENT_ENTRIES = f"""ev_msgs AS (SELECT CAST(event_id AS BIGINT) AS seq, '[' || {format_12h('CAST(ts AS TIMESTAMP)')} || '] ERROR app.' || event_type
  || '.Failure: code ' || CAST(user_id % 7 AS VARCHAR) || chr(10) || chr(9) || 'at app.Handler.run(Handler.java:'
  || CAST(10 + user_id % 7 AS VARCHAR) || ')' || chr(10) AS message FROM events),
ev_split AS (SELECT seq, split_part(message, ']', 1) AS date_key, substr(message, strpos(message, ']') + 1) AS body
  FROM ev_msgs WHERE message IS NOT NULL),
entries AS (SELECT seq, date_key, body, {java_hash('body')} AS fingerprint FROM ev_split)"""

STORE_FROM_EVENTS = f"WITH {EVENT_ENTRIES},\n{STORE_ROWS}\nSELECT key, value FROM store"

OCCURRENCES_FROM_LANDED_FILES = f"WITH {FILE_ENTRIES},\n{STORE_ROWS}\nSELECT date_key, fingerprint, last_seq FROM occ"
DICTIONARY_FROM_LANDED_FILES = f"WITH {FILE_ENTRIES},\n{STORE_ROWS}\nSELECT fingerprint, body, last_seq FROM dic"

# Per landed file in (file_modified, file_name) order, the rows that batch writes.
BATCH_ROWS_BY_FILE = f"""WITH files AS (SELECT file_name, min(file_modified) AS modified FROM log_files GROUP BY file_name),
ranked AS (SELECT file_name, CAST(row_number() OVER (ORDER BY modified, file_name) - 1 AS BIGINT) AS batch_id FROM files),
rows_b AS (SELECT DISTINCT r.batch_id, f.seq, f.message FROM log_files f JOIN ranked r USING (file_name)),
msgs AS (SELECT * FROM rows_b WHERE message IS NOT NULL AND strpos(message, ']') > 0),
split AS (SELECT batch_id, seq, split_part(message, ']', 1) AS date_key, substr(message, strpos(message, ']') + 1) AS body FROM msgs),
entries AS (SELECT batch_id, seq, date_key, body, {java_hash('body')} AS fingerprint FROM split)
SELECT batch_id, 'log' AS collection, date_key AS key, CAST(arg_max(fingerprint, seq) AS VARCHAR) AS value FROM entries GROUP BY batch_id, date_key
UNION ALL
SELECT batch_id, 'hashes' AS collection, CAST(fingerprint AS VARCHAR) AS key, arg_max(body, seq) AS value FROM entries GROUP BY batch_id, fingerprint"""

# -- snapshot reports -----------------------------------------------------------

KVD = "kvd AS (SELECT DISTINCT key, value FROM kv_dump)"

DICTIONARY_REPORT_OF_SNAPSHOT = f"""WITH {KVD}
SELECT key, 'key: ' || key || ' ' || chr(10) || 'value:' || coalesce(value, 'null') AS report FROM kvd WHERE starts_with(key, 'hashes')"""

IMPORTED_LOG_KEYS = f"WITH {KVD}\nSELECT key, value FROM kvd WHERE starts_with(key, 'log')"

LOG_COLLECTION_ROWS = "SELECT key, value FROM kv_dump WHERE starts_with(key, 'log')"

PARSED_TIMES_12H = (
    "SELECT key, " + parse_lenient_12h("replace(key, 'log:[', '')") + " AS ts FROM kv_dump WHERE starts_with(key, 'log')"
)
PARSED_TIMES_24H = (
    "SELECT key, " + parse_strict_24h("replace(key, 'log:[', '')") + " AS ts FROM kv_dump WHERE starts_with(key, 'log')"
)
PARSED_TIMES_KEPT = f"SELECT key, ts FROM ({PARSED_TIMES_12H}) WHERE ts IS NOT NULL"


def _lookup(source: str) -> str:
    """Parsed distinct occurrence keys of a ``src(key, value)`` relation, looked up under their canonical key."""
    return f"""src_d AS (SELECT DISTINCT key, value FROM {source}),
parsed AS (SELECT key, {parse_lenient_12h("replace(key, 'log:[', '')")} AS ts FROM src_d WHERE starts_with(key, 'log')),
kept AS (SELECT key, ts, {format_12h('ts')} AS date_text FROM parsed WHERE ts IS NOT NULL),
looked AS (SELECT k.key, k.ts, k.date_text, s.value AS fingerprint_text FROM kept k LEFT JOIN src_d s ON s.key = 'log:[' || k.date_text)"""


LOOKED_UP_FINGERPRINTS = f"WITH {_lookup('kv_dump')}\nSELECT key, ts, date_text, fingerprint_text FROM looked"
SORTED_TIMELINE = f"WITH {_lookup('kv_dump')}\nSELECT ts, fingerprint_text FROM looked ORDER BY ts"
TIMELINE_OF_SNAPSHOT = (
    f"WITH {_lookup('kv_dump')}\nSELECT ts, '[' || date_text || '] ' || coalesce(fingerprint_text, 'null') AS line FROM looked ORDER BY ts"
)
TIMELINE_OF_LANDED_FILES = (
    f"WITH {FILE_ENTRIES},\n{STORE_ROWS},\n{_lookup('store')}\n"
    "SELECT ts, '[' || date_text || '] ' || coalesce(fingerprint_text, 'null') AS line FROM looked ORDER BY ts"
)
TIMELINE_MISSES_OF_SNAPSHOT = f"""WITH {_lookup('kv_dump')}
SELECT k.key, k.date_text FROM looked k WHERE NOT EXISTS (
  SELECT 1 FROM kv_dump s WHERE s.key = 'log:[' || k.date_text AND s.value IS NOT NULL)"""

KEY_SPACE_SUMMARY = f"""WITH {KVD}
SELECT CASE WHEN starts_with(key, 'log') THEN 'log' WHEN starts_with(key, 'hashes') THEN 'hashes' ELSE 'other' END AS collection,
  count(*) AS keys, count(*) FILTER (WHERE value IS NULL) AS null_values FROM kvd GROUP BY 1"""

DANGLING_OCCURRENCES = f"""WITH {KVD}
SELECT o.key, o.value FROM kvd o WHERE starts_with(o.key, 'log:') AND o.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM kvd d WHERE d.key = 'hashes:' || o.value)"""

DICTIONARY_HASH_MISMATCHES = f"""WITH {KVD},
checked AS (SELECT key, substr(key, 8) AS expected, CAST({java_hash('value')} AS VARCHAR) AS actual
  FROM kvd WHERE starts_with(key, 'hashes:') AND value IS NOT NULL)
SELECT key, expected, actual FROM checked WHERE expected <> actual"""

SNAPSHOT_ROWS_WRITTEN = f"WITH {KVD}\nSELECT key, value FROM kvd WHERE value IS NOT NULL"

# -- messages -----------------------------------------------------------------

RENDERED_ERRORS_12H = (
    "SELECT CAST(error_id AS BIGINT) AS seq, '[' || " + format_12h("timezone('UTC', raised_at)")
    + " || '] ERROR ' || trace AS message FROM raised_errors WHERE raised_at IS NOT NULL AND trace IS NOT NULL"
)
RENDERED_ERRORS_24H = (
    "SELECT CAST(error_id AS BIGINT) AS seq, '[' || " + format_24h("timezone('UTC', raised_at)")
    + " || '] ERROR ' || trace AS message FROM raised_errors WHERE raised_at IS NOT NULL AND trace IS NOT NULL"
)
PUBLISHED_ERROR_RECORDS = f"SELECT CAST(seq AS VARCHAR) AS key, message AS value FROM ({RENDERED_ERRORS_12H})"
PUBLISHED_MESSAGE_RECORDS = "SELECT CAST(seq AS VARCHAR) AS key, message AS value FROM log_files WHERE message IS NOT NULL"

DECODED_LOG_TOPICS = """SELECT DISTINCT topic, "partition", "offset", decode(value) AS message
FROM log_records WHERE topic IN ('logs', 'logs-retry')"""
ALL_RECORD_MESSAGES = 'SELECT topic, "partition", "offset", decode(value) AS message FROM log_records'

SPLIT_LANDED_MESSAGES = f"WITH {FILE_ENTRIES}\nSELECT seq, date_key, body FROM file_split"
QUARANTINED_LANDED_MESSAGES = """WITH file_rows AS (SELECT DISTINCT seq, message, file_name, file_modified FROM log_files)
SELECT seq, message, CASE WHEN message IS NULL THEN 'null' ELSE 'no_bracket' END AS reason
FROM file_rows WHERE message IS NULL OR strpos(message, ']') = 0"""
FINGERPRINTED_LANDED_MESSAGES = f"WITH {FILE_ENTRIES}\nSELECT seq, date_key, body, fingerprint FROM entries"
FINGERPRINTED_DOCUMENTS = f"SELECT doc_id, {java_hash('text')} AS fingerprint FROM documents"
LANDED_DIRECTORY_ROWS = "SELECT seq, message, file_name FROM log_files"

# -- windows and statistics ---------------------------------------------------

_WINDOWED = f"""{BROKER_ENTRIES},
slots AS (SELECT fingerprint, (epoch_us(ts) // 10000000) * 10000000 AS slot_us FROM entries),
windowed AS (SELECT fingerprint, slot_us - k * 10000000 AS start_us FROM slots, (VALUES (0), (1), (2)) AS shifts(k))"""

WINDOW_COUNTS_30S_EVERY_10S = f"""WITH {_WINDOWED}
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end, fingerprint, count(*) AS count
FROM windowed GROUP BY start_us, fingerprint"""

WINDOW_DISTINCT_30S_EVERY_10S = f"""WITH {_WINDOWED}
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end,
  count(*) AS entries, count(DISTINCT fingerprint) AS fingerprints FROM windowed GROUP BY start_us"""

HOURLY_FINGERPRINT_COUNTS = f"""WITH {BROKER_ENTRIES}
SELECT date_trunc('hour', CAST(ts AS TIMESTAMP)) AS hour, fingerprint, count(*) AS entries FROM entries GROUP BY 1, 2"""

NEW_FINGERPRINTS_PER_DAY = f"""WITH {BROKER_ENTRIES},
first_seen AS (SELECT fingerprint, min(CAST(ts AS TIMESTAMP)) AS first_ts FROM entries GROUP BY fingerprint)
SELECT CAST(first_ts AS DATE) AS day, count(*) AS new_fingerprints FROM first_seen GROUP BY 1"""

REDELIVERIES_PER_PARTITION = """SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
  count(*) - count(DISTINCT "offset") AS repeated FROM log_records GROUP BY topic, "partition\""""

EXCEPTION_CLASS_COUNTS = f"""WITH {FILE_ENTRIES},
heads AS (SELECT seq, regexp_replace(regexp_extract(body, '^([^\\r\\n]*)', 1), '^ (ERROR|WARN) ', '') AS head FROM entries)
SELECT split_part(head, ':', 1) AS exception, count(DISTINCT seq) AS entries FROM heads GROUP BY 1"""

FINGERPRINT_COUNTS = f"WITH {FILE_ENTRIES}\nSELECT fingerprint, count(DISTINCT seq) AS occurrences FROM entries GROUP BY fingerprint"

FINGERPRINT_FIRST_LAST_SEEN = f"""WITH {FILE_ENTRIES}
SELECT fingerprint, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(date_key, seq) AS first_date_key,
  arg_max(date_key, seq) AS last_date_key FROM entries GROUP BY fingerprint"""

TOP_TEN_TRACES = f"""WITH {FILE_ENTRIES},
per_fp AS (SELECT fingerprint, count(DISTINCT seq) AS occurrences, arg_max(body, seq) AS body FROM entries GROUP BY fingerprint)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, fingerprint) AS INTEGER) AS rank, fingerprint, occurrences, body
FROM per_fp ORDER BY occurrences DESC, fingerprint LIMIT 10"""

COLLIDING_FINGERPRINTS = f"""WITH {FILE_ENTRIES}
SELECT fingerprint, count(DISTINCT body) AS bodies, count(*) AS messages FROM entries GROUP BY fingerprint HAVING count(DISTINCT body) >= 2"""

SHARED_DATE_TEXTS = f"""WITH {FILE_ENTRIES}
SELECT date_key, count(DISTINCT seq) AS messages, count(DISTINCT fingerprint) AS fingerprints, arg_max(fingerprint, seq) AS kept
FROM entries GROUP BY date_key HAVING count(DISTINCT seq) >= 2"""

ORPHAN_DICTIONARY_BODIES = f"""WITH {FILE_ENTRIES},\n{STORE_ROWS}
SELECT d.fingerprint, d.body FROM dic d WHERE NOT EXISTS (SELECT 1 FROM occ o WHERE o.fingerprint = d.fingerprint)"""

RESTORED_MESSAGES = f"""WITH {FILE_ENTRIES},\n{STORE_ROWS}
SELECT o.date_key, o.fingerprint, o.date_key || ']' || d.body AS message FROM occ o LEFT JOIN dic d USING (fingerprint)"""

STORED_AGAINST_INPUT_BYTES = f"""WITH {FILE_ENTRIES},\n{STORE_ROWS},
inb AS (SELECT sum(octet_length(encode(date_key)) + 1 + octet_length(encode(body))) AS b FROM entries),
stb AS (SELECT sum(octet_length(encode(key)) + coalesce(octet_length(encode(value)), 0)) AS b FROM store)
SELECT CAST((SELECT b FROM inb) AS BIGINT) AS input_bytes, CAST((SELECT b FROM stb) AS BIGINT) AS stored_bytes,
  CAST((SELECT b FROM stb) AS DOUBLE) / (SELECT b FROM inb) AS ratio"""

RESENT_FILES = """WITH lines AS (SELECT DISTINCT seq, file_name, file_modified FROM log_files),
firsts AS (SELECT seq, min((file_modified, file_name)) AS first_file FROM lines GROUP BY seq),
marked AS (SELECT l.file_name, l.seq, (l.file_modified, l.file_name) > f.first_file AS earlier FROM lines l JOIN firsts f USING (seq))
SELECT file_name, count(DISTINCT seq) AS lines, count(DISTINCT seq) FILTER (WHERE earlier) AS repeated
FROM marked GROUP BY file_name HAVING count(DISTINCT seq) FILTER (WHERE earlier) > 0"""

STORE_GROWTH_PER_DAY = f"""WITH {BROKER_ENTRIES},
dic AS (SELECT fingerprint, min(ts) AS first_ts, arg_min(body, (ts, seq)) AS body FROM entries GROUP BY fingerprint),
occ AS (SELECT date_key, min(ts) AS first_ts, arg_min(fingerprint, (ts, seq)) AS fingerprint FROM entries GROUP BY date_key),
rows_d AS (SELECT CAST(CAST(first_ts AS TIMESTAMP) AS DATE) AS day, 1 AS nf, 0 AS nd,
    7 + length(CAST(fingerprint AS VARCHAR)) + octet_length(encode(body)) AS b FROM dic
  UNION ALL SELECT CAST(CAST(first_ts AS TIMESTAMP) AS DATE), 0, 1,
    4 + octet_length(encode(date_key)) + length(CAST(fingerprint AS VARCHAR)) FROM occ)
SELECT day, CAST(sum(nf) AS BIGINT) AS new_fingerprints, CAST(sum(nd) AS BIGINT) AS new_date_keys,
  CAST(sum(b) AS BIGINT) AS added_bytes FROM rows_d GROUP BY day"""

TRACE_LIFETIMES = f"""WITH {BROKER_ENTRIES}
SELECT fingerprint, min(ts) AS first_ts, max(ts) AS last_ts,
  count(DISTINCT date_trunc('hour', CAST(ts AS TIMESTAMP))) AS active_hours, count(*) AS entries
FROM entries GROUP BY fingerprint"""

OCCURRENCE_LOSS_BY_HOUR = f"""WITH {BROKER_ENTRIES},
per_key AS (SELECT date_trunc('hour', CAST(ts AS TIMESTAMP)) AS hour, date_key, count(*) AS n FROM entries GROUP BY 1, 2)
SELECT hour, CAST(sum(n) AS BIGINT) AS entries, count(*) AS date_keys, CAST(sum(n) AS BIGINT) - count(*) AS lost
FROM per_key GROUP BY hour"""

QUARANTINE_PER_FILE_AND_REASON = """SELECT file_name, CASE WHEN message IS NULL THEN 'null' ELSE 'no_bracket' END AS reason,
  count(DISTINCT seq) AS messages FROM log_files WHERE message IS NULL OR strpos(message, ']') = 0 GROUP BY 1, 2"""

DICTIONARY_CHURN_BY_FILE_BATCH = f"""WITH files AS (SELECT file_name, min(file_modified) AS modified FROM log_files GROUP BY file_name),
ranked AS (SELECT file_name, row_number() OVER (ORDER BY modified, file_name) - 1 AS batch_id FROM files),
rows_b AS (SELECT DISTINCT r.batch_id, f.seq, f.message FROM log_files f JOIN ranked r USING (file_name)),
msgs AS (SELECT * FROM rows_b WHERE message IS NOT NULL AND strpos(message, ']') > 0),
split AS (SELECT batch_id, seq, substr(message, strpos(message, ']') + 1) AS body FROM msgs),
entries AS (SELECT batch_id, seq, body, {java_hash('body')} AS fingerprint FROM split),
per_batch AS (SELECT fingerprint, batch_id, arg_max(body, seq) AS body FROM entries GROUP BY fingerprint, batch_id),
changes AS (SELECT fingerprint, body IS DISTINCT FROM lag(body) OVER (PARTITION BY fingerprint ORDER BY batch_id)
  AND lag(body) OVER (PARTITION BY fingerprint ORDER BY batch_id) IS NOT NULL AS changed FROM per_batch)
SELECT fingerprint, count(*) AS batches, count(*) FILTER (WHERE changed) AS body_changes FROM changes GROUP BY fingerprint"""

# For each location in the stack traces of landed messages: messages through it, messages thrown there, distinct traces.
CODE_LOCATIONS = f"""WITH {FILE_ENTRIES},
framed AS (SELECT DISTINCT seq, body, regexp_extract_all(body, '(?:^|[\\r\\n])\\tat ([^(\\r\\n]*)', 1) AS frames FROM entries),
passed AS (SELECT seq, body, frames[1] AS first, unnest(list_distinct(frames)) AS location FROM framed)
SELECT location, count(*) AS entries, CAST(sum(CASE WHEN location = first THEN 1 ELSE 0 END) AS BIGINT) AS thrown,
  count(DISTINCT body) AS bodies FROM passed GROUP BY location"""

_DATE = "substr(date_key, 2)"
_HOUR = f"TRY_CAST(regexp_extract({_DATE}, '^\\d+-\\d+-\\d+ (\\d{{1,6}})', 1) AS BIGINT)"

# Every record at the latest reading of its date that is not after its arrival.
EVENT_TIMES = f"""WITH {BROKER_ENTRIES},
dated AS (SELECT *, {parse_lenient_12h(_DATE)} AS morning, coalesce({_HOUR} BETWEEN 1 AND 12, false) AS two FROM entries WHERE date_key LIKE '[%')
SELECT timezone('UTC', CASE WHEN two AND morning + INTERVAL 12 HOUR <= ts THEN morning + INTERVAL 12 HOUR ELSE morning END) AS event_time,
  fingerprint, seq[2] AS topic, seq[3] AS "partition", seq[1] AS "offset" FROM dated WHERE morning IS NOT NULL"""

_KEY_DATE = "replace(key, 'log:[', '')"

# The store built from broker records, printed key by key.
PRINTED_STORE = f"""WITH {BROKER_ENTRIES},
{STORE_ROWS},
timed AS (SELECT key, {parse_lenient_12h(_KEY_DATE)} AS t FROM store WHERE key LIKE 'log%')
SELECT 'hashes' AS collection, key, CAST(NULL AS TIMESTAMPTZ) AS ts, 'key: ' || key || ' ' || chr(10) || 'value:' || value AS line FROM store WHERE key LIKE 'hashes%'
UNION ALL SELECT 'log', timed.key, timezone('UTC', t), '[' || {format_12h('t')} || '] ' || coalesce(looked.value, 'null')
FROM timed LEFT JOIN store looked ON looked.key = 'log:[' || {format_12h('t')} WHERE t IS NOT NULL"""

# A snapshot's entries, replaced by those of landed messages.
SEEDED_STORE = f"""WITH {FILE_ENTRIES},
{STORE_ROWS},
listed AS (SELECT DISTINCT key, value, CASE WHEN key LIKE 'log:%' THEN value WHEN key LIKE 'hashes:%' THEN substr(key, 8) END AS number FROM kv_dump WHERE value IS NOT NULL),
loaded AS (SELECT key, value FROM listed WHERE CAST(TRY_CAST(number AS INTEGER) AS VARCHAR) = number)
SELECT key, value FROM store UNION ALL SELECT key, value FROM loaded WHERE key NOT IN (SELECT key FROM store)"""

# A snapshot without occurrences before 9 June 2025 and the bodies that only they used.
UNEXPIRED_KEYS = f"""WITH listed AS (SELECT DISTINCT key, value FROM kv_dump),
occ AS (SELECT key, value, coalesce({parse_lenient_12h(_KEY_DATE)} < TIMESTAMP '2025-06-09', false) AS old FROM listed WHERE key LIKE 'log:%'),
unused AS (SELECT 'hashes:' || value AS key FROM occ WHERE value IS NOT NULL GROUP BY value HAVING bool_and(old))
SELECT key, value FROM listed WHERE key NOT IN (SELECT key FROM occ WHERE old) AND key NOT IN (SELECT key FROM unused)"""

# Every distinct trace body of the relayed messages, numbered among those that share its fingerprint.
ARCHIVED_BODIES = f"""WITH msgs AS (SELECT DISTINCT seq, message FROM relay_files WHERE message IS NOT NULL AND strpos(message, ']') > 0),
split AS (SELECT seq, substr(message, strpos(message, ']') + 1) AS body FROM msgs),
bodies AS (SELECT {java_hash('body')} AS fingerprint, body, min(seq) AS first, count(*) AS messages FROM split GROUP BY body)
SELECT fingerprint, CAST(row_number() OVER (PARTITION BY fingerprint ORDER BY first, encode(body)) - 1 AS INTEGER) AS variant, body, messages FROM bodies"""

# The first message of each error that the snapshot does not know, by file and arrival position.
FIRST_MESSAGES_OF_NEW_ERRORS = f"""WITH msgs AS (SELECT seq, message, file_name, file_modified, substr(message, strpos(message, ']') + 1) AS body
  FROM log_files WHERE message IS NOT NULL AND strpos(message, ']') > 0),
hashed AS (SELECT *, CAST({java_hash('body')} AS VARCHAR) AS key FROM msgs)
SELECT key, arg_min(message, (file_modified, file_name, seq)) AS value FROM hashed
WHERE 'hashes:' || key NOT IN (SELECT key FROM kv_dump) GROUP BY key"""

# A live store that started with the snapshot's keys, after all broker records.
SNAPSHOT_REPLACED_BY_BROKER_RECORDS = f"""WITH {BROKER_ENTRIES},
{STORE_ROWS}
SELECT key, value FROM store
UNION ALL SELECT DISTINCT key, value FROM kv_dump WHERE value IS NOT NULL AND key NOT IN (SELECT key FROM store)"""

# The repeats of each error with at most 30 minutes between them, as one row.
INCIDENTS_OF_ERRORS = f"""WITH {BROKER_ENTRIES},
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTES, true) AS starts FROM entries WINDOW w AS (PARTITION BY fingerprint ORDER BY ts, seq)),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY fingerprint ORDER BY ts, seq) AS number FROM marked)
SELECT fingerprint, timezone('UTC', min(ts)) AS started, timezone('UTC', max(ts)) AS ended, count(*) AS entries, arg_min(date_key || ']' || body, (ts, seq)) AS message
FROM numbered GROUP BY fingerprint, number"""

# The store of messages that are at most seven days older than the newest one, by record time.
STORE_OF_SEVEN_DAYS = f"""WITH {BROKER_ENTRIES},
recent AS (SELECT *, (ts, seq) AS place FROM entries WHERE ts >= (SELECT max(ts) FROM entries) - INTERVAL 7 DAYS)
SELECT 'log:' || date_key AS key, CAST(arg_max(fingerprint, place) AS VARCHAR) AS value FROM recent GROUP BY date_key
UNION ALL SELECT 'hashes:' || CAST(fingerprint AS VARCHAR), arg_max(body, place) FROM recent GROUP BY fingerprint"""

# For each captured error, the earlier log messages with the same trace.
ERRORS_KNOWN_BEFORE = f"""WITH {BROKER_ENTRIES},
errors AS (SELECT DISTINCT error_id, timezone('UTC', CAST(raised_at AS TIMESTAMPTZ)) AS raised, ' ERROR ' || trace AS body FROM raised_errors WHERE raised_at IS NOT NULL AND trace IS NOT NULL)
SELECT error_id, timezone('UTC', raised) AS raised_at, count(ts) AS seen, timezone('UTC', min(ts)) AS first_seen, timezone('UTC', max(ts)) AS last_seen
FROM errors LEFT JOIN entries ON entries.body = errors.body AND ts < raised GROUP BY error_id, raised"""

# The timeline's last day.
LAST_DAY_OF_LANDED_FILES = f"""WITH timeline AS ({TIMELINE_OF_LANDED_FILES})
SELECT * FROM timeline WHERE date_trunc('day', ts) = (SELECT max(date_trunc('day', ts)) FROM timeline)"""

# Per day of the messages' own dates and per error: its entries, those of the day before, and whether it is new.
ERRORS_PER_DAY = f"""WITH {FILE_ENTRIES},
messages AS (SELECT DISTINCT seq, date_key, body, fingerprint FROM entries WHERE date_key LIKE '[%'),
dated AS (SELECT CAST({parse_lenient_12h('substr(date_key, 2)')} AS DATE) AS day, fingerprint FROM messages),
counts AS (SELECT day, fingerprint, count(*) AS entries FROM dated WHERE day IS NOT NULL GROUP BY day, fingerprint)
SELECT c.day, c.fingerprint, c.entries, coalesce(p.entries, 0) AS previous,
  NOT EXISTS (SELECT 1 FROM counts e WHERE e.fingerprint = c.fingerprint AND e.day < c.day) AS is_new
FROM counts c LEFT JOIN counts p ON p.fingerprint = c.fingerprint AND p.day = c.day - 1"""

# A snapshot's entries without occurrences before 9 June 2025 and the bodies that only they used.
UNEXPIRED_ENTRIES = f"""WITH listed AS (SELECT DISTINCT key, value, CASE WHEN key LIKE 'log:%' THEN value WHEN key LIKE 'hashes:%' THEN substr(key, 8) END AS number FROM kv_dump WHERE value IS NOT NULL),
loaded AS (SELECT key, value FROM listed WHERE CAST(TRY_CAST(number AS INTEGER) AS VARCHAR) = number),
occ AS (SELECT key, value, coalesce({parse_lenient_12h(_KEY_DATE)} < TIMESTAMP '2025-06-09', false) AS old FROM loaded WHERE key LIKE 'log:%'),
unused AS (SELECT 'hashes:' || value AS key FROM occ GROUP BY value HAVING bool_and(old))
SELECT key, value FROM loaded WHERE key NOT IN (SELECT key FROM occ WHERE old) AND key NOT IN (SELECT key FROM unused)"""
