r"""DuckDB SQL stating what each batch job returns.

Each constant is one query over the stored tables, registered as views
under their table names.  They are written straight from the job
descriptions, independently of the Spark code, and the tests compare both.
Jobs whose result is left to chance or to an estimate have no SQL here.

Shared fragments:

* ``_decode(x)`` reads a BLOB as UTF-8, replacing each maximal ill-formed
  sequence with U+FFFD.  Valid values go through ``decode``; others are
  rewritten in hex: each well-formed sequence is kept, each maximal
  ill-formed subpart (the longest prefix of a well-formed sequence, else
  one byte) becomes EF BF BD.
* ``_tokens(x)`` splits on single ASCII whitespace, dropping trailing
  empty pieces.
* ``_fields(x)``, ``_strip(f)``, ``_cleaned(x)`` split a report on tab and
  remove each field's text through its first colon.
"""

# Well-formed UTF-8 sequences, as space-terminated hex byte pairs.
_WELL_FORMED = ("(?:[0-7][0-9A-F] |C[2-9A-F] [89AB][0-9A-F] |D[0-9A-F] [89AB][0-9A-F] "
                "|E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] "
                "|ED [89][0-9A-F] [89AB][0-9A-F] |F0 [9AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] "
                "|F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )")
# Maximal ill-formed subparts: truncated well-formed prefixes, longest first, else any one byte.
_ILL_FORMED = ("(?:F0 [9AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] "
               "|F4 8[0-9A-F] [89AB][0-9A-F] |F0 [9AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] "
               "|E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] |[0-9A-F][0-9A-F] )")

_WS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"
_WS_CLASS = r"[ \t\n\x0B\f\r]"


def _decode(x: str) -> str:
    hexed = f"regexp_replace(hex({x}), '(..)', '\\1 ', 'g')"
    marked = f"regexp_replace({hexed}, '({_WELL_FORMED})|({_ILL_FORMED})', '\\1|\\2#', 'g')"
    fixed = f"regexp_replace(regexp_replace({marked}, '\\|[0-9A-F ]+#', 'EF BF BD ', 'g'), '\\|#', '', 'g')"
    return f"coalesce(try(decode({x})), decode(unhex(replace({fixed}, ' ', ''))))"


def _tokens(x: str) -> str:
    return (f"(CASE WHEN rtrim({x}, {_WS}) = '' AND {x} <> '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array(rtrim({x}, {_WS}), '{_WS_CLASS}') END)")


def _fields(x: str) -> str:
    return (f"(CASE WHEN rtrim({x}, chr(9)) = '' AND {x} <> '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({x}, chr(9)), chr(9)) END)")


def _strip(f: str) -> str:
    return f"(CASE WHEN instr({f}, ':') > 0 THEN substr({f}, instr({f}, ':') + 1) ELSE {f} END)"


def _label(f: str) -> str:
    return f"(CASE WHEN instr({f}, ':') > 0 THEN substr({f}, 1, instr({f}, ':') - 1) END)"


def _cleaned(x: str) -> str:
    return f"list_transform({_fields(x)}, lambda f: {_strip('f')})"


def _separated(x: str) -> str:
    return f"array_to_string({_cleaned(x)}, chr(9))"


def _terminated(x: str) -> str:
    return f"(CASE WHEN len({_fields(x)}) = 0 THEN '' ELSE {_separated(x)} || chr(9) END)"


def _millis(f: str) -> str:
    return (f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') AND try_cast({f} AS BIGINT) "
            f"BETWEEN -62135596800000 AND 253402300799999 THEN try_cast({f} AS BIGINT) END)")


def _ts(us: str) -> str:
    return f"timezone('UTC', make_timestamp({us}))"


def _floor_us(ts: str, n: int) -> str:
    return f"(epoch_us({ts}) - (((epoch_us({ts}) % {n}) + {n}) % {n}))"


def _date_bucket(ms: str) -> str:
    return f"coalesce(CAST(CAST(make_timestamp({ms} * 1000) AS DATE) AS VARCHAR), 'invalid')"


def _hour_bucket(ts: str, offset_h: int = 0) -> str:
    return f"strftime(make_timestamp(epoch_us({ts}) + {offset_h} * 3600000000), '%Y-%m-%d--%H')"


_LINES = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_messages'
_REPORTS = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM report_messages'
_BOTH = ('SELECT DISTINCT ON (topic, "partition", "offset") * FROM '
         '(SELECT * FROM line_messages UNION ALL SELECT * FROM report_messages)')

_LINE_RECS = f'lr AS (SELECT "partition", "offset", topic, timestamp, timestampType, value, {_decode("value")} AS line FROM ({_LINES}))'
_REPORT_RECS = (f'rr AS (SELECT "partition", "offset", timestamp, key, value, {_decode("value")} AS line '
                f'FROM ({_REPORTS}) WHERE value IS NOT NULL)')
_TIMED_TOKENS = (f'tok AS (SELECT timestamp, unnest({_tokens("line")}) AS word FROM lr WHERE timestampType <> -1)')
_STRUCTURED = (
    "st AS (SELECT \"partition\", \"offset\", timestamp, "
    "CASE WHEN regexp_full_match(c[1], '[0-9]+') THEN try_cast(c[1] AS BIGINT) END AS report_id, "
    "c[2] AS station, trim(c[3], ' ') AS status, "
    "CASE WHEN regexp_full_match(c[4], '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(c[4] AS DOUBLE) END AS score, "
    f"c[5] AS note, {_ts(_millis('c[6]') + ' * 1000')} AS event_time, list_slice(c, 7, len(c)) AS extra "
    f"FROM (SELECT *, {_cleaned('line')} AS c FROM rr))"
)


def _latest(group: str, topic: str) -> str:
    return (f"res AS (SELECT \"partition\", \"offset\" AS resume FROM offset_commits "
            f"WHERE group_id = '{group}' AND topic = '{topic}' "
            f"QUALIFY row_number() OVER (PARTITION BY group_id, topic, \"partition\" "
            f"ORDER BY checkpoint_id DESC, committed_at DESC, \"offset\" DESC) = 1)")


MESSAGES_TO_LINES_SQL = f'SELECT topic, "partition", "offset", {_decode("value")} AS line FROM ({_BOTH})'

SOCKET_TO_TOPIC_RELAY_SQL = "SELECT NULL::BLOB AS key, encode(value) AS value, timestamp FROM socket_lines"

LINES_TO_MESSAGES_SQL = (f'SELECT "partition", "offset", NULL::BLOB AS key, encode({_decode("value")}) AS value '
                         f'FROM ({_LINES}) WHERE value IS NOT NULL')

MESSAGE_DECODE_QUARANTINE_SQL = (
    'SELECT topic, "partition", "offset", '
    "CASE WHEN value IS NULL THEN 'tombstone' WHEN try(decode(value)) IS NULL THEN 'invalid_utf8' ELSE 'ok' END AS status, "
    f'try(decode(value)) AS line FROM ({_BOTH})')

TOPIC_TAIL_SQL = f'SELECT "partition", "offset", {_decode("value")} AS line FROM ({_LINES})'

TOPIC_TAIL_RESUME_SQL = (f'WITH {_latest("topic-tail", "lines.raw")} '
                         f'SELECT l."partition", l."offset", {_decode("l.value")} AS line '
                         f'FROM ({_LINES}) l JOIN res ON l."partition" = res."partition" WHERE l."offset" >= res.resume')

ENVELOPE_PROFILE_SQL = f"""
WITH raw AS (SELECT * FROM line_messages UNION ALL SELECT * FROM report_messages),
rows_ AS (SELECT topic, "partition", count(*) AS rows FROM raw GROUP BY ALL),
recs AS (SELECT *, lag(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM ({_BOTH}))
SELECT r.topic, r."partition", rows_.rows, count(*) AS records, rows_.rows - count(*) AS repeated_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       count(*) FILTER (WHERE timestamp < prev_ts) AS out_of_order
FROM recs r JOIN rows_ USING (topic, "partition") GROUP BY r.topic, r."partition", rows_.rows
"""

OFFSET_GAPS_SQL = f"""
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM ({_BOTH}))
WHERE "offset" > prev + 1
"""

LATEST_COMMITS_SQL = """
SELECT group_id, topic, "partition", "offset", checkpoint_id, committed_at FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                           ORDER BY checkpoint_id DESC, committed_at DESC, "offset" DESC) = 1
"""

CONSUMER_LAG_SQL = f"""
WITH latest AS ({LATEST_COMMITS_SQL}),
recs AS (SELECT topic, "partition", "offset" FROM ({_BOTH})),
ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM recs GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l."offset" AS committed_offset,
       coalesce(ends.e, l."offset") AS log_end_offset, coalesce(ends.e, l."offset") - l."offset" AS lag,
       (SELECT count(*) FROM recs r WHERE r.topic = l.topic AND r."partition" = l."partition" AND r."offset" >= l."offset") AS pending_records
FROM latest l LEFT JOIN ends ON ends.topic = l.topic AND ends."partition" = l."partition"
"""

COMMIT_REWINDS_SQL = """
WITH c AS (SELECT group_id, topic, "partition", checkpoint_id, "offset" FROM offset_commits
           QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition", checkpoint_id
                                      ORDER BY committed_at DESC, "offset" DESC) = 1),
p AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY checkpoint_id) AS prev FROM c)
SELECT group_id, topic, "partition", checkpoint_id, "offset", prev AS previous_offset FROM p WHERE "offset" < prev
"""

TOKENIZE_SQL = f"""
WITH {_LINE_RECS}, t AS (SELECT "partition", "offset", {_tokens("line")} AS a FROM lr)
SELECT "partition", "offset", CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS token FROM t
"""

WORD_TOTALS_SQL = f"""
WITH {_LINE_RECS}, t AS (SELECT unnest({_tokens("line")}) AS word FROM lr)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

NORMALIZED_WORD_TOTALS_SQL = f"""
WITH {_LINE_RECS}, t AS (SELECT unnest({_tokens("line")}) AS word FROM lr)
SELECT lower(nfc_normalize(word)) AS word, count(*) AS count FROM t GROUP BY 1
"""

SOCKET_WORD_COUNT_5S_SQL = f"""
WITH t AS (SELECT timestamp, unnest({_tokens("value")}) AS word FROM socket_lines),
c AS (SELECT {_floor_us("timestamp", 5000000)} AS s, word, count(*) AS count FROM t GROUP BY ALL)
SELECT {_ts("s")} AS window_start, {_ts("s + 5000000")} AS window_end, word, count,
       'WordWithCount(' || word || ',' || count || ')' AS rendered FROM c
"""

TOPIC_WORD_COUNT_2S_SQL = f"""
WITH {_LINE_RECS}, {_TIMED_TOKENS},
c AS (SELECT {_floor_us("timestamp", 2000000)} AS s, word, count(*) AS count FROM tok GROUP BY ALL)
SELECT {_ts("s")} AS window_start, {_ts("s + 2000000")} AS window_end, word, count,
       'WordWithCount(' || word || ',' || count || ')' AS message FROM c
"""

TOPIC_WORD_COUNT_SLIDING_SQL = f"""
WITH {_LINE_RECS}, {_TIMED_TOKENS},
c AS (SELECT {_floor_us("timestamp", 1000000)} - k * 1000000 AS s, word, count(*) AS count
      FROM tok, range(2) r(k) GROUP BY ALL)
SELECT {_ts("s")} AS window_start, {_ts("s + 2000000")} AS window_end, word, count,
       'WordWithCount{{word=''' || word || ''', count=' || count || '}}' AS message FROM c
"""

_MINUTE_COUNTS = (f"mc AS (SELECT {_floor_us('timestamp', 60000000)} AS s, word, count(*) AS count "
                  f"FROM tok GROUP BY ALL)")

TOP_WORDS_PER_WINDOW_SQL = f"""
WITH {_LINE_RECS}, {_TIMED_TOKENS}, {_MINUTE_COUNTS},
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY count DESC, word) AS rank FROM mc)
SELECT {_ts("s")} AS window_start, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10
"""

DISTINCT_WORDS_PER_WINDOW_SQL = f"""
WITH {_LINE_RECS},
l AS (SELECT {_floor_us("timestamp", 60000000)} AS s, value, {_tokens("line")} AS a FROM lr WHERE timestampType <> -1),
lines_ AS (SELECT s, count(value) AS lines, sum(coalesce(len(a), 0)) AS tokens FROM l GROUP BY s),
d AS (SELECT s, count(DISTINCT w) AS distinct_words FROM (SELECT s, unnest(a) AS w FROM l) GROUP BY s)
SELECT {_ts("lines_.s")} AS window_start, lines, CAST(tokens AS BIGINT) AS tokens, coalesce(distinct_words, 0) AS distinct_words
FROM lines_ LEFT JOIN d USING (s)
"""

APPROX_HEAVY_HITTERS_SQL = f"""
WITH {_LINE_RECS}, {_TIMED_TOKENS},
c AS (SELECT {_floor_us("timestamp", 3600000000)} AS h, word, count(*) AS n FROM tok GROUP BY ALL),
tot AS (SELECT h, sum(n) AS total FROM c GROUP BY h)
SELECT {_ts("h")} AS hour_start, word, n AS est_count FROM c JOIN tot USING (h) WHERE n >= 0.01 * total
"""

WORD_BURST_DETECTION_SQL = f"""
WITH {_LINE_RECS}, {_TIMED_TOKENS}, {_MINUTE_COUNTS}
SELECT {_ts("a.s")} AS window_start, a.word, a.count, coalesce(b.count, 0) AS prev_count
FROM mc a LEFT JOIN mc b ON b.word = a.word AND b.s = a.s - 60000000
WHERE a.count >= 20 AND a.count >= 5 * coalesce(b.count, 0)
"""

WORD_EWMA_TREND_SQL = f"""
WITH RECURSIVE {_LINE_RECS}, {_TIMED_TOKENS}, {_MINUTE_COUNTS},
seq AS (SELECT word, s // 60000000 AS m, CAST(count AS DOUBLE) AS x,
               row_number() OVER (PARTITION BY word ORDER BY s) AS i FROM mc),
last_m AS (SELECT max(m) AS big_m FROM seq),
rec AS (SELECT word, i, m AS last, x AS e, x AS peak, m AS first FROM seq WHERE i = 1
        UNION ALL
        SELECT s.word, s.i, s.m, pow(0.7, s.m - r.last) * r.e + 0.3 * s.x,
               greatest(r.peak, pow(0.7, s.m - r.last) * r.e + 0.3 * s.x), r.first
        FROM rec r JOIN seq s ON s.word = r.word AND s.i = r.i + 1)
SELECT word, {_ts("first * 60000000")} AS first_minute, e * pow(0.7, big_m - last) AS ewma, peak
FROM rec, last_m QUALIFY row_number() OVER (PARTITION BY word ORDER BY i DESC) = 1
"""

SOCKET_SESSIONS_SQL = f"""
WITH l AS (SELECT timestamp, len({_tokens("value")}) AS n FROM socket_lines),
d AS (SELECT DISTINCT timestamp FROM l),
f AS (SELECT timestamp, sum(CASE WHEN prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) > 30000000 THEN 1 ELSE 0 END)
                        OVER (ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT timestamp, lag(timestamp) OVER (ORDER BY timestamp) AS prev FROM d))
SELECT min(timestamp) AS session_start, max(timestamp) + INTERVAL 30 SECOND AS session_end,
       count(*) AS lines, CAST(sum(n) AS BIGINT) AS tokens FROM l JOIN f USING (timestamp) GROUP BY sid
"""

REPORT_NOTE_WORD_COUNTS_SQL = f"""
WITH {_REPORT_RECS}, n AS (SELECT {_cleaned("line")}[5] AS note FROM rr),
t AS (SELECT unnest({_tokens("note")}) AS word FROM n)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

_ARRIVED_LINES = f"""{_LINE_RECS},
ar AS (SELECT "partition", "offset", min(arrived_at) AS arrived_at FROM record_arrivals WHERE topic = 'lines.raw' GROUP BY ALL),
al AS (SELECT "partition", "offset", timestamp, line, max(timestamp) OVER (
           ORDER BY epoch_us(coalesce(arrived_at, timestamp)) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
       FROM lr LEFT JOIN ar USING ("partition", "offset") WHERE timestampType <> -1)"""

EVENT_TIME_WORD_COUNT_SQL = f"""
WITH {_ARRIVED_LINES},
f AS (SELECT {_floor_us("timestamp", 2000000)} AS s, line,
             coalesce({_floor_us("timestamp", 2000000)} + 2000000 <= epoch_us(seen) - 10000000, false) AS late FROM al),
t AS (SELECT s, late, unnest({_tokens("line")}) AS word FROM f)
SELECT {_ts("s")} AS window_start, {_ts("s + 2000000")} AS window_end, word,
       count(*) FILTER (WHERE NOT late) AS count, count(*) FILTER (WHERE late) AS dropped_late
FROM t GROUP BY s, word
"""

LATE_LINES_SQL = f"""
WITH {_ARRIVED_LINES}, e AS (SELECT *, {_floor_us("timestamp", 2000000)} + 2000000 AS e FROM al)
SELECT "partition", "offset", {_ts("e")} AS window_end, seen AS latest_seen, coalesce(len({_tokens("line")}), 0) AS tokens
FROM e WHERE e <= epoch_us(seen)
"""

REPORT_FIELDS_SQL = f"""
WITH {_REPORT_RECS}, f AS (SELECT "partition", "offset", {_fields("line")} AS a FROM rr)
SELECT "partition", "offset", CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS field FROM f
"""

STRIP_LABELS_SQL = f"""
WITH f AS ({REPORT_FIELDS_SQL})
SELECT "partition", "offset", pos, {_label("field")} AS label, {_strip("field")} AS value FROM f
"""

REPORT_REPUBLISH_SQL = f'WITH {_REPORT_RECS} SELECT "partition", "offset", {_separated("line")} AS cleaned FROM rr'

REPORT_ARCHIVE_HOURLY_SQL = (f'WITH {_REPORT_RECS} SELECT "partition", "offset", {_hour_bucket("timestamp")} AS bucket, '
                             f'{_terminated("line")} AS line FROM rr')

REPORT_ARCHIVE_EVENT_DATE_SQL = (f'WITH {_REPORT_RECS} SELECT "partition", "offset", '
                                 f'{_date_bucket(_millis(_cleaned("line") + "[6]"))} AS bucket, '
                                 f'{_terminated("line")} AS line FROM rr')

REPORT_EXPORT_RUN_DATE_SQL = (f"WITH {_REPORT_RECS} SELECT \"partition\", \"offset\", "
                              f"CAST(timezone('UTC', now()) AS DATE) AS run_date, {_terminated('line')} AS line FROM rr")

REPORT_VALIDATION_SQL = f"""
WITH r AS (SELECT "partition", "offset", value, {_decode("value")} AS line FROM ({_REPORTS}))
SELECT "partition", "offset",
  CASE WHEN value IS NULL THEN 'tombstone'
       WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
       WHEN replace(line, chr(9), '') = '' THEN 'empty'
       WHEN len({_fields("line")}) < 6 THEN 'short'
       WHEN {_millis(_strip(_fields("line") + "[6]"))} IS NULL THEN 'bad_time'
       ELSE 'ok' END AS status
FROM r
"""

REPORT_STRUCTURED_SQL = (f'WITH {_REPORT_RECS}, {_STRUCTURED} SELECT "partition", "offset", report_id, station, status, '
                         f'score, note, event_time, extra FROM st')

_VERSIONS = f"{_REPORT_RECS}, {_STRUCTURED}, v AS (SELECT * FROM st WHERE report_id IS NOT NULL AND event_time IS NOT NULL)"

REPORT_LATEST_UPSERT_SQL = f"""
WITH {_VERSIONS}
SELECT report_id, station, status, score, event_time, "partition", "offset",
       count(*) OVER (PARTITION BY report_id) AS versions FROM v
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY event_time DESC, timestamp DESC, "partition" DESC, "offset" DESC) = 1
"""

REPORT_STATUS_CHANGES_SQL = f"""
WITH {_VERSIONS},
n AS (SELECT *, translate(status, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ns,
             lag(translate(status, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) OVER (PARTITION BY report_id ORDER BY event_time, timestamp, "partition", "offset") AS prev_ns,
             row_number() OVER (PARTITION BY report_id ORDER BY event_time, timestamp, "partition", "offset") AS i FROM v)
SELECT report_id, event_time, "partition", "offset", prev_ns AS old_status, ns AS new_status
FROM n WHERE i > 1 AND ns IS DISTINCT FROM prev_ns
"""

REPORT_REVISION_LATENCY_SQL = f"""
WITH {_VERSIONS},
per AS (SELECT report_id, count(*) AS versions,
               max(epoch_us(timestamp) // 1000) - min(epoch_us(timestamp) // 1000) AS span_ms FROM v GROUP BY report_id),
latest AS (SELECT report_id, station FROM v
           QUALIFY row_number() OVER (PARTITION BY report_id
                                      ORDER BY event_time DESC, timestamp DESC, "partition" DESC, "offset" DESC) = 1)
SELECT station, count(*) AS revised_reports, avg(span_ms) AS avg_span_ms, max(span_ms) AS max_span_ms
FROM per JOIN latest USING (report_id) WHERE versions > 1 GROUP BY station
"""

REPORT_FIELD_PROFILE_SQL = f"""
WITH f AS ({REPORT_FIELDS_SQL})
SELECT pos, count(*) AS records, count(*) FILTER (WHERE field = '') AS empty,
       count(*) FILTER (WHERE instr(field, ':') > 0) AS labelled, max(length(field)) AS max_chars
FROM f GROUP BY pos
"""

REPORT_LABEL_CATALOG_SQL = f"""
WITH f AS ({REPORT_FIELDS_SQL})
SELECT pos, {_label("field")} AS label, count(*) AS fields FROM f WHERE instr(field, ':') > 0 GROUP BY ALL
"""

REPORT_ID_CONFLICTS_SQL = f"""
WITH {_REPORT_RECS}, {_STRUCTURED}
SELECT report_id, count(DISTINCT coalesce(station, chr(0) || 'null')) AS stations, count(*) AS records
FROM st WHERE report_id IS NOT NULL GROUP BY report_id HAVING count(DISTINCT coalesce(station, chr(0) || 'null')) > 1
"""

_LATENESS = (f"lt AS (SELECT {_floor_us('timestamp', 3600000000)} AS h, "
             f"epoch_us(timestamp) // 1000 - epoch_us(event_time) // 1000 AS lateness FROM st WHERE event_time IS NOT NULL)")

REPORT_LATENESS_SQL = f"""
WITH {_REPORT_RECS}, {_STRUCTURED}, {_LATENESS}
SELECT {_ts("h")} AS hour_start, count(*) AS records, count(*) FILTER (WHERE lateness > 60000) AS late_1m,
       count(*) FILTER (WHERE lateness > 86400000) AS late_1d, count(*) FILTER (WHERE lateness < 0) AS early,
       max(lateness) AS max_lateness_ms
FROM lt GROUP BY h
"""

REPORT_DEDUP_SQL = f"""
WITH r AS ({_REPORTS})
SELECT a."partition", a."offset", a.key, a.value, a.timestamp FROM r a
WHERE a.value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM r b WHERE b."partition" = a."partition" AND b."offset" < a."offset"
    AND b.key IS NOT DISTINCT FROM a.key AND b.value = a.value
    AND abs(epoch_us(b.timestamp) // 1000 - epoch_us(a.timestamp) // 1000) <= 5000)
"""

ARCHIVE_BUCKET_CROSSTAB_SQL = f"""
WITH {_REPORT_RECS}
SELECT {_hour_bucket("timestamp", 8)} AS arrival_bucket,
       {_date_bucket(_millis(_cleaned("line") + "[6]"))} AS event_bucket, count(*) AS records
FROM rr GROUP BY ALL
"""

REPORT_REPUBLISH_RESUME_SQL = (f'WITH {_REPORT_RECS}, {_latest("report-republisher", "reports.raw")} '
                               f'SELECT rr."partition", rr."offset", {_separated("line")} AS cleaned '
                               f'FROM rr JOIN res ON rr."partition" = res."partition" WHERE rr."offset" >= res.resume')

REPORT_ARCHIVE_RESUME_SQL = (f'WITH {_REPORT_RECS}, {_latest("report-archiver", "reports.raw")} '
                             f'SELECT rr."partition", rr."offset", {_hour_bucket("timestamp")} AS bucket, '
                             f'{_terminated("line")} AS line '
                             f'FROM rr JOIN res ON rr."partition" = res."partition" WHERE rr."offset" >= res.resume')

STATION_DAILY_SUMMARY_SQL = f"""
WITH {_REPORT_RECS}, {_STRUCTURED}
SELECT station, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS event_date,
       count(DISTINCT report_id) AS reports, count(*) AS versions,
       count(*) FILTER (WHERE translate(status, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'FAIL') AS fails, avg(score) AS avg_score
FROM st WHERE station IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

STATION_RATE_PER_MINUTE_SQL = f"""
SELECT {_decode("key")} AS station, {_ts(_floor_us("timestamp", 60000000))} AS window_start, count(*) AS records
FROM ({_REPORTS}) WHERE key IS NOT NULL GROUP BY ALL
"""

STATION_SESSIONS_SQL = f"""
WITH {_REPORT_RECS}, {_STRUCTURED},
s AS (SELECT station, event_time, report_id FROM st WHERE station IS NOT NULL AND event_time IS NOT NULL),
d AS (SELECT DISTINCT station, event_time FROM s),
f AS (SELECT station, event_time,
             sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY station ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(event_time) OVER (PARTITION BY station ORDER BY event_time) AS prev FROM d))
SELECT station, min(event_time) AS session_start, max(event_time) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS reports, count(DISTINCT report_id) AS distinct_reports
FROM s JOIN f USING (station, event_time) GROUP BY station, sid
"""

_ENTRIES = ("e AS (SELECT *, regexp_extract(file, '[^/]*$') AS name, "
            "regexp_extract(file, '(^|/)([^/]*)/[^/]*$', 2) AS folder, "
            "NOT (starts_with(regexp_extract(file, '[^/]*$'), '.') OR starts_with(regexp_extract(file, '[^/]*$'), '_')) AS finished "
            "FROM report_archive)")

ARCHIVE_BUCKET_STATS_SQL = f"""
WITH {_ENTRIES}
SELECT folder, count(DISTINCT file) FILTER (WHERE finished) AS finished_files,
       count(DISTINCT file) FILTER (WHERE NOT finished) AS hidden_files,
       count(*) FILTER (WHERE finished) AS visible_lines, count(*) FILTER (WHERE NOT finished) AS hidden_lines,
       max(modified) FILTER (WHERE finished) AS last_modified
FROM e GROUP BY folder
"""

ARCHIVE_DUPLICATES_SQL = f"""
WITH {_ENTRIES}
SELECT value, count(*) FILTER (WHERE finished) AS visible_copies, count(*) FILTER (WHERE NOT finished) AS hidden_copies
FROM e WHERE regexp_matches(value, '^[0-9]+\\t') GROUP BY value HAVING count(*) > 1
"""

ARCHIVE_RELOAD_SQL = f"""
WITH {_ENTRIES}
SELECT folder, file, {_fields("value")} AS fields,
       CASE WHEN regexp_full_match({_fields("value")}[1], '[0-9]+') THEN try_cast({_fields("value")}[1] AS BIGINT) END AS report_id
FROM e WHERE finished
"""

ARCHIVE_COMPACTION_SQL = f"""
WITH {_ENTRIES}
SELECT folder, count(*) AS lines, CAST(sum(strlen(value) + 1) AS BIGINT) AS bytes FROM e WHERE finished GROUP BY folder
"""

ARCHIVE_RECONCILE_SQL = f"""
WITH {_ENTRIES}, {_REPORT_RECS}, {_latest("report-archiver", "reports.raw")},
c AS (SELECT rr."partition", rr."offset", regexp_split_to_array({_terminated("line")}, '\\r\\n|\\r|\\n') AS p
      FROM rr JOIN res ON rr."partition" = res."partition" WHERE rr."offset" < res.resume),
t AS (SELECT "partition", "offset", CASE WHEN p[len(p)] = '' THEN list_slice(p, 1, len(p) - 1) ELSE p END AS p FROM c),
fin AS (SELECT DISTINCT value FROM e WHERE finished)
SELECT "partition", "offset",
       coalesce((SELECT bool_and(x IN (SELECT value FROM fin)) FROM (SELECT unnest(t.p) AS x)), true) AS archived
FROM t
"""

WORD_COUNT_RESTART_SQL = f"""
WITH {_LINE_RECS}, {_latest("wordcount-2s", "lines.raw")},
recs AS (SELECT lr.*, lr."offset" < res.resume AS saved FROM lr JOIN res ON lr."partition" = res."partition"
         WHERE timestampType <> -1),
stop AS (SELECT max(timestamp) AS t FROM recs WHERE saved),
w AS (SELECT {_floor_us("timestamp", 2000000)} AS s, saved, line FROM recs, stop
      WHERE {_floor_us("timestamp", 2000000)} + 2000000 > epoch_us(stop.t) - 10000000),
t AS (SELECT s, saved, unnest({_tokens("line")}) AS word FROM w),
c AS (SELECT s, word, count(*) FILTER (WHERE saved) AS saved_count, count(*) AS count FROM t GROUP BY ALL)
SELECT {_ts("s")} AS window_start, {_ts("s + 2000000")} AS window_end, word, saved_count, count FROM c
WHERE s IN (SELECT s FROM c GROUP BY s HAVING sum(saved_count) > 0)
"""

ORACLE_SQL: dict[str, str] = {
    "messages_to_lines": MESSAGES_TO_LINES_SQL,
    "lines_to_messages": LINES_TO_MESSAGES_SQL,
    "socket_to_topic_relay": SOCKET_TO_TOPIC_RELAY_SQL,
    "message_decode_quarantine": MESSAGE_DECODE_QUARANTINE_SQL,
    "topic_tail": TOPIC_TAIL_SQL,
    "topic_tail_resume": TOPIC_TAIL_RESUME_SQL,
    "envelope_profile": ENVELOPE_PROFILE_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "latest_commits": LATEST_COMMITS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "commit_rewinds": COMMIT_REWINDS_SQL,
    "tokenize": TOKENIZE_SQL,
    "word_totals": WORD_TOTALS_SQL,
    "normalized_word_totals": NORMALIZED_WORD_TOTALS_SQL,
    "socket_word_count_5s": SOCKET_WORD_COUNT_5S_SQL,
    "topic_word_count_2s": TOPIC_WORD_COUNT_2S_SQL,
    "topic_word_count_sliding": TOPIC_WORD_COUNT_SLIDING_SQL,
    "top_words_per_window": TOP_WORDS_PER_WINDOW_SQL,
    "distinct_words_per_window": DISTINCT_WORDS_PER_WINDOW_SQL,
    "approx_heavy_hitters": APPROX_HEAVY_HITTERS_SQL,
    "word_burst_detection": WORD_BURST_DETECTION_SQL,
    "word_ewma_trend": WORD_EWMA_TREND_SQL,
    "socket_sessions": SOCKET_SESSIONS_SQL,
    "report_note_word_counts": REPORT_NOTE_WORD_COUNTS_SQL,
    "event_time_word_count": EVENT_TIME_WORD_COUNT_SQL,
    "late_lines": LATE_LINES_SQL,
    "report_fields": REPORT_FIELDS_SQL,
    "strip_labels": STRIP_LABELS_SQL,
    "report_republish": REPORT_REPUBLISH_SQL,
    "report_archive_hourly": REPORT_ARCHIVE_HOURLY_SQL,
    "report_archive_event_date": REPORT_ARCHIVE_EVENT_DATE_SQL,
    "report_export_run_date": REPORT_EXPORT_RUN_DATE_SQL,
    "report_validation": REPORT_VALIDATION_SQL,
    "report_structured": REPORT_STRUCTURED_SQL,
    "report_latest_upsert": REPORT_LATEST_UPSERT_SQL,
    "report_status_changes": REPORT_STATUS_CHANGES_SQL,
    "report_revision_latency": REPORT_REVISION_LATENCY_SQL,
    "report_field_profile": REPORT_FIELD_PROFILE_SQL,
    "report_label_catalog": REPORT_LABEL_CATALOG_SQL,
    "report_id_conflicts": REPORT_ID_CONFLICTS_SQL,
    "report_lateness": REPORT_LATENESS_SQL,
    "report_dedup": REPORT_DEDUP_SQL,
    "archive_bucket_crosstab": ARCHIVE_BUCKET_CROSSTAB_SQL,
    "report_republish_resume": REPORT_REPUBLISH_RESUME_SQL,
    "report_archive_resume": REPORT_ARCHIVE_RESUME_SQL,
    "archive_bucket_stats": ARCHIVE_BUCKET_STATS_SQL,
    "archive_duplicates": ARCHIVE_DUPLICATES_SQL,
    "archive_reload": ARCHIVE_RELOAD_SQL,
    "archive_compaction": ARCHIVE_COMPACTION_SQL,
    "archive_reconcile": ARCHIVE_RECONCILE_SQL,
    "word_count_restart": WORD_COUNT_RESTART_SQL,
}
