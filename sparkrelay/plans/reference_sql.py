"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant runs over the input tables registered as views under their own
names and returns the same rows as the Spark job of the same purpose; the
tests compare the two.
"""

OFFSET_CHECKPOINT = """
SELECT topic, "partition", max("offset") AS last_offset, max("offset") + 1 AS commit_offset
FROM topic_log GROUP BY topic, "partition"
"""

DELIVERY_KEYS = """
SELECT DISTINCT topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS delivery_key,
       topic, "partition", "offset"
FROM topic_log
"""

LAST_SET_PER_KEY = """
SELECT key, value, expires_at FROM (
  SELECT key, value, expires_at,
         row_number() OVER (PARTITION BY key ORDER BY issued_at DESC, op_id DESC) AS rn
  FROM state_ops WHERE op = 'set') WHERE rn = 1
"""

STATE_LOOKUP = """
WITH latest AS (
  SELECT key, value, expires_at FROM (
    SELECT key, value, expires_at,
           row_number() OVER (PARTITION BY key ORDER BY issued_at DESC, op_id DESC) AS rn
    FROM state_ops WHERE op = 'set' AND issued_at <= TIMESTAMPTZ '2026-06-04 12:00:00+00') WHERE rn = 1),
keys AS (SELECT DISTINCT key FROM state_ops)
SELECT k.key,
       CASE WHEN l.key IS NOT NULL AND (l.expires_at IS NULL OR TIMESTAMPTZ '2026-06-04 12:00:00+00' < l.expires_at)
            THEN l.value END AS value,
       (l.key IS NOT NULL AND (l.expires_at IS NULL OR TIMESTAMPTZ '2026-06-04 12:00:00+00' < l.expires_at)
        AND l.value IS NOT NULL) AS found
FROM keys k LEFT JOIN latest l USING (key)
"""

LATENCY_HISTOGRAM = """
WITH b(le) AS (VALUES (0.001), (0.005), (0.01), (0.025), (0.05), (0.1), (0.25), (0.5), (1.0), (2.5), (5.0)),
g AS (SELECT sink, operation, outcome, count(*) AS count, sum(duration_s) AS sum_s
      FROM write_attempts GROUP BY ALL)
SELECT g.sink, g.operation, g.outcome, CAST(b.le AS DOUBLE) AS le,
       (SELECT count(*) FROM write_attempts w WHERE w.sink = g.sink AND w.operation = g.operation
          AND w.outcome = g.outcome AND w.duration_s <= b.le) AS cumulative_count,
       g.count, g.sum_s
FROM g CROSS JOIN b
"""

SINK_ERROR_REPORT = """
WITH base AS (
  SELECT sink, target, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'error') AS failed,
         coalesce(sum(rows) FILTER (WHERE outcome = 'ok'), 0) AS rows_written,
         coalesce(sum(bytes) FILTER (WHERE outcome = 'ok'), 0) AS bytes_written
  FROM write_attempts GROUP BY sink, target),
types AS (
  SELECT sink, target, error_type,
         row_number() OVER (PARTITION BY sink, target ORDER BY count(*) DESC, error_type) AS rn
  FROM write_attempts WHERE outcome = 'error' GROUP BY sink, target, error_type)
SELECT b.sink, b.target, b.attempts, b.failed, b.rows_written, b.bytes_written,
       b.failed / b.attempts AS error_share, t.error_type AS top_error_type
FROM base b LEFT JOIN types t ON t.sink = b.sink AND t.target = b.target AND t.rn = 1
"""

ATTEMPTS_AFTER_CURSOR = """
SELECT attempt_id, sink, started_at, outcome FROM write_attempts WHERE attempt_id > 50
"""

SQL_SINK_ATTEMPTS_SINCE = """
SELECT attempt_id, operation, outcome, started_at, duration_s, sqlstate FROM write_attempts
WHERE sink = 'sql' AND started_at >= TIMESTAMPTZ '2026-06-05 00:00:00+00'
"""

ALL_ATTEMPTS = """
SELECT attempt_id, sink, target, operation, outcome, started_at, duration_s, rows, bytes, error_type,
       error_message, sqlstate FROM write_attempts
"""

ATTEMPTS_IN_ORDER = """
SELECT row_number() OVER (ORDER BY started_at, attempt_id) AS position, attempt_id, sink, duration_s
FROM write_attempts
"""

OPS_AFTER_KEYSET = """
SELECT row_number() OVER (ORDER BY issued_at, op_id) AS position, op_id, key, op, issued_at
FROM state_ops
WHERE issued_at > TIMESTAMPTZ '2026-06-04 00:00:00+00'
   OR (issued_at = TIMESTAMPTZ '2026-06-04 00:00:00+00' AND op_id > 0)
"""

PARTITION_LAG = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY sampled_at DESC) AS rn
    FROM consumer_offsets) WHERE rn = 1),
lagged AS (
  SELECT group_id, topic, "partition",
         CASE WHEN end_offset IS NOT NULL AND position IS NOT NULL THEN greatest(end_offset - position, 0) END AS lag,
         CASE WHEN end_offset IS NOT NULL AND committed_offset IS NOT NULL
              THEN greatest(end_offset - committed_offset, 0) END AS commit_lag
  FROM latest)
SELECT group_id, topic, "partition", lag AS total_lag, commit_lag AS total_commit_lag, lag AS max_lag,
       CASE WHEN lag > 0 THEN 1 ELSE 0 END AS lagging FROM lagged
UNION ALL
SELECT group_id, NULL, NULL, sum(lag), sum(commit_lag), max(lag), count(*) FILTER (WHERE lag > 0)
FROM lagged GROUP BY group_id
"""

RECONCILE_BATCH = """
WITH per AS (
  SELECT request_id, count(*) AS n, min(result_id) AS rid, min(status) AS st
  FROM completions WHERE request_id IS NOT NULL GROUP BY request_id)
SELECT p.request_id, p.batch_id, coalesce(per.n, 0) AS result_count,
       CASE WHEN per.n IS NULL THEN 'missing' WHEN per.n >= 2 THEN 'duplicate'
            WHEN per.st <> 'succeeded' THEN 'failed' ELSE 'ok' END AS status,
       CASE WHEN per.n = 1 THEN per.rid END AS result_id
FROM prompts p LEFT JOIN per USING (request_id)
UNION ALL
SELECT c.request_id, c.batch_id, 1, CASE WHEN c.request_id IS NULL THEN 'unnamed' ELSE 'unknown' END, c.result_id
FROM completions c WHERE c.request_id IS NULL OR c.request_id NOT IN (SELECT request_id FROM prompts)
"""

REPLAYABLE_DLQ_ROWS = """
WITH distinct_rows AS (SELECT DISTINCT * FROM dlq_rows),
top AS (
  SELECT *, row_number() OVER (ORDER BY created_at, run_id, error_message) AS position
  FROM distinct_rows WHERE pipeline_id = 'crm-to-sql' AND stage = 'transform'
  ORDER BY created_at, run_id, error_message LIMIT 50)
SELECT CAST(position AS INTEGER) AS position, run_id, error_message, created_at, attempt, max_attempts FROM top
WHERE max_attempts IS NULL OR attempt < max_attempts
"""

TENANT_AUDIT_STREAMS = """
WITH msgs AS (
  SELECT DISTINCT ON (stream, message_id) stream, message_id, fields['tenant'] AS tenant, fields['value'] AS value,
         CAST(split_part(message_id, '-', 1) AS BIGINT) AS id_ms, CAST(split_part(message_id, '-', 2) AS BIGINT) AS id_seq
  FROM stream_reads),
ranked AS (
  SELECT 'audit:' || tenant AS kv_key, message_id, value,
         row_number() OVER (PARTITION BY tenant ORDER BY id_ms DESC, id_seq DESC, stream DESC) - 1 AS position
  FROM msgs WHERE tenant IS NOT NULL)
SELECT kv_key, CAST(position AS INTEGER) AS position, message_id, value FROM ranked WHERE position < 50
"""

ORDER_STREAM_AFTER_ID = """
WITH msgs AS (
  SELECT DISTINCT ON (message_id) message_id, fields['value'] AS value, fields['tenant'] AS tenant,
         CAST(split_part(message_id, '-', 1) AS BIGINT) AS id_ms, CAST(split_part(message_id, '-', 2) AS BIGINT) AS id_seq
  FROM stream_reads WHERE stream = 'orders:events')
SELECT message_id, id_ms, id_seq, value, tenant FROM msgs
WHERE id_ms > 1780488000000 OR (id_ms = 1780488000000 AND id_seq > 0)
"""

TRIAGE_FAILURES = """
WITH e AS (
  SELECT attempt_id, coalesce(sqlstate, '') AS s,
         lower(coalesce(error_type, '') || ' ' || coalesce(error_message, '')) AS t
  FROM write_attempts WHERE outcome = 'error'),
c AS (
  SELECT attempt_id,
    CASE WHEN s LIKE '28%' OR t LIKE '%auth%' OR t LIKE '%password%' OR t LIKE '%not authorized%'
              OR t LIKE '%access denied%' OR t LIKE '%forbidden%' THEN 'auth'
         WHEN s = '57014' OR t LIKE '%timeout%' OR t LIKE '%timed out%' THEN 'timeout'
         WHEN s LIKE '08%' OR t LIKE '%connect%' OR t LIKE '%endpoint%' THEN 'connectivity'
         WHEN s LIKE '22%' OR s LIKE '23%' OR t LIKE '%serializ%' OR t LIKE '%invalid value%'
              OR t LIKE '%invalid input%' THEN 'data'
         ELSE 'unknown' END AS failure_class
  FROM e)
SELECT attempt_id, failure_class, failure_class IN ('timeout', 'connectivity') AS retryable,
       failure_class = 'data' AS dlq_eligible,
       CASE failure_class WHEN 'auth' THEN 'critical' WHEN 'timeout' THEN 'warning'
            WHEN 'connectivity' THEN 'warning' ELSE 'error' END AS severity
FROM c
"""
