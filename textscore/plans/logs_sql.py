"""DuckDB SQL equivalents of the queries in ``logs``."""

from textscore.plans.shared_sql import SHARED_CTES, terms

DECODE_MESSAGE_EVENTS = f"""{SHARED_CTES}
SELECT partition_no, log_offset, status, tweet_id, text, event_timestamp FROM decoded_messages"""

DECODE_SCORE_EVENTS = f"{SHARED_CTES} SELECT partition_no, log_offset, status, id, sentiment, score FROM decoded_scores"

MATCH_SCORES = f"""{SHARED_CTES}
SELECT s.*, raw_data.source AS source, ingested_at, row_number() OVER history AS seq_no,
       lag(sentiment) OVER history AS previous_sentiment
FROM ok_scores s JOIN stored_messages USING (id)
WINDOW history AS (PARTITION BY id ORDER BY logged_at, partition_no, log_offset)"""

ORPHAN_SCORES = (
    f"{SHARED_CTES} FROM ok_scores WHERE id NOT IN (SELECT id FROM stored_messages)"
)

LATEST_SCORES = f"""{SHARED_CTES}
SELECT id, sentiment, score, logged_at, n_events, n_labels
FROM winners
JOIN (SELECT id, count(*) AS n_events, count(DISTINCT sentiment) AS n_labels FROM ok_scores GROUP BY id) USING (id)"""

RECONCILE_MESSAGE_DELIVERY = f"""{SHARED_CTES}
SELECT id, coalesce(e.n, 0) AS n_events, coalesce(s.n, 0) AS n_scores,
       CASE WHEN l.ingested_at IS NULL THEN 'not_stored' WHEN e.n IS NULL THEN 'not_published'
            WHEN s.n IS NULL THEN 'not_scored' WHEN l.sentiment IS NULL THEN 'not_applied'
            WHEN l.sentiment <> w.sentiment THEN 'stale' ELSE 'in_step' END AS status
FROM listed l
FULL JOIN (SELECT id, count(*) AS n FROM identified GROUP BY id) e USING (id)
FULL JOIN (SELECT id, count(*) AS n FROM ok_scores GROUP BY id) s USING (id)
LEFT JOIN winners w USING (id)"""

REUSED_MESSAGE_IDS = f"""{SHARED_CTES}
SELECT id, count(*) AS n_events, count(*) FILTER (is_foreign) AS n_foreign,
       count(DISTINCT text) FILTER (is_foreign) AS n_foreign_texts,
       max(logged_at) FILTER (is_foreign) AS last_foreign_at
FROM (SELECT *, text IS DISTINCT FROM raw_data.text AS is_foreign FROM identified JOIN stored_messages USING (id))
GROUP BY id HAVING n_foreign > 0"""

_LATENCY_CTES = f"""{SHARED_CTES},
latencies AS (
    SELECT e.partition_no, e.log_offset, e.id, e.logged_at AS published_at, s.logged_at AS scored_at,
           (epoch_us(s.logged_at) - epoch_us(e.logged_at)) // 1000 AS latency_ms
    FROM identified e ASOF LEFT JOIN ok_scores s ON e.id = s.id AND e.logged_at <= s.logged_at)"""

SCORING_LATENCY = f"{_LATENCY_CTES} FROM latencies"

SCORING_BACKLOG_BY_HOUR = f"""{_LATENCY_CTES},
waits AS (SELECT date_trunc('hour', published_at) AS asked, date_trunc('hour', scored_at) AS answered FROM latencies),
hours AS (SELECT asked AS hour_start FROM waits UNION SELECT answered FROM waits WHERE answered IS NOT NULL)
SELECT hour_start, (SELECT count(*) FROM waits WHERE asked = hour_start) AS n_published,
       (SELECT count(*) FROM waits WHERE asked = hour_start AND answered IS NULL) AS n_never_scored,
       (SELECT count(*) FROM waits WHERE answered = hour_start) AS n_answered,
       (SELECT count(*) FROM waits WHERE asked <= hour_start AND answered > hour_start) AS backlog
FROM hours"""

LOST_OFFSET_RANGES = """
SELECT log_name, partition_no, log_offset + 1 AS first_missing, lead(log_offset) OVER by_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS n_missing, logged_at AS logged_before,
       lead(logged_at) OVER by_offset AS logged_after
FROM (
    SELECT 'message_events' AS log_name, partition_no, log_offset, logged_at FROM message_events
    UNION ALL SELECT 'score_events', partition_no, log_offset, logged_at FROM score_events)
WINDOW by_offset AS (PARTITION BY log_name, partition_no ORDER BY log_offset)
QUALIFY n_missing > 0"""

EVENT_TIME_LATENESS = f"""{SHARED_CTES}
SELECT log_day, time_unit, count(*) AS n_events, sum((lateness > 60000)::INT)::BIGINT AS n_late_minute,
       sum((lateness > 3600000)::INT)::BIGINT AS n_late_hour, max(lateness) AS max_lateness_ms
FROM (SELECT *, floor((epoch_us(logged_at) - epoch_us(written_at)) / 1000)::BIGINT AS lateness FROM ok_messages)
GROUP BY log_day, time_unit"""

# Exact counts for all terms, as a reference for the approx_frequent_terms estimates.
EXACT_TERM_COUNTS = f"""{SHARED_CTES}
SELECT term, count(*) AS n_occurrences FROM {terms("ok_messages")} WHERE term <> '' GROUP BY term"""
