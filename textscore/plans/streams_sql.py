"""DuckDB SQL that computes the final results of the queries in ``streams``."""

from textscore.plans.shared_sql import (
    SHARED_CTES,
    predicted,
    normalize_label_sql,
    terms,
)

WRITE_BACK_SCORE_STREAM = f"{SHARED_CTES} FROM written_back"

COMPACT_MESSAGE_TABLE = f"""{SHARED_CTES},
early AS (
    FROM ok_scores WHERE partition_no < 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY logged_at DESC, partition_no DESC, log_offset DESC) = 1)
SELECT id, coalesce(e.sentiment, l.sentiment) AS snapshot_sentiment, coalesce(e.score, l.score) AS snapshot_score,
       w.* EXCLUDE (id)
FROM written_back w JOIN listed l USING (id) LEFT JOIN early e USING (id)"""

_IN_PERIOD = (
    "{0} >= TIMESTAMP '2026-03-09 19:00:00' AND {0} < TIMESTAMP '2026-03-09 23:00:00'"
)

LOOKUP_MESSAGES = f"""{SHARED_CTES}
SELECT 'time' AS lookup_kind, id, true AS found, * EXCLUDE (id)
FROM written_back WHERE {_IN_PERIOD.format("ingested_at")}
UNION ALL
SELECT 'id', asked.id, w.id IS NOT NULL, w.* EXCLUDE (id)
FROM (SELECT DISTINCT id FROM ok_scores WHERE {_IN_PERIOD.format("logged_at")}) asked
LEFT JOIN written_back w ON w.id = asked.id"""

STREAM_HOURLY_SENTIMENT = f"""{SHARED_CTES}
SELECT date_trunc('hour', coalesce(written_at, logged_at)) AS hour_start, predicted AS sentiment, count(*) AS n_events,
       avg(confidence) AS mean_score
FROM {predicted("ok_messages")} GROUP BY ALL"""

STREAM_NEGATIVE_SPIKES = f"""{SHARED_CTES}
SELECT time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(back) AS window_start, count(*) AS n_events,
       count(*) FILTER (predicted = 'Negative') AS n_negative, n_negative / n_events AS negative_share,
       n_events >= 20 AND negative_share > 0.5 AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {predicted("ok_messages")}) GROUP BY window_start"""

STREAM_SCORE_ONCE = f"""{SHARED_CTES}
SELECT DISTINCT tweet_id, text, event_timestamp, predicted AS sentiment, confidence AS score
FROM {predicted("ok_messages")}"""

STREAM_UNANSWERED_EVENTS = f"""{SHARED_CTES}
SELECT partition_no, log_offset, id, logged_at
FROM identified e
WHERE NOT EXISTS (
    FROM ok_scores s WHERE s.id = e.id AND s.logged_at BETWEEN e.logged_at AND e.logged_at + INTERVAL 10 MINUTE)"""

STREAM_CURRENT_LABEL_TOTALS = f"""{SHARED_CTES}
SELECT source, sentiment, count(*) AS n_messages, avg(score) AS mean_score FROM written_back GROUP BY ALL"""

STREAM_TRENDING_TERMS = f"""{SHARED_CTES},
counts AS (
    SELECT log_day, term, count(DISTINCT (partition_no, log_offset)) AS n
    FROM {terms("ok_messages")} WHERE term <> '' GROUP BY ALL),
rises AS (
    SELECT today.log_day, today.term, today.n AS n_events, coalesce(yesterday.n, 0) AS n_previous,
           n_events - n_previous AS rise
    FROM counts today
    LEFT JOIN counts yesterday ON yesterday.term = today.term AND yesterday.log_day = today.log_day - 1)
SELECT log_day, row_number() OVER (PARTITION BY log_day ORDER BY rise DESC, term)::INT AS rank_no, * EXCLUDE (log_day)
FROM rises WHERE rise > 0 QUALIFY rank_no <= 10"""

STREAM_REJECT_RATES = f"""{SHARED_CTES}
SELECT input_name, hour_start, status, count(*) AS n_records,
       count(*) / sum(count(*)) OVER (PARTITION BY input_name, hour_start) AS share
FROM (
    SELECT 'submissions' AS input_name, date_trunc('hour', received_at) AS hour_start, status FROM validated
    UNION ALL SELECT 'message_events', date_trunc('hour', logged_at), status FROM decoded_messages
    UNION ALL SELECT 'score_events', date_trunc('hour', logged_at), status FROM decoded_scores)
GROUP BY input_name, hour_start, status"""

# Exact values for the distinct counts that stream_approx_distinct_messages estimates.
EXACT_DISTINCT_MESSAGES = f"""{SHARED_CTES}
SELECT log_day, count(*) AS n_events, count(DISTINCT tweet_id) AS distinct_ids, count(DISTINCT text) AS distinct_texts
FROM ok_messages GROUP BY log_day"""

# The queries below omit columns whose format or value is unspecified, such as serialized JSON and generated ids.

SCORE_EVENTS_SQL = f"{SHARED_CTES} SELECT tweet_id, predicted AS sentiment, confidence AS score FROM {predicted('ok_messages')}"

INGESTED_SUBMISSIONS_SQL = f"""{SHARED_CTES}
SELECT request_id, text, source, received_at AS ingested_at, text AS event_text,
       epoch(date_trunc('second', received_at))::BIGINT AS event_timestamp
FROM accepted"""

MULTI_WRITER_MESSAGES_SQL = f"""{SHARED_CTES}
SELECT request_id, ((request_id % 3 + 3) % 3)::INT AS writer_no, text, source, received_at AS ingested_at FROM accepted
UNION ALL SELECT NULL, NULL, text, source, ingested_at FROM listed"""

SERVED_SUBMISSIONS_SQL = f"""{SHARED_CTES}
SELECT request_id, text, source, {normalize_label_sql("predicted")} AS sentiment, confidence AS score,
       received_at AS ingested_at
FROM {predicted("accepted")}"""

STORED_AND_SERVED_MESSAGES_SQL = (
    f"{SERVED_SUBMISSIONS_SQL} UNION ALL SELECT NULL, * EXCLUDE (id) FROM listed"
)
