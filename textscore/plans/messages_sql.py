"""DuckDB SQL equivalents of the queries in ``messages``."""

from textscore.plans.shared_sql import SHARED_CTES, predicted, normalize_label_sql

LIST_MESSAGES = f"{SHARED_CTES} FROM listed"

VALIDATE_SUBMISSIONS = (
    f"{SHARED_CTES} SELECT request_id, status, text, source FROM validated"
)

BULK_LOAD_SUBMISSIONS = f"""{SHARED_CTES}
SELECT id, false AS is_new, text, source, sentiment, ingested_at FROM listed
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_messages) + row_number() OVER (ORDER BY received_at, request_id),
       true, text, source, NULL, received_at
FROM accepted"""

_RESCORED_CTES = f"""{SHARED_CTES},
rescored AS (
    SELECT id, sentiment AS old_sentiment, {normalize_label_sql("predicted")} AS new_sentiment, confidence
    FROM {predicted("texts")})"""

REBUILD_MESSAGE_TABLE = f"""{SHARED_CTES},
firsts AS (
    SELECT id, text, coalesce(written_at, logged_at) AS ingested_at,
           count(DISTINCT text) OVER (PARTITION BY id) AS n_texts
    FROM identified QUALIFY row_number() OVER (PARTITION BY id ORDER BY logged_at, partition_no, log_offset) = 1)
SELECT id, text, sentiment, score, ingested_at, n_texts FROM firsts LEFT JOIN winners USING (id)"""

BACKFILL_UNSCORED_MESSAGES = f"""{_RESCORED_CTES}
SELECT id, new_sentiment IS NOT NULL AS backfilled, coalesce(new_sentiment, sentiment) AS sentiment,
       coalesce(confidence, score) AS score
FROM listed LEFT JOIN (FROM rescored WHERE old_sentiment IS NULL) USING (id)"""

RESCORE_ALL_MESSAGES = f"""{_RESCORED_CTES}
SELECT old_sentiment, new_sentiment, count(*) AS n_messages,
       count(*) / sum(count(*)) OVER (PARTITION BY old_sentiment) AS share_of_old, avg(confidence) AS mean_new_score
FROM rescored GROUP BY old_sentiment, new_sentiment"""

# The queries below omit columns whose format or value is implementation-defined, such as serialized JSON.

MERGED_SCORES = f"{SHARED_CTES} SELECT id, id IN (SELECT id FROM winners) AS updated, sentiment, score FROM written_back"

REPUBLISHED_EVENTS = f"""{SHARED_CTES}
SELECT id::VARCHAR AS message_key, text, epoch(date_trunc('second', ingested_at))::BIGINT AS event_timestamp
FROM listed WHERE sentiment IS NULL"""

DIRECT_EVENTS = f"""{SHARED_CTES}
SELECT tweet_id AS message_key, text, coalesce(event_timestamp, 0) AS event_timestamp
FROM decoded_messages WHERE status <> 'malformed'"""
