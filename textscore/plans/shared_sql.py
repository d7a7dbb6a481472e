"""DuckDB SQL fragments shared by several queries. Each table must be registered as a view of the same name."""

WHITESPACE_CHARS = r"\t\n\x0B\f\r "

# SQL templates for the five cleaning rules. DuckDB drops the dot when lowercasing the dotted capital I, and its \s
# does not match the vertical tab, so both cases are handled explicitly.
CLEANING_RULES = (
    "lower(replace({}, chr(304), 'i' || chr(775)))",
    f"regexp_replace({{}}, 'http[^{WHITESPACE_CHARS}]+', '', 'g')",
    "regexp_replace({}, '@[a-zA-Z0-9_]+', '', 'g')",
    f"regexp_replace({{}}, '[^a-z{WHITESPACE_CHARS}]', '', 'g')",
    f"regexp_replace({{}}, '[{WHITESPACE_CHARS}]+', ' ', 'g')",
)


def clean_text_sql(text_expr: str) -> str:
    """Return SQL that applies the cleaning rules to a text expression."""
    for rule in CLEANING_RULES:
        text_expr = rule.format(text_expr)
    return text_expr


def tokens_sql(relation: str) -> str:
    """Return SQL that explodes a relation's ``text`` column into one row per ``token``."""
    return f"""(
        SELECT * EXCLUDE (tokens, cleaned), unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS token_pos
        FROM (
            SELECT *, {clean_text_sql("text")} AS cleaned,
                   CASE WHEN cleaned = ' ' THEN [] ELSE string_split(rtrim(cleaned, ' '), ' ') END AS tokens
            FROM {relation}))"""


def terms(relation: str) -> str:
    """Return SQL that explodes a relation's ``text`` into one row per ``term`` occurrence, excluding stop words."""
    return f"(SELECT *, token AS term FROM {tokens_sql(relation)} WHERE token NOT IN (SELECT word FROM stop_words))"


def class_scores_sql(relation: str) -> str:
    """Return SQL that computes the margin and probability of each distinct ``text`` per model version and class."""
    texts = f"(SELECT DISTINCT text FROM {relation} WHERE text IS NOT NULL)"
    return f"""(
        SELECT *, mass / sum(mass) OVER (PARTITION BY text, model_version) AS probability
        FROM (
            SELECT text, model_version, class_index, label, intercept + coalesce(evidence, 0) AS margin,
                   exp(margin - max(margin) OVER (PARTITION BY text, model_version)) AS mass,
                   row_number() OVER (PARTITION BY text, model_version ORDER BY margin DESC, class_index) = 1
                       AS is_predicted
            FROM (SELECT text, unnest((SELECT list(c) FROM model_classes c), recursive := true) FROM {texts})
            LEFT JOIN (
                SELECT text, model_version, class_index, fsum(idf * weights[class_index + 1]) AS evidence
                FROM {terms(texts)} JOIN model_terms USING (term) JOIN model_classes USING (model_version)
                GROUP BY ALL) USING (text, model_version, class_index)))"""


def predicted(relation: str, version: str = "(FROM current_version)") -> str:
    """Return SQL that selects rows with non-null ``text`` and adds a model's ``predicted`` label and ``confidence``."""
    return f"""(
        SELECT r.*, model_version, class_index, label AS predicted, probability AS confidence
        FROM {relation} r JOIN {class_scores_sql(relation)} USING (text)
        WHERE is_predicted AND model_version = {version})"""


def normalize_label_sql(label_expr: str) -> str:
    """Return SQL that normalizes a label to the format stored in the message table."""
    trimmed = rf"regexp_replace({label_expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"""CASE WHEN {label_expr} IS NULL THEN 'UNKNOWN' WHEN {trimmed} IN ('Irrelevant', 'irrelevant') THEN 'NEUTRAL'
                    ELSE upper(replace({trimmed}, chr(223), 'ss')) END"""


def numeric_id_sql(text_expr: str) -> str:
    """Return SQL that parses a string id as BIGINT, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+') THEN try_cast({text_expr} AS BIGINT) END"


def json_object_sql(text_expr: str) -> str:
    """Return SQL that parses a string as a JSON object, yielding null for anything else."""
    return f"CASE WHEN json_type(try_cast({text_expr} AS JSON)) = 'OBJECT' THEN try_cast({text_expr} AS JSON) END"


def _prepare_posts_sql(table: str) -> str:
    return f"""
        SELECT id, entity, text, CASE sentiment WHEN 'Irrelevant' THEN 'Neutral' ELSE sentiment END AS target
        FROM {table} WHERE text <> '' AND sentiment <> ''"""


_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_BLANK_PATTERN = r"[\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*"

SHARED_CTES = f"""WITH
current_version AS (SELECT max(model_version) FROM model_classes),
current_labels AS (SELECT DISTINCT label FROM model_classes WHERE model_version = (FROM current_version)),
current_terms AS (SELECT term, idf, weights FROM model_terms WHERE model_version = (FROM current_version)),
training AS ({_prepare_posts_sql("training_posts")}),
validation AS ({_prepare_posts_sql("validation_posts")}),
listed AS (
    SELECT id, raw_data.text AS text, raw_data.source AS source,
           CASE WHEN json_type(doc, '$.sentiment') = 'VARCHAR' THEN doc ->> '$.sentiment' END AS sentiment,
           CASE WHEN json_type(doc, '$.score') IN {_NUMBER_TYPES} THEN (doc ->> '$.score')::DOUBLE END AS score,
           ingested_at
    FROM (SELECT *, {json_object_sql("processed_data")} AS doc FROM stored_messages)),
texts AS (SELECT *, ingested_at::DATE AS ingest_day FROM listed WHERE text IS NOT NULL),
validated AS (
    SELECT request_id, received_at,
           CASE WHEN doc IS NULL OR json_type(doc, '$.text') IN ('OBJECT', 'ARRAY')
                     OR json_type(doc, '$.source') IN ('OBJECT', 'ARRAY') THEN 'malformed'
                WHEN regexp_full_match(coalesce(doc ->> '$.text', ''), '{_BLANK_PATTERN}') THEN 'blank'
                ELSE 'accepted' END AS status,
           CASE WHEN status = 'accepted' THEN doc ->> '$.text' END AS text,
           CASE WHEN status <> 'accepted' THEN NULL WHEN json_exists(doc, '$.source') THEN doc ->> '$.source'
                ELSE 'api' END AS source
    FROM (SELECT *, {json_object_sql("body")} AS doc FROM submissions)),
accepted AS (FROM validated WHERE status = 'accepted'),
decoded_messages AS (
    SELECT partition_no, log_offset, logged_at, doc ->> '$.tweetId' AS tweet_id, doc ->> '$.text' AS text,
           CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.timestamp' AS BIGINT) END AS event_timestamp,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN text IS NULL THEN 'no_text' ELSE 'ok' END AS status
    FROM (SELECT *, {json_object_sql("try(decode(payload))")} AS doc FROM message_events)),
ok_messages AS (
    SELECT *, logged_at::DATE AS log_day, {numeric_id_sql("tweet_id")} AS id,
           CASE WHEN event_timestamp > 0 AND length(event_timestamp::VARCHAR) = 10 THEN 'seconds'
                WHEN event_timestamp > 0 AND length(event_timestamp::VARCHAR) = 13 THEN 'milliseconds'
                ELSE 'unusable' END AS time_unit,
           epoch_ms(CASE time_unit WHEN 'seconds' THEN event_timestamp * 1000
                                   WHEN 'milliseconds' THEN event_timestamp END) AS written_at
    FROM decoded_messages WHERE status = 'ok'),
identified AS (FROM ok_messages WHERE id IS NOT NULL),
decoded_scores AS (
    SELECT partition_no, log_offset, logged_at, {numeric_id_sql("(doc ->> '$.tweetId')")} AS id,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN id IS NULL THEN 'bad_id' ELSE 'ok' END AS status,
           CASE WHEN doc IS NOT NULL THEN {normalize_label_sql("(doc ->> '$.sentiment')")} END AS sentiment,
           CASE WHEN doc IS NOT NULL THEN coalesce(try_cast(doc ->> '$.score' AS DOUBLE), 0) END AS score
    FROM (
        SELECT *, {json_object_sql("try(decode(payload))")} AS parsed,
               CASE WHEN coalesce(json_type(parsed, '$.score'), 'NULL') = 'NULL'
                         OR json_type(parsed, '$.score') IN {_NUMBER_TYPES} THEN parsed END AS doc
        FROM score_events)),
ok_scores AS (SELECT * EXCLUDE (status) FROM decoded_scores WHERE status = 'ok'),
winners AS (
    FROM ok_scores
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY logged_at DESC, partition_no DESC, log_offset DESC) = 1),
written_back AS (
    SELECT id, text, source, coalesce(w.sentiment, l.sentiment) AS sentiment, coalesce(w.score, l.score) AS score,
           ingested_at
    FROM listed l LEFT JOIN winners w USING (id))"""
