"""DuckDB SQL equivalents of the queries in ``insights``."""

from textscore.plans.shared_sql import (
    CLEANING_RULES,
    SHARED_CTES,
    class_scores_sql,
    predicted,
    terms,
)

PREDICT_MESSAGES = f"{SHARED_CTES} SELECT id, predicted AS sentiment, confidence AS score FROM {predicted('texts')}"

EXPORT_PORTABLE_MODEL = f"""{SHARED_CTES},
places AS (
    SELECT class_index, (row_number() OVER (ORDER BY class_index) - 1)::DOUBLE AS prediction
    FROM model_classes WHERE model_version = (FROM current_version))
SELECT id, prediction, predicted AS predicted_label, confidence AS score
FROM {predicted("texts")} JOIN places USING (class_index)"""

CLASS_PROBABILITIES = f"""{SHARED_CTES}
SELECT id, class_index, label, margin, CASE WHEN probability < 1e-12 THEN 0 ELSE probability END AS probability,
       is_predicted
FROM texts JOIN {class_scores_sql("texts")} USING (text) WHERE model_version = (FROM current_version)"""

_WEIGHTED_TERM_CTES = f"""{SHARED_CTES},
weighted_terms AS (
    SELECT id, predicted, term, idf, coalesce(weights[class_index + 1], 0) AS weight
    FROM {terms(predicted("texts"))} JOIN current_terms USING (term))"""

EXPLAIN_PREDICTIONS = f"""{_WEIGHTED_TERM_CTES}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY count(*) * idf * weight DESC, term)::INT AS rank_no,
       predicted AS sentiment, term, count(*) AS term_count, count(*) * idf * weight AS contribution
FROM weighted_terms GROUP BY id, predicted, term, idf, weight HAVING contribution > 0 QUALIFY rank_no <= 3"""

INFLUENTIAL_TERMS_BY_LABEL = f"""{_WEIGHTED_TERM_CTES}
SELECT predicted AS sentiment,
       row_number() OVER (PARTITION BY predicted ORDER BY count(*) * idf * weight DESC, term)::INT AS rank_no,
       term, count(DISTINCT id) AS n_messages, count(*) * idf * weight AS total_contribution
FROM weighted_terms GROUP BY predicted, term, idf, weight QUALIFY rank_no <= 25"""

SENTIMENT_BY_TAG = rf"""{SHARED_CTES},
runs AS (SELECT id, predicted, unnest(regexp_extract_all(text, '\w*(?:[#@]\w+)+')) AS run FROM {predicted("texts")}),
tagged AS (SELECT DISTINCT id, predicted, lower(regexp_extract(run, '^[#@]\w+')) AS tag FROM runs)
SELECT tag, count(*) AS n_messages, count(*) FILTER (predicted = 'Positive') AS n_positive,
       count(*) FILTER (predicted = 'Negative') AS n_negative, (n_positive - n_negative) / n_messages AS net_sentiment
FROM tagged WHERE tag <> '' GROUP BY tag"""

DAILY_SENTIMENT_BY_SOURCE = f"""{SHARED_CTES}
SELECT ingested_at::DATE AS ingest_day, source, count(*) AS n_messages, count(sentiment) AS n_scored,
       count(*) FILTER (sentiment = 'POSITIVE') AS n_positive, count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
       count(*) FILTER (sentiment = 'NEUTRAL') AS n_neutral,
       (n_positive - n_negative) / nullif(n_scored, 0) AS net_sentiment,
       avg(score) FILTER (sentiment IS NOT NULL) AS mean_score
FROM listed GROUP BY ingest_day, source"""

_SPACED_WORDS = (
    f"array_to_string(regexp_extract_all({CLEANING_RULES[0]}, '[\\pL\\pM\\pN]+'), ' ')"
)

DAILY_SENTIMENT_BY_ENTITY = f"""{SHARED_CTES},
entities AS (
    SELECT DISTINCT entity, {_SPACED_WORDS.format("entity")} AS whole, split_part(whole, ' ', 1) AS head
    FROM training_posts),
names AS (
    SELECT entity, CASE WHEN count(DISTINCT whole) OVER (PARTITION BY head) > 1 OR regexp_matches(whole, ' .*\\pN')
                             OR head IN (SELECT word FROM stop_words) THEN whole ELSE head END AS name
    FROM entities),
phrases AS (
    SELECT ingest_day, predicted, ' ' || {_SPACED_WORDS.format("text")} || ' ' AS phrase FROM {predicted("texts")})
SELECT ingest_day, entity, count(*) AS n_messages, count(*) FILTER (predicted = 'Positive') AS n_positive,
       count(*) FILTER (predicted = 'Negative') AS n_negative, (n_positive - n_negative) / n_messages AS net_sentiment
FROM phrases JOIN names ON name <> '' AND contains(phrase, ' ' || name || ' ') GROUP BY ingest_day, entity"""

LABEL_SHIFTS_BETWEEN_VERSIONS = f"""{SHARED_CTES},
answers AS (
    SELECT model_version, predicted AS label, arg_max(predicted, model_version) OVER (PARTITION BY id) AS current_label
    FROM {predicted("texts", version="model_version")})
SELECT model_version, label, current_label, count(*) AS n_messages,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, label) AS share_of_label
FROM answers WHERE model_version <> (FROM current_version) GROUP BY model_version, label, current_label"""

_CLEANING_STAGES = ", ".join(
    f"{rule.format(f't{n}')} AS t{n + 1}" for n, rule in enumerate(CLEANING_RULES)
)

CLEANING_LOSS_BY_SOURCE = f"""{SHARED_CTES},
stages AS (SELECT id, source, text AS t0, {_CLEANING_STAGES} FROM texts)
SELECT source, count(*) AS n_messages, count(*) FILTER (t1 <> t0) AS n_lowered, count(*) FILTER (t2 <> t1) AS n_links,
       count(*) FILTER (t3 <> t2) AS n_mentions, count(*) FILTER (t4 <> t3) AS n_non_letters,
       count(*) FILTER (t5 <> t4) AS n_respaced, sum(length(t0))::BIGINT AS chars_before,
       sum(length(t5))::BIGINT AS chars_after,
       count(*) FILTER (id NOT IN (SELECT id FROM {terms("texts")} WHERE term <> '')) AS n_wordless
FROM stages GROUP BY source"""

_WORD_CTES = f"""{SHARED_CTES},
words AS (
    SELECT id, ingested_at, term, term IN (SELECT term FROM current_terms) AS is_known
    FROM {terms("texts")} WHERE term <> '')"""

VOCABULARY_COVERAGE_BY_DAY = f"""{_WORD_CTES}
SELECT ingest_day, count(DISTINCT id) AS n_messages, count(term) AS n_terms,
       count(*) FILTER (NOT is_known) AS n_unknown, n_unknown / nullif(n_terms, 0) AS unknown_share,
       n_messages - count(DISTINCT id) FILTER (is_known) AS n_blind
FROM texts LEFT JOIN words USING (id) GROUP BY ingest_day"""

TOP_UNKNOWN_TERMS = f"""{_WORD_CTES}
SELECT term, row_number() OVER (ORDER BY count(DISTINCT id) DESC, term)::INT AS rank_no,
       count(DISTINCT id) AS n_messages, count(*) AS n_occurrences, min(ingested_at) AS first_seen
FROM words WHERE NOT is_known GROUP BY term QUALIFY rank_no <= 200"""

DAILY_DRIFT = f"""{SHARED_CTES},
days AS (SELECT ingest_day, count(*) AS n_messages FROM texts GROUP BY ingest_day),
items AS (
    SELECT ingest_day, 'term' AS kind, term AS item FROM {terms("texts")}
    UNION ALL SELECT ingest_day, 'label', predicted FROM {predicted("texts")}
    UNION ALL SELECT NULL, 'term', term FROM {terms("training")}
    UNION ALL SELECT NULL, 'label', target FROM training),
shares AS (
    SELECT ingest_day, kind, item, count(*) / sum(count(*)) OVER (PARTITION BY ingest_day, kind) AS part
    FROM items GROUP BY ingest_day, kind, item),
sides AS (
    SELECT ingest_day, kind, sum(p) AS p, sum(q) AS q
    FROM (
        SELECT ingest_day, kind, item, part AS p, 0 AS q FROM shares WHERE ingest_day IS NOT NULL
        UNION ALL
        SELECT unnest((SELECT list(ingest_day) FROM days)), kind, item, 0, part FROM shares WHERE ingest_day IS NULL)
    GROUP BY ingest_day, kind, item),
distances AS (
    SELECT ingest_day, kind, sum(abs(p - q)) / 2 AS variation,
           sum(coalesce(p * log2(nullif(2 * p, 0) / (p + q)), 0)
               + coalesce(q * log2(nullif(2 * q, 0) / (p + q)), 0)) / 2 AS divergence
    FROM sides GROUP BY ingest_day, kind HAVING sum(p) > 0 AND sum(q) > 0)
SELECT ingest_day, n_messages, max(divergence) FILTER (kind = 'term') AS term_divergence,
       max(variation) FILTER (kind = 'label') AS label_distance
FROM days LEFT JOIN distances USING (ingest_day) GROUP BY ingest_day, n_messages"""

# Exact reference values for the approx_distinct_terms estimates.
EXACT_DISTINCT_TERMS = f"""{_WORD_CTES}
SELECT ingest_day, count(*) AS n_occurrences, count(DISTINCT term) AS distinct_terms,
       sum(count(DISTINCT term) FILTER (ingest_day = first_day)) OVER (ORDER BY ingest_day)::BIGINT AS distinct_so_far
FROM (SELECT term, ingested_at::DATE AS ingest_day, min(ingest_day) OVER (PARTITION BY term) AS first_day FROM words)
GROUP BY ingest_day"""
