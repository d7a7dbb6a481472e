"""DuckDB SQL equivalents of the queries in ``features``."""

from textscore.plans.shared_sql import (
    SHARED_CTES,
    clean_text_sql,
    numeric_id_sql,
    terms,
    tokens_sql,
)

_CSV_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_CSV_RECORD = f"^{','.join([_CSV_FIELD] * 4)}$"

READ_MULTILINE_CSV = f"""
WITH matched AS (
    SELECT record_id, regexp_matches(csv_text, '{_CSV_RECORD}') AS fits,
           regexp_extract(csv_text, '{_CSV_RECORD}', ['a', 'b', 'c', 'd']) AS f
    FROM csv_records),
split AS (
    SELECT *, [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
               FOR x IN [f.a, f.b, f.c, f.d]] AS fields
    FROM matched),
judged AS (SELECT *, fits AND (fields[1] IS NULL OR {numeric_id_sql("fields[1]")} IS NOT NULL) AS well_formed FROM split)
SELECT record_id, well_formed, v[1]::BIGINT AS id, v[2] AS entity, v[3] AS sentiment, v[4] AS text
FROM (SELECT *, CASE WHEN well_formed THEN fields END AS v FROM judged)"""

PREPARE_CORPUS = f"""{SHARED_CTES}
SELECT corpus, id, entity, target, {clean_text_sql("text")} AS cleaned_text
FROM (SELECT 'training' AS corpus, * FROM training UNION ALL SELECT 'validation', * FROM validation)"""

CLEAN_TEXT = (
    f"SELECT id, {clean_text_sql('raw_data.text')} AS cleaned_text FROM stored_messages"
)

TOKENIZE_TEXT = f"""{SHARED_CTES}
SELECT id, token_pos::INT AS token_pos, token, token NOT IN (SELECT word FROM stop_words) AS is_term
FROM {tokens_sql("texts")}"""

_LABEL_CTES = f"""{SHARED_CTES},
label_numbers AS (
    SELECT target AS label, (row_number() OVER (ORDER BY count(*) DESC, target) - 1)::INT AS label_index,
           count(*) AS n_rows
    FROM training GROUP BY target)"""

FIT_LABEL_INDEX = f"{_LABEL_CTES} FROM label_numbers"

INDEX_VALIDATION_LABELS = f"""{_LABEL_CTES}
SELECT id, entity, label_index, label AS decoded_label FROM validation JOIN label_numbers ON target = label"""

_VOCABULARY_CTES = f"""{SHARED_CTES},
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index, count(*) AS total_count,
           count(DISTINCT doc_no) AS doc_count, (SELECT count(*) FROM training) AS n_docs
    FROM {terms("(SELECT text, row_number() OVER () AS doc_no FROM training)")}
    GROUP BY term HAVING doc_count >= 5 QUALIFY term_index < 5000),
with_idf AS (SELECT *, ln((n_docs + 1) / (doc_count + 1)) AS idf FROM vocabulary)"""

FIT_VOCABULARY = f"{_VOCABULARY_CTES} SELECT term, term_index, total_count, doc_count FROM vocabulary"

FIT_IDF = f"{_VOCABULARY_CTES} SELECT term, n_docs, doc_count, idf FROM with_idf"

TF_IDF_FEATURES = f"""{_VOCABULARY_CTES}
SELECT id, term, term_index, count(*) AS term_count, count(*) * idf AS tf_idf
FROM {terms("texts")} JOIN with_idf USING (term) GROUP BY id, term, term_index, idf"""
