"""Explicit schemas for all data the library reads. Schema inference is never used."""

LABELED_POSTS = "id bigint, entity string, sentiment string, text string"
POLARITY_POSTS = "id bigint, polarity int, text string"
CSV_RECORDS = "record_id bigint, csv_text string"
DOCUMENTS = "doc_id bigint, text string, lang string"

SUBMISSIONS = "request_id bigint, received_at timestamp_ntz, body string"
MESSAGES = "id bigint, raw_data struct<text: string, source: string>, processed_data string, ingested_at timestamp_ntz"
LOG_RECORDS = "message_key string, log_offset bigint, partition_no int, logged_at timestamp_ntz, payload binary"
LOG_POSITION = "struct<logged_at: timestamp_ntz, partition_no: int, log_offset: bigint>"
SCORES = "id bigint, sentiment string, score double, logged_at timestamp_ntz, partition_no int, log_offset bigint"
ARCHIVE = "partition_no int, log_offset bigint, id bigint, tweet_text string, source string, ingested_at timestamp_ntz"

REJECTED_SUBMISSIONS = f"{SUBMISSIONS}, reason string"
REJECTED_RECORDS = "logged_at timestamp_ntz, partition_no int, log_offset bigint, payload binary, reason string"

MODEL_CLASSES = "model_version bigint, class_index int, label string, intercept double"
MODEL_TERMS = "model_version bigint, term string, idf double, weights array<double>"
STOP_WORDS = "word string"
