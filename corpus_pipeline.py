"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and fits any model it needs on ``docs`` alone. All stages except the last
preserve the input schema, including extra columns with any name. Every stage accepts an empty DataFrame, and texts
are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.llm.cli import main
from textscore.llm.language import fit_language_model, identify_language
from textscore.llm.mixing import sample_mixture, with_tokens_and_topic
from textscore.llm.near_duplicates import drop_near_duplicates
from textscore.llm.packing import pack
from textscore.llm.queries import (
    MAX_SEQUENCE_LENGTH,
    Corpus,
    fit_synthetic_secret_model,
    fit_tempered_mixture,
    tokenize_documents,
    build_token_profile,
)
from textscore.llm.secret_scan import REDACTED, redact_secrets


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match no language in the corpus, or whose text is null or has no letters.

    Documents with a null ``lang`` are excluded from training but still classified, and duplicate rows get the same
    result. If no document has a ``lang`` label, every document that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_language(_select_with_row_struct(docs, "text"), model)
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have Jaccard similarity >= 0.8, keeping the lowest ID per group.

    Texts with no words are always kept. Rows with a null ID are dropped, and only one row is kept per ID.
    """
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted texts. Other rows, including nulls, are unchanged."""
    redacted = redact_secrets(docs, fit_synthetic_secret_model(docs))
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus to half its tokens, rebalancing sources, languages and topics.

    A null source, language or topic is treated as its own category. Rows with the same ID use the same random draw.
    """
    mixture = fit_tempered_mixture(build_token_profile(docs))
    profiled = with_tokens_and_topic(
        _select_with_row_struct(docs, "doc_id", "text", "source", "lang")
    )
    return sample_mixture(profiled, mixture).filter("sampled").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a position in a 4,096-token sequence.

    Chunks include their token ``ids``, so ``assemble_sequences`` can build the sequences from this output alone.
    A null or empty text becomes a single EOS token. Rows with a null ID are dropped, and duplicate IDs are packed once.
    """
    return pack(tokenize_documents(docs), MAX_SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = Corpus(spark, sf_dir).spread("documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns, so operators cannot overwrite the originals."""
    return docs.select(F.struct("*").alias("row"), *columns)


if __name__ == "__main__":
    main([run])
