"""Queries that run each operator with its production settings on a full table from a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.llm.edit_trials import run_edit_trials
from textscore.llm.language import fit_language_model, identify_language
from textscore.llm.main_text import extract_main_text
from textscore.llm.mixing import (
    Mixture,
    sample_mixture,
    fit_mixture,
    compute_tempered_targets,
    with_tokens_and_topic,
)
from textscore.llm.near_duplicates import NearDuplicateConfig, near_duplicate_components
from textscore.llm.neighbours import find_nearest_neighbours
from textscore.llm.packing import pack
from textscore.llm.repeats import remove_repeats
from textscore.llm.secret_examples import generate_example_findings
from textscore.llm.secret_features import build_dictionary
from textscore.llm.secret_scan import SecretModel, find_secrets, fit_secret_model
from textscore.llm.tokens import tokenize_and_chunk
from textscore.llm.toxicity import fit_toxicity_model, score_toxicity
from textscore.sources.dataset import Dataset

TOXICITY_THRESHOLD = 0.3
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MAX_SEQUENCE_LENGTH = 4096
MIXTURE_COLUMNS = ("source", "lang", "topic")


class Corpus(Dataset):
    """A dataset of ``documents``, ``labels``, ``pages`` and ``embeddings`` tables, which may have extra columns."""

    def table(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""
        return self._root.spark.read.parquet(self._folder(name).path)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from all model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = Corpus(spark, data_dir).table("embeddings")
    return find_nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's calibrated toxicity probability with a model fitted on the training split."""
    corpus = Corpus(spark, data_dir)
    model = fit_toxicity_model(
        corpus.table("documents"), corpus.table("labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(corpus.spread("documents").select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates by pairs of words, and whether it is the one to keep."""
    return near_duplicate_components(
        Corpus(spark, data_dir).spread("documents"),
        NearDuplicateConfig(shingle_words=2),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(Corpus(spark, data_dir).spread("pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit in a sequence, each with its token ids and their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = str(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME
    )
    return tokenize_and_chunk(
        docs, tokenizer_path, EOS_TOKEN_ID, MAX_SEQUENCE_LENGTH
    ).withColumn("ids_crc32", F.crc32("ids"))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence id and offset, with a checksum in place of its token ids."""
    return pack(
        tokenize_documents(docs, tokenizer_dir).drop("ids"), MAX_SEQUENCE_LENGTH
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of up to 4,096 tokens."""
    return build_packing_layout(
        Corpus(spark, data_dir).spread("documents"), tokenizer_dir
    )


def fit_synthetic_secret_model(docs: DataFrame) -> SecretModel:
    """Fit a forest classifier on synthetic examples from the corpus vocabulary, for corpora without labelled findings."""
    dictionary = build_dictionary(docs)
    return fit_secret_model(
        generate_example_findings(docs.sparkSession, dictionary), dictionary
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate credential with the classifier's prediction. Values are reported only as hashes."""
    docs = Corpus(spark, data_dir).spread("documents")
    digest = F.sha2("value", 256).alias("value_sha256")
    findings = find_secrets(docs, fit_synthetic_secret_model(docs))
    return findings.select(
        "doc_id", "start", "length", "kind", digest, "score", "is_secret"
    )


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint and its similarity to those of an edited copy and of another document."""
    return run_edit_trials(Corpus(spark, data_dir).table("documents")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        *(
            F.lower(F.hex(name)).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        "near_edited",
        "near_next",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and return per-document counts and a hash of the remaining text."""
    return remove_repeats(Corpus(spark, data_dir).spread("documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = Corpus(spark, data_dir).spread("documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def build_token_profile(docs: DataFrame) -> DataFrame:
    """Materialize each document's token count and mixture columns."""
    return materialize(
        with_tokens_and_topic(docs).select("doc_id", *MIXTURE_COLUMNS, "n_tokens")
    )


def fit_tempered_mixture(profile: DataFrame) -> Mixture:
    """Fit a mixture of half the tokens, weighting sources, languages and topics by the square roots of their sizes."""
    return fit_mixture(profile, compute_tempered_targets(profile, MIXTURE_COLUMNS))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources, languages and topics, returning each document's sampling probability and selection flag."""
    profile = build_token_profile(Corpus(spark, data_dir).spread("documents"))
    return sample_mixture(profile, fit_tempered_mixture(profile))


QUERIES = (
    similar_embeddings,
    toxicity_scores,
    near_duplicate_groups,
    page_articles,
    packed_sequences,
    secret_findings,
    fingerprint_likeness,
    repeated_passages,
    document_languages,
    source_mixture,
)
