"""Queries that derive labels, terms and TF-IDF features from raw posts and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.folders import resolve_output_folder, materialize
from textscore.functions import text
from textscore.jobs.corpus import CorpusTable
from textscore.operators import corpus, vocabulary
from textscore.operators.messages import with_text
from textscore.operators.terms import term_totals, explode_tokens, with_letters
from textscore.operators.training import DEFAULT_CONFIG, fetch_vocabulary
from textscore.sources.csv_corpus import COLUMNS
from textscore.sources.dataset import Dataset


def read_multiline_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw CSV records into a typed corpus table, preserving their text and quarantining malformed records."""
    table = CorpusTable(resolve_output_folder(spark, out_dir))
    table.load("csv_records", Dataset(spark, data_dir).spread("csv_records"))
    loaded = table.posts.read().withColumn("well_formed", F.lit(True))
    rejected = table.quarantine.read().withColumn("well_formed", F.lit(False))
    return loaded.unionByName(rejected, allowMissingColumns=True).select(
        "record_id", "well_formed", *COLUMNS
    )


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union training and validation posts, drop incomplete rows, map ``Irrelevant`` to ``Neutral`` and clean text."""
    data = Dataset(spark, data_dir)
    training, validation = (
        data.spread(f"{name}_posts").withColumn("corpus", F.lit(name))
        for name in ("training", "validation")
    )
    prepared = corpus.prepare_posts(training.unionByName(validation))
    return prepared.select(
        "corpus",
        "id",
        "entity",
        "target",
        text.clean_text("text").alias("cleaned_text"),
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize stored message text for model input: lowercase letters and single spaces, no links or mentions."""
    messages = with_text(Dataset(spark, data_dir).spread("stored_messages"))
    return messages.select("id", text.clean_text("text").alias("cleaned_text"))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each stored message and flag the tokens that are not stop words."""
    data = Dataset(spark, data_dir)
    return explode_tokens(
        with_text(data.spread("stored_messages")), data.analyzer, "id"
    )


def fit_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training labels by descending frequency."""
    return corpus.fit_label_index(
        corpus.prepare_posts(Dataset(spark, data_dir).table("training_posts"))
    )


def index_validation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode validation labels with the training label index, dropping posts with unseen labels."""
    data = Dataset(spark, data_dir)
    label_index = materialize(fit_label_index(spark, data_dir))
    indexed = corpus.join_label_index(
        corpus.prepare_posts(data.table("validation_posts")), label_index
    )
    return indexed.select("id", "entity", "label_index", "decoded_label")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent training terms that occur in at least five posts."""
    return vocabulary.fit_vocabulary(_training_terms(Dataset(spark, data_dir)))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each vocabulary term over the training posts."""
    data = Dataset(spark, data_dir)
    idf_weights = vocabulary.fit_idf(
        vocabulary.fit_vocabulary(_training_terms(data)), _n_training_posts(data)
    )
    return idf_weights.select("term", "n_docs", "doc_count", "idf")


def tf_idf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse term counts and TF-IDF values for stored messages using the training vocabulary."""
    data = Dataset(spark, data_dir)
    vocab = fetch_vocabulary(
        term_totals(_training_terms(data)), _n_training_posts(data), DEFAULT_CONFIG
    )
    return vocabulary.tf_idf(
        with_letters(with_text(data.spread("stored_messages"))),
        vocab,
        data.analyzer,
        "id",
    )


def _training_terms(data: Dataset) -> DataFrame:
    return data.analyzer.analyze(corpus.prepare_posts(data.spread("training_posts")))


def _n_training_posts(data: Dataset) -> int:
    return corpus.prepare_posts(data.table("training_posts")).count()
