"""Clustering of texts into themes using spherical k-means over hashed TF-IDF vectors."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.operators.frames import share_of_group, top_k, top_k_per_group
from textscore.operators.model import Model, predict
from textscore.operators.terms import Analyzer, term_totals
from textscore.operators.vocabulary import inverse_document_frequency

# Theme assigned to texts that contain only stop words, sentiment terms and rare terms.
NO_THEME = 0

# Each k-means iteration is a Spark job, so scheduling overhead dominates for tasks with fewer texts than this.
_MIN_TEXTS_PER_TASK = 20_000


@dataclass(frozen=True)
class ThemeConfig:
    """Theme clustering parameters. The vocabulary size is not capped.

    Attributes:
        n_themes: maximum number of themes.
        n_typical_terms: number of representative terms per theme.
        min_df: minimum document frequency for a term to be used in clustering.
        n_mood_words: number of the model's most influential terms to exclude, as they indicate sentiment, not topic.
        n_features: dimension of the hashed feature vectors.
    """

    n_themes: int = 8
    n_typical_terms: int = 8
    min_df: int = 3
    n_mood_words: int = 100
    n_features: int = 2**16


def find_themes(
    texts: DataFrame, model: Model, label: str, config: ThemeConfig = ThemeConfig()
) -> DataFrame:
    """Cluster the texts predicted as ``label`` by topic.

    Returns one row per theme with its size, share, mean confidence, ``typical_terms`` in rank order, and the ID of
    its highest-confidence text. Each matching text is assigned to exactly one theme.
    """
    analyzer = Analyzer(
        model.analyzer.stop_words
        | _sentiment_terms(model, label, config.n_mood_words)
        | {""}
    )
    matching_df = analyzer.with_terms(
        predict(texts, model).filter(F.col("predicted") == label)
    )
    matching_df = materialize(matching_df.select("id", "score", "terms"))
    n_texts = matching_df.count()
    clustered_df = _assign_themes(matching_df, n_texts, config)
    theme_stats = clustered_df.groupBy("theme_no").agg(
        F.count("*").alias("n_messages"),
        F.avg("score").alias("mean_score"),
        F.max_by("id", F.struct("score", "id")).alias("example_id"),
    )
    return theme_stats.join(
        _representative_terms(clustered_df, n_texts, config), "theme_no", "left"
    ).select(
        "theme_no",
        "n_messages",
        share_of_group("n_messages").alias("share"),
        "mean_score",
        "typical_terms",
        "example_id",
    )


def _sentiment_terms(model: Model, label: str, n_terms: int) -> set[str]:
    """Return the frequent terms with the largest positive or negative influence on ``label``."""
    weights = model.class_weights()
    centered_weight = (
        weights[model.labels.index(label)] - sum(weights) / len(weights)
        if label in model.labels
        else F.lit(0.0)
    )
    # A term occurs in about exp(-idf) of all texts, so this is its contribution to the variance of the label's margin.
    influence = F.pow(F.col("idf") * centered_weight, 2) * F.exp(-F.col("idf"))
    return {
        row.term
        for row in top_k(model.terms, [influence.desc(), "term"], n_terms)
        .select("term")
        .collect()
    }


def _assign_themes(texts: DataFrame, n_texts: int, config: ThemeConfig) -> DataFrame:
    if n_texts == 0:
        return texts.withColumn("theme_no", F.lit(NO_THEME))
    counts_df = HashingTF(
        numFeatures=config.n_features, inputCol="terms", outputCol="counts"
    ).transform(texts)
    idf_model = IDF(
        minDocFreq=config.min_df, inputCol="counts", outputCol="features"
    ).fit(counts_df)
    features_df = idf_model.transform(counts_df)
    n_themes = min(config.n_themes, idf_model.idf.numNonzeros())
    is_nonzero = (
        F.coalesce(F.array_max(F.unwrap_udt("features")["values"]), F.lit(0.0)) > 0
    )
    if n_themes < 2:
        return features_df.withColumn(
            "theme_no", F.when(is_nonzero, 1).otherwise(NO_THEME)
        )
    nonzero_df = features_df.filter(is_nonzero)
    kmeans = KMeans(k=n_themes, distanceMeasure="cosine", maxIter=15, seed=0)
    kmeans_model = kmeans.fit(nonzero_df.coalesce(n_texts // _MIN_TEXTS_PER_TASK + 1))
    clustered_df = (
        kmeans_model.transform(nonzero_df)
        .withColumn("theme_no", F.col("prediction") + 1)
        .drop("prediction")
    )
    return clustered_df.unionByName(
        features_df.filter(~is_nonzero).withColumn("theme_no", F.lit(NO_THEME))
    )


def _representative_terms(
    clustered_df: DataFrame, n_texts: int, config: ThemeConfig
) -> DataFrame:
    """Return each theme's top terms by TF-IDF, scaled by the share of the term's occurrences in that theme."""
    weight = (
        F.col("total_count")
        * inverse_document_frequency(F.col("n_holders"), n_texts)
        * F.col("share")
    )
    term_stats = (
        term_totals(clustered_df, "theme_no")
        .withColumn("n_holders", F.sum("doc_count").over(Window.partitionBy("term")))
        .withColumn("share", share_of_group("total_count", "term"))
        .filter((F.col("n_holders") >= config.min_df) & (weight > 0))
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank_no", "term")))["term"]
    return (
        top_k_per_group(
            term_stats, ["theme_no"], [weight.desc(), "term"], config.n_typical_terms
        )
        .groupBy("theme_no")
        .agg(F.array_join(ranked_terms, ", ").alias("typical_terms"))
    )
