"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed letter n-grams. Spherical k-means fits a few centroids
per language to cover different registers or scripts. Texts too far from their nearest centroid are rejected.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.llm.tasks import with_text_columns
from textscore.operators.bounded import broadcast_if_small, collect_bounded
from textscore.operators.frames import create_small_df, top_k_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_FEATURE_BITS = 13
_N_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 2**20
_KMEANS_ITERATIONS = 10
# Length buckets (log2 of the n-gram count) for which each language's baseline similarity is stored.
_LENGTH_BANDS = np.arange(34)


@dataclass(frozen=True)
class LanguageConfig:
    """Classifier settings. Training uses at most ``rows_per_language`` full texts per language, sampled by hash.

    Short texts are further from every centroid than long ones, so the rejection threshold depends on length: it is
    ``strictness`` times the median cosine similarity of the language's training texts of similar length.
    """

    rows_per_language: int = 2000
    centroids_per_language: int = 4
    strictness: float = 0.35


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, with each centroid's language and that language's baseline similarity by length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    usual: np.ndarray
    strictness: float

    def judge(self, text: str) -> tuple[str, float, bool]:
        """Return the predicted language, the cosine similarity to its centroid, and whether the text is rejected."""
        counts = _count_ngrams(text)
        if not self.languages or not len(ngram_ids := np.flatnonzero(counts > 0)):
            return UNDETERMINED, 0.0, True
        similarities = (
            _compute_normalized_tfidf(ngram_ids, counts[ngram_ids], self.idf)
            @ self.centroids[ngram_ids]
        )
        nearest = similarities.argmax()
        baseline = np.interp(np.log2(counts.sum()), _LENGTH_BANDS, self.usual[nearest])
        score = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], score, bool(score < self.strictness * baseline)


def fit_language_model(
    docs: DataFrame,
    config: LanguageConfig = LanguageConfig(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit the model on labelled rows whose text contains a letter. Texts are deduplicated within each language."""
    labelled_df = docs.select(
        F.col(label_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    sample_df = materialize(_sample_ngram_counts(labelled_df, config))
    doc_freq = np.zeros(_N_FEATURES)
    for ngram_id, n in (
        sample_df.select(F.explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
        .collect()
    ):
        doc_freq[ngram_id] = n
    idf = (1 + np.log((1 + sample_df.count()) / (1 + doc_freq))).astype(np.float32)

    schema = "lang string, centroid array<float>, usual array<double>"
    centroids_df = sample_df.groupBy("lang").applyInArrow(
        lambda texts: _fit_language(texts, idf, config), schema
    )
    table = centroids_df.toArrow().sort_by("lang")
    centroids, baselines = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("centroid", "usual")
    )
    centroid_matrix = centroids.reshape(-1, _N_FEATURES).T.copy()
    languages = tuple(table["lang"].to_pylist())
    return LanguageModel(
        idf,
        centroid_matrix,
        languages,
        baselines.reshape(-1, len(_LENGTH_BANDS)),
        config.strictness,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the predicted language), ``score`` (cosine similarity to its centroid) and ``rejected``.

    Texts are never truncated, and ties go to the language that sorts first. Null texts and texts without letters are
    labelled ``und``, scored 0 and rejected, as is every text if the model has no languages. All rows are preserved,
    including duplicates, and existing columns with these three names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> dict:
        return dict(
            zip(
                ("lang_pred", "score", "rejected"),
                zip(*map(broadcast_model.value.judge, texts.to_pylist())),
            )
        )

    return with_text_columns(
        docs,
        text_col,
        predict_batch,
        "lang_pred string, score double, rejected boolean",
    )


def _sample_ngram_counts(docs: DataFrame, config: LanguageConfig) -> DataFrame:
    """Count n-grams in each language's lowest-hash texts, prefiltering by hash to avoid processing the rest."""
    labelled_df = docs.filter("lang IS NOT NULL").withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    )
    labelled_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
    text_counts = collect_bounded(
        labelled_df.groupBy("lang").agg(F.approx_count_distinct("draw")),
        MAX_LANGUAGES,
        "languages",
    )
    cutoffs = [
        (language, 1.5 * config.rows_per_language / max(n_texts, 1))
        for language, n_texts in text_counts
    ]
    cutoffs = broadcast_if_small(
        create_small_df(docs.sparkSession, cutoffs, "lang string, cut double"),
        len(cutoffs),
    )
    sample_df = (
        labelled_df.join(cutoffs, "lang")
        .filter("draw <= cut")
        .dropDuplicates(["lang", "draw"])
    )
    counts_df = with_text_columns(
        sample_df,
        "text",
        _count_ngrams_sparse,
        "grams array<int>, counts array<bigint>",
    )
    counts_df = counts_df.select("lang", "draw", "grams", "counts").filter(
        F.size("grams") > 0
    )
    return top_k_per_group(counts_df, ["lang"], ["draw"], config.rows_per_language)


@cache
def _letters() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase code point, or 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )


def _count_ngrams(text: str) -> np.ndarray:
    """Count hashed n-grams, treating each run of non-letters as a single word boundary."""
    counts = np.zeros(_N_FEATURES, np.int64)
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        encoded = f" {text[start : start + _CHARS_PER_CHUNK]} ".encode("utf-32-le")
        code_points = _letters().take(np.frombuffer(encoded, np.uint32))
        keep_mask = code_points > 0
        letters = code_points[keep_mask]
        keep_mask[1:] |= code_points[:-1] > 0
        keep_mask[0] = True
        hashes = np.concatenate(
            (letters * _GOLDEN_RATIO, *_iter_ngram_hashes(code_points[keep_mask] + 1))
        )
        counts += np.bincount(hashes >> (32 - _FEATURE_BITS), minlength=_N_FEATURES)
    return counts


def _iter_ngram_hashes(code_points: np.ndarray) -> Iterator[np.ndarray]:
    hashes = code_points * _GOLDEN_RATIO
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + code_points[offset:]) * _GOLDEN_RATIO
        yield hashes


def _count_ngrams_sparse(texts: pa.Array) -> dict:
    sparse_counts = [
        (np.flatnonzero(n).astype(np.int32), n[n > 0])
        for n in map(_count_ngrams, texts.to_pylist())
    ]
    return dict(zip(("grams", "counts"), zip(*sparse_counts)))


def _compute_normalized_tfidf(
    ngram_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[ngram_ids]
    return weights / np.sqrt(weights @ weights)


def _fit_language(texts: pa.Table, idf: np.ndarray, config: LanguageConfig) -> pa.Table:
    vectors = []
    length_buckets = np.zeros(texts.num_rows)
    for i, row in enumerate(np.argsort(texts["draw"].to_numpy())):
        ngram_ids, counts = (
            texts[name][row].values.to_numpy() for name in ("grams", "counts")
        )
        vectors.append((ngram_ids, _compute_normalized_tfidf(ngram_ids, counts, idf)))
        length_buckets[i] = np.round(np.log2(counts.sum()))

    clusters = np.arange(len(vectors)) % config.centroids_per_language
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((config.centroids_per_language, _N_FEATURES), np.float32)
        for cluster, (ngram_ids, weights) in zip(clusters, vectors):
            sums[cluster, ngram_ids] += weights
        sums = sums[np.unique(clusters)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = np.array(
            [
                centroids.take(ngram_ids, axis=1) @ weights
                for ngram_ids, weights in vectors
            ]
        )
        clusters = similarities.argmax(axis=1)

    observed_buckets = np.unique(length_buckets)
    medians = [
        np.median(similarities.max(axis=1)[length_buckets == bucket])
        for bucket in observed_buckets
    ]
    # Below the shortest observed length, cosine similarity scales with the square root of the length.
    baselines = np.interp(_LENGTH_BANDS, observed_buckets, medians) * 2 ** (
        np.minimum(_LENGTH_BANDS - observed_buckets[0], 0) / 2
    )
    language = texts["lang"][0].as_py()
    n_centroids = len(centroids)
    return pa.table(
        {
            "lang": [language] * n_centroids,
            "centroid": [*centroids],
            "usual": [baselines] * n_centroids,
        }
    )
