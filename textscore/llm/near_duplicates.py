"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each shingle with a single hash function and keep each document's k smallest hashes as its sketch. Documents
   with identical shingle sets are collapsed into one representative.
2. Build an inverted index of sketch values to find overlapping sketches. Prefix filtering drops as many of a document's
   most frequent values as is possible without losing a near duplicate, so boilerplate produces no candidates.
3. Estimate each candidate pair's similarity from the sketch of its union. Pairs that pass form candidate clusters.
4. Fetch each cluster's texts once and verify the links with exact Jaccard similarity on the unhashed shingles.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.llm.components import connect_within_groups, merge_components
from textscore.llm.rows import (
    filter_by_ids,
    select_texts_with_ids,
    join_summary,
    deduplicate_by_id,
)
from textscore.llm.tasks import with_text_columns
from textscore.llm.words import distinct_values_by_text, shingle_hashes, shingle_ids

# Candidate pairs must co-occur in this many posting lists, which unrelated documents rarely do.
_LIST_OVERLAP = 3
_SHINGLES_PER_TILE = 500_000
_PAIRS_PER_BATCH = 2048
_COLUMNS_PER_BATCH = 2048
_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for linking documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` is the sketches' false negative rate for a pair exactly at the threshold; it is far lower for more
    similar pairs. ``short_list`` and ``tile_documents`` bound per-task memory; they do not cap candidates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-6
    short_list: int = 256
    tile_documents: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sketch_size, self.tile_documents) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and sizes must be positive."
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for comparisons without rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of shared values in a full union sketch: the binomial ``miss_rate`` quantile."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    def reaches(self, numerator, denominator):
        """Return whether ``numerator / denominator`` is at least the threshold, for integer columns or arrays."""
        return numerator * self.ratio.denominator >= denominator * self.ratio.numerator


def near_duplicate_components(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept``.

    Texts are compared in full, regardless of length. Null, empty or blank texts have no shingles and are never linked.
    Null ids are dropped, rows are deduplicated by id, other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts_with_ids(docs, id_col, text_col)
    schema = "n_shingles bigint, set_digest binary, sketch array<bigint>"
    sketches = materialize(
        with_text_columns(
            texts, "text", partial(_compute_sketches, config=config), schema
        ).drop("text")
    )
    digest_groups = materialize(
        sketches.groupBy("set_digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
        )
    )
    representatives = filter_by_ids(
        sketches.filter("n_shingles > 0"), digest_groups.select("doc_id")
    )

    candidates = _find_candidate_groups(
        _build_postings(representatives, config), config
    )
    payloads = representatives.select("doc_id", F.col("sketch").alias("payload"))
    clusters = connect_within_groups(
        candidates, payloads, partial(_link_by_estimated_jaccard, config=config)
    )
    components = _verify_candidates(clusters, sketches, texts, config)

    min_id = F.coalesce("component_id", "doc_id").alias("least_id")
    labels = digest_groups.join(components, "doc_id", "left").select(
        "set_digest", "n_rows", min_id
    )
    component = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(
        F.col("doc_id")
    )
    return join_summary(sketches, materialize(labels), "set_digest").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``near_duplicate_components``, preserving all columns."""
    docs = deduplicate_by_id(docs, id_col)
    representatives = near_duplicate_components(docs, config, id_col, text_col).filter(
        "kept"
    )
    return filter_by_ids(
        docs, materialize(representatives.select(F.col("doc_id").alias(id_col)))
    )


def _compute_sketches(texts: pa.Array, config: NearDuplicateConfig) -> dict:
    rows, hashes = shingle_hashes(texts, config.shingle_words)
    hash_sets = distinct_values_by_text(
        rows, (hashes >> 1).astype(np.int64), len(texts)
    )
    return {
        "n_shingles": [len(hash_set) for hash_set in hash_sets],
        "set_digest": [xxhash.xxh3_128_digest(hash_set) for hash_set in hash_sets],
        "sketch": [hash_set[: config.sketch_size] for hash_set in hash_sets],
    }


def _min_sketch_overlap(config: NearDuplicateConfig) -> Column:
    """Return the minimum number of sketch values a document shares with any match that passes the Jaccard estimate."""
    min_shared_shingles = F.ceil(
        F.col("n_shingles") * config.ratio.numerator / config.ratio.denominator
    )
    return F.least(min_shared_shingles, F.lit(config.min_matches))


def _build_postings(sketches: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Build the prefix-filtered inverted index. ``n_rows`` is the number of sketches that contain ``value``."""
    values = sketches.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    shared_counts = materialize(
        values.groupBy("value").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("n_rows"), "value")
    )
    ranked = join_summary(values, shared_counts, "value").withColumn(
        "place", frequency_rank
    )
    return materialize(
        ranked.filter(
            F.col("place") > _min_sketch_overlap(config) - _LIST_OVERLAP
        ).drop("place")
    )


def _find_candidate_groups(
    postings: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return groups that cover all candidate pairs.

    Each document is grouped with its matches in short posting lists, and each long posting list forms its own group.
    """
    is_short = F.col("n_rows") <= config.short_list
    doc_id = F.col("doc_id")
    size = F.col("n_shingles")
    short_lists = (
        postings.filter(is_short)
        .groupBy("value")
        .agg(F.collect_list(F.struct(size, doc_id)).alias("entries"))
    )
    current_entry = F.struct(size, doc_id)
    larger_entries = F.filter(
        "entries",
        lambda entry: (entry > current_entry) & config.reaches(size, entry.n_shingles),
    )
    cooccurrences = (
        short_lists.filter(F.size("entries") > 1)
        .select(F.inline("entries"), "entries")
        .select(doc_id, size, larger_entries["doc_id"].alias("met"))
        .groupBy(doc_id, size)
        .agg(F.sort_array(F.flatten(F.collect_list("met"))).alias("met"))
    )
    # In the sorted array, an id that occurs n times appears again n - 1 positions after its first occurrence.
    min_overlap = F.least(_min_sketch_overlap(config), F.lit(_LIST_OVERLAP)).cast("int")
    candidate_ids = F.array_distinct(
        F.filter(
            "met", lambda other_id, i: other_id == F.get("met", i + min_overlap - 1)
        )
    )
    member_ids = F.when(
        F.size(candidate_ids) > 0, F.array_append(candidate_ids, doc_id)
    )
    overlap_groups = cooccurrences.select(
        doc_id.alias("group"), F.explode(member_ids).alias("doc_id")
    )
    long_lists = postings.filter(~is_short).select("value", doc_id)
    return materialize(
        overlap_groups.union(long_lists).withColumn(
            "load", F.lit(1 / config.tile_documents)
        )
    )


def _verify_candidates(
    clusters: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Split candidate clusters into connected components using exact Jaccard similarity."""
    roots = clusters.select(
        F.col("component_id").alias("doc_id"), "component_id"
    ).distinct()
    load = F.greatest(
        F.col("n_shingles") / _SHINGLES_PER_TILE, F.lit(1 / config.tile_documents)
    ).alias("load")
    members = clusters.union(roots).join(sketches, "doc_id")
    members = materialize(
        members.select(F.col("component_id").alias("group"), "doc_id", load)
    )
    member_texts = filter_by_ids(texts, members.select("doc_id"))
    payloads = member_texts.select(
        "doc_id", F.col("text").cast("binary").alias("payload")
    )
    return connect_within_groups(
        members, payloads, partial(_link_by_exact_jaccard, config=config)
    )


def _compute_overlap_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of a tile's sets as a strictly upper triangular matrix."""
    rows = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(values) for values in sets]
    )
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    n_columns = int(is_shared.sum())
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return np.triu(overlaps, 1)


def _link_by_estimated_jaccard(
    sketches: Sequence[list[int]], roots: np.ndarray, config: NearDuplicateConfig
) -> np.ndarray:
    sizes = np.array([len(sketch) for sketch in sketches])
    padded = np.array(
        [
            sketch + [_MISSING_HASH] * (config.sketch_size - len(sketch))
            for sketch in sketches
        ]
    )
    min_overlaps = np.minimum(
        -(-sizes * config.ratio.numerator // config.ratio.denominator),
        config.min_matches,
    )
    overlaps = _compute_overlap_matrix(
        [sketch[:size] for sketch, size in zip(padded, sizes)]
    )
    candidates = np.flatnonzero(
        (overlaps >= min_overlaps) & (overlaps >= min_overlaps[:, None])
    )
    for start in range(0, len(candidates), _PAIRS_PER_BATCH):
        left, right = np.divmod(
            candidates[start : start + _PAIRS_PER_BATCH], len(sketches)
        )
        if (is_disconnected := roots[left] != roots[right]).any():
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_linked = _estimate_meets_threshold(padded[left], padded[right], config)
            roots = merge_components(roots, left[is_linked], right[is_linked])
    return roots


def _estimate_meets_threshold(
    left: np.ndarray, right: np.ndarray, config: NearDuplicateConfig
) -> np.ndarray:
    """Check whether enough of each union's k smallest values are in both sketches. Smaller unions are used in full."""
    merged = np.sort(np.hstack((left, right)), axis=1)
    is_valid = merged[:, 1:] != _MISSING_HASH
    is_duplicate = merged[:, 1:] == merged[:, :-1]
    n_distinct = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1)
    matches = (is_valid & is_duplicate & (n_distinct <= config.sketch_size)).sum(axis=1)
    return (matches >= config.min_matches) | config.reaches(matches, n_distinct[:, -1])


def _link_by_exact_jaccard(
    texts: Sequence[bytes], roots: np.ndarray, config: NearDuplicateConfig
) -> np.ndarray:
    utf8 = pa.array(texts, pa.large_binary()).view(pa.large_string())
    shingle_sets = distinct_values_by_text(
        *shingle_ids(utf8, config.shingle_words), len(texts)
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = _compute_overlap_matrix(shingle_sets)
    is_linked = [
        config.reaches(row.astype(np.int64), size + sizes - row)
        for size, row in zip(sizes, overlaps)
    ]
    return merge_components(roots, *np.nonzero(is_linked))
