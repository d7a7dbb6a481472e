"""Shuffle-free vocabulary lookup for the terms of each text.

This is the only scoring step that runs outside the JVM. Spark scans map literals linearly, and a join needs a shuffle
to regroup terms by text, which is a stateful operation in streaming. A vectorized Arrow hash lookup avoids both,
and takes half the time of the join or of MLlib's ``CountVectorizerModel``.

The Arrow UDFs are closures with no dependency on this package, so it need not be installed on the executors.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from textscore.operators.bounded import fetch_if_small
from textscore.operators.frames import top_k_per_group
from textscore.operators.salting import join_salted
from textscore.operators.terms import Analyzer, term_counts

# Maximum number of values (terms times vector dimension) shipped to each executor: 32 MB.
MAX_SHIPPED_NUMBERS = 4_000_000

Counts = tuple[np.ndarray, np.ndarray, np.ndarray]
TermCounter = Callable[[pa.Array], Counts]


def _make_term_counter(vocabulary: pa.Array, analyzer: Analyzer) -> TermCounter:
    """Build a function that maps a batch of ``letters`` to ``(row, term index, count)`` arrays in ascending order.

    The function does its own tokenization, since strings are much cheaper to transfer than arrays of terms.
    """
    n_cols = max(len(vocabulary), 1)
    stop_words = pa.array(sorted(analyzer.stop_words), pa.string())
    use_bigrams = analyzer.word_pairs

    def count_terms(texts: pa.Array) -> Counts:
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.ascii_is_space(texts), None, pc.ascii_rtrim_whitespace(texts))
        )
        rows = np.repeat(
            np.arange(len(texts)), pc.list_value_length(tokens).fill_null(0).to_numpy()
        )
        terms = tokens.flatten()
        # The vocabulary contains no stop words, so they only need to be removed before building bigrams.
        if use_bigrams:
            is_term = ~pc.is_in(terms, stop_words).to_numpy(zero_copy_only=False)
            terms, rows = terms.filter(is_term), rows[is_term]
            is_same_row = rows[:-1] == rows[1:]
            bigrams = pc.binary_join_element_wise(
                terms[:-1], terms[1:], pa.scalar(" ", terms.type)
            ).filter(is_same_row)
            terms = pa.concat_arrays([terms, bigrams])
            rows = np.concatenate([rows, rows[1:][is_same_row]])
        indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        flat_indices, counts = np.unique(
            (rows * n_cols + indices)[indices >= 0], return_counts=True
        )
        return *np.divmod(flat_indices, n_cols), counts

    return count_terms


def with_features(
    df: DataFrame, vocabulary: pa.Table, analyzer: Analyzer, weighted: bool = True
) -> DataFrame:
    """Add ``features``: the term counts of ``letters`` as a sparse MLlib vector, scaled by ``idf`` if ``weighted``."""
    count_terms = _make_term_counter(vocabulary["term"].combine_chunks(), analyzer)
    idf = vocabulary["idf"].to_numpy() if weighted else np.ones(vocabulary.num_rows)

    @F.arrow_udf(VectorUDT())
    def tf_idf_vector(batch: pa.Array) -> pa.Array:
        rows, indices, counts = count_terms(batch)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        sparse_vector = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), len(idf), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, counts * idf[indices]),
        }
        return pa.StructArray.from_arrays(
            list(sparse_vector.values()), list(sparse_vector)
        )

    return df.withColumn("features", tf_idf_vector("letters"))


def n_features() -> Column:
    """Return the number of distinct vocabulary terms in ``features``."""
    return F.size(F.unwrap_udt("features")["indices"])


def explode_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``features`` into one ``term_index, value`` row per sparse vector entry."""
    vector = F.unwrap_udt("features")
    return df.select(
        *keep_cols,
        F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
            "term_index", "value"
        ),
    )


def _make_sum_udf(
    count_terms: TermCounter, vectors: np.ndarray
) -> Callable[[str], Column]:
    @F.arrow_udf("array<double>")
    def sum_term_vectors(texts: pa.Array) -> pa.Array:
        rows, indices, counts = count_terms(texts)
        sums = [
            np.bincount(rows, counts * column[indices], len(texts))
            for column in vectors.T
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(sums)
        return pa.ListArray.from_arrays(
            offsets, np.stack(sums, axis=1, dtype=np.float64).ravel()
        )

    return sum_term_vectors


def _make_top_terms_udf(
    count_terms: TermCounter, terms: pa.Array, vectors: np.ndarray, k: int
) -> Callable[[str, str], Column]:
    @F.arrow_udf(
        "array<struct<term: string, term_count: bigint, contribution: double>>"
    )
    def get_top_terms(texts: pa.Array, component_indices: pa.Array) -> pa.Array:
        rows, indices, counts = count_terms(texts)
        contributions = counts * vectors[indices, component_indices.to_numpy()[rows]]
        # Rows are already sorted and the sort is stable, so ties remain in term order.
        order = np.lexsort((-contributions, rows))
        top = order[
            (np.arange(len(rows)) - np.searchsorted(rows, rows) < k)
            & (contributions[order] > 0)
        ]
        entries = {
            "term": terms.take(indices[top]),
            "term_count": counts[top],
            "contribution": contributions[top],
        }
        offsets = np.searchsorted(rows[top], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(entries.values()), list(entries))
        )

    return get_top_terms


class TermVectors:
    """A term-to-vector lookup table for summing vectors over the term occurrences of each text.

    ``table`` has the columns ``term`` and ``vector``. If it is within the size limit, it is collected once and shipped
    to the executors; otherwise a distributed join is used. Both paths sum vectors in term order, so texts with the
    same terms get bitwise-identical sums.
    """

    def __init__(
        self,
        table: DataFrame,
        dim: int,
        analyzer: Analyzer,
        max_numbers: int | None = None,
    ):
        self._table = table.filter(analyzer.is_term("term"))
        self._width = dim
        self._analyzer = analyzer
        self.n_terms: int | None = None
        if (
            local_table := fetch_if_small(
                self._table, (max_numbers or MAX_SHIPPED_NUMBERS) // dim
            )
        ) is not None:
            local_table = local_table.sort_by("term")
            self.n_terms = local_table.num_rows
            self._terms = local_table["term"].combine_chunks()
            self._vectors = (
                pc.list_flatten(local_table["vector"]).to_numpy().reshape(-1, dim)
            )
            self._count = _make_term_counter(self._terms, analyzer)
            self._sum = _make_sum_udf(self._count, self._vectors)

    @property
    def is_shipped(self) -> bool:
        """Whether the table is small enough to ship to the executors."""
        return self.n_terms is not None

    def with_sums(self, df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the sum of the term vectors for ``letters``, or a zero vector if no terms match."""
        if self.is_shipped:
            return df.withColumn(name, self._sum("letters"))
        if df.isStreaming:
            raise ValueError(
                "This model is too large to ship to the executors; apply it inside foreachBatch."
            )
        return self._with_joined_sums(df, name)

    def strongest_terms(
        self, df: DataFrame, index_col: str, k: int, *keys: str
    ) -> DataFrame:
        """Return the top ``k`` terms per text by contribution to the vector component given by ``index_col``.

        ``keys`` must uniquely identify a text. The result has the key columns and
        ``rank_no, term, term_count, contribution``, for positive contributions only.
        """
        if self.is_shipped:
            top_terms_udf = _make_top_terms_udf(
                self._count, self._terms, self._vectors, k
            )
            entries = df.select(
                *keys,
                F.posexplode(top_terms_udf("letters", index_col)).alias(
                    "rank_no", "entry"
                ),
            )
            ranked = entries.select(
                *keys, (F.col("rank_no") + 1).alias("rank_no"), "entry.*"
            )
        else:
            matches = self._hits(df, *keys, index_col)
            scored = matches.withColumn(
                "contribution", F.col("term_count") * F.get("vector", index_col)
            )
            ranked = top_k_per_group(
                scored.filter(F.col("contribution") > 0),
                keys,
                [F.desc("contribution"), "term"],
                k,
            )
        return ranked.select(*keys, "rank_no", "term", "term_count", "contribution")

    def _with_joined_sums(self, df: DataFrame, name: str) -> DataFrame:
        zeros = F.array_repeat(F.lit(0.0), self._width)
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("term", "term_count", "vector"))
        )
        vector_sum = F.aggregate(
            sorted_entries,
            zeros,
            lambda acc, entry: F.zip_with(
                acc,
                entry["vector"],
                lambda total, value: total + entry["term_count"] * value,
            ),
        )
        keyed_df = df.drop(name).withColumn("text_digest", F.sha2("letters", 256))
        distinct_texts = (
            keyed_df.filter(F.col("letters").isNotNull())
            .select("text_digest", "letters")
            .distinct()
        )
        sums_df = (
            self._hits(distinct_texts, "text_digest")
            .groupBy("text_digest")
            .agg(vector_sum.alias(name))
        )
        # Rows with duplicate or null text still differ in their IDs or timestamps, so salt on all atomic columns.
        salt_cols = [
            field.name
            for field in keyed_df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        joined_df = join_salted(keyed_df, sums_df, "text_digest", salt_cols, "left")
        return joined_df.withColumn(name, F.coalesce(name, zeros)).drop("text_digest")

    def _hits(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Join each text's term counts to the term vectors. The join is salted to reduce skew from frequent terms."""
        return join_salted(
            term_counts(self._analyzer.with_terms(df), *keep_cols),
            self._table,
            "term",
            keep_cols,
        )
