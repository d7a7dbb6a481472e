"""Nearest neighbour search by inner product, with one vantage-point tree per vector shard.

Each shard is cogrouped with each query block into a group of bounded size. Each group searches its tree for all its
queries in one batch, and Spark selects the top k results per query across all shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.llm.rows import deduplicate_by_id
from textscore.llm.tasks import ship_library
from textscore.llm.vantage_tree import VantageTree
from textscore.operators.frames import top_k_per_group

_MAX_TASKS = 200_000
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for nearest neighbour search.

    A subtree is pruned if ``relaxation`` times its triangle-inequality lower bound exceeds the current k-th best
    distance. At 1 the search is exact. Above 1, it is faster but may miss neighbours. Recall depends on the data, so
    each (shard, block) group first measures it against brute force on ``n_probes`` of its queries, and lowers the
    factor until recall reaches ``min_recall``. Set ``min_recall`` to 0 to use the factor unchanged.
    """

    k: int = 20
    relaxation: float = 2.0
    min_recall: float = 0.97
    n_probes: int = 64
    leaf_size: int = 256
    shard_size: int = 16_384
    block_size: int = 4096

    def __post_init__(self):
        if (
            self.relaxation < 1
            or min(
                self.k, self.n_probes, self.leaf_size, self.shard_size, self.block_size
            )
            < 1
        ):
            raise ValueError("The relaxation and all sizes must be at least 1.")


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` vectors per query (all if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, and ties go to the smaller id. A query never matches a vector
    with the same id or a different dimension. Null, empty and zero vectors are dropped, as are those with a null or
    non-finite element or a null id. Rows are deduplicated by id, other columns are ignored, and the output is empty
    if either input is empty.
    """
    ship_library(vectors.sparkSession)
    queries, vectors = (
        _select_valid_vectors(df, id_col, vector_col) for df in (queries, vectors)
    )
    n_blocks = max(1, math.ceil(queries.count() / config.block_size))
    n_shards = max(1, math.ceil(vectors.count() / config.shard_size))

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        keyed = df.select(
            "id",
            "vector",
            F.size("vector").alias("width"),
            shard.alias("shard"),
            block.alias("block"),
        )
        group_cols = ("width", "shard", "block")
        return keyed.repartition(
            min(2 * n_shards * n_blocks, _MAX_TASKS), *group_cols
        ).groupBy(*group_cols)

    candidates = (
        group_by_shard_and_block(
            queries, _explode_buckets(n_shards), _assign_bucket(n_blocks)
        )
        .cogroup(
            group_by_shard_and_block(
                vectors, _assign_bucket(n_shards), _explode_buckets(n_blocks)
            )
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, config),
            "query_id long, vec_id long, score double",
        )
    )
    top_k = top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], config.k
    )
    return top_k.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    n_exact = exact.count()
    return (
        exact.join(retrieved, ["query_id", "vec_id"], "left_semi").count() / n_exact
        if n_exact
        else 1.0
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_complete = F.array_contains("vector", math.inf).isNotNull()
    return deduplicate_by_id(
        vectors.filter(is_complete & (max_abs > 0) & (max_abs < math.inf)), "id"
    )


def _assign_bucket(n_buckets: int) -> Column:
    return F.pmod(F.hash("id"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    return table["id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _search_shard(block: pa.Table, shard: pa.Table, config: SearchConfig) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _RESULT_SCHEMA.empty_table()
    tree, (query_ids, queries) = VantageTree(
        *_to_numpy_arrays(shard), config.leaf_size
    ), _to_numpy_arrays(block)
    probes = slice(None, None, math.ceil(len(queries) / config.n_probes))
    top_k = tree.search(
        query_ids,
        queries,
        config.k,
        _calibrate_relaxation(tree, query_ids[probes], queries[probes], config),
    )
    is_valid = top_k.rows < len(tree.ids)
    return pa.table(
        [
            query_ids[np.nonzero(is_valid)[0]],
            tree.ids[top_k.rows[is_valid]],
            top_k.scores[is_valid],
        ],
        schema=_RESULT_SCHEMA,
    )


def _calibrate_relaxation(
    tree: VantageTree, query_ids: np.ndarray, queries: np.ndarray, config: SearchConfig
) -> float:
    """Try a few factors up to the configured one and return the largest that reaches ``min_recall``, or 1 if none do."""
    exact = tree.scan(query_ids, queries, config.k).rows
    for relaxation in config.relaxation ** np.array([1, 1 / 2, 1 / 4]):
        retrieved = tree.search(query_ids, queries, config.k, relaxation).rows
        if np.mean(list(map(np.isin, exact, retrieved))) >= config.min_recall:
            return relaxation
    return 1.0
