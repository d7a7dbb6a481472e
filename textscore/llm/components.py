"""Connected components of documents, from an edge list or from pairwise similarity within groups of any size."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.llm.rows import join_summary
from textscore.llm.tasks import map_batches, rows_of

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "doc_id bigint, component_id bigint"
_EDGES_PER_BATCH = 65_536

type Linker = Callable[[Sequence, np.ndarray], np.ndarray]


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a copy of ``roots``, a union-find array mapping each node to its component's smallest node."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each connected ``doc_id`` its smallest reachable id as ``component_id``. That root id itself has no row.

    ``edges`` has two id columns. In each iteration, every task reduces its partition of the edges to star graphs, and
    then every node is pointed at its grandparent (pointer jumping). Edges are partitioned by their larger endpoint, so
    the leaves of a huge star are spread across tasks instead of causing skew.
    """
    id_cols = edges.columns
    forest = materialize(
        edges.select(
            F.greatest(*id_cols).alias("doc_id"),
            F.least(*id_cols).alias("component_id"),
        )
    )
    n_tasks = max(1, math.ceil(forest.count() / links_per_task))
    while True:
        forest = materialize(
            map_batches(
                forest.repartition(n_tasks, "doc_id"),
                _find_local_components,
                _EDGE_SCHEMA,
            )
        )
        children = forest.select(
            F.col("doc_id").alias("node"), F.col("component_id").alias("parent")
        )
        endpoints = children.union(forest.select("component_id", F.lit(None)))
        nodes = endpoints.groupBy("node").agg(
            F.count("*").alias("n_rows"), F.min("parent").alias("parent")
        )
        nodes = materialize(
            nodes.withColumnRenamed("node", "component_id").coalesce(n_tasks)
        )
        # Converged once every tree is a star, i.e. each node that has a parent appears in exactly one edge.
        if nodes.filter("n_rows > 1 AND parent IS NOT NULL").isEmpty():
            return forest
        grandparent = F.coalesce("parent", "component_id").alias("component_id")
        forest = join_summary(forest, nodes, "component_id").select(
            "doc_id", grandparent
        )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack(batch.columns) for batch in batches]:
        ids, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        root_ids = ids[
            merge_components(np.arange(len(ids)), endpoints[::2], endpoints[1::2])
        ]
        yield pa.record_batch(
            {"doc_id": ids[root_ids < ids], "component_id": root_ids[root_ids < ids]}
        )


def connect_within_groups(
    members: DataFrame, payloads: DataFrame, link: Linker
) -> DataFrame:
    """Compute ``connected_components`` over all document pairs that share a group and that ``link`` matches.

    ``members`` is a materialized table of ``group``, ``doc_id`` and ``load``, the fraction of a tile that the document
    occupies. ``payloads`` has ``doc_id`` and ``payload``. ``link`` receives the payloads of at most two tiles and their
    roots, as in ``merge_components``, and returns the updated roots. Tasks emit only edges that merge two components.

    A group larger than one tile is hash-partitioned into tiles with two independent seeds. The two tilings overlap,
    which connects a large cluster of near-duplicates in linear time. Only the outliers, the documents left outside the
    group's largest component, are then compared against every tile, so no edge is missed.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n_rows"), _count_tiles(F.sum("load")).alias("n_tiles")
    )
    group_sizes = materialize(group_sizes.filter("n_rows > 1"))
    tile_ids = F.array_distinct(
        F.array(*(_assign_tile(F.col("n_tiles"), seed) for seed in (1, 2)))
    )
    cells = join_summary(members, group_sizes, "group").withColumn(
        "cell", F.explode(tile_ids)
    )
    components = connected_components(
        _find_edges(cells.withColumn("component_id", F.col("doc_id")), payloads, link)
    )

    large_groups = group_sizes.filter("n_tiles > 1")
    if large_groups.isEmpty():
        return components
    large_group_members = join_summary(members, large_groups, "group").join(
        components, "doc_id", "left"
    )
    large_group_members = materialize(
        large_group_members.select(
            "group",
            "doc_id",
            "load",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
    )
    extra_edges = materialize(
        _find_edges(_assign_tile_pairs(large_group_members), payloads, link)
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _count_tiles(load: Column) -> Column:
    return F.greatest(F.ceil(load), F.lit(1))


def _assign_tile(n_tiles: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_tiles)


def _assign_tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate the members into one ``cell`` per pair of tiles in which at least one tile holds outliers."""
    component_sizes = members.groupBy("group", "component_id").agg(
        F.sum("load").alias("load"), F.count("*").alias("n_rows")
    )
    group_stats = component_sizes.groupBy("group").agg(
        F.count("*").alias("n_components"),
        F.sum("n_rows").alias("n_rows"),
        F.max_by("component_id", "load").alias("main_id"),
        _count_tiles(F.max("load")).alias("n_main"),
        _count_tiles(F.sum("load") - F.max("load")).alias("n_stray"),
    )
    is_outlier = F.col("component_id") != F.col("main_id")
    n_outlier_tiles = F.col("n_stray")
    n_main_tiles = F.col("n_main")
    return (
        join_summary(
            members, materialize(group_stats.filter("n_components > 1")), "group"
        )
        .withColumn(
            "own",
            F.when(is_outlier, _assign_tile(n_outlier_tiles, 0)).otherwise(
                n_outlier_tiles + _assign_tile(n_main_tiles, 0)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    n_outlier_tiles - 1 + F.when(is_outlier, n_main_tiles).otherwise(0),
                )
            ),
        )
        .withColumn(
            "cell",
            F.greatest("own", "other") * n_outlier_tiles + F.least("own", "other"),
        )
    )


def _find_edges(cells: DataFrame, payloads: DataFrame, link: Linker) -> DataFrame:
    rows = cells.join(payloads, "doc_id").select(
        "group", "cell", "component_id", "payload"
    )
    partitioned = rows.repartition("group", "cell").sortWithinPartitions(
        "group", "cell", "component_id"
    )
    return map_batches(
        partitioned, partial(_find_edges_in_cells, link=link), _EDGE_SCHEMA
    )


def _find_edges_in_cells(
    batches: Iterator[pa.RecordBatch], link: Linker
) -> Iterator[pa.RecordBatch]:
    def iter_new_edges() -> Iterator[tuple[int, int]]:
        for _, cell in groupby(rows_of(batches), itemgetter(0, 1)):
            _, _, old_roots, payloads = zip(*cell)
            old_roots = np.array(old_roots)
            new_roots = old_roots[link(payloads, np.searchsorted(old_roots, old_roots))]
            yield from zip(
                old_roots[new_roots < old_roots].tolist(),
                new_roots[new_roots < old_roots].tolist(),
            )

    for edges in batched(iter_new_edges(), _EDGES_PER_BATCH):
        yield pa.record_batch(
            [pa.array(endpoints) for endpoints in zip(*set(edges))],
            ["doc_id", "component_id"],
        )
