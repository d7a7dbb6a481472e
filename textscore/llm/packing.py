"""Best-fit bin packing of token chunks into training sequences, planned from a histogram of chunk lengths.

In best-fit decreasing, chunks of equal length are interchangeable, as are sequences with equal remaining capacity.
Planning therefore needs only counts, and its runtime depends on the capacity rather than the corpus size. Each chunk
is then assigned a slot by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.operators.bounded import broadcast_if_small, collect_bounded
from textscore.operators.frames import parallelism, create_small_df


class Slots(NamedTuple):
    """Slot assignments for chunks of one ``length`` with ranks from ``first_rank`` to ``end_rank`` (exclusive).

    Consecutive sequences starting at ``first_sequence`` each hold ``per_sequence`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing on a histogram of chunk lengths.

    Each length adds at most two blocks of identically filled sequences, and each use of a block at least halves its
    remaining capacity. The plan therefore has at most ``(2 * capacity + 1) * (log2(capacity) + 1)`` entries.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
    # Blocks of consecutive sequences as (remaining capacity, first sequence, count), sorted by remaining capacity.
    # There are always enough empty sequences.
    blocks = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_chunks:
            remaining, first_sequence, n_sequences = blocks.pop(
                bisect_left(blocks, (length,))
            )
            per_sequence = min(remaining // length, n_chunks - rank)
            n_used = min(n_sequences, (n_chunks - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - remaining,
                )
            )
            rank += n_used * per_sequence
            insort(blocks, (remaining - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    blocks, (remaining, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to chunks such as those from ``tokenize_and_chunk``.

    ``doc_id`` and ``piece`` identify a chunk and break ties between chunks of equal ``length``. Existing ``sequence_id``
    and ``offset`` columns are overwritten, and all other columns are preserved. Empty input gives empty output.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks)
    # Lengths can be heavily skewed, so rank within salted buckets of each length and then add each bucket's offset.
    n_salts = parallelism(spark)
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_salts)).alias("share")
    salted = chunks.select(F.struct("*").alias("row"), "length", salt)
    histogram = dict(
        collect_bounded(salted.groupBy("length").count(), capacity, "lengths")
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    rank_offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", n_preceding.alias("shift"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "share").orderBy("row.doc_id", "row.piece")
    )
    ranked = salted.join(rank_offsets, ["length", "share"]).withColumn(
        "rank", F.col("shift") + local_rank - 1
    )

    plan = plan_best_fit(histogram, capacity)
    slots = create_small_df(
        spark, plan, ", ".join(f"{name} bigint" for name in Slots._fields)
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    return (
        ranked.join(broadcast_if_small(slots, len(plan)), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(
            F.col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed chunks into one row per sequence, with document ids and offsets."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
