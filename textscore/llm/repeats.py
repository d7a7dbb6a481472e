"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts the suffixes of its texts (only the subset selected by ``anchors`` is needed) and emits one front-coded
run per bucket. Suffixes with the same prefix are shuffled to the same bucket, whose task merges its runs with a loser
tree. This yields the bucket's part of the suffix array and its longest common prefix (LCP) lengths, which identify the
repeats. Hashes are used only to select and partition suffixes; every match is verified by comparing bytes.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.llm.anchors import Anchors
from textscore.llm.rows import select_texts_with_ids
from textscore.llm.suffix_runs import (
    Run,
    Suffix,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from textscore.llm.tasks import map_batches, rows_of, iter_slices
from textscore.operators.frames import parallelism

# A repeated byte range as (doc_id, start, end), with an exclusive end.
type Span = tuple[int, int, int]

_MAX_HOT_ANCHORS = 200_000
_SAMPLES_PER_HOT_ANCHOR = 200
_SPANS_PER_BATCH = 65_536

_RUN_SCHEMA = "bucket int, run binary, spans binary"
_RUN_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "run": pa.binary(), "spans": pa.binary()}
)
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class SortLimits:
    """Per-task size limits for the sort. These do not affect the result.

    With more buckets than ``fan_out``, runs would be too short to be efficient, so they are shuffled in several stages
    and merged at each one. An anchor with more than ``crowd`` distinct contexts is considered hot and is split.
    """

    suffixes: int = 100_000
    fan_out: int = 8192
    crowd: int = 10_000


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    limits: SortLimits = SortLimits(),
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never cross document boundaries.
    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, with exclusive ends) and ``kept``, the
    remaining bytes. ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Null texts are treated as empty, and texts are searched in full regardless of length. Null ids are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = select_texts_with_ids(docs, id_col, text_col).withColumn(
        "text", F.col("text").cast("binary")
    )
    spans = _find_repeated_spans(texts, min_bytes, limits)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(
        texts.join(spans_by_doc, "doc_id", "left"), _remove_spans_from_batches, schema
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, limits: SortLimits
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows."""
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    anchors = _split_hot_anchors(texts, Anchors(window), limits)
    n_suffixes = 2 * n_bytes / (window - anchors.depths[0] + 2)
    n_buckets = max(
        math.ceil(n_suffixes / limits.suffixes), parallelism(texts.sparkSession)
    )
    strides = [1]
    while strides[-1] * limits.fan_out < n_buckets:
        strides.append(strides[-1] * limits.fan_out)

    sort_fn = partial(
        _build_sorted_runs,
        anchors=anchors,
        n_buckets=n_buckets,
        stride=strides.pop(),
        limits=limits,
    )
    # A task retried after executor loss must produce the same runs, so its input order must be deterministic.
    runs = map_batches(
        texts.sortWithinPartitions("doc_id"), sort_fn, _RUN_SCHEMA
    ).repartitionById(n_buckets, "bucket")
    for stride in reversed(strides):
        merge_fn = partial(
            _merge_and_repartition_runs, n_buckets=n_buckets, stride=stride
        )
        runs = map_batches(runs, merge_fn, _RUN_SCHEMA).repartitionById(
            n_buckets, "bucket"
        )
    search_fn = partial(_find_partition_repeats, window=window, depth=anchors.depths[0])
    return map_batches(runs, search_fn, "doc_id bigint, start bigint, end bigint")


def _split_hot_anchors(
    texts: DataFrame, anchors: Anchors, limits: SortLimits
) -> Anchors:
    """Detect hot anchors in a sample of the documents and mark them for splitting, one depth at a time."""
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / limits.crowd)
    sample = texts.sample(sample_fraction, seed=0)
    for _ in anchors.depths[1:]:
        contexts = map_batches(
            sample,
            partial(_hash_anchor_contexts, anchors=anchors),
            "key bigint, around bigint",
        )
        hot_counts = (
            contexts.distinct()
            .groupBy("key")
            .count()
            .filter(F.col("count") > sample_fraction * limits.crowd)
        )
        hot_keys = {
            row.key
            for row in hot_counts.orderBy(F.desc("count")).take(_MAX_HOT_ANCHORS)
        }
        if not hot_keys:
            break
        anchors = replace(anchors, crowded=anchors.crowded | hot_keys)
    return anchors


def _hash_anchor_contexts(
    batches: Iterator[pa.RecordBatch], anchors: Anchors
) -> Iterator[pa.RecordBatch]:
    for suffixes in batched(anchors.suffixes(rows_of(batches)), _SPANS_PER_BATCH):
        context_hashes = [
            xxhash.xxh3_64_intdigest(left_context + key) >> 1
            for key, left_context, *_ in suffixes
        ]
        yield pa.record_batch(
            {"key": [suffix[4] for suffix in suffixes], "around": context_hashes}
        )


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    anchors: Anchors,
    n_buckets: int,
    stride: int,
    limits: SortLimits,
) -> Iterator[pa.RecordBatch]:
    suffix_batches = batched(
        anchors.suffixes(rows_of(batches), n_buckets), limits.suffixes
    )
    return map(
        partial(_serialize_runs, spans=(), n_buckets=n_buckets, stride=stride),
        suffix_batches,
    )


def _merge_and_repartition_runs(
    batches: Iterator[pa.RecordBatch], n_buckets: int, stride: int
) -> Iterator[pa.RecordBatch]:
    merged, spans = _deserialize_and_merge_runs(batches)
    yield _serialize_runs((suffix for _, suffix in merged), spans, n_buckets, stride)


def _serialize_runs(
    suffixes: Iterable[Suffix], spans: Iterable[Span], n_buckets: int, stride: int
) -> pa.RecordBatch:
    """Serialize one sorted run per block of ``stride`` buckets and assign it to a bucket in that block.

    Byte-identical suffixes are already known to be repeats. Only one representative is emitted, and their spans go to
    the current task's own bucket, so a heavily duplicated passage does not cause bucket skew.
    """
    partition_id = TaskContext.get().partitionId()
    blocks = defaultdict(list)
    spans = list(spans)
    records = []
    for suffix in suffixes:
        blocks[suffix[4] // stride * stride].append(suffix)
    for first_bucket, block in blocks.items():
        block.sort()
        run = block[:1]
        for suffix in block[1:]:
            if suffix[0] == run[-1][0] and suffix[1] == run[-1][1]:
                spans += [
                    (doc_id, pos - len(left_context), pos + len(key))
                    for key, left_context, doc_id, pos, _ in (run[-1], suffix)
                ]
            else:
                run.append(suffix)
        encoded = encode_run(run)
        bucket = first_bucket + xxhash.xxh3_64_intdigest(encoded) % min(
            stride, n_buckets - first_bucket
        )
        records.append({"bucket": bucket, "run": encoded})
    records.append(
        {
            "bucket": partition_id % n_buckets,
            "spans": np.array(_merge_spans_by_document(spans), "<i8").tobytes(),
        }
    )
    return pa.RecordBatch.from_pylist(records, _RUN_ARROW_SCHEMA)


def _deserialize_and_merge_runs(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Run, list[Span]]:
    runs, spans = [], []
    for _, encoded_run, encoded_spans in rows_of(batches):
        if encoded_run:
            runs.append(decode_run(encoded_run))
        else:
            spans += map(
                tuple, np.frombuffer(encoded_spans, "<i8").reshape(-1, 3).tolist()
            )
    return merge_runs(runs), spans


def _find_partition_repeats(
    batches: Iterator[pa.RecordBatch], window: int, depth: int
) -> Iterator[pa.RecordBatch]:
    merged, spans = _deserialize_and_merge_runs(batches)
    interval = []
    for entry in merged:
        if entry[0] < depth:
            if len(interval) > 1:
                spans += _find_interval_repeats(interval, window)
            interval = []
        interval.append(entry)
    spans += _find_interval_repeats(interval, window)
    for span_batch in batched(_merge_spans_by_document(spans), _SPANS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*span_batch)],
            ["doc_id", "start", "end"],
        )


def _find_interval_repeats(
    interval: list[tuple[int, Suffix]], window: int
) -> Iterator[Span]:
    """Yield the repeated span, if any, around each suffix in a suffix array interval.

    Two suffixes are part of a repeat if their forward and backward matches total at least ``window`` bytes. Adjacent
    suffixes are merged into clusters in descending LCP order, and each cluster is kept sorted by reversed left context.
    A suffix's best match for that LCP length is then adjacent to it, so no other pairs need to be compared.
    """
    size = len(interval)
    clusters = [[(suffix[1][::-1], i)] for i, (_, suffix) in enumerate(interval)]
    other_end = list(range(size))
    backward = [0] * size
    forward = [0] * size
    for lcp, i in sorted(((interval[i][0], i) for i in range(1, size)), reverse=True):
        first, last = other_end[i - 1], other_end[i]
        small, large = sorted((clusters[first], clusters[i]), key=len)
        for item in small:
            insert_index = bisect(large, item)
            for neighbour in large[max(insert_index - 1, 0) : insert_index + 1]:
                if (
                    backward_lcp := common_prefix(item[0], neighbour[0])
                ) + lcp >= window:
                    for _, member in (item, neighbour):
                        backward[member], forward[member] = max(
                            backward[member], backward_lcp
                        ), max(forward[member], lcp)
            large.insert(insert_index, item)
        clusters[first], other_end[first], other_end[last] = large, last, first
    for (_, (_, _, doc_id, pos, _)), n_backward, n_forward in zip(
        interval, backward, forward
    ):
        if n_forward:
            yield doc_id, pos - n_backward, pos + n_forward


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged = []
    for start, end in ranges:
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def _merge_spans_by_document(spans: Iterable[Span]) -> list[Span]:
    spans_by_doc = groupby(sorted(spans), itemgetter(0))
    return [
        (doc_id, *bounds)
        for doc_id, doc_spans in spans_by_doc
        for bounds in _merge_ranges(span[1:] for span in doc_spans)
    ]


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in (batch[rows] for rows in iter_slices(batch["text"])):
            texts = sub_batch["text"].to_pylist()
            spans = [
                _merge_ranges(sorted(doc_spans or ()))
                for doc_spans in sub_batch["spans"].to_pylist()
            ]
            deduplicated = pa.array(map(_remove_spans, texts, spans), pa.binary())
            columns = [
                sub_batch["doc_id"],
                pa.array(map(len, texts), pa.int64()),
                pa.array(spans, _SPAN_LIST_TYPE),
                deduplicated,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in batched(boundaries, 2))
