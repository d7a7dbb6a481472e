"""Evaluate fingerprints on a corpus by comparing each document with an edited copy and with an unrelated document.

The gap between the two similarities shows where to set the threshold for that corpus.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.llm.fingerprints import Fingerprinter
from textscore.llm.rows import select_texts_with_ids
from textscore.llm.tasks import map_batches, iter_slices
from textscore.operators.frames import parallelism

DOCUMENTS_PER_RANGE = 20_000

# Caps the number of range boundaries. Beyond this limit, ranges get larger and Spark's sort spills them to disk.
_MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 32


def run_edit_trials(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the last third of each text with the start of the next document, and compare the three fingerprints.

    The next document has the next lower id; the lowest id wraps around to the highest. Returns ``doc_id``, ``n_chars``,
    ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Null text is treated as empty, and texts are never truncated. Rows without an id are dropped, rows are deduplicated
    by id, and other columns are ignored. A single document is paired with itself, and empty input returns no rows.
    """
    schema = "doc_id long, n_chars long, edited_text string, fingerprint binary, edited_fingerprint binary, next binary"
    partitioned = _range_partition_with_overlap(
        select_texts_with_ids(docs, id_col, text_col)
    )
    trials = map_batches(
        partitioned, partial(_run_partition_trials, fingerprinter=fingerprinter), schema
    )
    similarity = partial(fingerprinter.likeness, F.col("fingerprint"))
    similarity_cols = {
        "near_edited": similarity(F.col("edited_fingerprint")),
        "near_next": similarity(F.col("next")),
    }
    return trials.withColumns(similarity_cols).drop("next")


def _range_partition_with_overlap(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by id, prepending a copy of the previous range's last document to each partition."""
    n_docs, max_id = texts.agg(F.count("*"), F.max("doc_id")).first()
    n_ranges = min(
        max(math.ceil(n_docs / DOCUMENTS_PER_RANGE), parallelism(texts.sparkSession)),
        _MAX_RANGES,
    )
    sample = (
        texts.select("doc_id")
        .sample(min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_docs, 1)), seed=0)
        .toArrow()
    )
    upper_bounds = np.unique(
        [*np.sort(sample["doc_id"])[::_SAMPLES_PER_RANGE][1:], max_id or 0]
    )

    @F.arrow_udf("struct<own: int, leads: int>")
    def assign_ranges(ids: pa.Array) -> pa.Array:
        own_range = np.searchsorted(upper_bounds, ids).astype(np.int32)
        overlap_range = pa.array(
            (own_range + 1) % len(upper_bounds),
            mask=upper_bounds[own_range] != ids.to_numpy(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(own_range), overlap_range], ["own", "leads"]
        )

    return (
        texts.withColumn("ranges", assign_ranges("doc_id"))
        .select(
            "doc_id",
            "text",
            F.posexplode(F.array("ranges.leads", "ranges.own")).alias(
                "is_own", "range_no"
            ),
        )
        .filter(F.col("range_no").isNotNull())
        .repartitionById(len(upper_bounds), "range_no")
        .sortWithinPartitions("range_no", "is_own", "doc_id")
    )


def _run_partition_trials(
    batches: Iterator[pa.RecordBatch], fingerprinter: Fingerprinter
) -> Iterator[pa.RecordBatch]:
    last_text, last_fingerprint = "", b""
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            texts, fingerprints = chunk["text"].to_pylist(), fingerprinter.of_texts(
                chunk["text"]
            )
            edited = pa.array(
                map(_replace_last_third, texts, [last_text, *texts]), pa.string()
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "n_chars": [len(text) for text in texts],
                "edited_text": edited,
                "fingerprint": fingerprints,
                "edited_fingerprint": fingerprinter.of_texts(edited),
                "next": [last_fingerprint, *fingerprints[:-1]],
            }
            yield pa.record_batch(columns).filter(chunk["is_own"].cast(pa.bool_()))
            last_text = texts[-1]
            last_fingerprint = fingerprints[-1]


def _replace_last_third(text: str, next_text: str) -> str:
    third = len(text) // 3
    return text[: len(text) - third] + next_text[:third]
