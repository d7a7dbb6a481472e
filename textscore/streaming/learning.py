"""Incrementally train the saved model on a stream of labelled posts."""

import logging
import math

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textscore.folders import Folder
from textscore.functions.labels import get_label_mapping
from textscore.operators.blending import try_update_model
from textscore.operators.corpus import index_labels, prepare_posts
from textscore.operators.model import Model
from textscore.operators.training import (
    MAX_VOCABULARY_SIZE,
    EmptyVocabularyError,
    TrainingConfig,
)
from textscore.sources.logs import Source
from textscore.sources.model_store import load_model, load_notes, save_model
from textscore.sources.parts import PartTable
from textscore.streaming.runner import (
    ONE_SECOND_TRIGGER,
    Batch,
    Trigger,
    start_or_resume_stream,
)

logger = logging.getLogger(__name__)

# A batch has few posts per term, so it needs stronger regularization than a full corpus.
BATCH_TRAINING_CONFIG = TrainingConfig(
    vocabulary_size=MAX_VOCABULARY_SIZE, strength=0.1
)

MIN_POSTS = 200


def train_stream(
    source: Source,
    model_folder: Folder,
    checkpoint: Folder,
    trigger: Trigger = ONE_SECOND_TRIGGER,
    config: TrainingConfig = BATCH_TRAINING_CONFIG,
    min_posts: int = MIN_POSTS,
) -> StreamingQuery:
    """Fit on each batch of labelled posts, blend the fit into the saved model, and save the result if it is better.

    Processed posts are never reread, so update cost does not grow with history. Posts are buffered until there are
    at least ``min_posts`` with two distinct labels; posts with a label unknown to the model are dropped.
    Each saved model records the last batch it includes, which makes replays idempotent. This job must be the only
    writer to ``model_folder`` while it runs.
    """
    post_buffer = PartTable(
        checkpoint / "posts",
        "id bigint, text string, target string",
        {"label": F.xxhash64("target")},
    )
    commit_markers = checkpoint / "settled"

    def try_process_pending(batch: Batch, model: Model, pending_parts: range) -> bool:
        """Train on the pending parts. Return True if the update was saved or rejected, False if more data is needed."""
        notes = load_notes(model_folder)
        label_span = post_buffer.span("label", pending_parts)
        if notes.get("last_batch") == batch.name:
            return True
        if (
            label_span is None
            or label_span[0] == label_span[1]
            or (n_new := post_buffer.read(pending_parts).count()) < min_posts
        ):
            return False
        n_old = notes.get("n_posts") or _estimate_min_corpus_size(model, config)
        try:
            updated_model = try_update_model(
                model, n_old, post_buffer.read(pending_parts), config
            )
        except EmptyVocabularyError:
            return False
        if updated_model is None:
            logger.warning(
                "The %d posts up to batch %d do not improve the model",
                n_new,
                batch.number,
            )
        else:
            notes = {
                "last_batch": batch.name,
                "n_posts": n_old + n_new,
                "n_new_posts": n_new,
            }
            save_model(updated_model, model_folder, notes)
        return True

    def process_batch(batch: Batch) -> None:
        model = load_model(model_folder)
        valid_posts = index_labels(
            prepare_posts(batch.rows, folds=get_label_mapping(model.labels)),
            model.labels,
        )
        post_buffer.append(batch.name, valid_posts.select("id", "text", "target"))
        last_part = post_buffer.last()
        last_committed = next(
            (
                part_no
                for part_no in range(last_part, 0, -1)
                if (commit_markers / str(part_no)).exists()
            ),
            0,
        )
        if try_process_pending(batch, model, range(last_committed + 1, last_part + 1)):
            (commit_markers / str(last_part)).create()

    return start_or_resume_stream(source.stream(), checkpoint, process_batch, trigger)


def _estimate_min_corpus_size(model: Model, config: TrainingConfig) -> int:
    """Estimate a lower bound on the training corpus size from the max IDF, for models with no recorded post count."""
    max_idf = model.terms.agg(F.max("idf")).first()[0] or 0.0
    return math.ceil((config.min_df + 1) * math.exp(max_idf))
