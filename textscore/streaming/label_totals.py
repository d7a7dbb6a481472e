"""Streaming aggregation of message totals by source and current label."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textscore import schemas
from textscore.folders import Folder
from textscore.operators.events import valid_scores
from textscore.operators.frames import increment_totals, cached
from textscore.operators.key_ranges import BatchKeys
from textscore.operators.messages import flatten_messages
from textscore.operators.scores import latest_scores, score_event
from textscore.sources.logs import FileSource, Source
from textscore.sources.parts import PartTable
from textscore.sources.result_table import ResultTable
from textscore.streaming.runner import (
    ONE_SECOND_TRIGGER,
    Batch,
    Trigger,
    start_or_resume_stream,
)

_GROUP_COLUMNS = ("source", "sentiment")
_KEY_COLUMNS = (*_GROUP_COLUMNS, "band")

_BAND_BITS = 16
_INFINITY_BAND = 100
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"


class LabelTotals:
    """Running message totals by source and current label, where a new score retracts the previous one.

    Spark's streaming aggregations do not support retractions, so each batch first writes the old and new labels to a
    changelog and then applies the deltas to the totals. Messages are counted once, when they first appear.

    Summing doubles would accumulate rounding error, even from retracted scores. Scores are therefore bucketed into
    bands of similar magnitude and summed as decimals, which makes retractions exact.
    """

    def __init__(self, folder: Folder):
        self._progress = folder / "progress"
        changelog_schema = (
            f"{schemas.SCORES}, source string, old_sentiment string, old_score double"
        )
        totals_schema = f"source string, sentiment string, band int, n_messages bigint, units {_EXACT_DECIMAL_TYPE}"
        self._moves = PartTable(
            folder / "moves", changelog_schema, spans={"id": F.col("id")}
        )
        self._totals = ResultTable(
            folder / "totals",
            totals_schema,
            _KEY_COLUMNS,
            is_live=F.col("n_messages") > 0,
        )

    def start(
        self,
        scores: Source,
        messages: FileSource,
        trigger: Trigger = ONE_SECOND_TRIGGER,
    ) -> StreamingQuery:
        """Start or resume the job. ``messages`` provides the rows as originally stored, without ``scores`` applied."""
        message_stream = flatten_messages(messages.stream()).select(
            *_GROUP_COLUMNS, "score"
        )
        combined_stream = valid_scores(scores.stream()).unionByName(
            message_stream, allowMissingColumns=True
        )
        is_score = F.col("id").isNotNull()

        def process_batch(batch: Batch) -> None:
            with cached(batch.rows) as batch_df:
                self._moves.append(
                    batch.name,
                    self._relabellings(batch_df.filter(is_score), messages.read()),
                )
                totals = self._totals_after(
                    batch_df.filter(~is_score), self._moves.read_part(batch.name)
                )
                self._totals.upsert(batch.number, totals)

        return start_or_resume_stream(
            combined_stream, self._progress, process_batch, trigger
        )

    def read(self) -> DataFrame:
        """Return the message count and mean score by source and current label."""
        score_sum = F.sum(_scale_by_band(F.col("units").cast("double"), F.col("band")))
        mean_score = F.try_divide(
            score_sum, F.sum(F.when(F.col("band").isNotNull(), F.col("n_messages")))
        )
        grouped = self._totals.read().groupBy(*_GROUP_COLUMNS)
        return grouped.agg(
            F.sum("n_messages").alias("n_messages"), mean_score.alias("mean_score")
        )

    def _relabellings(self, scores: DataFrame, messages: DataFrame) -> DataFrame:
        """Return changelog rows for scores that match a stored message and follow its current score in the log."""
        ids = BatchKeys.of(scores, "id")
        latest = latest_scores(scores)
        stored = flatten_messages(ids.rows_of(messages)).select(
            "id", "source", F.struct("sentiment", "score").alias("stored")
        )
        previous_changes = ids.rows_of(self._moves.read_within("id", ids.ranges))
        applied = latest_scores(previous_changes).select(
            "id", score_event().alias("applied")
        )
        is_first_update = F.col("applied").isNull()
        old_values = [
            F.when(is_first_update, F.col("stored")[name])
            .otherwise(F.col("applied")[name])
            .alias(f"old_{name}")
            for name in ("sentiment", "score")
        ]
        return (
            latest.join(stored, "id")
            .join(applied, "id", "left")
            .filter(is_first_update | (score_event() > F.col("applied")))
            .select(*latest.columns, "source", *old_values)
        )

    def _totals_after(self, new_messages: DataFrame, changes: DataFrame) -> DataFrame:
        """Return updated totals for the groups and bands affected by new messages or score changes."""
        retract_and_add = F.expr(
            "stack(2, old_sentiment, old_score, -1, sentiment, score, 1)"
        )
        signed = changes.select(
            "source", retract_and_add.alias("sentiment", "score", "sign")
        ).unionByName(
            new_messages.select(*_GROUP_COLUMNS, "score", F.lit(1).alias("sign"))
        )
        sign, score = F.col("sign"), F.col("score")
        is_infinite = F.abs(score) == math.inf
        # +inf and -inf get their own bands above all finite values, where scaling overflows back to infinity.
        band = F.when(is_infinite, _INFINITY_BAND + F.signum(score)).when(score == 0, 0)
        banded = signed.withColumn(
            "band",
            band.otherwise(F.floor(F.log2(F.abs(score)) / _BAND_BITS)).cast("int"),
        )
        units = sign * F.when(is_infinite, F.signum(score)).otherwise(
            _scale_by_band(score, -F.col("band"))
        )
        deltas = banded.select(
            *_KEY_COLUMNS,
            sign.alias("n_messages"),
            units.cast(_EXACT_DECIMAL_TYPE).alias("units"),
        )
        return increment_totals(self._totals.read(), deltas, _KEY_COLUMNS)


def _scale_by_band(value: Column, band: Column) -> Column:
    """Multiply ``value`` by the band's scale factor, in two steps because the factor may not fit in a double."""
    sqrt_scale = F.pow(F.lit(2.0), band * (_BAND_BITS // 2))
    return value * sqrt_scale * sqrt_scale
