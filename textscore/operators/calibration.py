"""Temperature scaling (Guo et al., 2017): divide all margins by one scalar so that confidence matches accuracy."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from textscore.functions.probability import array_sum
from textscore.operators.frames import cached

MIN_TEMPERATURE = 0.05
MAX_TEMPERATURE = 20.0

_MAX_STEPS = 100
# Newton's method converges quadratically, so this step tolerance leaves an error of about 1e-12.
_STEP_TOLERANCE = 1e-6


class Calibration(NamedTuple):
    """The fitted temperature and the mean negative log-likelihood before and after scaling."""

    n_rows: int
    temperature: float | None = None
    loss_before: float | None = None
    loss_after: float | None = None


def fit_temperature(predictions: DataFrame) -> Calibration:
    """Fit the temperature on labelled predictions with ``margins`` and ``label_index`` columns.

    The loss is convex in the inverse temperature (``sharpness``), so a bracketed Newton search needs only a few passes.
    """
    shifted_margins = predictions.select(
        F.transform("margins", lambda margin: margin - F.array_max("margins")).alias(
            "gaps"
        ),
        "label_index",
    )
    with cached(shifted_margins):
        evaluations = _evaluate_loss(
            shifted_margins, [1 / MAX_TEMPERATURE, 1.0, 1 / MIN_TEMPERATURE]
        )
        if not evaluations:
            return Calibration(0)
        at_max_temp, unscaled, at_min_temp = evaluations
        if unscaled.widest_gap == 0:
            return Calibration(unscaled.n_rows, 1.0, unscaled.loss, unscaled.loss)
        if at_min_temp.slope <= 0:
            return Calibration(
                unscaled.n_rows,
                MIN_TEMPERATURE,
                unscaled.loss,
                min(at_min_temp.loss, unscaled.loss),
            )
        if at_max_temp.slope >= 0:
            return Calibration(
                unscaled.n_rows,
                MAX_TEMPERATURE,
                unscaled.loss,
                min(at_max_temp.loss, unscaled.loss),
            )
        inverse_temp, loss = _newton_search(
            shifted_margins, unscaled, at_max_temp.sharpness, at_min_temp.sharpness
        )
        return Calibration(
            unscaled.n_rows, 1 / inverse_temp, unscaled.loss, min(loss, unscaled.loss)
        )


def _newton_search(
    shifted_margins: DataFrame, point: Row, low: float, high: float
) -> tuple[float, float]:
    """Return the inverse temperature between ``low`` and ``high`` where the gradient is zero, and its loss."""
    for _ in range(_MAX_STEPS):
        low, high = (
            (low, point.sharpness) if point.slope > 0 else (point.sharpness, high)
        )
        candidate = (
            point.sharpness - point.slope / point.curvature
            if point.curvature > 0
            else -1.0
        )
        if not low <= candidate <= high:
            candidate = (low * high) ** 0.5
        if abs(candidate - point.sharpness) <= _STEP_TOLERANCE * candidate:
            return candidate, point.loss
        (point,) = _evaluate_loss(shifted_margins, [candidate])
    return point.sharpness, point.loss


def _evaluate_loss(
    shifted_margins: DataFrame, inverse_temps: Sequence[float]
) -> list[Row]:
    """Compute the loss and its first two derivatives in one pass. Return one row per inverse temperature, ascending."""
    inverse_temp = F.col("sharpness")
    total = F.col("total")
    moments = (
        shifted_margins.withColumn("sharpness", F.explode(F.lit(list(inverse_temps))))
        .withColumn(
            "masses", F.transform("gaps", lambda gap: F.exp(gap * inverse_temp))
        )
        .select(
            "sharpness",
            F.get("gaps", "label_index").alias("target_gap"),
            F.array_min("gaps").alias("lowest_gap"),
            array_sum(F.col("masses")).alias("total"),
            array_sum(F.zip_with("masses", "gaps", lambda mass, gap: mass * gap)).alias(
                "first_moment"
            ),
            array_sum(
                F.zip_with("masses", "gaps", lambda mass, gap: mass * gap * gap)
            ).alias("second_moment"),
        )
    )
    mean_gap = F.col("first_moment") / total
    evaluations = moments.groupBy("sharpness").agg(
        F.count("*").alias("n_rows"),
        F.max(-F.col("lowest_gap")).alias("widest_gap"),
        F.avg(F.log(total) - inverse_temp * F.col("target_gap")).alias("loss"),
        F.avg(mean_gap - F.col("target_gap")).alias("slope"),
        F.avg(F.col("second_moment") / total - mean_gap * mean_gap).alias("curvature"),
    )
    return sorted(evaluations.collect())
