"""Convert class margins to probabilities. The maximum margin is subtracted first to avoid overflow on long texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def best_class(margins: Column) -> Column:
    """Return the zero-based index of the highest margin (argmax); ties resolve to the lowest index."""
    return (F.array_position(margins, F.array_max(margins)) - 1).cast("int")


def confidence(margins: Column) -> Column:
    """Return the softmax probability of the predicted class, from 1/K to 1 for K classes."""
    return 1.0 / F.aggregate(
        margins,
        F.lit(0.0),
        lambda total, margin: total + F.exp(margin - F.array_max(margins)),
    )


def probability(margin: Column, margins: Column, max_probability: Column) -> Column:
    """Return the softmax probability of the class with ``margin``, given the probability of the predicted class."""
    return max_probability * F.exp(margin - F.array_max(margins))
