"""Label normalization and encoding for the corpus and the message table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label values used by the corpus and the models. The message table stores them in upper case.
POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"

# Corpus labels that are mapped to another label for training.
LABEL_MAPPING = {"Irrelevant": NEUTRAL}

# Stored in place of a missing label.
UNKNOWN = "UNKNOWN"

# Labels emitted by four-class models that are stored as neutral.
STORED_AS_NEUTRAL = ("Irrelevant", "irrelevant")

_CONTROLS_AND_SPACE = "".join(map(chr, range(ord(" ") + 1)))


def merge_labels(label: Column, mapping: Mapping[str, str] = LABEL_MAPPING) -> Column:
    """Replace labels that exactly match a key in ``mapping``; leave all others unchanged."""
    merged = label
    for old, new in mapping.items():
        merged = F.when(label == old, new).otherwise(merged)
    return merged


def get_label_mapping(labels: Sequence[str]) -> dict[str, str]:
    """Return the label mapping for a model, excluding source labels that are among its own ``labels``."""
    return {old: new for old, new in LABEL_MAPPING.items() if old not in labels}


def normalize_sentiment(label: Column) -> Column:
    """Normalize a label for storage: trim, map neutral aliases and upper-case. Null becomes ``UNKNOWN``."""
    trimmed = F.btrim(label, F.lit(_CONTROLS_AND_SPACE))
    mapped = F.when(trimmed.isin(*STORED_AS_NEUTRAL), NEUTRAL).otherwise(trimmed)
    return F.coalesce(F.upper(mapped), F.lit(UNKNOWN))


def encode_label(label: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of a label in ``labels``, or -1 if it is not found."""
    return (F.array_position(_label_array(labels), label) - 1).cast("int")


def decode_labels(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a zero-based index in ``labels``."""
    return F.get(_label_array(labels), index)


def _label_array(labels: Sequence[str]) -> Column:
    return F.lit(list(labels)).cast("array<string>")
