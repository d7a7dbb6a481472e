"""Recovery of messages from the message event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.operators.events import LOG_ORDER, written_at


def recover_messages(message_events: DataFrame) -> DataFrame:
    """Rebuild an unscored message for each ``id`` from its earliest event. ``n_texts > 1`` indicates conflicting texts.

    Events are pre-aggregated by id and text, so an id with many distinct texts is spread across tasks.
    """
    event = F.struct(*LOG_ORDER, written_at().alias("ingested_at"))
    per_text = message_events.groupBy("id", "text").agg(F.min(event).alias("event"))
    earliest = per_text.groupBy("id").agg(
        F.min(F.struct("event", "text")).alias("first"), F.count("*").alias("n_texts")
    )
    null_string = F.lit(None).cast("string")
    return earliest.select(
        "id",
        F.struct("first.text", null_string.alias("source")).alias("raw_data"),
        null_string.alias("processed_data"),
        "first.event.ingested_at",
        "n_texts",
    )
