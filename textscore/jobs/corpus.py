"""Load batches of raw CSV records into the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore import schemas
from textscore.folders import Folder
from textscore.operators.frames import cached
from textscore.sources.csv_corpus import COLUMNS, parse_csv_records
from textscore.sources.parts import PartTable


class CorpusTable:
    """A table of typed, labelled posts, with a quarantine table for the raw text of malformed records."""

    def __init__(self, folder: Folder):
        self.posts = PartTable(
            folder / "posts", f"record_id bigint, {schemas.LABELED_POSTS}"
        )
        self.quarantine = PartTable(folder / "rejected", schemas.CSV_RECORDS)

    def load(self, batch_name: str, records: DataFrame) -> None:
        """Append a batch of ``record_id, csv_text`` rows. Idempotent per ``batch_name``."""
        is_malformed = ~F.col("well_formed")
        with cached(
            parse_csv_records(records).withColumn(
                "csv_text", F.when(is_malformed, F.col("csv_text"))
            )
        ) as parsed:
            self.posts.append(
                batch_name, parsed.filter("well_formed").select("record_id", *COLUMNS)
            )
            self.quarantine.append(
                batch_name, parsed.filter(is_malformed).select("record_id", "csv_text")
            )
