"""Append-only JSON event logs backed by Kafka or files. Both use the ``schemas.LOG_RECORDS`` schema."""

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore import schemas
from textscore.folders import Folder
from textscore.functions.times import from_epoch_millis
from textscore.operators.frames import parallelism
from textscore.operators.ordering import with_unique_ids
from textscore.sources.parts import PartTable

N_PARTITIONS = 3

# Caps the micro-batch size so that a job processing a large backlog checkpoints incrementally.
BATCH_BYTES_PER_TASK = 256 * 2**20

StartPosition = Literal["earliest", "latest"]


class Source(Protocol):
    """An input source for a streaming job."""

    can_seek: bool

    def stream(self, start: StartPosition = "earliest") -> DataFrame:
        """Return a streaming DataFrame. ``start`` applies only if there is no checkpoint and ``can_seek`` is true."""


class Log(Source, Protocol):
    """A source of log records that also supports appends."""

    def publish(self, part_name: str, records: DataFrame) -> None:
        """Append records with ``message_key`` and ``payload`` columns. Any other columns become headers."""


class FileSource:
    """A streaming source over a directory of Parquet files.

    Args:
        min_partitions: repartition each batch into this many partitions. Useful when the input is a few large files.
        options: Spark file source options, such as ``maxFilesPerTrigger``.
    """

    can_seek = False

    def __init__(
        self,
        folder: Folder,
        schema: str,
        min_partitions: int | None = None,
        **options: str,
    ):
        self.folder = folder
        self._schema = schema
        self._min_partitions = min_partitions
        self._options = options

    def stream(self, start: StartPosition = "earliest") -> DataFrame:
        """Stream all files, oldest first."""
        spark = self.folder.spark
        # With the default maxFileAge, Spark silently skips files that arrive a week after they were written.
        options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
        if "maxFilesPerTrigger" not in self._options:
            options["maxBytesPerTrigger"] = str(
                BATCH_BYTES_PER_TASK * parallelism(spark)
            )
        reader = spark.readStream.schema(self._schema).options(
            **options | self._options
        )
        df = reader.parquet(self.folder.path)
        return df.repartition(self._min_partitions) if self._min_partitions else df

    def read(self, extra_columns: str = "") -> DataFrame:
        """Read all current files as a batch. ``extra_columns`` is DDL for additional columns, such as log headers."""
        reader = self.folder.spark.read.schema(
            ", ".join(filter(None, [self._schema, extra_columns]))
        )
        return reader.option("recursiveFileLookup", "true").parquet(self.folder.path)


class FileLog(FileSource):
    """A file-backed log with exactly-once publishing: parts that were already written are skipped."""

    def __init__(
        self, folder: Folder, min_partitions: int | None = None, **options: str
    ):
        super().__init__(
            folder.create(), schemas.LOG_RECORDS, min_partitions, **options
        )
        self._parts = PartTable(
            folder, schemas.LOG_RECORDS, spans={"offset": F.col("log_offset")}
        )

    def publish(self, part_name: str, records: DataFrame) -> None:
        """Append records after the current max offset, hash-partitioned by key, or by offset if the key is null."""

        def with_log_metadata(max_offset: int | None) -> DataFrame:
            with_offsets = with_unique_ids(
                records, "log_offset", above=-1 if max_offset is None else max_offset
            )
            partition_key = F.coalesce(
                "message_key", F.col("log_offset").cast("string")
            )
            now = (
                datetime.now(UTC)
                .replace(tzinfo=None)
                .isoformat(timespec="milliseconds")
            )
            metadata_columns = {
                "partition_no": F.pmod(F.hash(partition_key), F.lit(N_PARTITIONS)),
                "logged_at": F.lit(now).cast("timestamp_ntz"),
            }
            return with_offsets.withColumns(metadata_columns)

        self._parts.append_above(part_name, "offset", with_log_metadata)


class FilteredSource:
    """A filtered view of a source, for jobs that each consume a subset of a shared source."""

    def __init__(self, source: Source, condition: Column):
        self._source = source
        self._condition = condition
        self.can_seek = source.can_seek

    def stream(self, start: StartPosition = "earliest") -> DataFrame:
        """Stream the rows that match the filter condition."""
        return self._source.stream(start).filter(self._condition)


class KafkaLog:
    """A Kafka-backed log with at-least-once publishing. Requires the ``spark-sql-kafka`` package.

    Args:
        options: Kafka connector options, such as ``maxOffsetsPerTrigger``, ``minPartitions`` or ``kafka.*``.
    """

    can_seek = True

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._topic = topic
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def read_options(self, start: StartPosition) -> dict[str, str]:
        """Return the source options. The defaults tolerate lost offsets and use all cores even with few partitions."""
        defaults = {
            "failOnDataLoss": "false",
            "minPartitions": str(parallelism(self._spark)),
        }
        return (
            defaults
            | {"subscribe": self._topic, "startingOffsets": start}
            | self._options
        )

    def write_options(self) -> dict[str, str]:
        """Return the sink options: the topic and the Kafka client settings."""
        return {"topic": self._topic} | {
            key: value
            for key, value in self._options.items()
            if key.startswith("kafka.")
        }

    def stream(self, start: StartPosition = "earliest") -> DataFrame:
        """Subscribe to the topic."""
        return from_kafka(
            self._spark.readStream.format("kafka")
            .options(**self.read_options(start))
            .load()
        )

    def publish(self, part_name: str, records: DataFrame) -> None:
        """Write records to the topic. Replaying a part produces duplicates, which scoring and write-back tolerate."""
        to_kafka(records).write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()


class SubmissionLogSource:
    """A source of submissions from a gateway's log, where each payload is one request body."""

    _MAX_PARTITIONS = 10_000

    def __init__(self, log: Source):
        self._log = log
        self.can_seek = log.can_seek

    def stream(self, start: StartPosition = "earliest") -> DataFrame:
        """Stream records as ``schemas.SUBMISSIONS``. The request id is the offset followed by a four-digit partition."""
        overflow_error = F.raise_error(
            f"Request ids would collide with more than {self._MAX_PARTITIONS:,} partitions."
        )
        partition = F.when(
            F.col("partition_no") < self._MAX_PARTITIONS, F.col("partition_no")
        ).otherwise(overflow_error)
        return self._log.stream(start).select(
            (F.col("log_offset") * self._MAX_PARTITIONS + partition).alias(
                "request_id"
            ),
            F.col("logged_at").alias("received_at"),
            F.col("payload").cast("string").alias("body"),
        )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records."""
    return kafka_df.select(
        F.col("key").cast("string").alias("message_key"),
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("partition_no"),
        from_epoch_millis(F.unix_millis("timestamp")).alias("logged_at"),
        F.col("value").alias("payload"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the schema expected by Spark's Kafka sink."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in records.columns
        if name not in ("message_key", "payload")
    ]
    return records.select(
        F.col("message_key").alias("key"),
        F.col("payload").alias("value"),
        F.array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def open_log(spark: SparkSession, address: str) -> Log:
    """Open a Kafka log for ``kafka://host:port/topic?option=value``, or a file log for any other address."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaLog(
            spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
        )
    return FileLog(Folder(spark, address))
