"""JDBC access to a relational message table, where ``raw_data`` and ``processed_data`` are JSON columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.operators.frames import parallelism

MAX_CONNECTIONS = 32


class JdbcMessages:
    """Reads and writes messages over JDBC. The database's JDBC driver must be on Spark's classpath.

    Args:
        options: Spark JDBC data source options, such as ``user``. PostgreSQL needs ``stringtype=unspecified``
            to accept text for a ``jsonb`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._table = table
        self._options = {"url": url, **(options or {})}
        self._n_connections = str(min(parallelism(spark), MAX_CONNECTIONS))

    def scan_options(self, min_id: int, max_id: int) -> dict[str, str]:
        """Read ranges of ids over several connections, streaming the rows instead of fetching them at once."""
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": str(min_id),
            "upperBound": str(max_id),
        }
        return (
            self.append_options()
            | partition_options
            | {"fetchsize": "10000", "preferTimestampNTZ": "true"}
            | self._options
        )

    def append_options(self) -> dict[str, str]:
        """Return JDBC options that set the table and limit the number of concurrent connections."""
        return {
            "dbtable": self._table,
            "numPartitions": self._n_connections,
        } | self._options

    def scan_messages(self) -> DataFrame:
        """Read all messages with the ``schemas.MESSAGES`` schema."""
        bounds_query = (
            f"SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {self._table}"
        )
        min_id, max_id = (
            self._spark.read.format("jdbc")
            .options(query=bounds_query, **self._options)
            .load()
            .first()
        )
        options = self.scan_options(min_id or 0, max_id or 0)
        return from_database(self._spark.read.format("jdbc").options(**options).load())

    def append_messages(self, messages: DataFrame) -> None:
        """Insert messages. Tasks commit independently, so retrying a partial write violates the primary key."""
        to_database(messages).write.format("jdbc").options(
            **self.append_options()
        ).mode("append").save()


def from_database(df: DataFrame) -> DataFrame:
    """Convert database rows to the message schema, parsing ``raw_data`` from JSON."""
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.from_json("raw_data", "text string, source string").alias("raw_data"),
        F.col("processed_data").alias("processed_data"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    )


def to_database(messages: DataFrame) -> DataFrame:
    """Convert messages to database rows, serializing ``raw_data`` as JSON."""
    raw_data = F.to_json("raw_data", {"ignoreNullFields": "false"}).alias("raw_data")
    return messages.select("id", raw_data, "processed_data", "ingested_at")
