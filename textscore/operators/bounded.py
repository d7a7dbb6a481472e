"""Row-count guards for collecting and broadcasting DataFrames."""

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raise rather than truncate if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Found more than {max_rows:,} {description}; is this the right table and column?"
        )
    return rows


def fetch_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Return all rows as an Arrow table, or None if there are more than ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame, n_rows: int | None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows``, an upper bound on its size, is known and small."""
    return (
        F.broadcast(df) if n_rows is not None and n_rows <= MAX_BROADCAST_ROWS else df
    )
