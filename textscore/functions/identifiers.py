"""Parse ids that are serialized as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_id(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint; null for any other input or on 64-bit overflow.

    A plain cast would also accept padding, so `` 6`` would match message 6.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))
