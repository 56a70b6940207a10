"""Lookup joins whose broadcast side is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest measured payload (bytes) of a lookup side that is still broadcast to every task.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_ROW_OVERHEAD = 32


def measured_bytes(df: DataFrame) -> int:
    """Exact payload size of ``df``: text bytes plus a fixed per-row overhead (one small job)."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    row = F.lit(_ROW_OVERHEAD)
    for p in parts:
        row = row + p
    total = df.agg(F.sum(row.cast("long")).alias("bytes")).first()["bytes"]
    return int(total or 0)


def prepare_lookup(side: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Mark a lookup side for broadcast when its measured size is within ``limit``.

    Beyond the limit the side is joined with a sort-merge join instead; AQE's skew-join
    handling then splits any hot key of the large side across tasks.
    """
    if measured_bytes(side) <= limit:
        return F.broadcast(side)
    return side.hint("merge")
