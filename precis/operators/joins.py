"""Join helpers that broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds under which a reference table is shipped to every task: a row count
# and an estimate of its bytes (the length of its rows written as JSON).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def broadcast_size(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   rows_of: DataFrame | None = None) -> tuple[int, int | None]:
    """Rows of ``df`` (of ``rows_of`` when given) counted up to ``max_rows + 1``,
    and, when that is within the bound, the estimated bytes of ``df``'s rows.

    ``rows_of`` is a raw table known to have at least as many rows as ``df``,
    so a side derived from a large input is not computed just to be counted.
    """
    n = (rows_of if rows_of is not None else df).limit(max_rows + 1).count()
    if n > max_rows:
        return n, None
    size = df.select(F.coalesce(F.sum(F.length(F.to_json(F.struct(*df.columns)))), F.lit(0))).first()[0]
    return n, int(size)


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows_of: DataFrame | None = None,
            max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows and about
    ``max_bytes`` bytes, else ``df``.

    Above either bound the join stays a shuffle join, which adaptive
    execution may still turn into a broadcast from measured sizes, and whose
    skewed partitions it splits.
    """
    n, size = broadcast_size(df, max_rows, rows_of)
    return F.broadcast(df) if size is not None and size <= max_bytes else df
