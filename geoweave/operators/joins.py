"""Join helpers that keep skew and broadcast sizes under control."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast. A key set this
# small is a few tens of megabytes at most, whatever the input size.
BROADCAST_ROWS = 2_000_000
# Rows of one key that a shuffle join may bring to one task.
KEY_ROWS = 100_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> tuple[DataFrame, int]:
    """Join ``small`` into ``big``, broadcasting it only when its size is proven small.

    The small side is counted first. Within ``max_rows`` it is broadcast, so
    the big side is never shuffled and a hot key in it cannot pile up in one
    task; beyond that the join falls back to a shuffle join, where adaptive
    execution splits skewed partitions. Returns the joined frame and the
    counted size.
    """
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how), n
    return big.join(small, on, how), n


def single_row(**columns: DataFrame) -> DataFrame:
    """Combine one-row, one-column frames into a single row without a cross join.

    Each keyword names an output column; its frame must hold exactly one row
    with one column. The frames are tagged, unioned and folded by one global
    aggregate.
    """
    parts = None
    for name, df in columns.items():
        tagged = df.select(F.lit(name).alias("k"), F.col(df.columns[0]).cast("double").alias("v_d"),
                           F.col(df.columns[0]).cast("bigint").alias("v_l"))
        parts = tagged if parts is None else parts.unionByName(tagged)
    aggs = [F.max(F.when(F.col("k") == name, F.col("v_l"))).alias(name) for name in columns]
    return parts.groupBy().agg(*aggs)
