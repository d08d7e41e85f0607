"""Gapless row numbers without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.session import ensure_checkpoint_dir


def with_row_index(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Number the rows from 0 without a gap in the given order, sorting in parallel.

    Rows are range-partitioned and sorted, written to the checkpoint folder so
    that every later read sees the same partitions, and numbered from the sum
    of the partitions before. Only one count per partition reaches the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    at = F.monotonically_increasing_id()  # partition in the upper bits, row of the partition in the lower 33
    parted = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, at).checkpoint()
    part = F.shiftright(name, 33).cast("int")
    counts = parted.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    before, start = 0, {}
    for r in counts:
        start[r["part"]] = before - (r["part"] << 33)
        before += r["n"]
    if len(start) < 2:
        return parted.withColumn(name, F.col(name) + F.lit(next(iter(start.values()), 0)))
    shift = F.create_map(*[F.lit(x) for kv in start.items() for x in kv])
    return parted.withColumn(name, F.col(name) + shift[part])
