"""Consecutive ids in a global order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  Instead the rows are range-partitioned and sorted by the order
columns, each row takes its position within its partition, and a small table
of per-partition counts (one row per partition) turns that into a global
position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.session import checkpoint_dir

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_sequence(df: DataFrame, order: Sequence[Column | str], name: str = "seq", start: int = 1,
                  kind: str = "int") -> DataFrame:
    """Add ``name`` = start, start+1, ... of type ``kind`` following ``order`` (ties in any order)."""
    checkpoint_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = df.orderBy(*cols).withColumn("__mid", F.monotonically_increasing_id())
    ranked = ranked.withColumn("__part", F.shiftright("__mid", _PART_BITS)).withColumn(
        "__local", F.col("__mid") - F.shiftleft(F.col("__part"), _PART_BITS)
    )
    # A second sort may choose other partition borders, so positions and offsets come from one stored copy.
    ranked = ranked.checkpoint()
    counts = ranked.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: small by construction.
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    out = ranked.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__offset") + F.col("__local") + F.lit(start)).cast(kind)
    )
    return out.drop("__mid", "__part", "__local", "__offset")
