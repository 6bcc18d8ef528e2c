"""A compact test that tells which rows can find a partner in a join, so that the others need not be shuffled."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768  # what one of Spark's bitmaps holds
#: The filter is sent to every executor, so it stops growing at 64 MB; beyond that it lets more rows through.
MOST_BITS = 1 << 29


def key_filter(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A function from a column of 64-bit hashes to a boolean that is never false for a value of ``keys``.

    It is true for about one in eight other values.  Eight bits are used per key.
    """
    bits = BLOCK_BITS
    wanted = min(8 * keys.count(), MOST_BITS)
    while bits < wanted:
        bits *= 2
    slot = F.pmod(F.col(key), F.lit(bits)) + 1
    blocks = (keys.select(F.bitmap_bucket_number(slot).alias("block"), F.bitmap_bit_position(slot).alias("bit"))
              .repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    table = np.zeros((bits // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for row in blocks.toLocalIterator():
        table[row["block"] - 1] = np.frombuffer(row["bitmap"], np.uint8)
    sent = keys.sparkSession.sparkContext.broadcast(table.ravel())

    @F.arrow_udf("boolean")
    def may_contain(column: pa.Array) -> pa.Array:
        at = column.to_numpy(zero_copy_only=False) % bits
        return pa.array((sent.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return may_contain
