"""Lookup structures too large for one broadcast are sent out in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row


def shard_blocks(shards: DataFrame, size: str, limit: int) -> Iterator[list[Row]]:
    """Rows of ``shards`` in lists whose ``size`` columns add up to ``limit`` bytes at most.

    Only a table without rows gives an empty list.  The rows are read one
    partition at a time, so only about one block is in memory.
    """
    block, total = [], 0
    for row in shards.toLocalIterator():
        if block and total + row[size] > limit:
            yield block
            block, total = [], 0
        block.append(row)
        total += row[size]
    yield block
