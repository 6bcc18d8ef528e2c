"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (descending, nulls lowest).

    Expressed as ``row_number() = 1`` so that Catalyst plans a
    ``WindowGroupLimit``: each map task keeps only its best row per key before
    the shuffle, so the exchange carries at most one row per key and task,
    even when one key is heavily repeated.  List every output column in
    ``order`` (after the real ordering columns) to make the choice
    deterministic when rows tie.
    """
    keys = [key] if isinstance(key, str) else list(key)
    part = ", ".join(f"`{k}`" for k in keys)
    by = ", ".join(f"`{c}` DESC NULLS LAST" for c in order)
    ranked = df.withColumn("__rn", F.expr(f"row_number() OVER (PARTITION BY {part} ORDER BY {by})"))
    return ranked.filter("__rn = 1").drop("__rn")


def tie_break_order(columns: Sequence[str], first: Sequence[str], key: str | Sequence[str]) -> list[str]:
    """``first`` then every other column in column order, leaving out the key."""
    keys = {key} if isinstance(key, str) else set(key)
    return [*first, *[c for c in columns if c not in first and c not in keys]]
