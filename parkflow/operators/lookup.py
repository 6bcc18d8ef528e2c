"""Dimension lookups that replace natural keys with surrogate ids.

A fact keeps a row only when every lookup matches (inner semantics); the rows
it drops are available too, with the first lookup that missed, so that fact
rows plus dropped rows always equal the input.  Dimensions are small tables:
Spark broadcasts them by its own size estimate (``autoBroadcastJoinThreshold``)
and falls back to a shuffle join if one ever grows past it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lookup:
    name: str  # what is reported when it misses, e.g. "park"
    dim: DataFrame
    natural_key: str  # column of the input
    dim_key: str  # column of the dimension
    id_column: str  # surrogate id carried into the output


def _looked_up(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    out = df
    for lk in lookups:
        key = f"__{lk.name}_key"
        dim = lk.dim.select(F.col(lk.dim_key).alias(key), F.col(lk.id_column).alias(lk.id_column))
        out = out.join(dim, out[lk.natural_key] == dim[key], "left").drop(key)
    return out


def lookup_all(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Inner lookups: rows that match every dimension, with the ids added."""
    out = df
    for lk in lookups:
        key = f"__{lk.name}_key"
        dim = lk.dim.select(F.col(lk.dim_key).alias(key), F.col(lk.id_column).alias(lk.id_column))
        out = out.join(dim, out[lk.natural_key] == dim[key], "inner").drop(key)
    return out


def first_missing(df: DataFrame, lookups: Sequence[Lookup], row_key: str) -> DataFrame:
    """Every row's ``row_key`` and the first lookup that missed, null if all matched."""
    looked = _looked_up(df, lookups)
    missing = F.lit(None).cast("string")
    for lk in reversed(lookups):
        missing = F.when(F.col(lk.id_column).isNull(), F.lit(lk.name)).otherwise(missing)
    return looked.select(F.col(row_key).alias("row_key"), missing.alias("missing"))


def unmatched(df: DataFrame, lookups: Sequence[Lookup], row_key: str) -> DataFrame:
    """Rows some lookup misses: ``row_key`` and the first lookup that failed."""
    return first_missing(df, lookups, row_key).filter(F.col("missing").isNotNull())
