"""As-of lookups: for each row, the latest earlier row of another table with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, keys: list[str], time: str, tie: str, name: str = "match",
                  span_seconds: int = 7 * 86_400) -> DataFrame:
    """``left`` with a struct ``name``: the latest ``right`` row of its keys at or before its ``time``.

    Of right rows with equal times the one with the greatest ``tie`` counts.
    The struct is null where there is no such row; null keys and times match nothing.

    The search runs within spans of time, and each span's last row is carried
    on to later spans, so the rows of a busy key are spread over many tasks.
    """
    span = F.floor(F.unix_micros(time) / (span_seconds * 1_000_000)).alias("_span")
    found = right.dropna(subset=[*keys, time]).select(
        *keys, time, span, F.lit(0).alias("_kind"), F.col(tie).alias("_tie"), F.struct(*right.columns).alias("_found"))
    asked = left.select(*keys, time, span, F.lit(1).alias("_kind"), F.struct(*left.columns).alias("_row"))
    both = found.unionByName(asked, allowMissingColumns=True)
    inside = Window.partitionBy(*keys, "_span").orderBy(time, "_kind", "_tie")
    both = both.withColumn("_found", F.last("_found", ignorenulls=True).over(inside)).filter("_kind = 1")
    ends = found.groupBy(*keys, "_span").agg(F.max_by("_found", F.struct(time, "_tie")).alias("_carried"))
    spans = ends.unionByName(asked.select(*keys, "_span").distinct(), allowMissingColumns=True).groupBy(*keys, "_span").agg(
        F.max_by("_carried", F.col("_carried").isNotNull()).alias("_carried"))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_carried", F.last("_carried", ignorenulls=True).over(earlier))
    out = both.select("_row", "_found", *keys, "_span").join(spans, [*keys, "_span"], "left")
    match = F.when(F.col(f"_row.{time}").isNotNull(), F.coalesce("_found", "_carried"))
    return out.select("_row.*", match.alias(name))
