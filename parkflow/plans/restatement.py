"""How revenue moved after it was first reported.

A day is first reported by the build at 00:05 UTC of the next day.  That build
keeps, for each sale, the greatest version loaded by then; the final build
keeps the greatest of all.  Both choices follow from one look at a sale's
versions side by side, so no day is built on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.plans import gold as G
from parkflow.plans.silver import Versions

REPORTED = "event_date + INTERVAL '1 00:05' DAY TO MINUTE"


def reported_versions(rows: DataFrame, versions: Versions) -> DataFrame:
    """The versions that the first or the final build of their own day keeps.

    ``in_first`` and ``in_final`` tell which builds; ``is_late`` marks sales of
    which the day's first build knew no version, of whatever day.
    """
    newest_first = versions.newest_first()
    whole_key = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select(
        "*", F.lag("loaded_at").over(newest_first).alias("_next_load"), F.min("loaded_at").over(whole_key).alias("_first_load"),
        F.expr(f"CAST({REPORTED} AS TIMESTAMP)").alias("_reported"))
    return rows.selectExpr(
        "*", "_next_load IS NULL AS in_final", "_first_load > _reported AS is_late",
        "loaded_at <= _reported AND (_next_load IS NULL OR _next_load > _reported) AS in_first").filter("in_first OR in_final")


def revenue_restatement(sales: list[tuple[str, str, Versions, DataFrame]], dims: G.Dimensions) -> DataFrame:
    """Revenue per park and day as first reported and as it is now, and the part from sales that came late.

    ``sales`` lists (fact, amount column, versions, rows to choose from).  A
    corrected sale counts in each build under the park, day and amount it has
    there.  Missing amounts count as nothing.
    """
    parts = []
    for fact, amount, versions, rows in sales:
        kept = G.with_ids(fact, reported_versions(rows, versions), dims)
        parts.append(kept.select("park_id", "date_id", F.col(amount).alias("amount"), "in_first", "in_final", "is_late"))

    def total(condition: str):
        return F.expr(f"CAST(coalesce(sum(amount) FILTER (WHERE {condition}), 0) AS DECIMAL(20,2))")

    sums = reduce(DataFrame.unionByName, parts).groupBy("park_id", "date_id").agg(
        total("in_first").alias("first_revenue"), total("in_final").alias("final_revenue"),
        total("in_final AND is_late").alias("late_revenue"))
    change = (F.col("final_revenue") - F.col("first_revenue")).cast("decimal(20,2)").alias("change")
    return sums.select("park_id", "date_id", "first_revenue", "final_revenue", change, "late_revenue")
