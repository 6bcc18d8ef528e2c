"""How far each lake file's event came through the layers, and why it stopped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.plans import bronze as B
from parkflow.plans import gold as G
from parkflow.plans.silver import VERSIONS
from parkflow.plans.specs import BRONZE_BY_TABLE, BRONZE_SPECS

FACT_OF = {"stg_park_entry": "fact_park_entry", "stg_queue_entry": "fact_queue_entry", "stg_ticket_sales": "fact_ticket_sale",
           "stg_food_sales": "fact_food_sale", "stg_gift_store_sales": "fact_gift_store_sale"}


def kept_in_silver(table: str, checked: DataFrame, dims: G.Dimensions) -> DataFrame:
    """The files of which silver ``table`` keeps a row: ``raw_id``, whether a fact exists, and the dimension it misses.

    Rows that equal the kept one rank with it, so every file that sent them counts.
    """
    versions = VERSIONS[table]
    bronze = [B.split_bronze(checked, BRONZE_BY_TABLE[t]) for t in versions.sources]
    rows = versions.rows(*bronze, "raw_id").withColumn("_rank", F.rank().over(versions.newest_first())).filter("_rank = 1")
    if table not in FACT_OF:
        return rows.select("raw_id", F.lit("silver").alias("reached"), F.lit(None).cast("string").alias("missing"))
    looked_up = G.missing_dimension(FACT_OF[table], rows, dims, "raw_id")
    reached = F.when(F.col("missing").isNull(), "gold").otherwise("silver")
    return looked_up.select(F.col("row_key").alias("raw_id"), reached.alias("reached"), "missing")


def lake_event_trace(lake: DataFrame, checked: DataFrame, dims: G.Dimensions) -> DataFrame:
    """The furthest layer per lake file and bronze table that takes it: ``lake``, ``bronze``, ``silver`` or ``gold``.

    ``checked`` are the stored rows of ``all_bronze_rows(lake)``.  The reason
    says why the event went no further: ``no_load`` when no table takes the
    file, the reason of the reject, ``no_items`` for an empty basket,
    ``replaced`` by another version, or the dimension that has no match.
    """
    # The lines of one basket share park and date, so they all reach the same layer.
    kept = reduce(DataFrame.unionByName, [kept_in_silver(t, checked, dims) for t in VERSIONS]).groupBy("raw_id").agg(
        F.min("reached").alias("reached"), F.max("missing").alias("missing"))
    baskets = ", ".join(f"'{s.table}'" for s in BRONZE_SPECS if any(f.column == "items" for f in s.fields))
    files = checked.selectExpr(
        "raw_id", "object_key", "target_table", "_reason",
        f"target_table IN ({baskets}) AND coalesce(size(try_variant_get(items, '$', 'array<variant>')), 0) < 1 AS no_items")
    traced = files.join(kept, "raw_id", "left").selectExpr(
        "object_key", "target_table", "CASE WHEN _reason IS NOT NULL THEN 'lake' ELSE coalesce(reached, 'bronze') END AS reached",
        "CASE WHEN _reason IS NOT NULL THEN _reason WHEN reached IS NOT NULL THEN missing WHEN no_items THEN 'no_items' ELSE 'replaced' END AS reason")
    taken = reduce(lambda a, b: a | b, [B.route(s) for s in BRONZE_SPECS])
    left = lake.filter(~taken).select("object_key", F.lit(None).cast("string").alias("target_table"),
                                      F.lit("lake").alias("reached"), F.lit("no_load").alias("reason"))
    return traced.unionByName(left)
