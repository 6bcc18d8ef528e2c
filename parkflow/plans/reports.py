"""Business reports over the gold facts and silver tables.

All are grouped aggregations: Spark aggregates partially on the map side, so
a hot key (one park, one busy day) costs one partial row per task before the
shuffle.  Money is summed in decimal, never in floating point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions.time import floor_minutes, minutes_between
from parkflow.operators.asof import latest_before

SALE_KINDS = (("food", "fact_food_sale"), ("gift", "fact_gift_store_sale"))


def item_revenue(food_fact: DataFrame, gift_fact: DataFrame) -> DataFrame:
    """Units and revenue per sale kind, park, day and item (names compared exactly)."""
    lines = food_fact.select(F.lit("food").alias("sale_kind"), "park_id", "date_id", "item_name", "quantity", "subtotal")
    lines = lines.unionByName(
        gift_fact.select(F.lit("gift").alias("sale_kind"), "park_id", "date_id", "item_name", "quantity", "subtotal")
    )
    return lines.groupBy("sale_kind", "park_id", "date_id", "item_name").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("subtotal").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )


def top_items_per_park(revenue: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-earning items per park and sale kind over the whole period."""
    totals = revenue.groupBy("park_id", "sale_kind", "item_name").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )
    w = Window.partitionBy("park_id", "sale_kind").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("units").desc_nulls_last(), F.col("item_name").asc()
    )
    return (
        totals.withColumn("item_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("item_rank") <= k)
        .select("park_id", "sale_kind", "item_rank", "item_name", "units", "revenue")
    )


def hourly_park_attendance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("park_id", "date_id", "event_hour").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("guest_id").alias("distinct_guests")
    )


def ride_wait_summary(fact: DataFrame) -> DataFrame:
    w = F.col("wait_time_mins")
    cat = F.col("wait_category")
    return fact.groupBy("ride_id", "date_id").agg(
        F.count(F.lit(1)).alias("queue_entries"),
        F.avg(w).cast("double").alias("avg_wait"),
        F.min(w).alias("min_wait"),
        F.max(w).alias("max_wait"),
        F.count(F.when(cat == "short", 1)).alias("short_count"),
        F.count(F.when(cat == "medium", 1)).alias("medium_count"),
        F.count(F.when(cat == "long", 1)).alias("long_count"),
    )


def ticket_revenue_daily(fact: DataFrame) -> DataFrame:
    return fact.groupBy("park_id", "date_id", "channel", "ticket_type_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("bigint").alias("tickets"),
        F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
    )


def guest_daily_spend(tickets: DataFrame, food: DataFrame, gifts: DataFrame) -> DataFrame:
    """Spend per guest and UTC day on tickets, food and gifts (no dimension filter)."""
    zero = F.lit(0).cast("decimal(10,2)")
    amounts = (
        tickets.select("guest_id", "event_date", F.col("total_price").alias("t"), zero.alias("f"), zero.alias("g"))
        .unionByName(food.select("guest_id", "event_date", zero.alias("t"), F.col("subtotal").alias("f"), zero.alias("g")))
        .unionByName(gifts.select("guest_id", "event_date", zero.alias("t"), zero.alias("f"), F.col("subtotal").alias("g")))
    )
    sums = amounts.groupBy("guest_id", "event_date").agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("decimal(20,2)").alias("ticket_spend"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("decimal(20,2)").alias("food_spend"),
        F.coalesce(F.sum("g"), F.lit(0)).cast("decimal(20,2)").alias("gift_spend"),
    )
    return sums.withColumn(
        "total_spend", (F.col("ticket_spend") + F.col("food_spend") + F.col("gift_spend")).cast("decimal(20,2)")
    )


def hotel_checkins_daily(silver: DataFrame) -> DataFrame:
    return silver.groupBy("resort", "event_date").agg(
        F.count(F.lit(1)).alias("checkins"),
        F.sum("party_size").cast("bigint").alias("guests"),
        F.avg("party_size").cast("double").alias("avg_party_size"),
        F.countDistinct("reservation_id").alias("reservations"),
    )


def revenue_rollup(tickets: DataFrame, food: DataFrame, gifts: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue by park, month and stream, with ROLLUP subtotals and a grand total."""
    lines = (
        tickets.select("park_id", "date_id", F.lit("ticket").alias("revenue_stream"), F.col("total_price").alias("amount"))
        .unionByName(food.select("park_id", "date_id", F.lit("food").alias("revenue_stream"), F.col("subtotal").alias("amount")))
        .unionByName(gifts.select("park_id", "date_id", F.lit("gift").alias("revenue_stream"), F.col("subtotal").alias("amount")))
    )
    with_month = lines.join(dates.select("date_id", "month_num"), "date_id", "inner")
    rolled = with_month.rollup("park_id", "month_num", "revenue_stream").agg(
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: park_id=4, month_num=2, revenue_stream=1 -> 0, 1, 3, 7.
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("grouping_level"),
        F.col("park_id").cast("int"),
        F.col("month_num").cast("int"),
        "revenue_stream",
        "revenue",
    )


def gate_peak_quarter_hours(fact: DataFrame) -> DataFrame:
    """Busiest UTC quarter hour per park, gate and day, earliest on ties."""
    quarters = fact.groupBy("park_id", "gate", "date_id", floor_minutes(F.col("event_timestamp"), 15).alias("q")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # The greatest (count, -start) is the busiest and, on ties, the earliest quarter.
    best = quarters.groupBy("park_id", "gate", "date_id").agg(
        F.max(F.struct(F.col("n"), (-F.unix_micros("q")).alias("neg"))).alias("b")
    )
    return best.select(
        "park_id",
        "gate",
        "date_id",
        F.col("b.n").cast("bigint").alias("peak_entries"),
        F.timestamp_micros(-F.col("b.neg")).alias("peak_start"),
    )


def entry_to_first_queue(entries: DataFrame, queues: DataFrame) -> DataFrame:
    """Per guest and day: first entry, and first queue at or after it.

    Two aggregations and one equi-join on (guest, day); a guest with a huge
    number of queue rows is reduced by partial aggregation, and AQE splits a
    skewed join partition.
    """
    first_entry = entries.groupBy("guest_id", "event_date").agg(F.min("event_timestamp").alias("first_entry_at"))
    q = queues.select("guest_id", "event_date", F.col("event_timestamp").alias("qts"))
    after = (
        first_entry.join(q, ["guest_id", "event_date"], "inner")
        .filter(F.col("qts") >= F.col("first_entry_at"))
        .groupBy("guest_id", "event_date")
        .agg(F.min("qts").alias("first_queue_at"))
    )
    out = first_entry.join(after, ["guest_id", "event_date"], "left")
    return out.select(
        "guest_id",
        "event_date",
        "first_entry_at",
        "first_queue_at",
        F.when(F.col("first_queue_at").isNotNull(), minutes_between(F.col("first_entry_at"), F.col("first_queue_at"))).alias(
            "minutes_to_first_queue"
        ),
    )


def entry_ticket_match(entries: DataFrame, sales: DataFrame) -> DataFrame:
    """Each park entry with the latest earlier sale of such a ticket to that guest, or nulls."""
    keys = ["guest_id", "park", "ticket_type"]
    matched = latest_before(entries.select("event_id", *keys, "event_timestamp"),
                            sales.select("event_id", *keys, "channel", "event_timestamp"), keys, "event_timestamp", "event_id")
    return matched.select("event_id", *keys, F.col("event_timestamp").alias("entered_at"),
                          F.col("match.event_id").alias("sale_event_id"), F.col("match.channel").alias("channel"),
                          F.col("match.event_timestamp").alias("sold_at"))


def park_daily_scorecard(entries: DataFrame, queues: DataFrame, tickets: DataFrame, food: DataFrame,
                         gifts: DataFrame) -> DataFrame:
    """Attendance, waits and revenue side by side, per park and day that any fact has.

    Every fact is reduced to one row per park and day first; the five results
    are then stacked and added up, so no join is needed.
    """
    keys = ["park_id", "date_id"]
    parts = [
        entries.groupBy(*keys).agg(F.count("*").alias("entries"), F.countDistinct("guest_id").alias("guests")),
        queues.groupBy(*keys).agg(F.count("*").alias("queue_entries"), F.avg("wait_time_mins").alias("avg_wait")),
        tickets.groupBy(*keys).agg(F.sum("total_price").alias("ticket_revenue")),
        food.groupBy(*keys).agg(F.sum("subtotal").alias("food_revenue")),
        gifts.groupBy(*keys).agg(F.sum("subtotal").alias("gift_revenue")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts, money = ["entries", "guests", "queue_entries"], ["ticket_revenue", "food_revenue", "gift_revenue"]
    out = stacked.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.max("avg_wait").alias("avg_wait"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(c) for c in money])
    out = out.withColumn("revenue", sum(F.col(c) for c in money).cast("decimal(20,2)"))
    per_guest = F.when(F.col("guests") > 0, F.col("revenue").cast("double") / F.col("guests"))
    return out.select(*keys, *counts, "avg_wait", *money, "revenue", per_guest.alias("revenue_per_guest"))
