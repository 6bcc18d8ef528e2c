"""Data tests over the bronze, silver and gold tables, and business-rule checks.

The 70 data tests are declared once as rules.  Each check returns the
offending rows or values; the suite counts them per rule.  Checks are grouped
filters and aggregations, so they scale with the tables they read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.plans import silver as S

# table -> key column, for the 18 tables under test.
TABLE_KEYS = {
    "raw_park_entry": "event_id",
    "raw_hotel_checkin": "event_id",
    "raw_queue_entry": "event_id",
    "raw_ticket_sale_online": "event_id",
    "raw_ticket_sale_gate": "event_id",
    "raw_food_sale": "event_id",
    "raw_gift_store_sale": "event_id",
    "stg_park_entry": "event_id",
    "stg_hotel_checkin": "event_id",
    "stg_queue_entry": "event_id",
    "stg_ticket_sales": "event_id",
    "stg_food_sales": "line_item_id",
    "stg_gift_store_sales": "line_item_id",
    "fact_park_entry": "event_id",
    "fact_queue_entry": "event_id",
    "fact_ticket_sale": "event_id",
    "fact_food_sale": "line_item_id",
    "fact_gift_store_sale": "line_item_id",
}

# Not-null tests beyond each table's key.
NOT_NULL_EXTRA = {
    "raw_park_entry": ["guest_id", "park"],
    "raw_hotel_checkin": ["reservation_id"],
    "raw_queue_entry": ["guest_id"],
    "raw_ticket_sale_online": ["order_id", "total_price"],
    "raw_ticket_sale_gate": ["order_id"],
    "raw_food_sale": ["order_id"],
    "raw_gift_store_sale": ["order_id"],
    "stg_park_entry": ["guest_id", "park"],
    "stg_hotel_checkin": ["reservation_id", "party_size"],
    "stg_queue_entry": ["guest_id", "wait_time_mins"],
    "stg_ticket_sales": ["order_id", "total_price"],
    "stg_food_sales": ["item_name", "quantity"],
    "stg_gift_store_sales": ["item_name", "quantity"],
    "fact_park_entry": ["guest_id", "park_id", "date_id"],
    "fact_queue_entry": ["ride_id", "wait_time_mins"],
    "fact_ticket_sale": ["total_price"],
    "fact_food_sale": ["subtotal"],
    "fact_gift_store_sale": ["subtotal"],
}

NOT_NULL_RULES = [(t, c) for t, key in TABLE_KEYS.items() for c in [key, *NOT_NULL_EXTRA[t]]]
UNIQUE_RULES = list(TABLE_KEYS.items())

WAIT_CATEGORIES = ("short", "medium", "long")
CHANNELS = ("online", "gate")
# Accepted-value tests: (table, column, source of the accepted list).
ACCEPTED_RULES = [
    ("stg_park_entry", "park", "park_names"),
    ("stg_park_entry", "ticket_type", "ticket_types"),
    ("stg_queue_entry", "wait_category", WAIT_CATEGORIES),
    ("stg_ticket_sales", "channel", CHANNELS),
    ("fact_ticket_sale", "channel", CHANNELS),
]

# Payment methods the sale producers accept.
PAYMENT_METHODS = ("credit_card", "debit_card", "mobile_wallet", "gift_card", "cash")

TableSource = Callable[[str], DataFrame]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: TableSource) -> DataFrame:
    """One row per (rule, row whose column is null), with the row's key value."""
    parts = []
    for table, column in NOT_NULL_RULES:
        key = TABLE_KEYS[table]
        df = tables(table)
        row_key = F.lit(None).cast("string") if column == key else F.col(key).cast("string")
        parts.append(
            df.filter(F.col(column).isNull()).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), row_key.alias("row_key")
            )
        )
    return _union(parts)


def check_unique(tables: TableSource) -> DataFrame:
    """Each non-null key value seen in more than one row, per table."""
    # All tables are counted together: of a union of counts, Spark may read every table's keys in a single task.
    keys = _union([
        tables(table).select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.col(key).cast("string").alias("unique_field"))
        for table, key in UNIQUE_RULES
    ])
    counts = keys.filter(F.col("unique_field").isNotNull()).groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.filter(F.col("n_records") > 1)


def check_accepted_values(tables: TableSource, park_sites: DataFrame, ticket_catalog: DataFrame) -> DataFrame:
    """Distinct values outside their accepted list (null passes), with row counts."""
    lists = {
        "park_names": park_sites.filter(F.col("site_kind") == "park").select(F.col("site_name").alias("v")),
        "ticket_types": ticket_catalog.select(F.col("ticket_type").alias("v")),
    }
    parts = []
    for table, column, accepted in ACCEPTED_RULES:
        values = tables(table).select(F.col(column).alias("value_field")).filter(F.col("value_field").isNotNull())
        if isinstance(accepted, str):
            bad = values.join(lists[accepted], values["value_field"] == F.col("v"), "left_anti")
        else:
            bad = values.filter(~F.col("value_field").isin(*accepted))
        counts = bad.groupBy("value_field").agg(F.count(F.lit(1)).alias("n_records"))
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value_field", "n_records"))
    return _union(parts)


def data_test_suite(tables: TableSource, park_sites: DataFrame, ticket_catalog: DataFrame) -> DataFrame:
    """All 70 tests, one row each: failures and the warn and error flags.

    Not-null tests of one table share one aggregation pass; unique and
    accepted-value tests count the groups their checks return.
    """
    parts = []
    for table, key in TABLE_KEYS.items():
        cols = [key, *NOT_NULL_EXTRA[table]]
        counts = tables(table).agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stack = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(f"not_null_{table}_{c}").alias("test"), F.col(c).alias("failures")) for c in cols])
            ).alias("t")
        ).select("t.test", "t.failures")
        parts.append(stack)
    uniq = check_unique(tables).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    acc = check_accepted_values(tables, park_sites, ticket_catalog).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("failures")
    )
    spark = park_sites.sparkSession
    rules = spark.createDataFrame(
        [(f"unique_{t}_{c}", t, c) for t, c in UNIQUE_RULES]
        + [(f"accepted_values_{t}_{c}", t, c) for t, c, _ in ACCEPTED_RULES],
        "test string, table_name string, column_name string",
    )
    grouped = rules.join(uniq.unionByName(acc), ["table_name", "column_name"], "left").select(
        "test", F.coalesce("failures", F.lit(0)).alias("failures")
    )
    # unique and accepted rules never share a (table, column), so the left join is one-to-one.
    allrows = _union(parts).unionByName(grouped)
    return allrows.select(
        "test",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") != 0).alias("should_warn"),
        (F.col("failures") != 0).alias("should_error"),
    )


def check_foreign_keys(children: list[tuple[str, str, DataFrame, DataFrame, str]]) -> DataFrame:
    """Child key values with no parent: (child table, child column, value, rows).

    ``children`` lists (child name, child column, child rows, parent rows,
    parent column).  Each is a left-anti join on the key, after reducing the
    child to its distinct values with counts.
    """
    parts = []
    for name, column, child, parent, parent_col in children:
        counts = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("k")).agg(
            F.count(F.lit(1)).alias("n_records")
        )
        keys = parent.select(F.col(parent_col).alias("k")).filter(F.col("k").isNotNull()).distinct()
        orphans = counts.join(keys, "k", "left_anti")
        parts.append(
            orphans.select(
                F.lit(name).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.col("k").cast("string").alias("missing_value"),
                "n_records",
            )
        )
    return _union(parts)


def check_ticket_prices(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales with an unknown ticket type, a unit price outside its band, or a wrong total."""
    cat = catalog.select(
        F.col("ticket_type").alias("_tt"), F.col("base_price").alias("_base"), F.col("price_variance").alias("_var")
    )
    s = sales.select("event_id", "ticket_type", "unit_price", "quantity", "total_price")
    joined = s.join(cat, s["ticket_type"] == F.col("_tt"), "left")
    low = F.greatest(F.col("_base") - F.col("_var"), F.col("_base") * F.lit(0.8).cast("decimal(2,1)"))
    high = F.col("_base") + F.col("_var")
    expected = F.round(F.col("unit_price") * F.col("quantity"), 2)
    unknown = F.col("_tt").isNull()
    out_of_band = (~unknown) & ((F.col("unit_price") < low) | (F.col("unit_price") > high))
    mismatch = (~unknown) & (~F.col("total_price").eqNullSafe(expected))
    flags = F.array(
        F.when(unknown, F.lit("unknown_ticket_type")),
        F.when(out_of_band, F.lit("unit_price_out_of_band")),
        F.when(mismatch, F.lit("total_mismatch")),
    )
    return joined.select(
        "event_id", "ticket_type", "unit_price", "quantity", "total_price", F.explode(flags).alias("violation")
    ).filter(F.col("violation").isNotNull())


def event_contract_check(silver: dict[str, DataFrame], park_sites: DataFrame, ticket_catalog: DataFrame) -> DataFrame:
    """Producer business rules applied to the silver tables.

    Location checks join each (park, location) to the site catalog; the
    catalogs are small and Spark broadcasts them by size.
    """
    parks = park_sites.filter(F.col("site_kind") == "park").select(F.col("site_name").alias("_park"))
    tickets = ticket_catalog.select(F.col("ticket_type").alias("_ticket"))

    def site_keys(kind: str) -> DataFrame:
        return park_sites.filter(F.col("site_kind") == kind).select(
            F.col("site_name").alias("_site"), F.col("park").alias("_site_park"), F.lit(True).alias(f"_has_{kind}")
        )

    plan = {
        "stg_park_entry": dict(ticket=True, payment=False, location=("gate", "gate")),
        "stg_queue_entry": dict(ticket=False, payment=False, location=("ride", "ride")),
        "stg_ticket_sales": dict(ticket=True, payment=True, location=("gate", "gate")),
        "stg_food_sales": dict(ticket=False, payment=True, location=("venue", "venue")),
        "stg_gift_store_sales": dict(ticket=False, payment=True, location=("store", "store")),
    }
    parts = []
    for table, rules in plan.items():
        df = silver[table]
        if table in ("stg_food_sales", "stg_gift_store_sales"):
            # Basket tables hold one row per line; lines of one sale can come from
            # different loads, so every distinct variant is checked and the
            # results are made distinct per sale below.
            df = df.select("event_id", "park", rules["location"][0], "payment_method").distinct()
        column, kind = rules["location"]
        checks = df.join(parks, df["park"] == F.col("_park"), "left")
        if rules["ticket"]:
            checks = checks.join(tickets, checks["ticket_type"] == F.col("_ticket"), "left")
        sites = site_keys(kind)
        checks = checks.join(
            sites, (checks[column] == F.col("_site")) & (checks["park"] == F.col("_site_park")), "left"
        )
        known_park = F.col("_park").isNotNull()
        flags = [F.when(~known_park, F.lit("unknown_park"))]
        if rules["ticket"]:
            flags.append(F.when(F.col("_ticket").isNull(), F.lit("unknown_ticket_type")))
        if rules["payment"]:
            flags.append(
                F.when(
                    F.col("payment_method").isNull() | ~F.col("payment_method").isin(*PAYMENT_METHODS),
                    F.lit("unknown_payment_method"),
                )
            )
        location_applies = F.lit(True)
        if table == "stg_ticket_sales":
            location_applies = F.col("gate").isNotNull()  # online sales name no gate
        flags.append(
            F.when(known_park & location_applies & F.col(f"_has_{kind}").isNull(), F.lit("location_not_in_park"))
        )
        parts.append(
            checks.select(F.lit(table).alias("source_table"), "event_id", F.explode(F.array(*flags)).alias("rule")).filter(
                F.col("rule").isNotNull()
            )
        )
    hotel = silver["stg_hotel_checkin"]
    parts.append(
        hotel.filter(F.col("party_size").isNull() | ~F.col("party_size").between(1, 12)).select(
            F.lit("stg_hotel_checkin").alias("source_table"), "event_id", F.lit("party_size_out_of_range").alias("rule")
        )
    )
    return _union(parts).dropDuplicates(["source_table", "event_id", "rule"])


def basket_totals(bronze: DataFrame, sale_kind: str, place: str) -> DataFrame:
    """Recompute each basket's line subtotals and total from its items.

    The basket stays an array inside its row: ``transform`` and ``aggregate``
    work within the row, so no explode or shuffle is needed after the latest
    row per event is chosen.
    """
    from parkflow.operators.dedupe import latest_per_key, tie_break_order

    cols = ["event_id", "order_id", "guest_id", "park", place, "items", "total_price", "payment_method",
            "event_timestamp", "loaded_at", "s3_file_name"]
    rows = bronze.select(*cols)
    # Variant values cannot be compared, so they take no part in the tie-break.
    order = tie_break_order([c for c in cols if c != "items"], ["loaded_at", "event_timestamp"], "event_id")
    latest = latest_per_key(rows, "event_id", order)
    arr = F.try_variant_get(F.col("items"), "$", "array<variant>")
    with_items = latest.filter(arr.isNotNull()).select("event_id", "total_price", arr.alias("arr"))

    def line(x):
        q = S.item_value(x, "quantity", "int")
        p = S.item_value(x, "unit_price", "money")
        sent = S.item_value(x, "subtotal", "money")
        expected = F.round(p * q, 2).try_cast("decimal(12,2)")
        ok = expected.isNotNull() & sent.isNotNull()
        return F.struct(
            F.when(ok, expected).otherwise(F.lit(0).cast("decimal(12,2)")).alias("e"),
            F.when(ok & (sent == expected), F.lit(0)).otherwise(F.lit(1)).alias("m"),
        )

    lines = with_items.select("event_id", "total_price", F.transform("arr", line).alias("lines"))
    zero = F.struct(F.lit(0).cast("decimal(12,2)").alias("e"), F.lit(0).alias("m"))
    summed = F.aggregate(
        "lines",
        zero,
        lambda acc, x: F.struct(
            (acc["e"] + x["e"]).try_cast("decimal(12,2)").alias("e"), (acc["m"] + x["m"]).alias("m")
        ),
    )
    out = lines.select(
        "event_id",
        F.lit(sale_kind).alias("sale_kind"),
        F.size("lines").cast("int").alias("item_count"),
        summed["m"].cast("int").alias("subtotal_mismatches"),
        summed["e"].cast("decimal(12,2)").alias("computed_total"),
        F.col("total_price").alias("sent_total"),
    )
    return out.withColumn("total_matches", F.col("computed_total") == F.col("sent_total"))
