"""Analytics over the silver tables: sketches, item pairs, flow ranking, segments, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkflow.session import checkpoint_dir

# ------------------------------------------------------------------ sketches


def approx_distinct_guests(entries: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct guests per park and day from a HyperLogLog sketch of ``2**log_size`` entries.

    Each task builds a small sketch per group and only sketches are shuffled,
    so large groups cost no more than small ones.  The sketch lists small groups
    as they are; larger ones have a standard error below 1%.  A group without
    any guest id has 0 guests.
    """
    guests = F.hll_sketch_estimate(F.hll_sketch_agg("guest_id", log_size))
    return entries.groupBy("park", "event_date").agg(F.coalesce(guests, F.lit(0)).cast("double").alias("approx_guests"))


def approx_wait_percentiles(queues: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile wait per ride from a quantile summary (rank error n/accuracy)."""
    return queues.groupBy("ride").agg(
        F.count(F.lit(1)).alias("queue_entries"),
        F.percentile_approx("wait_time_mins", [0.5, 0.9], accuracy).alias("p"),
    ).select(
        "ride",
        "queue_entries",
        F.col("p")[0].cast("double").alias("p50_wait"),
        F.col("p")[1].cast("double").alias("p90_wait"),
    )


def guest_event_rows(per_event: list[DataFrame], per_line: list[DataFrame]) -> DataFrame:
    """One (guest_id, event_id) row per guest event; basket tables count each sale once."""
    parts = [df.select("guest_id", "event_id") for df in per_event]
    parts += [df.select("guest_id", "event_id").dropDuplicates(["event_id"]) for df in per_line]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_guests(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Guests behind more than ``share`` of all events.

    Counts are exact: a grouped count aggregates partially in every task, so
    even a guest holding a large share of the events costs one row per task
    in the shuffle; the total is a scalar subquery over the same counts.
    """
    counts = events.groupBy("guest_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") > F.lit(share) * total).select(
        "guest_id",
        F.col("n").cast("double").alias("approx_events"),
        (F.col("n") / total).cast("double").alias("share"),
    )


# ------------------------------------------------------------------ item pairs


def basket_item_pairs(lines: DataFrame, sale_kind: str) -> DataFrame:
    """Baskets and support for every pair of distinct items bought together.

    A basket is one sale: its distinct item names come from that sale's own
    lines, whose number is bounded by the size of one event document.  Pairs
    are formed inside each basket's array (no self-join across baskets) and
    counted with a partially aggregated group-by.
    """
    baskets = lines.filter(F.col("item_name").isNotNull()).groupBy("event_id").agg(
        F.array_sort(F.collect_set("item_name")).alias("items")
    )
    n_baskets = lines.select(F.countDistinct("event_id")).scalar()
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("items"),
                    lambda a, i: F.transform(
                        F.slice(F.col("items"), i + 2, F.size(F.col("items"))),
                        lambda b: F.struct(a.alias("item_a"), b.alias("item_b")),
                    ),
                )
            )
        ).alias("p")
    )
    counted = pairs.groupBy("p.item_a", "p.item_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counted.select(
        F.lit(sale_kind).alias("sale_kind"),
        "item_a",
        "item_b",
        "baskets",
        (F.col("baskets") / n_baskets).cast("double").alias("support"),
    )


# ------------------------------------------------------------------ ride flow


def ride_transitions(queues: DataFrame) -> DataFrame:
    """Edge weights w(src, dst): consecutive queue entries of a guest's day on different rides.

    Consecutive rows are found in two levels so that one guest with a huge
    day is never sorted in a single task: first within (guest, day, hour),
    then each hour's first entry is linked to the last entry of the guest's
    previous non-empty hour, using one summary row per (guest, day, hour)
    (at most 24 per guest and day).
    """
    rows = queues.filter(F.col("guest_id").isNotNull()).select(
        "guest_id", "event_date", "ride", "event_timestamp", "event_id",
        F.date_trunc("hour", "event_timestamp").alias("slot"),
    )
    part = ["guest_id", "event_date", "slot"]
    w = Window.partitionBy(*part).orderBy("event_timestamp", "event_id")
    inner = rows.select(F.lag("ride").over(w).alias("src"), F.col("ride").alias("dst"), F.row_number().over(w).alias("rn"))
    inner_edges = inner.filter(F.col("rn") > 1).select("src", "dst")
    order_key = F.struct("event_timestamp", "event_id")
    slots = rows.groupBy(*part).agg(
        F.min_by("ride", order_key).alias("first_ride"), F.max_by("ride", order_key).alias("last_ride")
    )
    ws = Window.partitionBy("guest_id", "event_date").orderBy("slot")
    linked = slots.select(
        F.lag("last_ride").over(ws).alias("src"), F.col("first_ride").alias("dst"), F.row_number().over(ws).alias("rn")
    )
    cross_edges = linked.filter(F.col("rn") > 1).select("src", "dst")
    edges = inner_edges.unionByName(cross_edges).filter(~F.col("src").eqNullSafe(F.col("dst")))
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def ride_rank(queues: DataFrame, damping: float = 0.85, tol: float = 1e-10, block: int = 20,
              max_iter: int = 2000) -> DataFrame:
    """Damped random-walk rank of rides over the transition graph (PageRank).

    r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/out(a) + D/N), D the rank of rides
    without outgoing edges.  Iterates from 1/N in blocks of ``block`` steps;
    after each block the ranks are checkpointed (cutting lineage) and the
    change of the block's last step is measured.
    """
    spark = queues.sparkSession
    checkpoint_dir(spark)
    edges = ride_transitions(queues).persist()
    nodes = queues.select("ride").filter(F.col("ride").isNotNull()).distinct()
    out_w = edges.groupBy(F.col("src").alias("ride")).agg(F.sum("w").alias("out_weight"))
    in_w = edges.groupBy(F.col("dst").alias("ride")).agg(F.sum("w").alias("in_weight"))
    graph = nodes.join(out_w, "ride", "left").join(in_w, "ride", "left").select(
        "ride",
        F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"),
        F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
    ).checkpoint()
    n = graph.count()
    if n == 0:
        return graph.select("ride", F.lit(None).cast("double").alias("rank"), "out_weight", "in_weight")
    probs = edges.join(out_w.withColumnRenamed("ride", "src"), "src").select(
        "src", "dst", (F.col("w") / F.col("out_weight")).alias("p")
    ).checkpoint()
    ranks = graph.select("ride", F.lit(1.0 / n).alias("r")).checkpoint()
    nodes_only = graph.select(F.col("ride").alias("node"))
    # Edges number at most N*N and the flow at most N rows: broadcast them only
    # when that proven bound is small, otherwise let Spark shuffle.
    small = n * n <= 1_000_000
    probs_side = F.broadcast(probs) if small else probs

    def step(r: DataFrame) -> DataFrame:
        # Ranks always sum to 1, so the rank held by rides without out-edges is
        # 1 - (total flow along edges); it is spread evenly over all rides.
        flow = r.join(probs_side, r["ride"] == probs["src"]).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("r") * F.col("p")).alias("c")
        )
        joined = nodes_only.join(F.broadcast(flow) if small else flow, "node", "left").select(
            "node", F.coalesce("c", F.lit(0.0)).alias("c")
        )
        # One row per ride: a bounded, ride-sized window.
        total = F.sum("c").over(Window.partitionBy())
        lost = F.lit(1.0) - total
        return joined.select(
            F.col("node").alias("ride"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("c") + lost / F.lit(n))).alias("r"),
        )

    done = 0
    while done < max_iter:
        cur = ranks
        for _ in range(block - 1):
            cur = step(cur)
        prev = cur.checkpoint()
        nxt = step(prev).checkpoint()
        done += block
        change = nxt.join(prev.withColumnRenamed("r", "r0"), "ride").select(F.sum(F.abs(F.col("r") - F.col("r0")))).first()[0]
        ranks = nxt
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"ride ranks did not settle within {max_iter} steps")
    edges.unpersist()
    return graph.join(ranks, "ride").select("ride", F.col("r").alias("rank"), "out_weight", "in_weight")


# ------------------------------------------------------------------ segments


def guest_features(daily_spend: DataFrame, entries: DataFrame) -> DataFrame:
    """Per guest: summed ticket, food and gift spend and the number of visit days."""
    spend = daily_spend.groupBy("guest_id").agg(
        F.sum("ticket_spend").alias("ticket_spend"), F.sum("food_spend").alias("food_spend"),
        F.sum("gift_spend").alias("gift_spend"),
    )
    visits = entries.groupBy("guest_id").agg(F.countDistinct("event_date").alias("visit_days"))
    zero = F.lit(0)
    return spend.join(visits, "guest_id", "full").select(
        "guest_id",
        F.coalesce("ticket_spend", zero).cast("decimal(20,2)").alias("ticket_spend"),
        F.coalesce("food_spend", zero).cast("decimal(20,2)").alias("food_spend"),
        F.coalesce("gift_spend", zero).cast("decimal(20,2)").alias("gift_spend"),
        F.coalesce("visit_days", zero).cast("bigint").alias("visit_days"),
    )


def spend_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments over log-scaled, standardised spend and visit features (Spark ML).  No guests give no rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    cols = ["ticket_spend", "food_spend", "gift_spend", "visit_days"]
    if features.isEmpty():
        return features.select("guest_id", F.lit(None).cast("int").alias("segment"), *cols)
    logged = features.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in cols])
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_l_{c}" for c in cols], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_feat", withMean=True, withStd=True),
            KMeans(featuresCol="_feat", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipe.fit(logged)
    return model.transform(logged).select("guest_id", F.col("segment").cast("int"), *cols)


# ------------------------------------------------------------------ forecast

TRAIN_END = dt.date(2026, 10, 1)
TEST_END = dt.date(2026, 12, 31)


class WaitModel:
    """Expected wait = ride mean + shrunk hour-of-day and day-of-week effects.

    The effects are fitted on residuals with a pseudo-count ``shrink`` so that
    sparse hours and days pull towards zero.  Whether the effects are used is
    decided on a validation month held out from training.
    """

    def __init__(self, ride_mean: DataFrame, overall: float, hour: DataFrame, dow: DataFrame, use_effects: bool,
                 cutoff: dt.date):
        self.ride_mean = ride_mean
        self.overall = overall
        self.hour = hour
        self.dow = dow
        self.use_effects = use_effects
        self.cutoff = cutoff

    def predict(self, rows: DataFrame) -> DataFrame:
        out = rows.join(self.ride_mean, "ride", "left")
        base = F.coalesce(F.col("ride_mean"), F.lit(self.overall))
        if self.use_effects:
            out = out.withColumn("_dow", F.dayofweek("event_date"))
            out = out.join(self.hour, "event_hour", "left").join(self.dow, "_dow", "left")
            base = base + F.coalesce("hour_effect", F.lit(0.0)) + F.coalesce("dow_effect", F.lit(0.0))
        return out.withColumn("predicted_wait", base.cast("double"))

    def save(self, path: str) -> None:
        """Write the effect tables and the training cut-off under ``path``."""
        spark = self.ride_mean.sparkSession
        self.ride_mean.write.mode("overwrite").parquet(f"{path}/ride_mean")
        self.hour.write.mode("overwrite").parquet(f"{path}/hour_effect")
        self.dow.write.mode("overwrite").parquet(f"{path}/dow_effect")
        meta = [(self.cutoff.isoformat(), float(self.overall), bool(self.use_effects))]
        spark.createDataFrame(meta, "training_cutoff string, overall_mean double, use_effects boolean").write.mode(
            "overwrite"
        ).json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WaitModel:
        meta = spark.read.schema("training_cutoff date, overall_mean double, use_effects boolean").json(f"{path}/meta").first()
        tables = [spark.read.parquet(f"{path}/{name}") for name in ("ride_mean", "hour_effect", "dow_effect")]
        return cls(tables[0], meta.overall_mean, tables[1], tables[2], meta.use_effects, meta.training_cutoff)


def wait_cells(queues: DataFrame) -> DataFrame:
    """Usable waits summed up per ride, date and hour; all that the model and its checks need."""
    usable = queues.filter(F.col("wait_time_mins").between(5, 90))
    return usable.groupBy("ride", "event_date", "event_hour").agg(F.sum("wait_time_mins").alias("total"), F.count(F.lit(1)).alias("n"))


def _fit(train: DataFrame, shrink: float) -> tuple[DataFrame, float, DataFrame, DataFrame]:
    mean = F.sum("total") / F.sum("n")
    ride_mean = train.groupBy("ride").agg(mean.alias("ride_mean"))
    overall = train.select(mean).first()[0] or 0.0
    resid = train.join(ride_mean, "ride").withColumn("_res", F.col("total") - F.col("n") * F.col("ride_mean"))
    effect = F.sum("_res") / (F.sum("n") + F.lit(shrink))
    hour = resid.groupBy("event_hour").agg(effect.alias("hour_effect"))
    rest = resid.join(hour, "event_hour").withColumn("_res", F.col("_res") - F.col("n") * F.col("hour_effect"))
    dow = rest.groupBy(F.dayofweek("event_date").alias("_dow")).agg(effect.alias("dow_effect"))
    return ride_mean, float(overall), hour, dow


def _mae(model: WaitModel, cells: DataFrame) -> float:
    miss = F.abs(F.col("predicted_wait") - F.col("total") / F.col("n")) * F.col("n")
    return float(model.predict(cells).select(F.sum(miss) / F.sum("n")).first()[0] or 0.0)


def fit_wait_model(history: DataFrame, cutoff: dt.date = TRAIN_END, shrink: float = 50.0) -> WaitModel:
    """Fit on the wait cells before ``cutoff``; the month before it decides whether effects are used."""
    train = history.filter(F.col("event_date") < F.lit(cutoff))
    val_start = (cutoff.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    fit_part = train.filter(F.col("event_date") < F.lit(val_start))
    val_part = train.filter(F.col("event_date") >= F.lit(val_start))
    rm, ov, h, d = _fit(fit_part, shrink)
    with_fx = _mae(WaitModel(rm, ov, h, d, True, val_start), val_part)
    without = _mae(WaitModel(rm, ov, h, d, False, val_start), val_part)
    rm, ov, h, d = _fit(train, shrink)
    return WaitModel(rm, ov, h, d, with_fx < without, cutoff)


def wait_time_forecast(queues: DataFrame, folder: str, cutoff: dt.date = TRAIN_END, end: dt.date = TEST_END) -> DataFrame:
    """Hourly wait forecasts per ride for the test period, beside the actual means.

    The history is read once, into ``folder``/history; the model is saved to
    ``folder``/model and forecasts are made with the saved one.
    """
    spark = queues.sparkSession
    wait_cells(queues).write.parquet(f"{folder}/history")
    cells = spark.read.parquet(f"{folder}/history")
    fit_wait_model(cells, cutoff).save(f"{folder}/model")
    test = cells.filter((F.col("event_date") >= F.lit(cutoff)) & (F.col("event_date") <= F.lit(end)))
    return WaitModel.load(spark, f"{folder}/model").predict(test).select(
        "ride", "event_date", "event_hour", "predicted_wait", (F.col("total") / F.col("n")).alias("actual_mean_wait"),
        F.col("n").alias("test_rows"))
