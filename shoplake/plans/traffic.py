"""Traffic analytics over the cleaned behaviour log.

Distinct counts are written as two partial aggregations (first per key and
device, then per key), which needs no ``Expand`` and stays balanced when one
device dominates. Per-device ordering uses the bucketed sequence operators.
Approximate variants use mergeable sketches (HLL, KLL-style quantiles,
frequent items) whose memory is bounded whatever the input size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.json import integral_text
from shoplake.functions.numbers import ratio
from shoplake.functions.time import utc_date
from shoplake.operators.components import connected_components
from shoplake.operators.logs import MALFORMED, NO_CONTENT, NO_MID, NO_TS, parse_records
from shoplake.operators.sequence import DEFAULT_BUCKET_MS, time_bucket, with_next
from shoplake.plans.warehouse import Warehouse
from shoplake.session import checkpoint_dir, materialise

HLL_LG_K = 14  # 2^14 registers: ~0.8% standard error, a few KB per sketch
QUANTILE_ACCURACY = 10_000  # rank error about 1/10000 of the count
TOP_K_TRACKED = 10_000  # frequent-items map size: count error well under 0.1% of the total


def daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct devices and valid records per UTC day of ts."""
    valid = Warehouse(spark, base_dir).logs.valid.select("mid", utc_date(F.col("ts")).alias("day"))
    per_device = valid.groupBy("day", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("day").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("n").cast("bigint").alias("records")
    )


def daily_device_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: an HLL sketch of devices (mergeable across days with ``hll_union_agg``) and exact records."""
    valid = Warehouse(spark, base_dir).logs.valid.select("mid", utc_date(F.col("ts")).alias("day"))
    return valid.groupBy("day").agg(
        F.hll_sketch_agg("mid", HLL_LG_K).alias("devices_sketch"), F.count(F.lit(1)).alias("records")
    )


def approx_daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct devices per day from HLL sketches; records stay exact."""
    sketches = daily_device_sketches(spark, base_dir)
    return sketches.select("day", F.hll_sketch_estimate("devices_sketch").alias("devices"), "records")


def merged_devices(sketches: DataFrame) -> DataFrame:
    """Approximate distinct devices over all the given days, by merging their sketches."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("devices_sketch")).alias("devices"))


def approx_sku_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per SKU: exact detail-page views and approximate distinct viewing devices."""
    pages = Warehouse(spark, base_dir).pages
    views = pages.filter((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")).select(
        integral_text(F.col("item")).alias("sku_id"), "mid"
    ).filter(F.col("sku_id").isNotNull())
    return views.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.hll_sketch_estimate(F.hll_sketch_agg("mid", HLL_LG_K)).alias("visitors"),
    )


def page_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page id: count and approximate 50th/90th/99th percentiles of during_time (values from the data)."""
    pages = Warehouse(spark, base_dir).pages.filter(F.col("page_id").isNotNull() & F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("page_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_keywords(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    """The most frequent search keywords over the whole input, from a bounded-memory frequent-items summary."""
    tokens = Warehouse(spark, base_dir).search_tokens
    top = tokens.agg(F.expr(f"approx_top_k(token, {int(limit)}, {TOP_K_TRACKED})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("keyword"), F.col("count").cast("bigint").alias("ct"))


def heavy_devices(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    """The devices with the most page views: pages, distinct active days and share of all page views."""
    pages = Warehouse(spark, base_dir).pages.select("mid", utc_date(F.col("ts")).alias("day"))
    per_day = pages.groupBy("mid", "day").agg(F.count(F.lit(1)).alias("n"))
    per_device = per_day.groupBy("mid").agg(F.sum("n").cast("bigint").alias("pages"), F.count(F.lit(1)).alias("active_days"))
    total = per_device.agg(F.sum("pages")).first()[0] or 0
    order = [F.col("pages").desc(), F.col("mid").asc()]
    top = per_device.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "mid",
        "pages",
        "active_days",
        (F.col("pages") / F.lit(float(total)) if total else F.lit(None).cast("double")).alias("share"),
    )


FUNNEL_STAGES = {"detail_visitors": "good_detail", "cart_visitors": "cart", "trade_visitors": "trade",
                 "payment_visitors": "payment"}


def daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: devices with any page, and with a detail, cart, checkout and payment page."""
    pages = Warehouse(spark, base_dir).pages.select("mid", "page_id", utc_date(F.col("ts")).alias("day"))
    flags = pages.groupBy("day", "mid").agg(
        *[F.max(F.when(F.col("page_id") == p, 1).otherwise(0)).alias(n) for n, p in FUNNEL_STAGES.items()]
    )
    return flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"), *[F.sum(n).cast("bigint").alias(n) for n in FUNNEL_STAGES]
    )


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (last_page_id, page_id): transitions and distinct devices."""
    pages = Warehouse(spark, base_dir).pages.filter(
        (F.coalesce(F.col("last_page_id"), F.lit("")) != "") & F.col("page_id").isNotNull()
    )
    per_device = pages.groupBy("last_page_id", "page_id", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("last_page_id", "page_id").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("devices")
    )


DAMPING = 0.85


def page_rank(edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10, max_iter: int = 500,
              checkpoint_every: int = 1) -> DataFrame:
    """Stationary rank of a damped random walk over weighted edges (src, dst, weight).

    r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/W(a) + sum_{a without out-edges} r(a)/N); ranks sum to 1.
    Distributed power iteration: each step is a join of the edge list with the
    current ranks and an aggregation by destination; two scalars per step (the
    mass on pages without out-edges, and the change) reach the driver. Each
    step's ranks are checkpointed to the session's shared checkpoint folder
    (every ``checkpoint_every`` steps), so the plan stays short and a lost
    executor recomputes little.
    """
    spark = edges.sparkSession
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
        .select("node", F.col("_has_out").isNull().alias("dangling"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = nodes.count()
    if n == 0:
        nodes.unpersist()
        return spark.createDataFrame([], "page_id string, rank double")
    probs = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p"))
    probs = probs.persist(StorageLevel.MEMORY_AND_DISK)
    can_checkpoint = checkpoint_dir(spark, required=False) is not None

    def settle(df: DataFrame, cut: bool) -> DataFrame:
        # Every few steps the plan is cut: a checkpoint in the shared folder when the session names
        # one, else a plan rebuilt over the persisted rows; in between, steps are only persisted.
        if cut and can_checkpoint:
            return df.checkpoint(eager=True)
        if cut:
            df = spark.createDataFrame(df.rdd, df.schema)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.count()
        return df

    ranks = settle(nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")), cut=True)
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    for step in range(1, max_iter + 1):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        contrib = probs.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        new = settle(
            nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")
            ),
            cut=step % checkpoint_every == 0,
        )
        delta, dangling_mass = new.join(ranks.select("node", F.col("rank").alias("old")), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum(F.when(F.col("dangling"), F.col("rank")))
        ).first()
        dangling_mass = dangling_mass or 0.0
        ranks.unpersist()
        ranks = new
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"page ranks still change by {delta} after {max_iter} steps")
    for df in (nodes, probs):
        df.unpersist()
    return ranks.select(F.col("node").alias("page_id"), "rank")


def page_flow_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each page in the navigation graph (damped random-walk rank over page transitions)."""
    t = page_transitions(spark, base_dir).select(
        F.col("last_page_id").alias("src"), F.col("page_id").alias("dst"), F.col("transitions").cast("double").alias("weight")
    )
    return page_rank(t)


def is_new_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: devices claiming 'new', devices first seen that day, and both."""
    valid = Warehouse(spark, base_dir).logs.valid.select("mid", "is_new_claim", utc_date(F.col("ts")).alias("day"))
    per_day = valid.groupBy("mid", "day").agg(
        F.max(F.when(F.col("is_new_claim") == "1", 1).otherwise(0)).alias("claimed")
    )
    first_day = F.min("day").over(Window.partitionBy("mid"))
    flagged = per_day.withColumn("first_seen", (F.col("day") == first_day).cast("int"))
    return flagged.groupBy("day").agg(
        F.sum("claimed").cast("bigint").alias("claimed"),
        F.sum("first_seen").cast("bigint").alias("first_seen"),
        F.sum(F.col("claimed") * F.col("first_seen")).cast("bigint").alias("both"),
    )


def late_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of ts: records, how many arrived more than 1 min / 1 h / 1 day late, early ones, max lateness."""
    valid = Warehouse(spark, base_dir).logs.valid
    late = F.try_subtract(F.unix_millis("received_at"), F.col("ts_ms")).alias("late_ms")
    rows = valid.select(utc_date(F.col("ts")).alias("day"), late)
    lm = F.col("late_ms")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((lm > 60_000).cast("int")).cast("bigint").alias("late_1m"),
        F.sum((lm > 3_600_000).cast("int")).cast("bigint").alias("late_1h"),
        F.sum((lm > 86_400_000).cast("int")).cast("bigint").alias("late_1d"),
        F.sum((lm < 0).cast("int")).cast("bigint").alias("early"),
        F.max(lm).cast("bigint").alias("max_lateness_ms"),
    )


DIRTY_REASONS = [MALFORMED, NO_MID, NO_TS, NO_CONTENT]


def dirty_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day received: log lines, repeated texts, invalid lines by reason, and their share.

    Lines are judged where they are read. Only a 32-byte digest of each text is
    shuffled, to count the texts first seen each day; all other lines are repeats.
    """
    lines = Warehouse(spark, base_dir).table("log_lines")
    day = utc_date(F.col("received_at")).alias("day")
    judged = parse_records(lines).groupBy(day).agg(
        F.count(F.lit(1)).alias("lines"), F.count("reason").alias("dirty"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in DIRTY_REASONS],
    )
    first = lines.groupBy(F.unhex(F.sha2("line", 256)).alias("digest")).agg(
        F.min_by("received_at", "log_offset").alias("received_at")
    )
    texts = first.groupBy(day).agg(F.count(F.lit(1)).alias("texts"))
    return judged.join(texts, judged["day"].eqNullSafe(texts["day"]), "left").select(
        judged["day"], "lines", (F.col("lines") - F.coalesce("texts", F.lit(0))).alias("repeats"), "dirty", *DIRTY_REASONS,
        ratio(F.col("dirty"), F.col("lines")).alias("dirty_rate"),
    )


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of first sight and later UTC day: devices of that cohort, and those active on the day."""
    days = Warehouse(spark, base_dir).logs.valid.select("mid", utc_date(F.col("ts")).alias("day")).distinct()
    # A device has at most one row per day here, however many records it sent.
    cohorts = days.withColumn("first_day", F.min("day").over(Window.partitionBy("mid")))
    active = cohorts.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("active"))
    cohort = F.max(F.when(F.col("day") == F.col("first_day"), F.col("active"))).over(Window.partitionBy("first_day"))
    return active.withColumn("cohort", cohort).select(
        "first_day", "day", F.datediff("day", "first_day").alias("days_since"), "cohort", "active",
        ratio(F.col("active"), F.col("cohort")).alias("retention"),
    )


def people(logins: DataFrame) -> DataFrame:
    """Groups devices that share accounts, directly or through others: (mid, person, devices, accounts).

    ``logins`` holds (mid, uid) rows; a null or empty uid is no login. A person is
    named by its smallest mid. Each account links its devices to the smallest of
    them, so an account on n devices gives n links, not n * n.
    """
    pairs = materialise(logins.select("mid", F.nullif("uid", F.lit("")).alias("uid")).distinct(), "logins")
    known = pairs.filter(F.col("uid").isNotNull())
    accounts = known.groupBy("uid").agg(F.min("mid").alias("b"))
    roots = connected_components(known.join(accounts, "uid").select(F.col("mid").alias("a"), "b").distinct())
    roots = roots.select(F.col("node").alias("mid"), "root")
    devices = pairs.select("mid").distinct().join(roots, "mid", "left").select(
        "mid", F.coalesce("root", "mid").alias("person")
    )
    owned = accounts.withColumnRenamed("b", "mid").join(roots, "mid", "left").groupBy(
        F.coalesce("root", "mid").alias("person")
    ).agg(F.count(F.lit(1)).alias("accounts"))
    sizes = devices.groupBy("person").agg(F.count(F.lit(1)).alias("devices"))
    return devices.join(sizes, "person").join(owned, "person", "left").select(
        "mid", "person", "devices", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts")
    )


def linked_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices grouped into people by the accounts that log in on them."""
    return people(Warehouse(spark, base_dir).logs.valid)


SEARCH_CONVERSION_WINDOW = _dt.timedelta(minutes=30)


def search_conversion(spark: SparkSession, base_dir: str, within: _dt.timedelta = SEARCH_CONVERSION_WINDOW,
                      bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per UTC day: search result pages, and those whose device's next page is a product detail within 30 min."""
    pages = Warehouse(spark, base_dir).pages.select("mid", "ts", "log_offset", "page_id", "last_page_id", "item")
    nxt = with_next(pages, ["mid"], ["ts", "log_offset"], ["ts", "page_id"], time_bucket(F.col("ts"), bucket_ms))
    searches = nxt.filter((F.col("last_page_id") == "search") & F.col("item").isNotNull())
    n = F.col("next")
    converted = n.isNotNull() & (n["page_id"] == "good_detail") & (n["ts"] <= F.col("ts") + F.lit(within))
    agg = searches.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("searches"), F.sum(converted.cast("int")).cast("bigint").alias("converted")
    )
    return agg.withColumn("rate", ratio(F.col("converted"), F.col("searches")))


__all__ = [
    "approx_daily_active_devices", "approx_sku_visitors", "approx_top_keywords", "daily_active_devices",
    "daily_funnel", "device_retention", "dirty_rate", "heavy_devices", "is_new_accuracy", "late_log_lines",
    "linked_devices", "page_duration_quantiles",
    "page_flow_rank", "page_transitions", "search_conversion",
]
