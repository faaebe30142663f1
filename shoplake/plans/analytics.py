"""Shop analytics over kept events (E) and kept events with catalogue attributes (F).

E is the customers union after backend repeats are removed; F adds category and
brand from each product's best catalogue row. Event types are compared as exact
text, times are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.build import KEPT_AND_FUSED_CTES_SQL, fused_events, kept_events
from shoplake.schemas import MONEY_TYPE

VISIT_GAP_US = 30 * 60 * 1_000_000
# Rows of one user within a minute always share a visit.
VISIT_CELL_US = 60 * 1_000_000
# Items of a block when the pairs of a large group are spread over tasks.
PAIR_BLOCK = 1000


def _count_type(kind: str) -> Column:
    return F.count(F.when(F.col("event_type") == kind, F.lit(1)))


def _money(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast(MONEY_TYPE)


def _month(col: Column) -> Column:
    return F.trunc(col, "month")


def hourly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: kept events, distinct users and distinct sessions."""
    e = kept_events(spark, folder).where(F.col("event_time").isNotNull())
    return e.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"),
        F.countDistinct("user_session").alias("sessions"))


def conversion_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day: views, purchases and purchases per view."""
    e = kept_events(spark, folder).where(F.col("event_time").isNotNull())
    out = e.groupBy(F.hour("event_time").cast("int").alias("hour_of_day")).agg(
        _count_type("view").alias("views"), _count_type("purchase").alias("purchases"))
    return out.withColumn("purchase_rate", F.when(F.col("views") > 0, F.col("purchases") / F.col("views")))


def product_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and UTC day: activity counts and the price range."""
    e = kept_events(spark, folder).where(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
    return e.groupBy("product_id", F.to_date("event_time").alias("day")).agg(
        _count_type("view").alias("views"), _count_type("cart").alias("carts"),
        _count_type("purchase").alias("purchases"), F.count(F.lit(1)).alias("events"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def co_carted_pairs(spark: SparkSession, folder: str, min_sessions: int = 2) -> DataFrame:
    """Product pairs carted in at least `min_sessions` common sessions.

    A product carted in fewer sessions than the threshold cannot be in a
    qualifying pair, so such products are dropped before sessions are paired
    (the a-priori rule); pair counts are then partially aggregated map-side.
    The products of a large session are dealt into blocks, and each pair of
    blocks is joined on its own, so one session's pairs spread over many tasks.
    """
    e = kept_events(spark, folder)
    carts = (
        e.where((F.col("event_type") == "cart") & F.col("user_session").isNotNull() & F.col("product_id").isNotNull())
        .select("user_session", "product_id").distinct()
    )
    frequent = carts.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_sessions)
    pruned = carts.join(frequent.select("product_id"), "product_id", "left_semi")
    pairs = _pairs_within(pruned, "user_session", "product_id")
    return (
        pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
    )


def _pairs_within(rows: DataFrame, group: str, item: str, block_items: int = PAIR_BLOCK) -> DataFrame:
    """product_a < product_b: every pair of distinct items of a group, once per group.

    A group of n items has ceil(n / block_items) blocks. An item is copied once
    for each pair of blocks that its own belongs to, and two items meet where
    the pair is that of their blocks.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_items)).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int")
    dealt = rows.join(sizes, group).select(group, item, own.alias("_own"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
    side = lambda name: dealt.select(
        group, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"), F.col(item).alias(f"product_{name}"), F.col("_own").alias(f"_{name}"))
    met = (F.least("_a", "_b") == F.col("_low")) & (F.greatest("_a", "_b") == F.col("_high"))
    return side("a").join(side("b"), [group, "_low", "_high"]).where(met & (F.col("product_a") < F.col("product_b"))).select("product_a", "product_b")


def revenue_by_category_level(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue rolled up each prefix level of the dotted category code."""
    p = fused_events(spark, folder).where(F.col("event_type") == "purchase")
    parts = F.split(F.col("category_code"), r"\.", -1)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda k: F.struct(k.alias("level"), F.array_join(F.slice(parts, 1, k), ".").alias("path")))
    levels = F.when(F.col("category_code").isNull(),
                    F.array(F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("path"))))
    exploded = p.select(F.explode(F.coalesce(levels, prefixes)).alias("lv"), "price")
    return exploded.groupBy(F.col("lv.level").cast("int").alias("level"), F.col("lv.path").alias("category_path")).agg(
        F.count(F.lit(1)).alias("purchases"), _money(F.sum("price")).alias("revenue"))


def brand_share_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's share of purchases within its category code."""
    p = fused_events(spark, folder).where((F.col("event_type") == "purchase") & F.col("category_code").isNotNull())
    counts = p.groupBy("category_code", "brand").agg(F.count(F.lit(1)).alias("purchases"))
    total = F.sum("purchases").over(Window.partitionBy("category_code"))
    return counts.withColumn("share", F.col("purchases") / total)


def _first_view_before(f: DataFrame) -> DataFrame:
    """Purchases (time, session and product present) with the session's first view of the product.

    The earliest view at or before a purchase exists exactly when the earliest
    view of that session and product is at or before it, so a plain aggregate
    replaces any per-session ordering.
    """
    views = (
        f.where((F.col("event_type") == "view") & F.col("event_time").isNotNull())
        .groupBy("user_session", "product_id").agg(F.min("event_time").alias("first_view"))
    )
    buys = f.where((F.col("event_type") == "purchase") & F.col("event_time").isNotNull()
                   & F.col("user_session").isNotNull() & F.col("product_id").isNotNull())
    return buys.join(views, ["user_session", "product_id"], "left").withColumn(
        "first_view", F.when(F.col("first_view") <= F.col("event_time"), F.col("first_view")))


def view_to_purchase_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Per category code: seconds from the first view to the purchase, averaged and maxed."""
    j = _first_view_before(fused_events(spark, folder)).where(F.col("first_view").isNotNull())
    wait = (F.unix_micros("event_time") - F.unix_micros("first_view")) / F.lit(1_000_000.0)
    return j.withColumn("_wait", wait).groupBy("category_code").agg(
        F.count(F.lit(1)).alias("purchases"), F.avg("_wait").alias("avg_seconds"), F.max("_wait").alias("max_seconds"))


def purchases_without_view(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose session never viewed the bought product at or before buying it."""
    j = _first_view_before(kept_events(spark, folder)).where(F.col("first_view").isNull())
    return j.select("user_session", "product_id", "event_time", "user_id", "price")


def inactivity_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Split each user's activity into visits at gaps of more than 30 minutes.

    Rows are first aggregated to one-minute cells, so what a window holds of a
    user is bounded by the time span and not by how busy the account is.
    """
    e = kept_events(spark, folder).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    us = F.unix_micros("event_time")
    cells = e.groupBy("user_id", F.floor(us / F.lit(VISIT_CELL_US)).alias("_cell")).agg(
        F.min(us).alias("_lo"), F.max(us).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("user_id").orderBy("_cell")
    starts = F.coalesce(F.col("_lo") - F.lag("_hi").over(w) > F.lit(VISIT_GAP_US), F.lit(True))
    visits = (
        cells.withColumn("_start", starts.cast("int")).withColumn("_visit", F.sum("_start").over(w))
        .groupBy("user_id", "_visit")
        .agg(((F.max("_hi") - F.min("_lo")) / F.lit(1_000_000.0)).alias("_span"), F.sum("_n").alias("_n"))
    )
    per_user = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("_n").alias("events"), F.max("_span").alias("longest_visit_seconds"))
    sessions = e.groupBy("user_id").agg(F.countDistinct("user_session").alias("sessions"))
    return per_user.join(sessions, "user_id").select("user_id", "visits", "events", "sessions", "longest_visit_seconds")


def daily_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and event type: kept events, users and sessions."""
    e = kept_events(spark, folder).where(F.col("event_time").isNotNull())
    return e.groupBy(F.to_date("event_time").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"),
        F.countDistinct("user_session").alias("sessions"))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month: purchases, revenue and distinct buyers."""
    p = kept_events(spark, folder).where((F.col("event_type") == "purchase") & F.col("event_time").isNotNull())
    return p.groupBy(_month(F.col("event_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("purchases"), _money(F.sum("price")).alias("revenue"),
        F.countDistinct("user_id").alias("buyers"))


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per category code: views, carts, removals, purchases and purchases per view."""
    f = fused_events(spark, folder)
    out = f.groupBy("category_code").agg(
        _count_type("view").alias("views"), _count_type("cart").alias("carts"),
        _count_type("remove_from_cart").alias("removals"), _count_type("purchase").alias("purchases"))
    return out.withColumn("purchase_rate", F.when(F.col("views") > 0, F.col("purchases") / F.col("views")))


def top_brands_by_month(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ten brands with most revenue in each month (ties by brand text)."""
    p = fused_events(spark, folder).where(
        (F.col("event_type") == "purchase") & F.col("event_time").isNotNull() & F.col("brand").isNotNull())
    agg = p.groupBy(_month(F.col("event_time")).alias("month"), "brand").agg(
        _money(F.sum("price")).alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("brand").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "month", "rank", "brand", "revenue", "purchases")


def top_products_per_category(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The five most purchased products in each category code (ties by product id)."""
    p = fused_events(spark, folder).where(
        (F.col("event_type") == "purchase") & F.col("product_id").isNotNull() & F.col("category_code").isNotNull())
    agg = p.groupBy("category_code", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"), _money(F.sum("price")).alias("revenue"))
    w = Window.partitionBy("category_code").orderBy(F.col("purchases").desc(), F.col("product_id").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "category_code", "rank", "product_id", "purchases", "revenue")


def session_summary_of(e: DataFrame, *parts: str) -> DataFrame:
    """One row per non-NULL session of kept events, and value of `parts`: user, span, counts and revenue."""
    purchase_price = F.when(F.col("event_type") == "purchase", F.col("price"))
    return e.where(F.col("user_session").isNotNull()).groupBy("user_session", *parts).agg(
        F.min("user_id").alias("user_id"), F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        _count_type("view").alias("views"), _count_type("cart").alias("carts"),
        _count_type("purchase").alias("purchases"), _money(F.sum(purchase_price)).alias("revenue"))


def merged_sessions(parts: DataFrame) -> DataFrame:
    """One row per session from summaries of parts of it, such as its days."""
    return parts.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *(F.sum(c).alias(c) for c in ("events", "views", "carts", "purchases")), _money(F.sum("revenue")).alias("revenue"))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each visit (session id): user, start, end, counts and revenue."""
    return session_summary_of(kept_events(spark, folder))


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's recency, frequency and spend over the kept events."""
    e = kept_events(spark, folder).where(F.col("user_id").isNotNull())
    is_buy = F.col("event_type") == "purchase"
    return e.groupBy("user_id").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.countDistinct("user_session").alias("sessions"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_buy, F.lit(1))).alias("purchases"),
        _money(F.sum(F.when(is_buy, F.col("price")))).alias("revenue"),
        F.max(F.when(is_buy, F.col("event_time"))).alias("last_purchase"))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with a cart event and no purchase."""
    e = kept_events(spark, folder).where(F.col("user_session").isNotNull())
    is_cart = F.col("event_type") == "cart"
    s = e.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"), F.count(F.when(is_cart, F.lit(1))).alias("carts"),
        _money(F.sum(F.when(is_cart, F.col("price")))).alias("cart_value"),
        F.max(F.when(is_cart, F.col("event_time"))).alias("last_cart"),
        _count_type("purchase").alias("_buys"))
    return s.where((F.col("carts") > 0) & (F.col("_buys") == 0)).drop("_buys")


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month: active users, users new that month, and returning users."""
    e = kept_events(spark, folder).where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    um = e.select("user_id", _month(F.col("event_time")).alias("month")).distinct()
    first = um.groupBy("user_id").agg(F.min("month").alias("_first"))
    out = um.join(first, "user_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count(F.when(F.col("month") == F.col("_first"), F.lit(1))).alias("new_users"))
    return out.withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def purchase_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of each first-purchase month cohort who buy again 0, 1, 2 ... months later."""
    p = kept_events(spark, folder).where(
        (F.col("event_type") == "purchase") & F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    um = p.select("user_id", _month(F.col("event_time")).alias("month")).distinct()
    cohort = um.groupBy("user_id").agg(F.min("month").alias("cohort"))
    j = um.join(cohort, "user_id")
    offset = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return j.groupBy("cohort", offset.cast("int").alias("month_offset")).agg(F.count(F.lit(1)).alias("buyers"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Over the raw tables as views; `kept` and `fused` are the CTEs of the build module.

_K = KEPT_AND_FUSED_CTES_SQL
_UTC = "timezone('UTC', event_time)"

HOURLY_ACTIVE_USERS_SQL = _K + f"""
SELECT timezone('UTC', date_trunc('hour', {_UTC})) AS hour, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions
FROM kept WHERE event_time IS NOT NULL GROUP BY 1"""

CONVERSION_BY_HOUR_OF_DAY_SQL = _K + f"""
SELECT hour({_UTC})::INT AS hour_of_day, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0 THEN
         (count(*) FILTER (WHERE event_type = 'purchase'))::DOUBLE / count(*) FILTER (WHERE event_type = 'view') END
         AS purchase_rate
FROM kept WHERE event_time IS NOT NULL GROUP BY 1"""

PRODUCT_DAILY_ACTIVITY_SQL = _K + f"""
SELECT product_id, {_UTC}::DATE AS day,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) AS events,
       min(price) AS min_price, max(price) AS max_price
FROM kept WHERE event_time IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2"""

CO_CARTED_PAIRS_SQL = _K + """
, carts AS (SELECT DISTINCT user_session, product_id FROM kept
            WHERE event_type = 'cart' AND user_session IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM carts a JOIN carts b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

REVENUE_BY_CATEGORY_LEVEL_SQL = _K + """
, p AS (SELECT category_code, price, string_split(category_code, '.') AS parts FROM fused WHERE event_type = 'purchase')
SELECT k::INT AS level, array_to_string(parts[1:k], '.') AS category_path, count(*) AS purchases,
       coalesce(sum(price), 0)::DECIMAL(18,2) AS revenue
FROM p, range(1, len(parts) + 1) AS r(k) WHERE category_code IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 0, NULL, count(*), coalesce(sum(price), 0)::DECIMAL(18,2) FROM p WHERE category_code IS NULL
HAVING count(*) > 0"""

BRAND_SHARE_IN_CATEGORY_SQL = _K + """
, c AS (SELECT category_code, brand, count(*) AS purchases FROM fused
        WHERE event_type = 'purchase' AND category_code IS NOT NULL GROUP BY 1, 2)
SELECT category_code, brand, purchases, purchases::DOUBLE / sum(purchases) OVER (PARTITION BY category_code) AS share
FROM c"""

_FIRST_VIEW = """
, v AS (SELECT user_session, product_id, min(event_time) AS first_view FROM {src}
        WHERE event_type = 'view' AND event_time IS NOT NULL GROUP BY 1, 2)
, b AS (SELECT p.*, CASE WHEN v.first_view <= p.event_time THEN v.first_view END AS first_view
        FROM {src} p LEFT JOIN v ON p.user_session = v.user_session AND p.product_id = v.product_id
        WHERE p.event_type = 'purchase' AND p.event_time IS NOT NULL AND p.user_session IS NOT NULL
          AND p.product_id IS NOT NULL)
"""

VIEW_TO_PURCHASE_SECONDS_SQL = _K + _FIRST_VIEW.format(src="fused") + """
SELECT category_code, count(*) AS purchases,
       avg((epoch_us(event_time) - epoch_us(first_view)) / 1e6) AS avg_seconds,
       max((epoch_us(event_time) - epoch_us(first_view)) / 1e6) AS max_seconds
FROM b WHERE first_view IS NOT NULL GROUP BY 1"""

PURCHASES_WITHOUT_VIEW_SQL = _K + _FIRST_VIEW.format(src="kept") + """
SELECT user_session, product_id, event_time, user_id, price FROM b WHERE first_view IS NULL"""

INACTIVITY_VISITS_SQL = _K + """
, r AS (SELECT user_id, user_session, event_time,
          lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
        FROM kept WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
, s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
          OVER (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
        FROM r)
, v AS (SELECT user_id, visit, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS span
        FROM s GROUP BY 1, 2)
SELECT u.user_id, u.visits, e.events, e.sessions, u.longest_visit_seconds::DOUBLE AS longest_visit_seconds
FROM (SELECT user_id, count(*) AS visits, max(span) AS longest_visit_seconds FROM v GROUP BY 1) u
JOIN (SELECT user_id, count(*) AS events, count(DISTINCT user_session) AS sessions FROM r GROUP BY 1) e USING (user_id)"""

DAILY_EVENTS_BY_TYPE_SQL = _K + f"""
SELECT {_UTC}::DATE AS day, event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) AS sessions
FROM kept WHERE event_time IS NOT NULL GROUP BY 1, 2"""

MONTHLY_REVENUE_SQL = _K + f"""
SELECT date_trunc('month', {_UTC})::DATE AS month, count(*) AS purchases,
       coalesce(sum(price), 0)::DECIMAL(18,2) AS revenue, count(DISTINCT user_id) AS buyers
FROM kept WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1"""

CATEGORY_FUNNEL_SQL = _K + """
SELECT category_code, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0 THEN
         (count(*) FILTER (WHERE event_type = 'purchase'))::DOUBLE / count(*) FILTER (WHERE event_type = 'view') END
         AS purchase_rate
FROM fused GROUP BY 1"""

TOP_BRANDS_BY_MONTH_SQL = _K + f"""
, a AS (SELECT date_trunc('month', {_UTC})::DATE AS month, brand, coalesce(sum(price), 0)::DECIMAL(18,2) AS revenue,
               count(*) AS purchases
        FROM fused WHERE event_type = 'purchase' AND event_time IS NOT NULL AND brand IS NOT NULL GROUP BY 1, 2)
SELECT month, rank, brand, revenue, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, brand COLLATE "binary")::INT AS rank FROM a)
WHERE rank <= 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _K + """
, a AS (SELECT category_code, product_id, count(*) AS purchases, coalesce(sum(price), 0)::DECIMAL(18,2) AS revenue
        FROM fused WHERE event_type = 'purchase' AND product_id IS NOT NULL AND category_code IS NOT NULL
        GROUP BY 1, 2)
SELECT category_code, rank, product_id, purchases, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category_code ORDER BY purchases DESC, product_id)::INT AS rank FROM a)
WHERE rank <= 5"""

SESSION_SUMMARY_SQL = _K + """
SELECT user_session, min(user_id) AS user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(18,2) AS revenue
FROM kept WHERE user_session IS NOT NULL GROUP BY 1"""

USER_SUMMARY_SQL = _K + """
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT user_session) AS sessions, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(18,2) AS revenue,
       max(event_time) FILTER (WHERE event_type = 'purchase') AS last_purchase
FROM kept WHERE user_id IS NOT NULL GROUP BY 1"""

ABANDONED_CARTS_SQL = _K + """
SELECT user_session, min(user_id) AS user_id, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       coalesce(sum(price) FILTER (WHERE event_type = 'cart'), 0)::DECIMAL(18,2) AS cart_value,
       max(event_time) FILTER (WHERE event_type = 'cart') AS last_cart
FROM kept WHERE user_session IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE event_type = 'cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0"""

MONTHLY_ACTIVE_USERS_SQL = _K + f"""
, um AS (SELECT DISTINCT user_id, date_trunc('month', {_UTC})::DATE AS month FROM kept
         WHERE event_time IS NOT NULL AND user_id IS NOT NULL)
, f AS (SELECT user_id, min(month) AS first FROM um GROUP BY 1)
SELECT month, count(*) AS active_users, count(*) FILTER (WHERE month = first) AS new_users,
       count(*) - count(*) FILTER (WHERE month = first) AS returning_users
FROM um JOIN f USING (user_id) GROUP BY 1"""

PURCHASE_COHORT_RETENTION_SQL = _K + f"""
, um AS (SELECT DISTINCT user_id, date_trunc('month', {_UTC})::DATE AS month FROM kept
         WHERE event_type = 'purchase' AND event_time IS NOT NULL AND user_id IS NOT NULL)
, c AS (SELECT user_id, min(month) AS cohort FROM um GROUP BY 1)
SELECT cohort, ((year(month) - year(cohort)) * 12 + month(month) - month(cohort))::INT AS month_offset,
       count(*) AS buyers
FROM um JOIN c USING (user_id) GROUP BY 1, 2"""
