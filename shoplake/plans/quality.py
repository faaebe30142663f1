"""Data-quality reports on the raw month tables and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.names import in_month_union, month_start_of_table
from shoplake.functions.uuid import canonical_uuid_or_text, session_text_form
from shoplake.plans.build import KEPT_AND_FUSED_CTES_SQL, SESSION_CANONICAL_SQL, kept_events
from shoplake.schemas import EVENT_COLUMNS, ITEM_ATTRS, KNOWN_EVENT_TYPES
from shoplake.sources import tables


def matching_month_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Month tables present, their row counts, and whether each enters the union."""
    ev = tables.shop_events(spark, folder)
    return ev.groupBy(F.col("source_table").alias("table_name")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "in_union", in_month_union(F.col("table_name")))


def late_rows_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of data_YYYY_mon tables whose time falls before, after or inside the table's month."""
    ev = tables.shop_events(spark, folder).select("source_table", "event_time")
    start = month_start_of_table(F.col("source_table"))
    first = F.to_timestamp(start)
    nxt = F.to_timestamp(F.add_months(start, 1))
    t = F.col("event_time")
    out = ev.where(start.isNotNull()).groupBy(F.col("source_table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(t < first, F.lit(1))).alias("earlier"),
        F.count(F.when(t >= nxt, F.lit(1))).alias("later"),
        F.count(F.when(t.isNull(), F.lit(1))).alias("null_time"))
    return out.withColumn("in_month", F.col("rows") - F.col("earlier") - F.col("later") - F.col("null_time"))


def event_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per month table: NULL counts per column, zero and negative prices, time range."""
    ev = tables.shop_events(spark, folder)
    nulls = [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"null_{c}") for c in EVENT_COLUMNS]
    return ev.groupBy(F.col("source_table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("rows"), *nulls,
        F.count(F.when(F.col("price") == 0, F.lit(1))).alias("zero_price"),
        F.count(F.when(F.col("price") < 0, F.lit(1))).alias("negative_price"),
        F.min("event_time").alias("min_time"), F.max("event_time").alias("max_time"))


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products with several catalogue rows: distinct values per attribute and whether they clash."""
    cat = tables.catalog_rows(spark, folder).where(F.col("product_id").isNotNull())
    out = cat.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("category_id").alias("category_ids"),
        F.countDistinct("category_code").alias("category_codes"),
        F.countDistinct("brand").alias("brands"))
    return out.where(F.col("rows") >= 2).withColumn(
        "conflicting", (F.col("category_ids") > 1) | (F.col("category_codes") > 1) | (F.col("brands") > 1))


def brand_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Brands spelt several ways that differ only in case or surrounding white space."""
    cat = tables.catalog_rows(spark, folder).where(F.col("brand").isNotNull())
    norm = F.lower(F.regexp_replace(F.col("brand"), r"(?U)^\s+|\s+$", ""))
    out = cat.withColumn("brand_norm", norm).where(F.col("brand_norm") != "").groupBy("brand_norm").agg(
        F.countDistinct("brand").alias("variants"), F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("variants") >= 2)


def category_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Category ids that catalogue rows tie to more than one category code."""
    cat = tables.catalog_rows(spark, folder).where(F.col("category_id").isNotNull() & F.col("category_code").isNotNull())
    out = cat.groupBy("category_id").agg(F.countDistinct("category_code").alias("codes"),
                                         F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("codes") >= 2)


def unmatched_event_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products that kept events mention but no catalogue row carries."""
    e = kept_events(spark, folder).where(F.col("product_id").isNotNull())
    known = tables.catalog_rows(spark, folder).where(F.col("product_id").isNotNull()).select("product_id")
    return e.join(known, "product_id", "left_anti").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def session_text_forms(spark: SparkSession, folder: str) -> DataFrame:
    """How each month table spells its session ids."""
    ev = tables.shop_events(spark, folder)
    return ev.groupBy(F.col("source_table").alias("table_name"),
                      session_text_form(F.col("user_session")).alias("form")).agg(F.count(F.lit(1)).alias("rows"))


def shared_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids (compared as UUIDs) used by more than one user."""
    ev = tables.shop_events(spark, folder).where(F.col("user_session").isNotNull())
    out = ev.groupBy(canonical_uuid_or_text(F.col("user_session")).alias("user_session")).agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("users") >= 2)


def dirty_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Event type texts outside the four known values (NULL included), with where they occur."""
    ev = tables.shop_events(spark, folder)
    odd = ev.where(~F.coalesce(F.col("event_type").isin(*KNOWN_EVENT_TYPES), F.lit(False)))
    return odd.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"),
                                         F.countDistinct("source_table").alias("tables"))


def top_users_by_events(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The users with most raw rows, their sessions and share of all rows.

    The top users are picked with a distributed top-k (each task keeps its best
    `top` candidates), and ranks are numbered on those few rows only.
    """
    ev = tables.shop_events(spark, folder)
    total = ev.count()
    per_user = ev.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"))
    best = per_user.orderBy(F.col("rows").desc(), F.col("user_id").asc()).limit(top)
    # Sessions are counted for the chosen few only.
    sessions = ev.join(F.broadcast(best.select("user_id")), "user_id", "left_semi").groupBy("user_id").agg(
        F.countDistinct(canonical_uuid_or_text(F.col("user_session"))).alias("sessions"))
    best = best.join(sessions, "user_id")
    w = Window.orderBy(F.col("rows").desc(), F.col("user_id").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "user_id", "rows", "sessions", (F.col("rows") / F.lit(max(total, 1))).alias("share"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MATCHING_MONTH_TABLES_SQL = """
SELECT source_table AS table_name, count(*) AS rows,
       coalesce(regexp_full_match(source_table, '(?s)data_202._...'), false) AS in_union
FROM shop_events GROUP BY 1"""

LATE_ROWS_BY_TABLE_SQL = """
WITH t AS (
  SELECT source_table, event_time,
    make_timestamptz(regexp_extract(source_table, '^data_([0-9]{4})_', 1)::INT,
      list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                    regexp_extract(source_table, '_([a-z]{3})$', 1)), 1, 0, 0, 0, 'UTC') AS first
  FROM shop_events WHERE regexp_full_match(source_table, 'data_[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)')
)
SELECT source_table AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE event_time < first) AS earlier,
  count(*) FILTER (WHERE event_time >= first + INTERVAL 1 MONTH) AS later,
  count(*) FILTER (WHERE event_time IS NULL) AS null_time,
  count(*) FILTER (WHERE event_time >= first AND event_time < first + INTERVAL 1 MONTH) AS in_month
FROM t GROUP BY 1"""

EVENT_COLUMN_PROFILE_SQL = """
SELECT source_table AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
  count(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
  count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
  count(*) FILTER (WHERE price IS NULL) AS null_price,
  count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
  count(*) FILTER (WHERE user_session IS NULL) AS null_user_session,
  count(*) FILTER (WHERE price = 0) AS zero_price, count(*) FILTER (WHERE price < 0) AS negative_price,
  min(event_time) AS min_time, max(event_time) AS max_time
FROM shop_events GROUP BY 1"""

CATALOG_CONFLICTS_SQL = """
SELECT product_id, count(*) AS rows, count(DISTINCT category_id) AS category_ids,
  count(DISTINCT category_code) AS category_codes, count(DISTINCT brand) AS brands,
  count(DISTINCT category_id) > 1 OR count(DISTINCT category_code) > 1 OR count(DISTINCT brand) > 1 AS conflicting
FROM catalog_rows WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

CATEGORY_CODE_CONFLICTS_SQL = """
SELECT category_id, count(DISTINCT category_code) AS codes, count(*) AS rows
FROM catalog_rows WHERE category_id IS NOT NULL AND category_code IS NOT NULL GROUP BY 1
HAVING count(DISTINCT category_code) >= 2"""

UNMATCHED_EVENT_PRODUCTS_SQL = KEPT_AND_FUSED_CTES_SQL + """
SELECT product_id, count(*) AS events, count(DISTINCT user_id) AS users,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM kept WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM catalog_rows WHERE product_id IS NOT NULL)
GROUP BY 1"""

SESSION_TEXT_FORMS_SQL = """
SELECT source_table AS table_name,
  CASE WHEN user_session IS NULL THEN 'null'
       WHEN regexp_full_match(user_session, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'canonical'
       WHEN regexp_full_match(user_session, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'upper'
       WHEN regexp_full_match(user_session, '\\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\\}') THEN 'braces'
       WHEN regexp_full_match(user_session, '[0-9a-fA-F]{32}') THEN 'bare'
       ELSE 'other' END AS form,
  count(*) AS rows
FROM shop_events GROUP BY 1, 2"""

DIRTY_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS rows, count(DISTINCT source_table) AS tables FROM shop_events
WHERE event_type IS NULL OR event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase') GROUP BY 1"""

SHARED_SESSIONS_SQL = f"""
SELECT {SESSION_CANONICAL_SQL} AS user_session, count(DISTINCT user_id) AS users, count(*) AS rows
FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) >= 2"""

TOP_USERS_BY_EVENTS_SQL = f"""
WITH u AS (
  SELECT user_id, count(*) AS rows, count(DISTINCT {SESSION_CANONICAL_SQL}) AS sessions
  FROM shop_events WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT rank, user_id, rows, sessions, share FROM (
  SELECT row_number() OVER (ORDER BY rows DESC, user_id)::INT AS rank, user_id, rows, sessions,
         rows::DOUBLE / (SELECT count(*) FROM shop_events) AS share FROM u)
WHERE rank <= 10"""
