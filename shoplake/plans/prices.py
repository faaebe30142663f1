"""Prices over time: which price a product had from when to when, and how often it changed within a visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators import dedup
from shoplake.operators.along_time import last_values_before
from shoplake.plans.build import KEPT_AND_FUSED_CTES_SQL, kept_events, month_rows
from shoplake.sources import tables


def price_periods(events: DataFrame) -> DataFrame:
    """product_id, valid_from, valid_to (NULL for the last period) and the price that prevailed.

    A product's price of a day is the one that most of its events of that day
    show, the lower one on ties; days without events keep the last price.
    """
    priced = events.where("product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0")
    counts = priced.groupBy("product_id", F.to_date("event_time").alias("day"), "price").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per product and calendar day is left for the windows.
    daily = counts.groupBy("product_id", "day").agg(F.min(F.struct((-F.col("n")).alias("n"), "price"))["price"].alias("price"))
    along = Window.partitionBy("product_id").orderBy("day")
    starts = daily.withColumn("before", F.lag("price").over(along)).where(~F.col("price").eqNullSafe(F.col("before")))
    return starts.select("product_id", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(along), 1).alias("valid_to"), "price")


def product_price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The price history of every product, from the kept events."""
    return price_periods(kept_events(spark, folder))


def price_changes(events: DataFrame) -> DataFrame:
    """product_id, day, changes, raw_changes: how often a product's price changed within visits.

    `raw_changes` counts over all events, `changes` without backend repeats. Both
    come from one pass that flags the repeats.
    """
    flagged = dedup.flag_repeat_events(events, ties=["price"]).select("user_session", "product_id", "event_time", "price", "is_repeat")
    shown = flagged.dropna(subset=["user_session", "product_id", "event_time", "price"])
    real = ~F.col("is_repeat")
    seen = last_values_before(shown, ["user_session", "product_id"], "event_time", "price", {"any": F.lit(True), "kept": real})
    count = lambda changed: F.sum(F.coalesce(changed, F.lit(False)).cast("long"))
    return seen.groupBy("product_id", F.to_date("event_time").alias("day")).agg(
        count(real & (F.col("price") != F.col("kept"))).alias("changes"), count(F.col("price") != F.col("any")).alias("raw_changes")
    ).where("changes > 0 OR raw_changes > 0")


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes within visits per product and day, with and without the backend's repeats."""
    return price_changes(month_rows(tables.shop_events(spark, folder)))


# Reference statements (DuckDB).
PRODUCT_PRICE_PERIODS_SQL = KEPT_AND_FUSED_CTES_SQL + """
, counts AS (
  SELECT product_id, event_time::DATE AS day, price, count(*) AS n FROM kept
  WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0 GROUP BY ALL
), daily AS (
  SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY n DESC, price) = 1
), starts AS (
  SELECT * FROM daily QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY day)
)
SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) - 1 AS valid_to, price FROM starts"""

PRICE_CHANGE_EVENTS_SQL = KEPT_AND_FUSED_CTES_SQL + """
, shown AS (
  SELECT event_time, price, product_id, user_session, true AS real FROM kept
  UNION ALL SELECT event_time, price, product_id, user_session, false FROM union_rows
), changed AS (
  SELECT *, price <> lag(price) OVER (PARTITION BY real, user_session, product_id ORDER BY event_time, price) AS change
  FROM shown WHERE event_time IS NOT NULL AND price IS NOT NULL AND product_id IS NOT NULL AND user_session IS NOT NULL
)
SELECT product_id, event_time::DATE AS day, count(*) FILTER (WHERE real) AS changes, count(*) FILTER (WHERE NOT real) AS raw_changes
FROM changed WHERE change GROUP BY ALL"""
