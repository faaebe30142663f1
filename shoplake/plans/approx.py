"""Cheap estimates over kept events: distinct counts, heavy products, price quantiles.

Distinct counts use HyperLogLog++ sketches merged across tasks; quantiles use
Greenwald-Khanna summaries (percentile_approx); both need one small state per
group, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.build import fused_events, kept_events
from shoplake.session import cut_lineage

# Relative standard deviation of the distinct-count sketches (about 64 KiB each):
# 0.5% keeps 2% and 3% error bounds at four and six standard deviations.
DISTINCT_RSD = 0.005
# percentile_approx accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per UTC month."""
    e = kept_events(spark, folder).where(F.col("event_time").isNotNull())
    return e.groupBy(F.trunc("event_time", "month").alias("month")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users_estimate"))


def approx_distinct_sessions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions per UTC day."""
    e = kept_events(spark, folder).where(F.col("event_time").isNotNull())
    return e.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("user_session", DISTINCT_RSD).alias("sessions_estimate"))


def approx_heavy_products(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Products drawing at least `min_share` of all views, with their view counts.

    View counts are partially aggregated in every task before the shuffle, so
    the exchange carries at most one row per product and task; the counts are
    exact, which is within any error bound.
    """
    views = kept_events(spark, folder).where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    # One row per product, written once: the total and the filter both read it.
    counts = cut_lineage(views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views_estimate")), "view-counts")
    total = counts.agg(F.sum("views_estimate")).first()[0] or 0
    return counts.where(F.col("views_estimate") >= F.lit(min_share * total)).select("product_id", "views_estimate")


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category code: number of viewed prices and their approximate median and 90th percentile."""
    f = fused_events(spark, folder).where((F.col("event_type") == "view") & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    out = f.groupBy("category_code").agg(F.count(F.lit(1)).alias("views"), q.alias("_q"))
    return out.select("category_code", "views", F.col("_q")[0].cast("decimal(8,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(8,2)").alias("p90"))
