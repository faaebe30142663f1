"""Whole jobs on the small tables: laws the outputs must obey."""

import bisect
import datetime as dt
import math

from pyspark.sql import functions as F

from shoplake.plans import analytics, approx, build, loading, quality
from shoplake.schemas import CATALOG_ROW
from shoplake.streaming import jobs as streams


def rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_removed_plus_kept_is_the_union(spark, data_root):
    folder = f"{data_root}/sf0.001"
    union = build.build_customers_table(spark, folder).count()
    kept = build.remove_repeat_events(spark, folder).count()
    removed = build.removed_repeat_events(spark, folder).count()
    assert kept + removed == union
    sizes = build.repeat_burst_sizes(spark, folder).collect()
    assert sum(r.burst_rows * r.bursts for r in sizes) == union


def test_fuse_variants_agree(spark, data_root):
    folder = f"{data_root}/sf0.001"
    fused = rowset(build.fuse_customers(spark, folder))
    assert rowset(build.paged_fuse_customers(spark, folder, page_size=97)) == fused
    assert rowset(build.incremental_month_merge(spark, folder)) == fused
    assert rowset(build.swap_customers_table(spark, folder)) == fused
    assert rowset(streams.stream_fuse_events(spark, folder)) == fused


def test_streams_equal_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert rowset(streams.stream_remove_repeat_events(spark, folder)) == rowset(build.remove_repeat_events(spark, folder))
    assert rowset(streams.stream_session_totals(spark, folder)) == rowset(analytics.session_summary(spark, folder))
    assert rowset(streams.stream_quarantine_bad_lines(spark, folder)) == rowset(
        loading.quarantine_bad_csv_lines(spark, folder))
    assert rowset(streams.stream_load_landed_files(spark, folder)) == rowset(loading.load_month_files(spark, folder))
    assert rowset(streams.stream_build_customers(spark, folder)) == rowset(loading.build_customers(spark, folder))
    per_minute = streams.stream_events_per_minute(spark, folder)
    ev = build.month_rows(spark.read.parquet(f"{folder}/shop_events.parquet")).where(F.col("event_time").isNotNull())
    assert per_minute.agg(F.sum("events")).first()[0] == ev.count()


def test_loading_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    inv = {r.path: r for r in loading.csv_file_inventory(spark, folder).collect()}
    bad = loading.quarantine_bad_csv_lines(spark, folder)
    assert sum(r.bad_records for r in inv.values()) == bad.count()
    loaded = loading.load_month_files(spark, folder)
    accepted = {p for p, r in inv.items() if r.loader == "events" and r.loadable}
    assert {r.path for r in loaded.select("path").distinct().collect()} == {p for p in accepted if inv[p].records}
    for p in accepted:
        assert loaded.where(F.col("path") == p).count() == inv[p].records
    resumed = {r.path: r for r in loading.resume_month_load(spark, folder).collect()}
    log = spark.read.parquet(f"{folder}/load_log.parquet")
    done = {r.path for r in log.where("status = 'loaded'").collect()}
    assert all(resumed[p].state == "skipped" for p in done if p in resumed)
    items = loading.load_item_catalogue(spark, folder)
    ids = sorted(r.row_id for r in items.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_estimates_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    e = build.kept_events(spark, folder).where(F.col("event_time").isNotNull())
    exact = {r.m: r.n for r in e.groupBy(F.trunc("event_time", "month").alias("m")).agg(
        F.countDistinct("user_id").alias("n")).collect()}
    for r in approx.approx_distinct_users_by_month(spark, folder).collect():
        assert abs(r.users_estimate - exact[r.month]) <= max(1, 0.02 * exact[r.month])
    heavy = approx.approx_heavy_products(spark, folder).collect()
    views = e.where("event_type = 'view' AND product_id IS NOT NULL")
    total = views.count()
    counts = {r.product_id: r[1] for r in views.groupBy("product_id").count().collect()}
    assert {r.product_id for r in heavy} == {p for p, n in counts.items() if n >= 0.01 * total}
    exact = {r.d: r.n for r in e.groupBy(F.to_date("event_time").alias("d")).agg(
        F.countDistinct("user_session").alias("n")).collect()}
    days = approx.approx_distinct_sessions_by_day(spark, folder).collect()
    assert {r.day for r in days} == exact.keys()
    assert all(abs(r.sessions_estimate - exact[r.day]) <= max(1, 0.03 * exact[r.day]) for r in days)


def test_price_quantiles_within_one_percent_of_their_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    prices = {}
    for r in build.fused_events(spark, folder).where("event_type = 'view' AND price IS NOT NULL").collect():
        prices.setdefault(r.category_code, []).append(r.price)
    got = approx.approx_price_quantiles_by_category(spark, folder).collect()
    assert {r.category_code: r.views for r in got} == {c: len(p) for c, p in prices.items()}
    for r in got:
        ranked = sorted(prices[r.category_code])
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            rank, off = math.ceil(q * len(ranked)), max(1, 0.01 * len(ranked))
            first, last = bisect.bisect_left(ranked, value) + 1, bisect.bisect_right(ranked, value)
            assert first <= last and first <= rank + off and last >= rank - off


def test_brand_variants_differ_in_case_or_outer_space_only(spark, tmp_path):
    brands = ["Acme", "acme ", "\u00a0ACME", "acme ", "a cme", "\u00c4rla", "\u00e4rla", "solo", "solo", " ", "", None]
    spark.createDataFrame([(n, 1, None, None, b) for n, b in enumerate(brands)], CATALOG_ROW).write.parquet(
        f"{tmp_path}/catalog_rows.parquet")
    got = {tuple(r) for r in quality.brand_text_variants(spark, str(tmp_path)).collect()}
    assert got == {("acme", 3, 4), ("\u00e4rla", 2, 2)}


def test_pairs_of_a_large_group_meet_once_over_many_tasks(spark):
    rows = spark.createDataFrame([("big", i) for i in range(130)] + [("small", 5), ("small", 3), ("one", 1)], "visit string, item int")
    found = sorted(map(tuple, analytics._pairs_within(rows, "visit", "item", block_items=20).collect()))
    assert found == sorted([(a, b) for b in range(130) for a in range(b)] + [(3, 5)])
