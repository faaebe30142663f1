"""Events of frequent products get their items without a shuffle, and others by a join."""

import datetime as dt

import pytest

from shoplake.operators import dedup, enrich, items
from shoplake.plans import analytics, build
from shoplake.schemas import CATALOG_ROW, EVENT, EVENT_COLUMNS, FUSED_COLUMNS
from tests.test_plans import plan

START = dt.datetime(2023, 1, 1, 23, 59, 50, tzinfo=dt.timezone.utc)


def event(second, product, session="s", price=None):
    return (None if second is None else START + dt.timedelta(seconds=second), "view", product, price, 7, session)


# Made-up events: product 1 is frequent and has an item, 2 is frequent without one; 3, 4 and NULL are not.
ROWS = [event(3 * i, p) for p in (1, 2) for i in range(5)] + [event(0.5, 1), event(0, 3), event(1, 3), event(None, 3), event(0, 4), event(0, None)]
CATALOG = [(1, 1, 5, "a.b", "x"), (2, 1, 6, None, None), (3, 3, 7, None, "y"), (4, None, 8, "c", "z")]


def test_frequent_products_have_their_share_of_events(spark):
    events = spark.createDataFrame(ROWS, EVENT)
    share = lambda n: sorted(r.product_id for r in enrich.frequent_products(events, one_in=n).collect())
    assert share(3) == [1, 2] and share(2) == [] and share(1_000) == [1, 2, 3, 4]
    assert enrich.frequent_products(events.limit(0)).collect() == []


@pytest.mark.parametrize("fuse", [build.fused_kept, build.fused_by_time])
@pytest.mark.parametrize("one_in", [1, 3, 1_000])
def test_rows_are_the_same_whatever_is_frequent(spark, monkeypatch, fuse, one_in):
    find = enrich.frequent_products
    monkeypatch.setattr(enrich, "frequent_products", lambda events: find(events, one_in=one_in))
    events, catalog = spark.createDataFrame(ROWS, EVENT), spark.createDataFrame(CATALOG, CATALOG_ROW)
    expected = enrich.fuse_customers(dedup.kept_events(events), catalog)
    found = fuse(events, catalog)
    assert found.columns == FUSED_COLUMNS
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect())) and expected.count() == 14


def test_events_of_frequent_products_stay_where_they_are(spark):
    events, catalog = spark.createDataFrame(ROWS, EVENT), spark.createDataFrame(CATALOG, CATALOG_ROW)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = plan(enrich.enrich_frequent(events, items.best_item_per_product(catalog), enrich.frequent_products(events)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in found[:found.index("BroadcastExchange")] and "BroadcastHashJoin" in found


def test_totals_by_session_and_day_take_one_shuffle(spark):
    events = spark.createDataFrame([*ROWS, event(9.5, 9), event(10.2, 9)], EVENT)  # the last one is a repeat after midnight
    kept = dedup.remove_repeat_events(events, ties=["price"], by_day_of="user_session")
    assert sorted(map(repr, kept.select(*EVENT_COLUMNS).collect())) == sorted(map(repr, dedup.kept_events(events).collect()))
    assert kept.where("NOT day <=> to_date(event_time)").count() == 0
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert plan(analytics.session_summary_of(kept, "day")).count("Exchange") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
