"""Plan shape: repeat removal shuffles once, item choice pre-aggregates, no Python in the hot path."""

from shoplake.operators import dedup, items
from shoplake.schemas import CATALOG_ROW, EVENT


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeat_removal_has_one_exchange_and_no_python(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(dedup.remove_repeat_events(spark.createDataFrame([], EVENT), ties=["price"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("Exchange hashpartitioning") == 1
    assert "Python" not in p and "ArrowEval" not in p


def test_merges_shuffle_event_rows_once(spark):
    late = spark.createDataFrame([], EVENT).selectExpr("'a' AS entry", "*")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = [plan(dedup.remove_repeat_events(spark.createDataFrame([], EVENT), ties=["price"], by_time=True)), plan(dedup.late_repeats(late, "entry"))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert [p.count("Exchange") for p in found] == [1, 1]
    assert "Exchange rangepartitioning" in found[0]


def test_rows_of_a_visit_are_shuffled_together(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = plan(dedup.remove_repeat_events(spark.createDataFrame([], EVENT), ties=["price"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    keys = found.split("Exchange hashpartitioning(")[1].split(")")[0]
    assert [k.split("#")[0].strip() for k in keys.split(",")][:3] == ["user_id", "user_session", "_b"]


def test_best_item_aggregates_before_the_shuffle(spark):
    p = plan(items.best_item_per_product(spark.createDataFrame([], CATALOG_ROW)))
    assert "partial_min" in p


def test_reports_read_only_the_columns_they_need(spark, data_root):
    from shoplake.plans import quality

    folder = f"{data_root}/sf0.001"
    p = plan(quality.matching_month_tables(spark, folder))
    assert "ReadSchema: struct<source_table:string>" in p
    p = plan(quality.late_rows_by_table(spark, folder))
    assert "ReadSchema: struct<source_table:string,event_time:timestamp>" in p


def test_filters_reach_the_scan(spark, data_root):
    from shoplake.plans import build

    folder = f"{data_root}/sf0.001"
    p = plan(build.best_item_per_product(spark, folder))
    assert "PushedFilters: [IsNotNull(product_id)]" in p
