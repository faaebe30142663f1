"""Stops, restarts and late rows: resumed and streamed results equal the batch jobs."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shoplake.plans import analytics, build, loading
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming import jobs as streams


def rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def landing_folder(spark, source, months):
    """A folder whose shop_events table is one Parquet file per month table, written
    newest month first so that older rows reach a stream late; catalog_rows is copied."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{source}/catalog_rows.parquet").write.parquet(f"{folder}/catalog_rows.parquet")
    land(spark, source, folder, months)
    return folder


def land(spark, source, folder, months):
    ev = spark.read.parquet(f"{source}/shop_events.parquet")
    for i, month in enumerate(months):
        part = ev.where(F.col("source_table") == month).coalesce(1)
        part.write.mode("append").parquet(f"{folder}/shop_events.parquet")
        time.sleep(1.1)  # distinct file times give the stream a fixed arrival order


def test_stream_with_late_files_and_restart_equals_batch(spark, data_root):
    source = f"{data_root}/sf0.001"
    months = sorted((r[0] for r in spark.read.parquet(f"{source}/shop_events.parquet")
                     .select("source_table").distinct().collect()), reverse=True)
    half = len(months) // 2
    folder = landing_folder(spark, source, months[:half])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    first = streams.stream_fuse_events(spark, folder, root=root).count()
    assert first > 0
    land(spark, source, folder, months[half:])
    resumed = rowset(streams.stream_fuse_events(spark, folder, root=root))
    assert resumed == rowset(build.fuse_customers(spark, source))
    again = rowset(streams.stream_fuse_events(spark, folder, root=root))
    assert again == resumed
    assert os.path.isdir(f"{root}/_checkpoints")


def test_session_totals_over_two_arrivals_equal_batch(spark, data_root, tmp_path):
    folder, root = str(tmp_path), f"{tmp_path}/warehouse"
    events = spark.read.parquet(f"{data_root}/sf0.001/shop_events.parquet")
    for part in (0, 1):  # most sessions have rows in both
        events.where(F.pmod(F.hash("event_time", "product_id"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/shop_events.parquet")
        totals = rowset(streams.stream_session_totals(spark, folder, root=root))
        assert totals == rowset(analytics.session_summary(spark, folder))


def test_paged_fuse_resumes_after_last_page(spark, data_root):
    source = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    partial = build.paged_fuse_customers(spark, source, page_size=200, root=root, max_pages=2).count()
    assert partial == 400
    final = rowset(build.paged_fuse_customers(spark, source, page_size=200, root=root))
    assert final == rowset(build.fuse_customers(spark, source))


def test_neighbouring_pages_share_their_jobs(spark, data_root):
    source, root = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    spark.sparkContext.setJobGroup("pages", "many small pages")
    found = build.paged_fuse_customers(spark, source, page_size=50, root=root)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("pages"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    sizes = [r["count"] for r in spark.read.parquet(f"{root}/customers").groupBy("page").count().orderBy("page").collect()]
    assert set(sizes[:-1]) == {50} and 1 <= sizes[-1] <= 50 and sum(sizes) == found.count()
    assert jobs < len(sizes)
    assert rowset(found) == rowset(build.fused_events(spark, source))


def test_month_merge_resumes_after_last_month(spark, data_root):
    source = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    build.incremental_month_merge(spark, source, root=root, max_months=2)
    final = rowset(build.incremental_month_merge(spark, source, root=root))
    assert final == rowset(build.fuse_customers(spark, source))


def test_stream_build_with_items_landing_midway_equals_batch(spark, data_root):
    source = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{source}/csv_lines.parquet")
    paths = sorted(r[0] for r in lines.select("path").distinct().collect())
    items = [p for p in paths if p.startswith("items/")]
    events = [p for p in paths if not p.startswith("items/")]
    order = events[: len(events) // 2] + items + events[len(events) // 2:]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in order:
        lines.where(F.col("path") == p).coalesce(1).write.mode("append").parquet(f"{folder}/csv_lines.parquet")
        time.sleep(1.1)  # distinct file times give the stream a fixed arrival order
    streamed = rowset(streams.stream_build_customers(spark, folder))
    assert streamed == rowset(loading.build_customers(spark, source))


class Stop(BaseException):
    """The process ends here."""


def through_stops(monkeypatch, job):
    """Run `job` until it ends; each run stops at its first move of a folder, by turns before and after it."""
    move, stops = Warehouse._rename, 0

    def stopped(self, *names):
        if stops % 2 == 0:
            move(self, *names)
        raise Stop

    while True:
        stops += 1
        with monkeypatch.context() as patched:
            patched.setattr(Warehouse, "_rename", stopped)
            try:
                return job(), stops
            except Stop:
                pass


def test_paging_stopped_at_every_step_equals_batch(spark, data_root, tmp_path, monkeypatch):
    source = f"{data_root}/sf0.001"
    size = -(-build.kept_events(spark, source).count() // 3)
    final, runs = through_stops(
        monkeypatch, lambda: rowset(build.paged_fuse_customers(spark, source, page_size=size, root=f"{tmp_path}/wh")))
    assert runs == 9 and final == rowset(build.fuse_customers(spark, source))


def test_file_load_stopped_at_every_step_loads_each_file_once(spark, tmp_path, monkeypatch):
    header = "event_time,event_type,product_id,price,user_id,user_session"
    event = "2022-11-01 10:00:00 UTC,view,{},1.00,7,0f0e0d0c-0000-4000-8000-000000000001"
    files = {"events/a/data_2022_nov.csv": [header, event.format(1)], "events/b/data_2022_nov.csv": [header, event.format(2)],
             "events/c/data_2022_nov.csv": [header, "too,few"], "events/d/data_2022_nov.csv": [header, event.format(4)]}
    land_lines = lambda files: spark.createDataFrame(
        [(path, n, line) for path, lines in files.items() for n, line in enumerate(lines, 1)],
        "path string, line_no long, line string").write.mode("append").parquet(f"{tmp_path}/csv_lines.parquet")
    land_lines(files)
    spark.createDataFrame([(0, 0, "events/a/data_2022_nov.csv", "data_2022_nov", "loaded", 1, None, None)],
                          "attempt_id long, run_id long, path string, table_name string, status string, rows_loaded long, "
                          "started_at timestamp, finished_at timestamp").write.parquet(f"{tmp_path}/load_log.parquet")
    run = lambda: {r.path[7]: (r.state, r.rows) for r in loading.resume_month_load(spark, str(tmp_path), f"{tmp_path}/wh").collect()}
    products = lambda: sorted(r.product_id for r in spark.read.parquet(f"{tmp_path}/wh/_landed/data_2022_nov").collect())
    first, _ = through_stops(monkeypatch, run)
    assert first == {"a": ("skipped", 0), "b": ("loaded", 1), "c": ("rejected", 0), "d": ("loaded", 1)}
    assert products() == [2, 4]
    land_lines({"events/e/data_2022_nov.csv": [header, event.format(5)]})
    assert run() == {"a": ("skipped", 0), "b": ("skipped", 0), "c": ("rejected", 0), "d": ("skipped", 0), "e": ("loaded", 1)}
    assert products() == [2, 4, 5]


@pytest.mark.parametrize("swap, steps", [("table", 2), ("partition", 4)])
def test_a_swap_stopped_at_any_step_leaves_the_old_or_the_new_rows(spark, tmp_path, monkeypatch, swap, steps):
    move = Warehouse._rename
    for stop in range(steps):  # before and after each move
        root = f"{tmp_path}/{stop}"
        wh = Warehouse(spark, root)
        spark.createDataFrame([(1, "a")], "x int, day string").write.partitionBy("day").parquet(f"{root}/t")
        new, moves = spark.createDataFrame([(2, "a")], "x int, day string"), []

        def stopped(self, *names):
            moves.append(names)
            if len(moves) * 2 - 1 == stop + 1:
                raise Stop
            move(self, *names)
            if len(moves) * 2 == stop + 1:
                raise Stop

        with monkeypatch.context() as patched, pytest.raises(Stop):
            patched.setattr(Warehouse, "_rename", stopped)
            wh.replace("t", new) if swap == "table" else wh.replace_partitions("t", new, "day", ["a"])
        found = [r.x for r in Warehouse.for_run(spark, "any", root).read("t").collect()]
        assert found == ([2] if stop == steps - 1 else [1])
