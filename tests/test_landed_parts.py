"""Landed lines stored in several parts, without event records, and with file names like the jobs' own tables."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import analytics, build, loading
from shoplake.sources import tables
from shoplake.streaming import jobs

HEADER = "event_time,event_type,product_id,price,user_id,user_session"
EVENT = "2022-11-01 10:00:00 UTC,view,{},1.00,7,0f0e0d0c-0000-4000-8000-000000000001"


def landed(spark, folder, files, parts=1):
    rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "path string, line_no long, line string").repartition(parts).write.parquet(f"{folder}/csv_lines.parquet")
    return str(folder)


def same(one, other):
    rows = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    assert rows(one) == rows(other)


@pytest.fixture(scope="module")
def five_parts(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parts")
    spark.read.parquet(f"{data_root}/sf0.001/csv_lines.parquet").repartition(5).write.parquet(f"{folder}/csv_lines.parquet")
    return str(folder)


def test_streamed_files_equal_batch_loads(spark, five_parts):
    same(jobs.stream_load_landed_files(spark, five_parts), loading.load_month_files(spark, five_parts))
    same(jobs.stream_quarantine_bad_lines(spark, five_parts), loading.quarantine_bad_csv_lines(spark, five_parts))
    same(jobs.stream_build_customers(spark, five_parts), loading.build_customers(spark, five_parts))


def test_a_file_is_judged_again_when_more_of_it_lands(spark, tmp_path):
    path = "events/b1/data_2022_nov.csv"
    folder = landed(spark, tmp_path, {path: [HEADER, EVENT.format(1)]})
    first = jobs.stream_load_landed_files(spark, folder, root=f"{folder}/warehouse")
    assert first.count() == 1
    late = spark.createDataFrame([(path, 3, EVENT.format(2))], "path string, line_no long, line string")
    late.write.mode("append").parquet(f"{folder}/csv_lines.parquet")
    assert jobs.stream_load_landed_files(spark, folder, root=f"{folder}/warehouse").count() == 2
    bad = late.select("path", F.lit(4).cast("long").alias("line_no"), F.lit("too,few").alias("line"))
    bad.write.mode("append").parquet(f"{folder}/csv_lines.parquet")
    assert jobs.stream_load_landed_files(spark, folder, root=f"{folder}/warehouse").count() == 0


def test_streamed_customers_follow_every_arrival(spark, tmp_path):
    nov, jan, item = "events/b1/data_2022_nov.csv", "events/b1/data_2023_jan.csv", "items/b1/item.csv"
    later = EVENT.replace("2022-11-01 10:00:00", "2022-11-02 00:00:00")
    arrivals = [
        [(nov, 1, HEADER), (nov, 2, EVENT.format(1)), (nov, 3, later.format(2))],
        [(item, 1, "product_id,category_id,category_code,brand"), (item, 2, "2,5,a.b,c")],
        [(jan, 1, HEADER), (jan, 2, EVENT.replace("10:00:00", "10:00:01").format(1)), (nov, 4, later.format(3))],
        [(nov, 5, "too,few")],  # a repeat in the other file now counts
        [(jan, 3, "too,few"), (item, 3, "3,6,,")],
    ]
    for lines, products in zip(arrivals, [[1, 2], [1, 2], [1, 2, 3], [1], []]):
        landing = spark.createDataFrame(lines, "path string, line_no long, line string")
        landing.coalesce(1).write.mode("append").parquet(f"{tmp_path}/csv_lines.parquet")
        streamed = jobs.stream_build_customers(spark, str(tmp_path), root=f"{tmp_path}/warehouse")
        found = {r.product_id: r.brand for r in streamed.collect()}
        assert found == {p: "c" if p == 2 and lines is not arrivals[0] else None for p in products}
        if lines is arrivals[3]:
            same(streamed, loading.build_customers(spark, str(tmp_path)))


@pytest.mark.parametrize("files", [{"notes.txt": ["x"]}, {"events/b1/data_2022_nov.csv": [HEADER]}], ids=["no event file", "header only"])
def test_without_event_records_the_build_is_empty(spark, tmp_path, files):
    built = loading.build_customers(spark, landed(spark, tmp_path, files))
    assert built.count() == 0 and len(built.columns) == 9


def test_a_folder_of_csv_files_loads_like_its_lines(spark, tmp_path):
    second = EVENT.format(2).replace("view", '"vi\new"')
    files = {"events/b 1+/data_2022_nov.csv": [HEADER, *map(EVENT.format, range(200))],
             "events/b1/data_2022_dec.csv": [HEADER, *second.split("\n"), EVENT.format(3)],
             "events/b1/data_2023_jan.csv": [HEADER, "too,few"],
             "items/b1/item.csv": ["product_id,category_id,category_code,brand", "1,2,a.b,c", "2,3,,d"]}
    for path, lines in files.items():
        file = tmp_path / "files" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines) + "\n")
    lines = landed(spark, tmp_path / "lines", files)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # several parts a file
    try:
        same(tables.csv_lines(spark, f"{tmp_path}/files"), tables.csv_lines(spark, lines))
        same(loading.load_month_files(spark, f"{tmp_path}/files"), loading.load_month_files(spark, lines))
        same(loading.build_customers(spark, f"{tmp_path}/files"), loading.build_customers(spark, lines))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_a_landed_customers_file_stays_out_of_the_build(spark, tmp_path):
    files = {"events/b1/customers.csv": [HEADER, EVENT.format(1)], "events/b1/data_2022_nov.csv": [HEADER, EVENT.format(2)]}
    assert [r.product_id for r in loading.build_customers(spark, landed(spark, tmp_path, files)).collect()] == [2]


def test_a_swap_that_stopped_halfway_is_undone_on_opening(spark, tmp_path):
    wh = build.Warehouse(spark, str(tmp_path))
    wh.write_new("kept", spark.range(5))
    wh._rename("kept", wh._scratch("backup", "kept"))
    assert build.Warehouse.for_run(spark, "any", str(tmp_path)).read("kept").count() == 5


def test_event_type_reaches_the_scan(spark, data_root, capsys):
    analytics.monthly_revenue(spark, f"{data_root}/sf0.001").explain("formatted")
    scan = next(x for x in capsys.readouterr().out.splitlines() if "PushedFilters" in x)
    assert "EqualTo(event_type,purchase)" in scan and "StringStartsWith(source_table,data_202)" in scan


def test_carriage_returns_stay_in_quoted_text_of_files(spark, tmp_path):
    header = "product_id,category_id,category_code,brand"
    files = {"items/b1/item.csv": f'{header}\n1,2,"a\rb","c\r\nd"\n2,3,x\r,\n',
             "items/b2/item.csv": f'{header}\r\n3,2,"a\rb","c\r\nd"\r\n4,3,x,\r\n5,3,x,"y\r"\r\n'}  # line ends as on Windows
    for path, text in files.items():
        file = tmp_path / path
        file.parent.mkdir(parents=True)
        file.write_bytes(text.encode())
    found = {r.product_id: (r.line_no, r.category_code, r.brand) for r in loading.load_item_catalogue(spark, str(tmp_path)).collect()}
    assert found == {1: (2, "a\rb", "c\r\nd"), 2: (4, "x\r", None), 3: (2, "a\rb", "c\r\nd"), 4: (4, "x", None), 5: (5, "x", "y\r")}


def test_files_are_listed_and_numbered_without_moving_their_text(spark, tmp_path, capsys):
    for name, text in {"data_2022_nov.csv": f"{HEADER}\n{EVENT.format(1)}\n", "_half.csv": "x", ".~lock.a.csv#": "x", "data_2022_oct.csv": "", "notes.txt": "x"}.items():
        (tmp_path / "events/b1").mkdir(parents=True, exist_ok=True)
        (tmp_path / "events/b1" / name).write_text(text)
    tables.csv_file_lines(spark, str(tmp_path)).explain("formatted")
    plan = capsys.readouterr().out.split("\n\n")[0]
    assert "BroadcastHashJoin" in plan and "Exchange hash" not in plan.split("BroadcastExchange")[0] and "Sort" not in plan.split("BroadcastExchange")[0]
    assert {r.path: r.valid for r in loading.discover_event_files(spark, str(tmp_path)).collect()} == {
        "events/b1/data_2022_nov.csv": True, "events/b1/.~lock.a.csv#": False, "events/b1/data_2022_oct.csv": True}
    assert loading.build_customers(spark, str(tmp_path)).count() == 1


def test_a_stream_batch_reads_only_batches_with_its_files(spark, tmp_path, capsys):
    wh = build.Warehouse(spark, str(tmp_path))
    batch = lambda *names: spark.createDataFrame([(f"events/b1/{n}.csv", i, "x") for n in names for i in (1, 2)], "path string, line_no long, line string")
    counts = [jobs._lines_so_far(wh, batch(*names), i).count() for i, names in enumerate([["a", "b"], ["c"], ["b", "d"]])]
    assert counts == [4, 2, 6]
    jobs._lines_so_far(wh, batch("e"), 3).explain("formatted")
    assert "PartitionFilters: [isnotnull(batch" in (plan := capsys.readouterr().out) and "= 3)" in plan
