"""Table names, session spellings and the strict CSV dialect."""

from pyspark.sql import functions as F

from shoplake.functions.names import in_month_union, month_start_of_table
from shoplake.functions.uuid import canonical_uuid, session_text_form
from shoplake.sources import landed


def test_month_pattern(spark):
    cases = {"data_2022_oct": True, "data_2023_jan": True, "data_202x_123": True, "data_2019_dec": False,
             "data_2022_sept": False, "data_2022_10": False, "datax2022xoct": False, "customers": False}
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = {r.name: r.m for r in df.select("name", in_month_union(F.col("name")).alias("m")).collect()}
    assert got == cases


def test_month_start(spark):
    df = spark.createDataFrame([("data_2022_oct",), ("data_2022_nov_fix",)], "name string")
    got = [r[0] for r in df.select(month_start_of_table(F.col("name"))).collect()]
    assert str(got[0]) == "2022-10-01" and got[1] is None


def test_session_forms(spark):
    # Session ids below are made up for the test.
    a = "aaaaaaaa-0000-4000-8000-00000000000f"
    cases = [(a, "canonical", a), (a.upper(), "upper", a), ("{" + a + "}", "braces", a),
             (a.replace("-", ""), "bare", a), ("not-a-uuid", "other", None), (None, "null", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(session_text_form(F.col("s")).alias("f"), canonical_uuid(F.col("s")).alias("c")).collect()
    assert [(r.f, r.c) for r in got] == [(c[1], c[2]) for c in cases]


def lines_df(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_records_span_lines_and_blocks(spark):
    # Item rows below are made up for the test; a quoted brand holds a line break.
    item = ["product_id,category_id,category_code,brand", '1,2,a.b,"x', 'y"', '3,,,""', '4,5,c,"a""b"',
            '6,,,"p', "", 'q"', "7,8,,z"]
    recs = landed.split_records(lines_df(spark, {"items/b0/item.csv": item}), lines_per_block=2)
    got = {r.line_no: (r.text, r.n_lines) for r in recs.collect()}
    assert got[2] == ('1,2,a.b,"x\ny"', 2)
    assert got[6] == ('6,,,"p\n\nq"', 3)
    assert got[9] == ("7,8,,z", 1)
    checked = landed.check_records(recs, landed.ITEM_FIELDS).orderBy("line_no").collect()
    assert [r.reason for r in checked] == [None] * 5
    by = {r.line_no: r for r in checked}
    assert by[2].brand == "x\ny" and by[4].brand == "" and by[4].category_id is None and by[5].brand == 'a"b'


def test_quotes_may_open_anywhere_in_a_field(spark):
    # Item rows below are made up for the test.
    fields = {'a"b,c"d': "ab,cd", '"x"y': "xy", 'p""q': "pq", '""""': '"', '"s""t"u"v"': 's"tuv', '""': "", "": None, '"' + "z," * 9000 + '"': "z," * 9000}
    lines = ["product_id,category_id,category_code,brand", *(f"1,2,{f},b" for f in fields)]
    got = landed.check_records(landed.split_records(lines_df(spark, {"items/b0/item.csv": lines})), landed.ITEM_FIELDS)
    assert [(r.reason, r.category_code) for r in got.orderBy("line_no").collect()] == [(None, v) for v in fields.values()]


def test_text_after_an_open_quote_is_not_gathered(spark):
    # Item rows below are made up for the test.
    lines = ["product_id,category_id,category_code,brand", "1,2,a,b", '3,4,"a', 'b",c', '5,6,"open', "7,8,a,b", "9,9,a,b"]
    recs = landed.split_records(lines_df(spark, {"items/b0/item.csv": lines}), lines_per_block=2, open_text=False)
    got = landed.check_records(recs, landed.ITEM_FIELDS).orderBy("line_no").collect()
    assert [(r.line_no, r.text, r.n_lines, r.reason) for r in got] == [
        (2, "1,2,a,b", 1, None), (3, '3,4,"a\nb",c', 2, None), (5, "", 3, "field_count")]


def test_event_values_and_reasons(spark):
    # Event rows below are made up for the test.
    s = "aaaaaaaa-0000-4000-8000-000000000001"
    good = [
        f"2022-10-01 00:00:00 UTC,view, 7 ,1.005,1,{s.upper()}",
        f"2022-10-01 02:00:00+02,view,7,-1.005,1,{{{s}}}",
        f"2022-10-01T00:00:00Z,view,7,999999.994,1,{s.replace('-', '')}",
        f"2022-10-01 00:00:00,,,,,",
    ]
    bad = {
        "": "blank", "a,b": "field_count", f"2022-10-01 00:00:00,view,7,1,1,{s},x": "field_count",
        f'2022-10-01 00:00:00,view,7,"1,000",1,{s}': "price", f"2022-10-01 00:00:00,view,7,999999.995,1,{s}": "price",
        f"2022-10-01 00:00:00,view,2147483648,1,1,{s}": "product_id", f"2022-10-01 00:00:00,view,1.0,1,1,{s}": "product_id",
        f"2022-02-30 00:00:00,view,1,1,1,{s}": "event_time", "2022-10-01 00:00:00,view,1,1,1,not-a-uuid": "user_session",
        f'2022-10-01 00:00:00,view,"",1,1,{s}': "product_id",
    }
    lines = ["event_time,event_type,product_id,price,user_id,user_session"] + good + list(bad)
    recs = landed.check_records(landed.split_records(lines_df(spark, {"events/b0/data_2022_oct.csv": lines})),
                                landed.EVENT_FIELDS)
    got = {r.line_no: r for r in recs.collect()}
    for i in range(len(good)):
        assert got[i + 2].reason is None
    times = {got[i].event_time for i in (2, 3, 4)}
    assert len(times) == 1
    assert [str(got[i].price) for i in (2, 3, 4)] == ["1.01", "-1.01", "999999.99"]
    assert {got[i].user_session for i in (2, 3, 4)} == {s}
    assert got[5].event_type is None and got[5].product_id is None
    for j, (line, reason) in enumerate(bad.items()):
        assert got[len(good) + 2 + j].reason == reason, line


def test_discovery_rules(spark):
    files = {p: ["h"] for p in ["events/b0/data_2022_oct.csv", "events/b0/DATA_2023_FEB_extra.csv",
                                "events/b0/data_2022_nov.csv.bak", "events/b0/.~lock.data_2022_oct.csv#",
                                "events/b0/readme.CSV", "events/b0/notes.txt", "items/b0/item.csv"]}
    got = {r.path.split("/")[-1]: (r.table_name, r.valid)
           for r in landed.discover_event_files(lines_df(spark, files)).collect()}
    assert got == {
        "data_2022_oct.csv": ("data_2022_oct", True),
        "DATA_2023_FEB_extra.csv": ("data_2023_feb_extra", True),
        "data_2022_nov.csv.bak": ("data_2022_nov.bak", False),
        ".~lock.data_2022_oct.csv#": (".~lock.data_2022_oct#", False),
    }


def test_a_line_break_at_the_end_is_part_of_a_name(spark):
    session = "0f0e0d0c-0000-4000-8000-000000000001"
    row = spark.range(1).select(
        session_text_form(F.lit(session)).alias("a"), session_text_form(F.lit(session + "\n")).alias("b"),
        month_start_of_table(F.lit("data_2022_nov")).isNull().alias("c"), month_start_of_table(F.lit("data_2022_nov\n")).isNull().alias("d")).first()
    assert tuple(row) == ("canonical", "other", False, True)
