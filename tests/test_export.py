"""Exported CSV files give back every value exactly."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

from shoplake.plans import build, export
from shoplake.schemas import FUSED
from shoplake.sources import landed

# Made-up texts that CSV writers and readers like to change.
TEXTS = [None, "", " ", " a ", "\t", '"', '""', 'a"b', "a,b", ",", "\\", '\\"', "a\\", "x\ny", "x\ry", "x\r\ny", "\n", "\r", "é漢", "NULL", "\x01", "#c", "'"]


def test_values_come_back_exactly(spark, tmp_path):
    times = [None, dt.datetime(2022, 10, 31, 23, 59, 59, 999999), dt.datetime(2022, 11, 1), dt.datetime(2023, 2, 3, 4, 5, 6, 70)]
    prices = [None, Decimal("0.00"), Decimal("-1.05"), Decimal("999999.99")]
    rows = [(times[i % 4], a, i - 3, prices[i % 3], 2**53 + i, b, None if i % 2 else -i, b, a) for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    rows += [(None,) * 9, (None,) * 9]
    export.write_monthly_csv(spark.createDataFrame(rows, FUSED), f"{tmp_path}/out")
    found = export.read_monthly_csv(spark, f"{tmp_path}/out").collect()
    assert Counter(tuple(r)[1:] for r in found) == Counter(rows)
    assert all(r.month == (r.event_time.strftime("%Y-%m") if r.event_time else None) for r in found)
    files = list((tmp_path / "out").glob("month=*/*.csv"))
    header = b"event_time,event_type,product_id,price,user_id,user_session,category_id,category_code,brand\n"
    assert files and all(f.read_bytes().startswith(header) for f in files)


def test_no_rows(spark, tmp_path):
    export.write_monthly_csv(spark.createDataFrame([], FUSED), f"{tmp_path}/out")
    assert export.read_monthly_csv(spark, f"{tmp_path}/out").collect() == []


def test_export_holds_the_enriched_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = export.export_customers_to_csv(spark, folder).drop("month").collect()
    assert Counter(found) == Counter(build.fused_events(spark, folder).collect())


def test_only_records_with_line_breaks_are_shuffled(spark, tmp_path, monkeypatch):
    rows = [(None, "view", i, None, i, "a\nb" if i == 3 else "a", None, None, None) for i in range(9)]  # made-up events
    export.write_monthly_csv(spark.createDataFrame(rows, FUSED), f"{tmp_path}/out")
    copied, cut = [], landed.cut_lineage
    monkeypatch.setattr(landed, "cut_lineage", lambda df, tag: copied.extend(df.columns) or cut(df, tag))
    found = export.read_monthly_csv(spark, f"{tmp_path}/out")
    assert not {"line", "text"} & set(copied)
    keys = set(re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", found._jdf.queryExecution().executedPlan().toString())))
    assert keys <= {"path", "path, first, closed"}
    assert Counter(tuple(r)[1:] for r in found.collect()) == Counter(rows)
