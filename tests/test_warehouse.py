"""Warehouse tables: positional append with padding, and a replace that keeps the old table."""

import pytest
from pyspark.sql import functions as F

from shoplake.schemas import EVENT, FUSED
from shoplake.sources.warehouse import Warehouse


def test_append_pads_and_reruns_append_again(spark):
    wh = Warehouse.for_run(spark, "test_append")
    wh.create("customers", FUSED)
    ev = spark.createDataFrame([(None, "view", 1, None, 1, None)], EVENT)
    wh.append("customers", ev)
    wh.append("customers", ev)
    got = wh.read("customers").collect()
    assert len(got) == 2 and got[0].brand is None and wh.read("customers").columns == FUSED.fieldNames()


def test_replace_keeps_old_table_on_failure(spark):
    wh = Warehouse.for_run(spark, "test_replace")
    wh.append("t", spark.createDataFrame([(1,)], "x int"))
    broken = wh.read("t").select(F.raise_error(F.lit("boom")).cast("int").alias("x"))
    with pytest.raises(Exception):
        wh.replace("t", broken)
    assert [r.x for r in wh.read("t").collect()] == [1]
    wh.replace("t", wh.read("t").select((F.col("x") + 1).alias("x")))
    assert [r.x for r in wh.read("t").collect()] == [2]


def test_readers_find_a_table_at_every_step_of_a_replace(spark, tmp_path, monkeypatch):
    wh, other, found = Warehouse(spark, str(tmp_path)), Warehouse(spark, str(tmp_path)), []
    rows = lambda: [r.x for r in other.read("t").collect()]
    move = Warehouse._rename

    def watched(self, *names):
        found.append(rows())
        move(self, *names)
        found.append(rows())

    wh.write_new("t", spark.createDataFrame([(0,)], "x int"))
    monkeypatch.setattr(Warehouse, "_rename", watched)
    for _ in range(3):
        begun = other.read("t")
        wh.replace("t", wh.read("t").select((F.col("x") + 1).alias("x")))
        assert [r.x for r in begun.collect()] == [rows()[0] - 1]  # a reader that began before
    assert found == [[0], [1], [1], [2], [2], [3]]
    assert wh.tables() == ["t"] and not (tmp_path / "t").exists() and len(list((tmp_path / "_versions/t").iterdir())) == 2


def test_only_what_the_same_run_wrote_is_deleted(spark, tmp_path):
    rows = lambda x: spark.createDataFrame([(x, "a")], "x int, day string")
    earlier = Warehouse(spark, str(tmp_path))
    earlier.write_new("t", rows(0))
    earlier.replace_partitions("days", rows(0), "day", ["a"])
    later = Warehouse.for_run(spark, "any", str(tmp_path))
    for x in (1, 2, 3):
        later.replace("t", rows(x))
        later.replace_partitions("days", rows(x), "day", ["a"])
    later.replace_partitions("days", rows(4).where("false"), "day", ["a"])
    kept = lambda pattern: sorted(r.x for f in tmp_path.glob(pattern) for r in spark.read.parquet(str(f)).collect())
    assert kept("t") == [0] and kept("_versions/t/*") == [2, 3]
    assert kept("_old_partitions_days_*/day=a") == [0] and not list(tmp_path.glob("days/day=*"))
    Warehouse.for_run(spark, "any", str(tmp_path))
    assert not list(tmp_path.glob("days/day=*"))  # what was removed on purpose is not moved back
