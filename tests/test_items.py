"""Catalogue rows: best row per product, neighbours and row numbering."""

import random

from shoplake.operators import enrich, items, rows
from shoplake.schemas import CATALOG_ROW, EVENT

# (load_seq, product, category_id, code, brand, kept)
ITEMS = [
    (1, 1, 10, None, None, False),
    (2, 1, 9007199254740993, "a.b", "acme", True),
    (3, 1, 12, "a.c", "zed", False),
    (4, 2, 20, None, None, True),
    (5, 2, None, None, "bolt", False),
    (6, 3, None, None, None, True),
    (7, 3, None, None, None, False),
    (8, 4, 40, None, None, False),
    (9, 4, 41, None, "", True),
    (10, 5, None, "x.y", None, False),
    (11, 5, 50, None, "core", True),
    (12, 0, None, None, None, True),
    (13, None, 60, "n.n", "nokey", False),
]


def catalog(spark):
    return spark.createDataFrame([r[:5] for r in ITEMS], CATALOG_ROW)


def test_best_row_is_whole_and_earliest(spark):
    best = {r.product_id: r for r in items.best_item_per_product(catalog(spark)).collect()}
    expected = {r[1]: r for r in ITEMS if r[5]}
    assert set(best) == set(expected)
    for pid, r in expected.items():
        b = best[pid]
        assert (b.load_seq, b.category_id, b.category_code, b.brand) == (r[0], r[2], r[3], r[4])


def test_fusion_keeps_one_row_per_event(spark):
    ev = [(None, "view", p, None, 1, None) for p in [1] * 7 + [2, 3, 4, 5, 0, 99, None]]
    events = spark.createDataFrame(ev, EVENT)
    fused = enrich.fuse_customers(events, catalog(spark))
    got = fused.collect()
    assert len(got) == 14
    by = {r.product_id: (r.category_id, r.category_code, r.brand) for r in got}
    assert by[1] == (9007199254740993, "a.b", "acme")
    assert by[4] == (41, None, "")
    assert by[99] == (None, None, None) and by[None] == (None, None, None)
    again = enrich.fuse_customers(fused, catalog(spark))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got), key=str)


def test_empty_inputs(spark):
    empty_events = spark.createDataFrame([], EVENT)
    assert enrich.fuse_customers(empty_events, catalog(spark)).columns[-3:] == ["category_id", "category_code", "brand"]
    assert enrich.fuse_customers(empty_events, catalog(spark)).count() == 0
    ev = spark.createDataFrame([(None, "view", 1, None, 1, None)], EVENT)
    out = enrich.fuse_customers(ev, spark.createDataFrame([], CATALOG_ROW)).collect()
    assert len(out) == 1 and out[0].brand is None


def test_next_in_order_brute_force(spark):
    rnd = random.Random(4)
    data = [(i * 3 + rnd.randrange(3), rnd.choice([1, 2, 3, None])) for i in range(200)]
    df = spark.createDataFrame(data, "load_seq long, product_id int")
    got = {r.load_seq: r.next_load_seq for r in items.next_in_order(df, rows_per_block=16).collect()}
    for seq, pid in data:
        later = [s for s, p in data if p == pid and s > seq]
        assert got[seq] == (min(later) if later else None)


def test_number_rows_without_gaps(spark):
    rnd = random.Random(8)
    seqs = rnd.sample(range(10_000), 300)
    df = spark.createDataFrame([(s,) for s in seqs], "load_seq long")
    got = {r.load_seq: r.row_id for r in rows.number_by_position(df, "load_seq", rows_per_block=37).collect()}
    assert [got[s] for s in sorted(seqs)] == list(range(1, 301))
    sliced = rows.slice_by_id_range(rows.number_by_position(df, "load_seq"), 1, 100)
    assert sliced.count() == 100
    assert rows.max_row_id(rows.number_by_position(df, "load_seq")).first()[0] == 300
