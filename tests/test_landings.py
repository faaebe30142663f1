"""What landed batches did, against plain versions: whole builds, and replays of random rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators import dedup
from shoplake.plans import batches, landings, loading
from shoplake.schemas import EVENT_KEY, ITEM_ATTRS

KEY = ["event_time", *EVENT_KEY]
START = dt.datetime(2023, 1, 31, 23, 59, 50)
SECOND = dt.timedelta(seconds=1)
ROWS = "batch string, event_time timestamp, event_type string, product_id int, price decimal(8,2), user_id long, user_session string"


def random_rows(seed: int, n: int = 400) -> list[tuple]:
    """Made-up events: few keys, times that touch, and missing values."""
    rng = random.Random(seed)
    time = lambda: None if rng.random() < 0.05 else START + dt.timedelta(microseconds=500_000 * rng.randrange(60))
    price = lambda: None if rng.random() < 0.2 else Decimal(rng.randrange(300)) / 100
    return [(f"b{rng.randrange(5)}", time(), rng.choice(["purchase", "view"]), rng.choice([1, 2, None]), price(), rng.choice([7, None]), rng.choice(["s", "t"])) for _ in range(n)]


def stored(rows: list[tuple]) -> dict:
    """Key and time of each kept event that has a time, with its lowest price."""
    prices = {}
    for _, time, kind, product, price, user, session in rows:
        if time:
            prices.setdefault((kind, product, user, session), {}).setdefault(time, []).append(price)
    return {(key, t): min((p for p in found if p is not None), default=None) for key, times in prices.items()
            for t, found in times.items() if not any(t - SECOND <= other < t for other in times)}


def test_restated_sales_equal_a_replay_of_the_batches(spark):
    for seed in range(3):
        rows, expected, before = random_rows(seed), [], {}
        for batch in sorted({r[0] for r in rows}):
            now = {}
            for ((kind, *_), time), price in stored([r for r in rows if r[0] <= batch]).items():
                if kind == "purchase":
                    n, total = now.get(time.date().replace(day=1), (0, Decimal(0)))
                    now[time.date().replace(day=1)] = (n + 1, total + (price or 0))
            expected += [(batch, m, *before.get(m, (0, 0)), *now.get(m, (0, 0))) for m in {*before, *now} if before.get(m, (0, 0)) != now.get(m, (0, 0))]
            before = now
        assert sorted(map(tuple, landings.restated_sales(spark.createDataFrame(rows, ROWS)).collect())) == sorted(expected)


def test_each_row_finds_the_kept_event_that_stands_for_it(spark):
    rows = random_rows(5)
    # A burst longer than a time bucket.
    rows += [("b0", START + 0.9 * i * SECOND, "cart", 9, None, 1, "long") for i in range(30)]
    kept = {}
    for key, time in stored(rows):
        kept.setdefault(key, []).append(time)
    found = dedup.with_kept_time(spark.createDataFrame(rows, ROWS), bucket_us=4_000_000).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter(rows)
    for r in found:
        times = kept.get((r.event_type, r.product_id, r.user_id, r.user_session), [])
        assert r.kept_time == (max(t for t in times if t <= r.event_time) if r.event_time else None)


def test_events_stored_with_and_without_a_batch(spark):
    rows = random_rows(8)
    all_rows, rest = stored(rows), stored([r for r in rows if r[0] != "b2"])
    found = dedup.stored_with_and_without(spark.createDataFrame(rows, ROWS), F.col("batch") != "b2", bucket_us=4_000_000).collect()
    at = lambda r: ((r.event_type, r.product_id, r.user_id, r.user_session), r.event_time)
    assert {at(r) for r in found if r.stored} == set(all_rows) and {at(r) for r in found if r.stored_without} == set(rest)
    assert len(found) == len({at(r) for r in found})


def test_catalogue_versions_follow_the_best_record(spark):
    rng = random.Random(3)
    rows = [(f"items/b{b}/{rng.randrange(3)}/item.csv", n, f"b{b}", rng.choice([1, 2, 3, None]), rng.choice([None, 5]), rng.choice([None, "a", "A"]), rng.choice([None, "", "x"]))
            for b in range(6) for n in range(2, 6)]
    records = spark.createDataFrame(rows, "path string, line_no long, batch string, product_id int, category_id long, category_code string, brand string")
    expected = []
    for product in (1, 2, 3):
        starts = []
        for batch in sorted({r[2] for r in rows}):
            so_far = [r for r in rows if r[3] == product and r[2] <= batch]
            told = min(so_far, key=lambda r: (r[4:].count(None), r[0], r[1]))[4:] if so_far else None
            if told and (not starts or starts[-1][1] != told):
                starts.append((batch, told))
        expected += [(product, b, end, *told) for (b, told), end in zip(starts, [b for b, _ in starts[1:]] + [None])]
    order = lambda found: sorted(map(tuple, found), key=lambda r: r[:2])
    assert order(landings.catalogue_versions(records).collect()) == order(expected)


def test_reports_agree_with_whole_builds(spark, data_root, versions):
    folder = f"{data_root}/sf0.01"
    sales = {}
    for r in landings.revenue_changes_by_batch(spark, folder).orderBy("batch").collect():
        assert (r.purchases_before, r.revenue_before) == sales.get(r.month, (0, 0))
        sales[r.month] = (r.purchases, r.revenue)
    bought = [r for r in versions["b0004"] if r["event_type"] == "purchase" and r["event_time"]]
    for month, figures in sales.items():
        prices = [r["price"] or 0 for r in bought if r["event_time"].date().replace(day=1) == month]
        assert figures == (len(prices), sum(prices))
    last = {r.product_id: tuple(r[c] for c in ITEM_ATTRS) for r in landings.catalogue_history(spark, folder).where("valid_to IS NULL").collect()}
    assert all(tuple(r[c] for c in ITEM_ATTRS) == last.get(r["product_id"], (None,) * 3) for r in versions["b0004"])
    traced = landings.trace_customers_to_files(spark, folder).collect()
    assert len({(r.path, r.line_no) for r in traced}) == len(traced)
    assert {r.kept_time for r in traced if r.in_customers} == {r["event_time"] for r in versions["b0004"]}
    assert any(r.item_path for r in traced) and not any(r.kept_time or r.item_path for r in traced if not r.in_customers)


def test_a_withdrawn_batch_leaves_the_build_without_it_and_can_land_again(spark, data_root, versions, tmp_path):
    root, folder, batch = f"{tmp_path}/warehouse", f"{data_root}/sf0.01", "b0003"
    spark.read.parquet(f"{folder}/batch_lines.parquet").where(F.split("path", "/")[1] != batch).write.parquet(f"{tmp_path}/rest/csv_lines.parquet")
    rest = [r.asDict() for r in loading.build_customers(spark, f"{tmp_path}/rest").collect()]
    columns = [*KEY, *ITEM_ATTRS]
    bag = lambda rows: Counter(tuple(r[c] for c in columns) for r in rows)
    now = lambda: bag(spark.read.parquet(f"{root}/customers").collect())

    batches.refresh_customers_by_batch(spark, folder, root=root)
    assert batches.withdraw_landed_batch(spark, folder, "b0009", root=root).isEmpty()
    changes = batches.withdraw_landed_batch(spark, folder, batch, root=root).collect()
    assert now() == bag(rest)

    told = lambda rows: {tuple(r[c] for c in KEY): tuple(r[c] for c in ITEM_ATTRS) for r in rows if r["event_time"]}
    old, new = told(versions["b0004"]), told(rest)
    expected = {("withdrawn", *k, *old[k]) for k in old.keys() - new.keys()} | {("restored", *k, *new[k]) for k in new.keys() - old.keys()}
    expected |= {("reenriched", *k, *new[k]) for k in old.keys() & new.keys() if old[k] != new[k]}
    timed = [(r.change, *(r[c] for c in columns)) for r in changes if r.event_time]
    assert len(timed) == len(expected) and set(timed) == expected
    untimed = lambda rows: sum(r["event_time"] is None for r in rows)
    assert sum(r.change == "withdrawn" for r in changes if not r.event_time) == untimed(versions["b0004"]) - untimed(rest)

    batches.refresh_customers_by_batch(spark, folder, root=root)
    assert now() == bag(versions["b0004"])
