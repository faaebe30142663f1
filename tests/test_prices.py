"""Price histories and merge replays against plain versions, over random rows made up for these tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from shoplake.operators import dedup
from shoplake.plans import prices
from shoplake.schemas import EVENT, EVENT_KEY

UTC = dt.timezone.utc


def random_events(seed, n, step_us):
    """Rows of few keys, close in time, with ties, repeated rows, NULLs and times at the edges of buckets."""
    draw = random.Random(seed)
    start = dt.datetime(2023, 1, 1, 23, 55, tzinfo=UTC)
    rows = []
    for _ in range(n):
        time = start + dt.timedelta(microseconds=step_us * draw.randrange(3 * n)) if draw.random() > 0.05 else None
        price = Decimal(draw.choice(["1.00", "2.00", "3.50", "0.00", "-1.00"])) if draw.random() > 0.1 else None
        rows.append((time, draw.choice(["view", "view", "cart"]), draw.choice([1, 2, None]), price, draw.choice([7, None]), draw.choice(["a", "b", None])))
        if draw.random() < 0.1:
            rows.append(rows[-1])
    return rows


def key_of(row):
    return row[4], row[5], row[1], row[2]


def kept(rows):
    """Rows without repeats; of rows tied at one instant the lowest price stays."""
    found, last = [], {}
    for row in sorted((r for r in rows if r[0]), key=lambda r: (r[0], r[3] is None, r[3] or 0)):
        before, last[key_of(row)] = last.get(key_of(row)), row[0]
        if before is None or row[0] - before > dt.timedelta(seconds=1):
            found.append(row)
    return found + [r for r in rows if not r[0]]


def test_late_repeats_match_a_replay_of_the_merges(spark):
    rows = [(random.Random(i).choice("abcd"), *row) for i, row in enumerate(random_events(1, 1500, 100_000))]
    expected, stored, merged = set(), set(), []
    for table in "abcd":
        merged += [r[1:] for r in rows if r[0] == table]
        now = {(r[0], *key_of(r)) for r in kept(merged) if r[0]}
        expected |= {(table, *event) for event in stored - now}
        stored = now
    table = spark.createDataFrame(rows, f"source_table string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in EVENT.fields)}").repartition(3)
    found = dedup.late_repeats(table, "source_table").collect()
    assert {(r.removed_by, r.event_time.astimezone(UTC), *(r[k] for k in EVENT_KEY)) for r in found} == expected
    assert len(found) == len(expected) > 30
    # The price is one of a row stored before that merge.
    assert all((r.price, r.event_time.astimezone(UTC)) in {(x[4], x[1]) for x in rows if x[0] < r.removed_by} for r in found)


def test_price_changes_match_a_plain_count(spark):
    rows = random_events(2, 1500, 400_000)
    expected = Counter()
    for kind, chosen in (("changes", kept(rows)), ("raw_changes", rows)):
        last = {}
        for time, _, product, price, _, session in sorted((r for r in chosen if None not in (r[0], r[2], r[3], r[5])), key=lambda r: (r[0], r[3])):
            if last.get((session, product), price) != price:
                expected[product, time.date(), kind] += 1
            last[session, product] = price
    found = prices.price_changes(spark.createDataFrame(rows, EVENT).repartition(3)).collect()
    assert {(r.product_id, r.day): (r.changes, r.raw_changes) for r in found} == {
        k[:2]: (expected[*k[:2], "changes"], expected[*k[:2], "raw_changes"]) for k in expected}
    assert sum(r.changes for r in found) <= sum(r.raw_changes for r in found)


def test_price_periods_leave_no_gaps(spark):
    rows = random_events(3, 600, 900_000_000)
    periods = {}
    for r in prices.price_periods(spark.createDataFrame(rows, EVENT)).collect():
        periods.setdefault(r.product_id, []).append(r)
    counts = {}
    for time, _, product, price, *_ in rows:
        if time and product and price and price > 0:
            counts.setdefault((product, time.date()), Counter())[price] += 1
    assert periods.keys() == {p for p, _ in counts}
    for product, found in periods.items():
        found.sort(key=lambda r: r.valid_from)
        assert found[-1].valid_to is None and len(found) > 10
        assert all(a.valid_to + dt.timedelta(days=1) == b.valid_from and a.price != b.price for a, b in zip(found, found[1:]))
        for (p, day), n in counts.items():
            if p == product:
                now = next(r for r in found if r.valid_from <= day and (r.valid_to is None or day <= r.valid_to))
                assert now.price == min(x for x in n if n[x] == max(n.values()))
