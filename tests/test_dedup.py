"""Repeat removal: hand-made bursts, a brute-force check, and properties."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators import dedup
from shoplake.schemas import EVENT, EVENT_COLUMNS

T0 = dt.datetime(2022, 10, 1)
# Session ids below are made up for the test.
A = "aaaaaaaa-0000-4000-8000-000000000001"
B = "bbbbbbbb-0000-4000-8000-000000000002"


def at(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


# (label, seconds, type, product, price, user, session, kept)
CASES = [
    (1, 0, "view", 1, "5.00", 1, A, True),
    (2, 0, "view", 1, "5.00", 1, A, False),
    (3, 1, "view", 1, "6.00", 1, A, False),
    (4, 2, "view", 1, "5.00", 1, A, False),
    (5, 3.000001, "view", 1, "5.00", 1, A, True),
    (6, 0, "cart", 1, "5.00", 1, A, True),
    (7, 0, "view", 2, "5.00", 1, A, True),
    (8, 0, "view", 1, "5.00", 2, A, True),
    (9, 0, "view", 1, "5.00", 1, B, True),
    (10, 0, "view", 3, "5.00", 1, None, True),
    (11, 0.5, "view", 3, "5.00", 1, None, False),
    (12, None, "view", 1, "5.00", 1, A, True),
    (13, None, "view", 1, "5.00", 1, A, True),
    (14, 0, "view", None, "5.00", 1, A, True),
    (15, 0, "view", 99, "9.00", 1, A, False),
    (16, 0, "view", 99, "8.00", 1, A, True),
    (17, 0, "view", 4, "-1.50", 1, A, True),
    (18, 0, "view", 5, None, 1, A, True),
    (19, 0, "view", 0, "5.00", 1, A, True),
]


def cases_df(spark):
    rows = [(at(s), t, p, None if pr is None else Decimal(pr), u, sess) for _, s, t, p, pr, u, sess, _ in CASES]
    return spark.createDataFrame(rows, EVENT)


def key(r):
    return tuple(r[c] for c in EVENT_COLUMNS)


def test_hand_made_bursts(spark):
    kept = dedup.remove_repeat_events(cases_df(spark), ties=["price"]).collect()
    expected = sorted((key(dict(zip(EVENT_COLUMNS, (at(s), t, p, None if pr is None else Decimal(pr), u, sess))))
                       for _, s, t, p, pr, u, sess, k in CASES if k), key=str)
    assert len(kept) == 14
    assert sorted((key(r.asDict()) for r in kept), key=str) == expected


def test_flags_match_removal_and_null_times(spark):
    flagged = dedup.flag_repeat_events(cases_df(spark), ties=["price"])
    assert flagged.where(F.col("event_time").isNull() & F.col("is_repeat")).count() == 0
    assert flagged.where(~F.col("is_repeat")).count() == 14


def brute_force_kept(rows, tol_us=1_000_000):
    """Sort each key's rows by (time, price NULL last) and apply the chain rule."""
    groups = {}
    for r in rows:
        groups.setdefault((r[4], r[5], r[1], r[2]), []).append(r)
    kept = []
    for g in groups.values():
        timed = sorted((r for r in g if r[0] is not None),
                       key=lambda r: (r[0], r[3] is None, r[3] if r[3] is not None else 0))
        kept += [r for r in g if r[0] is None]
        for i, r in enumerate(timed):
            if i == 0 or (r[0] - timed[i - 1][0]) > dt.timedelta(microseconds=tol_us):
                kept.append(r)
    return kept


def random_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        t = None if rnd.random() < 0.03 else T0 + dt.timedelta(microseconds=rnd.choice(
            [0, 1_000_000, 1_000_001, 299_500_000, 300_000_000, 300_400_000, 599_999_999, 600_000_000,
             rnd.randrange(0, 1_200_000_000)]))
        rows.append((t, rnd.choice(["view", "cart", None]), rnd.choice([1, 2, None]),
                     rnd.choice([Decimal("1.00"), Decimal("2.00"), None]), rnd.choice([7, 8, None]),
                     rnd.choice([A, None])))
    return rows


def test_matches_brute_force_across_bucket_edges(spark):
    rows = random_rows(600, 3)
    df = spark.createDataFrame(rows, EVENT)
    expected = sorted((tuple(r) for r in brute_force_kept(rows)), key=str)
    for bucket in (1_000_000, 300_000_000, 3_600_000_000):
        got = dedup.remove_repeat_events(df, ties=["price"], bucket_us=bucket).collect()
        assert sorted((tuple(r) for r in got), key=str) == expected


def test_idempotent_and_partition_independent(spark):
    df = spark.createDataFrame(random_rows(400, 11), EVENT)
    once = dedup.remove_repeat_events(df, ties=["price"])
    twice = dedup.remove_repeat_events(once, ties=["price"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    spread = dedup.remove_repeat_events(df.repartition(7), ties=["price"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, spread.collect()), key=str)


def test_previous_event_time_brute_force(spark):
    rows = random_rows(300, 5)
    df = spark.createDataFrame(rows, EVENT)
    got = dedup.previous_event_time(df, ties=["price"], bucket_us=60_000_000).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r[4], r[5], r[1], r[2]), []).append(r)
    for r in got:
        g = groups[(r.user_id, r.user_session, r.event_type, r.product_id)]
        times = sorted(x[0] for x in g if x[0] is not None)
        if r.event_time is None:
            assert r.prev_time is None or r.prev_time == times[-1]
        else:
            earlier = [t for t in times if t < r.event_time]
            same = times.count(r.event_time)
            allowed = {earlier[-1] if earlier else None}
            if same > 1:
                allowed.add(r.event_time)
            assert r.prev_time in allowed


def test_burst_sizes_sum_to_rows(spark):
    rows = random_rows(500, 9)
    df = spark.createDataFrame(rows, EVENT)
    sizes = dedup.repeat_burst_sizes(df, ties=["price"], bucket_us=60_000_000).collect()
    assert sum(r.burst_rows * r.bursts for r in sizes) == len(rows)
    assert sum(r.bursts for r in sizes) == len(brute_force_kept(rows))


def test_session_spellings_share_a_key(spark):
    spellings = [A, A.upper(), "{" + A + "}", A.replace("-", "")]
    rows = [(T0, "view", 1, Decimal("1.00"), 1, s) for s in spellings]
    kept = dedup.kept_events(dedup.canonical_sessions(spark.createDataFrame(rows, EVENT))).collect()
    assert len(kept) == 1 and kept[0].user_session == A
