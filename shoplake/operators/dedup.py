"""Backend repeats: events of one key at most a tolerance after the previous one.

Rule: order the rows of each key by time; a row is a repeat when its time is not
NULL and the row just before it (repeat or not) lies at most `tolerance` earlier.
Rows with a NULL time are never repeats and do not affect other rows.

Scale: a plain window over the key would send every row of a hot key (a crawler
account, a NULL session) to one task. Instead rows are windowed per key *and*
time bucket. The bucket is at least as wide as the tolerance, so the only
predecessor that can matter for a bucket's first row lies in the last
`tolerance` of the previous bucket; those few rows are copied into the next
bucket as look-back rows. One shuffle, bounded groups, no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.uuid import canonical_uuid_or_text
from shoplake.schemas import EVENT_COLUMNS, EVENT_KEY

TOLERANCE_US = 1_000_000
# Width of the time buckets that split a key's rows across tasks.
BUCKET_US = 300_000_000
DAY_US = 86_400_000_000
# Number of groups rows with a NULL time are spread over.
NULL_TIME_SPREAD = 4096


def canonical_sessions(df: DataFrame, col: str = "user_session") -> DataFrame:
    """Write session ids in canonical UUID form (non-UUID text is kept as it is)."""
    return df.withColumn(col, canonical_uuid_or_text(F.col(col)))


def _tie_order(df: DataFrame, keys: list[str], time: str, ties: list[str] | None) -> list[Column]:
    if ties is None:
        ties = [c for c in df.columns if c not in keys and c != time and not c.startswith("_")]
    return [F.col(c).asc_nulls_last() for c in ties]


def _bucketed(df: DataFrame, time: str, bucket_us: int) -> DataFrame:
    return (
        df.withColumn("_us", F.unix_micros(F.col(time)))
        .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us)))
    )


def _with_lookback(timed: DataFrame, tolerance_us: int, bucket_us: int) -> DataFrame:
    """Add copies of each bucket's last `tolerance` rows to the next bucket, flagged _ghost; one pass over the input."""
    own = timed.withColumnRenamed("_b", "_own_b")
    b = F.col("_own_b")
    edge = F.col("_us") >= (b + 1) * F.lit(bucket_us) - F.lit(tolerance_us)
    placed = own.select("*", F.posexplode(F.when(edge, F.array(b, b + 1)).otherwise(F.array(b))).alias("_copy", "_b"))
    return placed.withColumn("_ghost", F.col("_copy") == 1).drop("_copy", "_own_b")


def flag_repeat_events(df: DataFrame, keys: list[str] = EVENT_KEY, time: str = "event_time",
                       tolerance_us: int = TOLERANCE_US, ties: list[str] | None = None,
                       bucket_us: int = BUCKET_US, by_time: bool = False, by_day_of: str | None = None) -> DataFrame:
    """Add `is_repeat` to every row (False for NULL times).

    Rows tied at one key and instant are ordered by `ties` (default: the other
    columns, ascending, NULLs last), so the first of them is the one kept.
    The input is read once: each row is placed in its time bucket, and rows in
    the last `tolerance` of a bucket also as a look-back copy in the next one.
    With `by_time` the result is spread over tasks by time, for tables kept by day.
    With `by_day_of`, one of the keys, the rows that share it on a UTC day lie in one
    task, and their `day` is added: grouping by both takes no further shuffle.
    """
    if bucket_us < tolerance_us:
        raise ValueError("bucket width must be at least the tolerance")
    if by_day_of and DAY_US % bucket_us:
        raise ValueError("a day must be a whole number of buckets")
    order = _tie_order(df, keys, time, ties)
    us = F.unix_micros(F.col(time))
    b = F.floor(us / F.lit(bucket_us))
    edge = us >= (b + 1) * F.lit(bucket_us) - F.lit(tolerance_us)
    # NULL times are never repeats and never precede a timed row, so which group
    # they land in does not matter: spread them by a hash of the row, the same on
    # every attempt of a task, so a hot key cannot pile them up.
    spread = -1 - F.pmod(F.xxhash64(*df.columns), F.lit(NULL_TIME_SPREAD))
    buckets = F.when(us.isNull(), F.array(spread)).when(edge, F.array(b, b + 1)).otherwise(F.array(b))
    placed = df.select("*", F.explode(buckets).alias("_b"))
    day = ["day"] if by_day_of else []
    if by_day_of:
        # The day of the bucket, so that look-back copies lie with the rows they are copied for.
        of_bucket = F.date_from_unix_date(F.floor(F.col("_b") / F.lit(DAY_US // bucket_us)).cast("int"))
        placed = placed.withColumn("day", F.when(us.isNotNull(), of_bucket)).repartition(by_day_of, "day")
    elif by_time:
        placed = placed.repartitionByRange("_b", *keys)
    else:  # by two keys only, rows of one visit stay together: they compress far better on their way
        placed = placed.repartition(*keys[:2], "_b")
    placed = placed.withColumn("_us", us)
    w = Window.partitionBy(*keys, "_b", *day).orderBy(F.col("_us"), *order)
    prev = F.lag("_us").over(w)
    return (
        placed.withColumn("is_repeat", F.coalesce((F.col("_us") - prev) <= F.lit(tolerance_us), F.lit(False)))
        .where(F.col("_us").isNull() | (F.floor(F.col("_us") / F.lit(bucket_us)) == F.col("_b")))
        .select(*df.columns, *day, "is_repeat")
    )


def remove_repeat_events(df: DataFrame, keys: list[str] = EVENT_KEY, time: str = "event_time",
                         tolerance_us: int = TOLERANCE_US, ties: list[str] | None = None,
                         bucket_us: int = BUCKET_US, by_time: bool = False, by_day_of: str | None = None) -> DataFrame:
    """Keep the first event of each burst; the result is idempotent."""
    flagged = flag_repeat_events(df, keys, time, tolerance_us, ties, bucket_us, by_time, by_day_of)
    return flagged.where(~F.col("is_repeat")).drop("is_repeat")


def kept_events(customers: DataFrame) -> DataFrame:
    """The six event columns of `customers` after repeat removal.

    Session ids are expected in canonical form already (the union and the
    loaders write them so). Ties at one key and instant keep the lowest price
    (NULL last).
    """
    return remove_repeat_events(customers.select(*EVENT_COLUMNS), ties=["price"])


def late_repeats(df: DataFrame, merge: str, keys: list[str] = EVENT_KEY, time: str = "event_time", price: str = "price",
                 tolerance_us: int = TOLERANCE_US, bucket_us: int = BUCKET_US) -> DataFrame:
    """Events that one merge stored and a later one removed: removed_by (that merge), time, keys, price.

    Rows enter in merges, one for each value of `merge`, in ascending order, and
    repeats are removed after each. An event goes with the first merge that
    brings a row of its key at most the tolerance before it, so all merges are
    judged at once. If that merge is not later than the event's own, the event
    was never stored. The price is the lowest of the event's first merge.
    """
    first = F.min(F.struct(merge, F.col(price).isNull().alias("_none"), price)).alias("_first")
    # Few rows share an instant, so they are shuffled as they are, once for both steps.
    placed = _with_lookback(_bucketed(df.where(F.col(time).isNotNull()), time, bucket_us), tolerance_us, bucket_us).repartition(*keys[:2], "_b")
    instants = placed.groupBy(*keys, time, "_us", "_b", "_ghost").agg(first)
    just_before = Window.partitionBy(*keys, "_b").orderBy("_us").rangeBetween(-tolerance_us, -1)
    found = instants.withColumn("removed_by", F.min(f"_first.{merge}").over(just_before))
    return found.where(~F.col("_ghost") & (F.col("removed_by") > F.col(f"_first.{merge}"))).select(
        "removed_by", time, *keys, F.col(f"_first.{price}").alias(price))


def changes_by_merge(df: DataFrame, merge: str, keys: list[str] = EVENT_KEY, time: str = "event_time", price: str = "price",
                     tolerance_us: int = TOLERANCE_US, bucket_us: int = BUCKET_US) -> DataFrame:
    """What each merge changes in the kept events: merge, time, events (1, 0 or -1) and amount.

    Rows enter in merges, in ascending order, and repeats are removed after each.
    An event enters with its first row, its price falls when a later merge brings
    a lower one at the same instant, and it leaves with the first merge that
    brings a row of its key at most the tolerance before it. Missing prices count
    as 0. All merges are judged at once; rows without a time are left out.
    """
    landed = _bucketed(df.where(F.col(time).isNotNull()), time, bucket_us).groupBy(*keys, time, "_us", "_b", merge).agg(F.min(price).alias("_price"))
    just_before = Window.partitionBy(*keys, "_b").orderBy("_us").rangeBetween(-tolerance_us, -1)
    judged = _with_lookback(landed, tolerance_us, bucket_us).withColumn("_end", F.min(merge).over(just_before)).where(~F.col("_ghost"))
    event = Window.partitionBy(*keys, "_b", "_us").orderBy(merge)
    lowest = lambda last: F.coalesce(F.min("_price").over(event.rowsBetween(Window.unboundedPreceding, last)), F.lit(0))
    stored = judged.where(F.col("_end").isNull() | (F.col(merge) < F.col("_end"))).select(
        merge, time, "_end", lowest(0).alias("_now"), lowest(-1).alias("_before"),
        F.lag(merge).over(event).isNull().alias("_enters"), F.lead(merge).over(event).isNull().alias("_last"))
    change = lambda at, events, amount: F.struct(F.col(at).alias(merge), events.alias("events"), amount.alias("amount"))
    enters = change(merge, F.col("_enters").cast("int"), F.col("_now") - F.col("_before"))
    leaves = change("_end", F.lit(-1), F.lit(0) - F.col("_now"))
    both = F.when(F.col("_last") & F.col("_end").isNotNull(), F.array(enters, leaves)).otherwise(F.array(enters))
    return stored.select(time, F.explode(both).alias("_change")).select(f"_change.{merge}", time, "_change.events", "_change.amount")


def stored_with_and_without(df: DataFrame, rest: Column, keys: list[str] = EVENT_KEY, time: str = "event_time",
                            tolerance_us: int = TOLERANCE_US, bucket_us: int = BUCKET_US) -> DataFrame:
    """For each key and instant: whether repeat removal stores an event there (`stored`), and whether it would
    if only the rows that meet `rest` existed (`stored_without`). Rows without a time are left out."""
    timed = _bucketed(df.where(F.col(time).isNotNull()), time, bucket_us)
    instants = timed.groupBy(*keys, time, "_us", "_b").agg(F.max(rest).alias("_rest"))
    just_before = Window.partitionBy(*keys, "_b").orderBy("_us").rangeBetween(-tolerance_us, -1)
    free = lambda rows: F.count(rows).over(just_before) == 0
    judged = _with_lookback(instants, tolerance_us, bucket_us).select(
        time, *keys, "_ghost", free(F.col("_us")).alias("stored"), (F.col("_rest") & free(F.when(F.col("_rest"), 1))).alias("stored_without"))
    return judged.where(~F.col("_ghost")).drop("_ghost")


def with_kept_time(df: DataFrame, keys: list[str] = EVENT_KEY, time: str = "event_time", name: str = "kept_time",
                   tolerance_us: int = TOLERANCE_US, bucket_us: int = BUCKET_US) -> DataFrame:
    """Add the time of the kept event that stands for each row: its key's latest one at or before the row.

    NULL where the row has no time. Bursts may be longer than a time bucket, so
    the last kept time of the buckets before is carried into each as a small row.
    """
    us = F.unix_micros(F.col(time))
    spread = -1 - F.pmod(F.xxhash64(*df.columns), F.lit(NULL_TIME_SPREAD))
    timed = df.withColumn("_us", us).withColumn("_b", F.coalesce(F.floor(us / F.lit(bucket_us)), spread))
    of_bucket = Window.partitionBy(*keys, "_b").orderBy("_us")
    alone = F.count("_us").over(of_bucket.rangeBetween(-tolerance_us, -1)) == 0
    judged = _with_lookback(timed, tolerance_us, bucket_us).withColumn("_kept", F.when(alone, F.col("_us"))).where(~F.col("_ghost"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ends = judged.groupBy(*keys, "_b").agg(F.max("_kept").alias("_kept"))
    carried = ends.select(*keys, "_b", F.max("_kept").over(earlier).alias("_kept")).where("_kept IS NOT NULL")
    both = judged.unionByName(carried.select("*", F.col("_kept").alias("_us"), F.lit(True).alias("_ghost")), allowMissingColumns=True)
    latest = F.max("_kept").over(of_bucket.rangeBetween(Window.unboundedPreceding, 0))
    found = both.withColumn(name, F.when(F.col("_us").isNotNull(), F.timestamp_micros(latest)))
    return found.where(~F.col("_ghost")).select(*df.columns, name)


def previous_event_time(df: DataFrame, keys: list[str] = EVENT_KEY, time: str = "event_time",
                        ties: list[str] | None = None, bucket_us: int = BUCKET_US) -> DataFrame:
    """Add `prev_time`, the time of the preceding row of the same key (NULL times last).

    Each key's rows are split into time buckets. A small per-bucket summary (its
    latest time) is windowed per key to find each bucket's predecessor value,
    which is carried into the bucket as a look-back row. NULL-time rows come after
    all others, spread over many buckets, and each gets the key's latest time.
    """
    order = _tie_order(df, keys, time, ties)
    rows = (
        df.withColumn("_us", F.unix_micros(F.col(time)))
        .withColumn("_b", F.when(F.col("_us").isNotNull(), F.floor(F.col("_us") / F.lit(bucket_us)))
                    .otherwise(F.lit(9223372036854775807) - F.pmod(F.xxhash64(*df.columns), F.lit(NULL_TIME_SPREAD))))
    )
    summary = rows.groupBy(*keys, "_b").agg(F.max("_us").alias("_mx"))
    kw = Window.partitionBy(*keys).orderBy("_b")
    carried = (
        summary.withColumn("_carry", F.max("_mx").over(kw.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.col("_carry").isNotNull())
        .select(*keys, "_b", F.col("_carry").alias("_us"), F.lit(True).alias("_ghost"))
    )
    w = Window.partitionBy(*keys, "_b").orderBy(F.col("_ghost").desc(), F.col("_us").asc_nulls_last(), *order)
    both = rows.withColumn("_ghost", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    return (
        both.withColumn("_prev", F.when(F.col("_us").isNull(), F.max("_us").over(w)).otherwise(F.lag("_us").over(w)))
        .where(~F.col("_ghost"))
        .withColumn("prev_time", F.timestamp_micros(F.col("_prev")))
        .select(*df.columns, "prev_time")
    )


def repeat_burst_sizes(df: DataFrame, keys: list[str] = EVENT_KEY, time: str = "event_time",
                       tolerance_us: int = TOLERANCE_US, ties: list[str] | None = None,
                       bucket_us: int = BUCKET_US) -> DataFrame:
    """Histogram of burst sizes: burst_rows (kept row plus its repeats) and bursts.

    Within a time bucket, bursts are numbered by a running count of kept rows.
    Repeats before a bucket's first kept row continue the last burst of an
    earlier bucket; that owner is found on the small per-bucket summary.
    """
    order = _tie_order(df, keys, time, ties)
    timed = _bucketed(df.where(F.col(time).isNotNull()), time, bucket_us)
    w = Window.partitionBy(*keys, "_b").orderBy(F.col("_us"), *order)
    prev = F.lag("_us").over(w)
    marked = (
        _with_lookback(timed, tolerance_us, bucket_us)
        .withColumn("_rep", F.coalesce((F.col("_us") - prev) <= F.lit(tolerance_us), F.lit(False)))
        .where(~F.col("_ghost"))
    )
    # A range frame over time: rows at one instant share their count, so they
    # always fall in the same burst whatever order ties are sorted in.
    w2 = Window.partitionBy(*keys, "_b").orderBy(F.col("_us")).rangeBetween(Window.unboundedPreceding, 0)
    numbered = marked.withColumn("_k", F.sum(F.when(~F.col("_rep"), 1).otherwise(0)).over(w2))
    pieces = numbered.groupBy(*keys, "_b", "_k").agg(F.count(F.lit(1)).alias("_n"))
    per_bucket = pieces.groupBy(*keys, "_b").agg(
        F.max("_k").alias("_kmax"), F.sum(F.when(F.col("_k") == 0, F.col("_n")).otherwise(0)).alias("_lead"))
    kw = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    owners = per_bucket.withColumn(
        "_owner", F.last(F.when(F.col("_kmax") > 0, F.struct(F.col("_b").alias("b"), F.col("_kmax").alias("k"))),
                         ignorenulls=True).over(kw))
    carried = owners.where(F.col("_lead") > 0).select(
        *keys, F.col("_owner.b").alias("_b"), F.col("_owner.k").alias("_k"), F.col("_lead").alias("_n"))
    own = pieces.where(F.col("_k") > 0)
    sizes = own.unionByName(carried).groupBy(*keys, "_b", "_k").agg(F.sum("_n").alias("burst_rows"))
    singles = df.where(F.col(time).isNull()).select(F.lit(1).cast("long").alias("burst_rows"))
    return (
        sizes.select(F.col("burst_rows").cast("long")).unionByName(singles)
        .groupBy("burst_rows").agg(F.count(F.lit(1)).alias("bursts"))
    )
