"""Session ids travel in a short form and come back as they were."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions.uuid import packed_text, unpacked_text
from shoplake.operators import enrich
from shoplake.plans import build
from shoplake.schemas import CATALOG_ROW, EVENT, ITEM
from tests.test_plans import plan

# Made-up session ids: canonical ones, other spellings, and texts as long as a packed id.
SESSIONS = [None, "", " ", "0f0e0d0c-0000-4000-8000-00000000000a", "0F0E0D0C-0000-4000-8000-00000000000A", "{0f0e0d0c-0000-4000-8000-00000000000a}",
            "0f0e0d0c00004000800000000000000a", "0f0e0d0c-0000-4000-8000-00000000000a\n", "0123456789abcdef", "\x00" * 16, "\x00" * 17, "é漢", "a,b"]


def test_any_text_comes_back(spark):
    packed = spark.createDataFrame([(s,) for s in SESSIONS], "s string").select("s", packed_text(F.col("s")).alias("p"))
    found = packed.select("s", unpacked_text(F.col("p")).alias("t"), F.length("p").alias("size")).collect()
    assert [r.t for r in found] == SESSIONS
    assert [r.s for r in found if r["size"] == 16] == [SESSIONS[3]]
    assert packed.select("p").distinct().count() == len(SESSIONS)


def test_events_are_joined_with_short_sessions(spark):
    events, items = spark.createDataFrame([], EVENT), spark.createDataFrame([], ITEM)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = plan(enrich.enrich_events(events, items))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" in found and "unhex" in found[found.index("Exchange"):] and "hex(" in found[:found.index("Exchange")]


def test_kept_events_are_enriched_with_short_sessions(spark):
    """Session ids are shortened before the first shuffle of events and written out after the last."""
    events, items = spark.createDataFrame([], EVENT), spark.createDataFrame([], CATALOG_ROW)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = plan(build.fused_kept(events, items))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above_window, below_window = found.split("Window", 1)
    assert "Exchange" in above_window and "unhex" not in above_window
    assert "unhex" in below_window[below_window.index("Exchange"):] and "hex(" in above_window[:above_window.index("Exchange")]


def test_kept_events_get_their_sessions_back(spark):
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(milliseconds=600 * i), "view", 1, None, 7, s) for s in SESSIONS for i in range(2)]
    catalog = spark.createDataFrame([(1, 1, 5, "a.b", "x")], CATALOG_ROW)
    found = build.fused_kept(spark.createDataFrame(rows, EVENT), catalog).collect()
    assert sorted(map(repr, (tuple(r)[5:] for r in found))) == sorted(repr((s, 5, "a.b", "x")) for s in SESSIONS)
