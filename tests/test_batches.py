"""Landing batches one by one against whole builds over the batches so far."""

from shoplake.plans import batches
from shoplake.schemas import EVENT_KEY, ITEM_ATTRS

KEY = ["event_time", *EVENT_KEY]


def test_reports_match_a_comparison_of_whole_builds(spark, data_root, versions, tmp_path):
    root, folder = f"{tmp_path}/warehouse", f"{data_root}/sf0.01"
    batches.refresh_customers_by_batch(spark, folder, root=root, max_batches=2)
    found = {r.batch: r for r in batches.refresh_customers_by_batch(spark, folder, root=root).collect()}
    assert list(sorted(found)) == list(versions)
    before = []
    for batch, now in versions.items():
        told = {tuple(r[c] for c in KEY): tuple(r[c] for c in ITEM_ATTRS) for r in now}
        old = {tuple(r[c] for c in KEY): tuple(r[c] for c in ITEM_ATTRS) for r in before if r["event_time"]}
        products = {r["product_id"]: tuple(r[c] for c in ITEM_ATTRS) for r in now}
        again = sum(k in told and told[k] != attrs for k, attrs in old.items())
        again += sum(products[r["product_id"]] != tuple(r[c] for c in ITEM_ATTRS) for r in before if not r["event_time"])
        report = found[batch]
        assert (report.removed_events, report.reenriched_events, report.customers_rows) == (sum(k not in told for k in old), again, len(now)), batch
        before = now
    assert sum(r.removed_events for r in found.values()) and sum(r.reenriched_events for r in found.values())
    assert sum(r.rejected_files for r in found.values()) > 0
    stored = spark.read.parquet(f"{root}/customers")
    columns = [*KEY, *ITEM_ATTRS]
    assert sorted(str(tuple(r)) for r in stored.select(*columns).collect()) == sorted(str(tuple(r[c] for c in columns)) for r in versions["b0004"])
