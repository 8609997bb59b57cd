"""The approximate summaries stay within their stated rank tolerances of the exact ones."""

import bisect

from conftest import data_dir
from pyspark.sql import functions as F

from estatespark.plans import inputs, tables


def test_label_distribution_approx_rank_tolerance(spark):
    root = data_dir("sf0.01")
    labels = sorted(r[0] for r in inputs.sales(spark, root).where(F.col("logerror").isNotNull())
                    .select("logerror").collect())
    n = len(labels)
    approx = {r["percent"]: r["value"] for r in tables.label_distribution_approx(spark, root).collect()}
    assert approx[0] == labels[0] and approx[100] == labels[-1]
    values = [approx[p] for p in range(101)]
    assert values == sorted(values)
    for p in range(101):
        v = approx[p]
        lo, hi = bisect.bisect_left(labels, v), bisect.bisect_right(labels, v) - 1
        assert lo <= hi, "value must be one of the labels"
        target = (n - 1) * p / 100
        distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert distance <= 0.001 * n + 1


def test_neighbourhood_stats_approx_rank_tolerance(spark):
    root = data_dir("sf0.01")
    exact = {(r[0], r[1]): r for r in tables.neighbourhood_stats(spark, root).collect()}
    approx = {(r[0], r[1]): r for r in tables.neighbourhood_stats_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    snaps = inputs.snapshots(spark, root).where(F.col("regionidneighborhood").isNotNull())
    groups = {}
    for r in snaps.select("snapshot_year", "regionidneighborhood", "yearbuilt", "latitude", "longitude").collect():
        groups.setdefault((r[0], r[1]), []).append(r)
    for key, row in approx.items():
        assert row["parcels"] == exact[key]["parcels"]
        assert row["mean_area"] == exact[key]["mean_area"] or abs(row["mean_area"] - exact[key]["mean_area"]) < 1e-9
        for col, stat in (("yearbuilt", "med_year"), ("latitude", "med_lat"), ("longitude", "med_long")):
            vals = sorted(r[col] for r in groups[key] if r[col] is not None)
            if not vals:
                assert row[stat] is None
                continue
            n = len(vals)
            lo, hi = bisect.bisect_left(vals, row[stat]), bisect.bisect_right(vals, row[stat]) - 1
            target = (n - 1) / 2
            distance = 0 if lo <= target <= hi or lo > hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n + 1
