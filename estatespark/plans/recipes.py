"""The region-statistics recipe from raw tables to the six-month output file.

Clean sales and snapshots are written as tables, per-year region features are derived, the
absolute-loss model is fitted, and each parcel's 2016 and 2017 snapshot predictions are routed
to the 2016 and 2017 target months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatespark.columns import LABEL
from estatespark.learn.trees import ABSOLUTE, fit_trees
from estatespark.operators.joins import route_by_vintage
from estatespark.plans import features as feat
from estatespark.plans import inputs, models
from estatespark.session import new_run_dir, stored
from estatespark.sources.ingest import ingest_sales, ingest_snapshots, read_table
from estatespark.sources.sinks import check_output, require_shape, write_output


def recipe_region_stats(spark: SparkSession, root: str) -> DataFrame:
    out_dir = new_run_dir(spark, "region_stats")
    sales, _quarantine = ingest_sales(inputs.raw_sales(spark, root), out_dir)
    snaps = ingest_snapshots(read_table(spark, root, inputs.ATTRIBUTES), out_dir)
    derived = stored(feat.region_snapshot_features(snaps), "region-features")
    rows = feat.region_stats_features(sales, snaps, derived=derived).where(F.col(LABEL).isNotNull())
    names = [c for c in rows.columns if c not in models.REGION_ID_COLUMNS]
    model = fit_trees(rows, names, LABEL, models.REGION_ID_COLUMNS, ABSOLUTE)
    per_snapshot = models.score_snapshots(model, feat.region_stats_scoring_frame(snaps, derived))
    route_by_vintage(inputs.roster(spark, root), per_snapshot, "prediction") \
        .write.mode("errorifexists").parquet(f"{out_dir}/predictions")
    wide = spark.read.parquet(f"{out_dir}/predictions")
    require_shape(check_output(spark, write_output(wide, out_dir), inputs.roster(spark, root)))
    return wide
