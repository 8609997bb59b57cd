"""Shaping per-snapshot, per-target and per-parcel values into the six-month output.

The shaping jobs here run on a simple stand-in value derived from the floor area, so the
routing, pivoting and replication can be checked exactly; the recipes feed model
predictions through the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatespark.columns import KEY, OUTPUT_KEY, SALE_YEAR, SNAPSHOT_YEAR, TARGET_LABELS
from estatespark.operators.aggregates import month_effect
from estatespark.operators.joins import (expand_horizons, join_month_effect, pivot_targets,
                                         replicate_horizons as replicate, route_by_vintage as route)
from estatespark.plans import inputs
from estatespark.session import new_run_dir
from estatespark.sources.sinks import read_output_lines, write_output


def area_value(base: F.Column) -> F.Column:
    """Stand-in value: a base plus the floor area in units of 100,000 square feet."""
    return base + F.coalesce(F.col("calculatedfinishedsquarefeet"), F.lit(0.0)) / F.lit(100000.0)


def route_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    snaps = inputs.snapshots(spark, root)
    per_snapshot = snaps.select(KEY, F.col(SNAPSHOT_YEAR).alias(SALE_YEAR),
                                area_value(F.col(SNAPSHOT_YEAR).cast("double")).alias("s"))
    return route(inputs.roster(spark, root), per_snapshot, "s")


def pivot_horizons(spark: SparkSession, root: str) -> DataFrame:
    """Per target: 2016 + area / 1e5 + the target's month effect, pivoted to six columns."""
    parcels = inputs.roster_attributes(spark, root).select(OUTPUT_KEY, "calculatedfinishedsquarefeet")
    effects = month_effect(inputs.sales(spark, root))
    long = join_month_effect(expand_horizons(parcels), effects, "m")
    long = long.withColumn("p", area_value(F.lit(2016.0)) + F.col("month_effect"))
    return pivot_targets(long, "p").select(OUTPUT_KEY, *TARGET_LABELS)


def replicate_horizons(spark: SparkSession, root: str) -> DataFrame:
    parcels = inputs.roster_attributes(spark, root)
    return replicate(parcels.select(OUTPUT_KEY, area_value(F.lit(2016.0)).alias("p")), "p")


def submission_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the routed output as text with five decimals, then read the lines back."""
    path = write_output(route_by_vintage(spark, root), new_run_dir(spark, "output"))
    return read_output_lines(spark, path)
