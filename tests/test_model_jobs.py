"""Splits and boosted trees at small scale; fits of full length run with ESTATESPARK_SLOW_TESTS=1."""

import os
from dataclasses import replace

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from estatespark.plans import recipes

slow = pytest.mark.skipif(os.environ.get("ESTATESPARK_SLOW_TESTS") != "1", reason="long fit")


@pytest.fixture(scope="module")
def planted(spark):
    """A label that follows two features, with a little noise."""
    return spark.range(3000).select(
        "id", F.rand(1).alias("a.x"), F.rand(2).alias("b"), F.rand(3).alias("noise")).withColumn(
        "y", F.when(F.col("`a.x`") > 0.5, 1.0).otherwise(0.0) + F.col("b") + 0.05 * F.col("noise")).persist()


@slow
def test_recipe_writes_every_parcel(spark):
    wide = recipes.recipe_region_stats(spark, data_dir("sf0.001"))
    assert wide.count() == spark.read.parquet(data_dir("sf0.001") + "/scoring_roster.parquet").count()
