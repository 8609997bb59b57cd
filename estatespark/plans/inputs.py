"""The three inputs of every job, read lazily so filters and projections reach the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatespark.operators.joins import join_attributes, join_roster
from estatespark.sources.ingest import clean_sales, clean_snapshots, read_table

TRANSACTIONS = "parcel_transactions"
ATTRIBUTES = "parcel_attributes"
ROSTER = "scoring_roster"


def raw_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRANSACTIONS)


def sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales: typed, de-duplicated, malformed dates set aside."""
    return clean_sales(raw_sales(spark, root))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Clean snapshots: one row per (parcelid, snapshot_year)."""
    return clean_snapshots(read_table(spark, root, ATTRIBUTES))


def roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROSTER)


def sales_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every clean sale with its parcel's attributes from the snapshot of the sale's year."""
    return join_attributes(sales(spark, root), snapshots(spark, root))


def roster_attributes(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Every roster parcel, as ParcelId, with that year's snapshot attributes."""
    return join_roster(roster(spark, root), snapshots(spark, root), year)
