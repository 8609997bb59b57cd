"""Properties of the jobs: left joins keep row counts, results ignore partitioning."""

from conftest import data_dir
from pyspark.sql import functions as F

from estatespark.operators.encode import code_book
from estatespark.plans import inputs, tables


def test_left_joins_keep_row_counts(spark):
    root = data_dir("odd")
    assert tables.sales_with_attributes(spark, root).count() == inputs.sales(spark, root).count()
    roster = inputs.roster(spark, root)
    out = tables.roster_attributes(spark, root)
    assert out.count() == roster.count()
    assert out.select("ParcelId").distinct().count() == roster.count()


def test_code_book_ignores_partitioning(spark):
    snaps = inputs.snapshots(spark, data_dir("odd"))
    cols = ["propertyzoningdesc", "propertycountylandusecode"]
    a = code_book(snaps, cols, group_by=["snapshot_year"]).collect()
    b = code_book(snaps.repartition(7, F.rand(5)), cols, group_by=["snapshot_year"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_clean_sales_ignore_row_order(spark):
    raw = inputs.raw_sales(spark, data_dir("odd"))
    from estatespark.sources.ingest import clean_sales
    a = clean_sales(raw).collect()
    b = clean_sales(raw.repartition(5).orderBy(F.rand(2))).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
