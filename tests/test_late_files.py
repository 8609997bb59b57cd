"""The sale stream keeps rows of files that arrive long after newer ones, and takes small files together."""

import os
from datetime import datetime

from estatespark.streaming import sales_feed

SCHEMA = "parcelid long, logerror double, transactiondate string, recorded_at timestamp"


def test_late_file_is_ingested_once(spark, tmp_path):
    # Sales made up for the test: the second file is five months older than the first.
    newer = [(1, 0.1, "2016-06-01", datetime(2016, 6, 2)), (2, 0.2, "2016-06-01", datetime(2016, 6, 3))]
    older = [(3, 0.3, "2016-01-01", datetime(2016, 1, 2)), newer[0]]
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    for number, rows in enumerate((newer, older, [])):
        if rows:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/part={number}")
        schema = spark.createDataFrame([], SCHEMA).schema
        sales_feed.run_sales_ingest(spark, f"{landing}/*", out, progress, schema)
    assert sorted(r["parcelid"] for r in sales_feed.read_ingested(spark, out).collect()) == [1, 2, 3]


def test_small_files_share_a_batch(spark, tmp_path):
    # Sales made up for the test, one in each file.
    sales = [(i, 0.1, "2016-06-01", datetime(2016, 6, 2)) for i in range(9)]
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    spark.createDataFrame(sales, SCHEMA).repartition(9, "parcelid").write.option("maxRecordsPerFile", 1).parquet(f"{landing}/part=0")
    schema = spark.createDataFrame([], SCHEMA).schema
    sales_feed.run_sales_ingest(spark, f"{landing}/*", out, progress, schema)
    assert sorted(r["parcelid"] for r in sales_feed.read_ingested(spark, out).collect()) == list(range(9))
    assert [name for name in os.listdir(f"{progress}/commits") if name.isdigit()] == ["0"]
