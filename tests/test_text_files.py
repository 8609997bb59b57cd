"""Text files in and out: values that are easily lost on the way, and faulty outputs."""

import pytest
from pyspark.sql import functions as F

from estatespark.columns import OUTPUT_KEY, TARGET_LABELS
from estatespark.sources.ingest import read_text_table
from estatespark.sources.sinks import check_output, require_shape, write_output


def test_text_values_keep_their_form(spark, tmp_path):
    # Made-up rows: leading zeros, empty text, quotes, separators, line breaks and an all-null column.
    (tmp_path / "a.csv").write_bytes(
        'parcelid,snapshot_year,propertycountylandusecode,propertyzoningdesc,taxamount,yearbuilt\n'
        '1,2016,0100," a,""b""\\\r\n é ",0.1,\n2,2016,true,"",1e-7,\n3,2016,,x ,,\n'.encode())
    table = read_text_table(spark, [str(tmp_path / "a.csv")])
    assert [t for _, t in table.dtypes] == ["bigint", "int", "string", "string", "double", "double"]
    assert sorted(map(tuple, table.collect())) == [
        (1, 2016, "0100", ' a,"b"\\\r\n é ', 0.1, None), (2, 2016, "true", "", 1e-7, None), (3, 2016, None, "x ", None, None)]


def test_complete_output_passes(spark, tmp_path):
    roster = spark.range(1, 4).withColumnRenamed("id", "parcelid")
    wide = roster.select(F.col("parcelid").alias(OUTPUT_KEY), *[F.lit(-0.5).alias(c) for c in TARGET_LABELS])
    checks = check_output(spark, write_output(wide, str(tmp_path)), roster)
    assert [(r["check"], r["found"], r["passed"]) for r in checks.collect()] == [
        ("columns", 7, True), ("rows", 3, True), ("missing_parcels", 0, True), ("unknown_parcels", 0, True),
        ("repeated_parcels", 0, True), ("bad_values", 0, True)]
    require_shape(checks)


def test_faulty_output_is_refused(spark, tmp_path):
    header = ",".join([OUTPUT_KEY, *reversed(TARGET_LABELS)])
    # Made-up faults: a repeated parcel, an unknown one, one missing, an empty value, NaN and a word.
    (tmp_path / "out.csv").write_text(f"{header}\n1,1,1,1,1,1,1\n1,,1,1,1,1,1\n9,NaN,x,1,1,1,1e999\n")
    roster = spark.createDataFrame([(1,), (2,)], "parcelid long")
    checks = check_output(spark, str(tmp_path / "out.csv"), roster)
    assert {r["check"]: r["found"] for r in checks.collect()} == {
        "columns": 1, "rows": 3, "missing_parcels": 1, "unknown_parcels": 1, "repeated_parcels": 1, "bad_values": 4}
    with pytest.raises(ValueError, match="rows: expected 2, found 3"):
        require_shape(checks)
