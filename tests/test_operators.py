"""Hand-worked cases for the table operators, on small rows built here (odd rows included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatespark.functions.dates import date_part_columns
from estatespark.operators import aggregates, clean, encode, joins, profile
from estatespark.sources.ingest import clean_sales, quarantined_sales
from estatespark.sources.sinks import format_output

# Labels made up for the test: both bounds of each filter, values just outside, and a null.
LABELS = [-0.41, -0.4, -0.399, 0.399, 0.4, 0.419, 0.42, None]


def labels_frame(spark):
    return spark.createDataFrame([(i, y) for i, y in enumerate(LABELS)], "id int, logerror double")


def test_band_filter_keeps_bounds_and_nulls(spark):
    kept = sorted(r["id"] for r in clean.filter_label_band(labels_frame(spark)).collect())
    assert [LABELS[i] for i in kept] == [-0.4, -0.399, 0.399, 0.4, 0.419, None]


def test_abs_filter_drops_bounds_and_nulls(spark):
    kept = [r["logerror"] for r in clean.filter_label_abs(labels_frame(spark)).orderBy("id").collect()]
    assert kept == [-0.399, 0.399]


def test_band_filter_never_removes_other_rows(spark):
    # Two years whose rows share positions: only the out-of-band value goes.
    df = spark.createDataFrame([(2016, 0.9), (2016, 0.1), (2017, 0.2), (2017, 0.3)], "year int, logerror double")
    assert sorted(r["logerror"] for r in clean.filter_label_band(df).collect()) == [0.1, 0.2, 0.3]


def test_garage_pool_ac_flag(spark):
    rows = [(1.0, 1.0, 1.0), (1.0, 1.0, 5.0), (1.0, 1.0, None), (None, 1.0, 1.0), (0.0, 1.0, 1.0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, g double, p double, a double")
    out = df.select("i", clean.garage_pool_ac_flag(F.col("g"), F.col("p"), F.col("a")).alias("f")).orderBy("i")
    assert [r["f"] for r in out.collect()] == [1, 0, 1, 0, 0]


def test_outlier_rules_null_operand_does_not_hold(spark):
    df = spark.createDataFrame([(25000.0, 0.5), (None, 0.5), (25000.0, 1.5)],
                               "finishedsquarefeet15 double, logerror double")
    kept = clean.filter_outlier_rules(df).collect()
    assert len(kept) == 2


def test_fill_by_type_keeps_types_and_present_values(spark):
    df = spark.createDataFrame([("true", " x ", 1.5), (None, None, None), ("", "", None)],
                               "hashottuborspa string, zoning string, area double")
    out = clean.fill_by_type(df, df.columns).collect()
    assert [tuple(r) for r in out] == [("true", " x ", 1.5), ("FALSE", "None", 0.0), ("", "", 0.0)]
    assert dict(clean.fill_by_type(df, df.columns).dtypes) == dict(df.dtypes)


def test_mask_by_prefix_spares_other_tax_names(spark):
    df = spark.createDataFrame([(2017, 1.0, 2.0, "Y"), (2016, 1.0, 2.0, "Y")],
                               "year int, structuretaxvaluedollarcnt double, taxamount double, taxdelinquencyflag string")
    out = clean.mask_by_prefix(df, "tax", F.col("year") == 2017).orderBy("year").collect()
    assert tuple(out[1]) == (2017, 1.0, None, None)
    assert tuple(out[0]) == (2016, 1.0, 2.0, "Y")


def test_code_books_per_year_and_joint(spark):
    first = spark.createDataFrame([("B",), ("C",), (None,)], "c string")
    second = spark.createDataFrame([("A",), ("B",), (None,)], "c string")
    filled = clean.fill_by_type(first.withColumn("y", F.lit(1)).unionByName(second.withColumn("y", F.lit(2))), ["c"])
    book = {(r["y"], r["value"]): r["code"] for r in encode.code_book(filled, ["c"], group_by=["y"]).collect()}
    assert book == {(1, "B"): 0, (1, "C"): 1, (1, "None"): 2, (2, "A"): 0, (2, "B"): 1, (2, "None"): 2}
    joint = {r["value"]: r["code"] for r in encode.code_book(first.unionByName(second), ["c"], null_text="nan").collect()}
    assert joint == {"A": 0, "B": 1, "C": 2, "nan": 3}
    coded = encode.apply_code_book(first, encode.code_book(first.unionByName(second), ["c"], null_text="nan"),
                                   ["c"], null_text="nan")
    assert sorted(r["c"] for r in coded.collect()) == [1, 2, 3]


def test_code_book_is_code_point_order(spark):
    df = spark.createDataFrame([("kvr1",), ("KVR1",), (" a",), ("é",)], "c string")
    codes = {r["value"]: r["code"] for r in encode.code_book(df, ["c"]).collect()}
    assert codes == {" a": 0, "KVR1": 1, "kvr1": 2, "é": 3}


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2016, 12, 1),), (dt.date(2017, 9, 15),)], "d date")
    out = [tuple(r) for r in df.select(*date_part_columns(F.col("d"))).collect()]
    assert out == [(2016, 12, 1, 4), (2017, 21, 15, 7)]


def test_sale_cleaning_and_quarantine(spark):
    # Sale rows made up for the test, with deliberately malformed dates.
    rows = [(1, 0.1, "2016-01-05", dt.datetime(2016, 1, 6)),
            (1, 0.1, "2016-01-05", dt.datetime(2016, 1, 6)),      # exact repeat
            (2, None, " 2017-03-04 ", dt.datetime(2017, 3, 5)),   # spaces, no label
            (3, 0.2, "2016-02-30", dt.datetime(2016, 3, 1)),      # not on the calendar
            (4, 0.2, "20160715", dt.datetime(2016, 7, 16)),       # other layout
            (5, 0.3, None, dt.datetime(2016, 7, 16)),
            (6, 0.3, "", dt.datetime(2016, 7, 16))]
    raw = spark.createDataFrame(rows, "parcelid long, logerror double, transactiondate string, recorded_at timestamp")
    good = clean_sales(raw).orderBy("parcelid").collect()
    assert [(r["parcelid"], r["transactiondate"], r["year"]) for r in good] == \
        [(1, dt.date(2016, 1, 5), 2016), (2, dt.date(2017, 3, 4), 2017)]
    bad = {r["parcelid"]: r["reason"] for r in quarantined_sales(raw).collect()}
    assert bad == {3: "not_a_calendar_date", 4: "bad_layout", 5: "missing_date", 6: "bad_layout"}
    assert len(good) + len(bad) == raw.distinct().count()


def test_fill_then_aggregate(spark):
    rows = [(10.0, 1000.0, 1950.0), (10.0, None, 1961.0), (10.0, 2000.0, None), (None, 800.0, 2000.0),
            (None, 1400.0, 2005.0)]
    df = spark.createDataFrame(rows, "n double, area double, yb double")
    zeroed = df.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in df.columns])
    stats = {r["n"]: (r["mean_area"], r["med_year"]) for r in aggregates.group_stats(
        zeroed, ["n"], {"mean_area": "area"}, {"med_year": "yb"}).collect()}
    assert stats == {10.0: (1000.0, 1950.0), 0.0: (1100.0, 2002.5)}
    raw = {r["n"]: (r["mean_area"], r["med_year"]) for r in aggregates.group_stats(
        df.where("n is not null"), ["n"], {"mean_area": "area"}, {"med_year": "yb"}).collect()}
    assert raw == {10.0: (1500.0, 1955.5)}


def test_month_effect_with_gap(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3), 0.1), (dt.date(2016, 1, 9), 0.3), (dt.date(2016, 2, 1), -0.1),
                                (dt.date(2016, 4, 1), 0.5), (dt.date(2016, 4, 2), None)],
                               "transactiondate date, logerror double")
    eff = {r["month"]: round(r["month_effect"], 12) for r in aggregates.month_effect(df).collect()}
    assert eff == {1: 0.0, 2: -0.3, 4: 0.3}
    looked_up = joins.join_month_effect(spark.createDataFrame([(3,)], "m int"), aggregates.month_effect(df), "m")
    assert looked_up.first()["month_effect"] == 0.0


def test_sparse_constant_and_categorical_profiles(spark):
    n = 100
    rows = [(None if i < 98 else 1.0, None if i < 99 else 1.0, None, "true" if i % 2 else None,
             float(i % 7), float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, "a98 double, a99 double, a100 double, flag string, seven double, garagecarcnt double")
    sparse = {r["column_name"] for r in profile.sparse_columns(df).collect()}
    assert sparse == {"a99", "a100"}
    const = {r["column_name"]: r["value"] for r in profile.constant_columns(df).collect()}
    assert const == {"a98": "1.0", "a99": "1.0", "flag": "true"}
    cats = {r["column_name"]: (r["distinct_values"], r["is_categorical"]) for r in
            profile.detect_categoricals(df, ["a98", "seven", "garagecarcnt"]).collect()}
    assert cats == {"a98": (2, True), "seven": (7, True), "garagecarcnt": (100, False)}


def test_thousand_value_threshold(spark):
    vals = spark.range(999).select(F.col("id").cast("double").alias("x"))
    with_null = vals.unionByName(spark.createDataFrame([(None,)], "x double"))
    assert profile.detect_categoricals(vals, ["x"]).first()["is_categorical"]
    assert not profile.detect_categoricals(with_null, ["x"]).first()["is_categorical"]


def test_output_text_format(spark):
    df = spark.createDataFrame([(7, 2016.01219, None, 0.5, 1.0, -0.000004, 2.0)],
                               "ParcelId long, `201610` double, `201611` double, `201612` double, "
                               "`201710` double, `201711` double, `201712` double")
    row = format_output(df).first()
    assert tuple(row) == ("7", "2016.01219", None, "0.50000", "1.00000", "-0.00000", "2.00000")


def test_route_by_vintage_matches_keys(spark):
    roster = spark.createDataFrame([(1,), (2,), (3,)], "parcelid long")
    per = spark.createDataFrame([(1, 2016, 0.1), (1, 2017, 0.2), (2, 2017, 0.3), (9, 2016, 9.9)],
                                "parcelid long, year int, p double")
    out = {r["ParcelId"]: (r["201610"], r["201712"]) for r in joins.route_by_vintage(roster, per, "p").collect()}
    assert out == {1: (0.1, 0.2), 2: (None, 0.3), 3: (None, None)}


def test_expand_horizons_and_pivot_round_trip(spark):
    df = spark.createDataFrame([(1, 0.5)], "ParcelId long, v double")
    long = joins.expand_horizons(df).withColumn("p", F.col("v") + F.col("m"))
    wide = joins.pivot_targets(long, "p").first()
    assert (wide["201610"], wide["201612"], wide["201711"]) == (10.5, 12.5, 21.5)


@pytest.mark.parametrize("approx", [False, True])
def test_label_percentiles(spark, approx):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]] + [(None,)], "logerror double")
    out = {r["percent"]: r["value"] for r in aggregates.label_percentiles(df, approx=approx).collect()}
    assert out[0] == 1.0 and out[100] == 10.0
    if not approx:
        assert out[50] == 2.5
    values = [out[p] for p in range(101)]
    assert values == sorted(values)


def test_ordered_target_statistics_never_see_own_label(spark):
    rows = [(i, "a" if i % 3 else "b", float(i % 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "rid long, c string, logerror double")
    enc, stats = encode.ordered_target_encode(df, ["c"], "logerror", seed=1, row_id="rid", buckets=8)
    joined = enc.join(df.select("rid", "logerror"), "rid")
    assert joined.count() == 300
    # the first row of each category in the order sees only the prior
    prior = df.agg(F.avg("logerror")).first()[0]
    assert any(abs(r["c"] - prior) < 1e-12 for r in enc.collect())
    full = {r["value"]: r["stat"] for r in stats.collect()}
    a_rows = [y for _i, c, y in rows if c == "a"]
    assert abs(full["a"] - (sum(a_rows) + prior) / (len(a_rows) + 1)) < 1e-12


def test_csv_scan_with_schema_and_dates(spark, tmp_path):
    # A small delimited file made up for the test; the zero-led code must stay text.
    path = tmp_path / "sales.csv"
    path.write_text("parcelid,code,transactiondate\n1,0100, 2016-01-05 \n2,0200,2016-02-30\n")
    from estatespark.sources.ingest import read_csv
    df = read_csv(spark, str(path), schema="parcelid long, code string, transactiondate string",
                  date_columns=["transactiondate"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "0100", dt.date(2016, 1, 5)), (2, "0200", None)]


def test_column_operators_and_shape_check(spark):
    a = spark.createDataFrame([(1, 2.0, "x")], "k long, v double, s string")
    b = spark.createDataFrame([(3, 4.0)], "k long, v double")
    stacked = clean.union_vintages([a, b])
    assert stacked.count() == 2 and stacked.where("s is null").count() == 1
    assert clean.align_columns(a, ["s", "k"]).columns == ["s", "k"]
    assert clean.drop_columns(a, ["s"]).columns == ["k", "v"]
    with pytest.raises(KeyError):
        clean.drop_columns(a, ["missing"])
    assert profile.check_shape(a, 1, ["k", "v", "s"]) == {"rows": 1, "columns": 3}
    with pytest.raises(AssertionError):
        profile.check_shape(a, 2)
    from estatespark.columns import numeric_columns, string_columns
    assert numeric_columns(a) == ["k", "v"] and string_columns(a) == ["s"]


def test_rank_report_orders_largest_first(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5)], "name string, n int")
    ranked = [(r["name"], r["rank"]) for r in profile.rank_report(df, "n", "name").orderBy("rank").collect()]
    assert ranked == [("c", 1), ("a", 2), ("b", 3)]


def test_sale_dates_lose_any_white_space(spark):
    # Dates made up for the test.
    rows = [(1, 0.1, "\t2016-02-03\n", None), (2, 0.2, " 2016-02-04 ", None), (3, 0.3, "2016-02 -05", None)]
    raw = spark.createDataFrame(rows, "parcelid long, logerror double, transactiondate string, recorded_at timestamp")
    assert sorted(r["parcelid"] for r in clean_sales(raw).collect()) == [1, 2]
    assert [r["parcelid"] for r in quarantined_sales(raw).collect()] == [3]


def test_constant_timestamp_is_found(spark):
    df = spark.range(3).select("id", F.lit("2016-01-01 00:00:00").cast("timestamp").alias("at"))
    assert [r["column_name"] for r in profile.constant_columns(df).collect()] == ["at"]


@pytest.mark.parametrize("rows", [1, 2, 5, 30_000, 30_001])
def test_exact_medians_equal_spark(spark, rows):
    # A group without a key holds most rows; half of the values are one value.
    df = spark.range(rows).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 3).alias("k"),
        F.when(F.rand(1) < 0.5, F.lit(0.0)).otherwise(F.randn(2)).alias("tied"),
        F.when(F.rand(3) < 0.9, F.exp(F.randn(4) * 9)).alias("wide"), F.lit(None).cast("double").alias("none")).cache()
    names = {"a": "tied", "b": "wide", "c": "none"}
    got = aggregates.group_stats(df, ["k"], {"mean": "tied"}, names, count_as="rows").select("k", "rows", *names)
    want = df.groupBy("k").agg(F.count(F.lit(1)), *[F.median(c) for c in names.values()])
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect())))


def test_code_book_ranks_over_many_ranges(spark):
    df = spark.range(5000).select((F.col("id") % 2).alias("y"), F.hex("id").alias("c"))
    book = encode.code_book(df, ["c"], group_by=["y"]).collect()
    for year in (0, 1):
        values = sorted(f"{i:X}" for i in range(year, 5000, 2))
        assert {r["value"]: r["code"] for r in book if r["y"] == year} == {v: i for i, v in enumerate(values)}


def test_attribute_changes(spark):
    pairs = [(1.0, 1.0), (1.0, 2.0), (None, 1.0), (1.0, None), (None, None)]
    rows = [(i, year, pair[j]) for i, pair in enumerate(pairs) for j, year in enumerate((2016, 2017))]
    df = spark.createDataFrame([*rows, (9, 2016, 5.0)], "parcelid long, snapshot_year int, taxamount double")
    assert [tuple(r) for r in profile.attribute_changes(df, 2016, 2017).collect()] == [("taxamount", 5, 1, 1, 1, 2)]
    assert [tuple(r) for r in profile.attribute_changes(df.limit(0), 2016, 2017).collect()] == [("taxamount", 0, 0, 0, 0, 0)]
