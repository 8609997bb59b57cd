"""Jobs that clean, join, mask, fill, encode, profile and summarise the input tables.

Each function takes (spark, folder of input tables) and returns a DataFrame; the jobs
that must leave tables behind write them under the session's output folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatespark.columns import (DEGREE_LENGTHS, KEY, LABEL, NAMED_TAX_COLUMNS, OUTPUT_KEY, RECORDED_AT,
                                 SALE_DATE, SALE_YEAR, SNAPSHOT_YEAR, attribute_columns,
                                 double_columns)
from estatespark.functions.dates import date_part_columns
from estatespark.functions.scalars import narrow_types as narrow
from estatespark.operators import aggregates, clean, profile
from estatespark.operators.drift import column_drift
from estatespark.operators.history import add_known_errors
from estatespark.operators.nearest import fill_from_nearest
from estatespark.plans import features as feat
from estatespark.plans import inputs
from estatespark.session import new_run_dir
from estatespark.sources.ingest import ingest_sales, ingest_snapshots, read_table

# ---------------------------------------------------------------- ingest and joins


def sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw sale feed; writes clean sales (partitioned by year) and a quarantine table."""
    clean_df, _quarantine = ingest_sales(inputs.raw_sales(spark, root), new_run_dir(spark, "sales"))
    return clean_df


def attributes_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per (parcelid, snapshot_year); writes the table partitioned by year."""
    attrs = read_table(spark, root, inputs.ATTRIBUTES)
    return ingest_snapshots(attrs, new_run_dir(spark, "snapshots"))


def sales_with_attributes(spark: SparkSession, root: str) -> DataFrame:
    return inputs.sales_attributes(spark, root)


def roster_attributes(spark: SparkSession, root: str) -> DataFrame:
    return inputs.roster_attributes(spark, root, 2016)


def roster_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Roster parcels by which snapshot years hold them: both, only_2016, only_2017, neither."""
    snaps = inputs.snapshots(spark, root)
    years = (snaps.groupBy(KEY)
             .agg(F.max((F.col(SNAPSHOT_YEAR) == 2016).cast("int")).alias("in16"),
                  F.max((F.col(SNAPSHOT_YEAR) == 2017).cast("int")).alias("in17")))
    keys = inputs.roster(spark, root).select(KEY)
    flags = keys.join(years, KEY, "left")
    in16, in17 = F.coalesce(F.col("in16"), F.lit(0)) == 1, F.coalesce(F.col("in17"), F.lit(0)) == 1
    status = (F.when(in16 & in17, "both").when(in16, "only_2016").when(in17, "only_2017")
              .otherwise("neither"))
    counts = flags.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("parcels"))
    statuses = spark.createDataFrame([("both",), ("only_2016",), ("only_2017",), ("neither",)], "status string")
    out = statuses.join(counts, "status", "left").withColumn("parcels", F.coalesce("parcels", F.lit(0)).cast("bigint"))
    total = F.sum("parcels").over(Window.partitionBy())
    return out.select("status", "parcels",
                      F.when(total > 0, F.col("parcels") / total).otherwise(F.lit(0.0)).alias("share"))


# ---------------------------------------------------------------- filters, flags, masks, fills


def label_band_filter(spark: SparkSession, root: str) -> DataFrame:
    return clean.filter_label_band(inputs.sales_attributes(spark, root))


def label_abs_filter(spark: SparkSession, root: str) -> DataFrame:
    return clean.filter_label_abs(inputs.sales_attributes(spark, root))


def outlier_rules_filter(spark: SparkSession, root: str) -> DataFrame:
    return clean.filter_outlier_rules(inputs.sales_attributes(spark, root))


def garage_pool_ac_flag(spark: SparkSession, root: str) -> DataFrame:
    snaps = inputs.snapshots(spark, root)
    return snaps.select(KEY, SNAPSHOT_YEAR, clean.garage_pool_ac_flag(
        F.col("garagecarcnt"), F.col("pooltypeid10"), F.col("airconditioningtypeid")).alias("flag"))


def tax_mask_named(spark: SparkSession, root: str) -> DataFrame:
    df = inputs.sales_attributes(spark, root)
    return clean.mask_columns(df, NAMED_TAX_COLUMNS, F.col(SALE_YEAR) == F.lit(2017))


def tax_mask_prefix(spark: SparkSession, root: str) -> DataFrame:
    df = inputs.sales_attributes(spark, root)
    return clean.mask_by_prefix(df, "tax", F.col(SALE_YEAR) == F.lit(2017))


def fill_by_type(spark: SparkSession, root: str) -> DataFrame:
    snaps = inputs.snapshots(spark, root)
    return clean.fill_by_type(snaps, attribute_columns(snaps))


def sentinel_fill(spark: SparkSession, root: str) -> DataFrame:
    df = inputs.sales_attributes(spark, root)
    attrs = [c for c in df.columns if c not in (KEY, LABEL, SALE_DATE, RECORDED_AT, SALE_YEAR)]
    return clean.fill_sentinel(df, attrs)


def narrow_types(spark: SparkSession, root: str) -> DataFrame:
    return narrow(inputs.roster_attributes(spark, root), keep=[OUTPUT_KEY])


# ---------------------------------------------------------------- encodings and calendar


def label_encode_per_year(spark: SparkSession, root: str) -> DataFrame:
    book = feat.per_year_code_book(inputs.snapshots(spark, root))
    return book.select(SNAPSHOT_YEAR, "column_name", "value", "code")


def label_encode_joint(spark: SparkSession, root: str) -> DataFrame:
    book = feat.joint_code_book(inputs.sales_attributes(spark, root), inputs.roster_attributes(spark, root))
    return book.select("column_name", "value", "code")


def sale_date_parts(spark: SparkSession, root: str) -> DataFrame:
    s = inputs.sales(spark, root)
    return s.select(KEY, LABEL, RECORDED_AT, *date_part_columns(F.col(SALE_DATE)))


# ---------------------------------------------------------------- summaries


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.label_percentiles(inputs.sales(spark, root))


def label_distribution_approx(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.label_percentiles(inputs.sales(spark, root), approx=True)


def feature_label_profile(spark: SparkSession, root: str) -> DataFrame:
    df = inputs.sales_attributes(spark, root)
    cols = [c for c in double_columns(df) if c not in (KEY, SALE_YEAR, LABEL)]
    return profile.feature_label_profile(df, cols, LABEL)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    snaps = inputs.snapshots(spark, root)
    return profile.null_profile(snaps, attribute_columns(snaps), [SNAPSHOT_YEAR]).select(
        SNAPSHOT_YEAR, "column_name", "nulls", "rows", "null_percent", "rank")


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Whether 2016 attributes can stand in for 2017: changes of every attribute in between."""
    return profile.attribute_changes(inputs.snapshots(spark, root), 2016, 2017)


def zip_city_counts(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.region_counts(inputs.snapshots(spark, root))


def _neighbourhood_stats(spark: SparkSession, root: str, approx: bool) -> DataFrame:
    snaps = inputs.snapshots(spark, root).where(F.col("regionidneighborhood").isNotNull())
    return aggregates.group_stats(
        snaps, [SNAPSHOT_YEAR, "regionidneighborhood"],
        mean_of={"mean_area": "calculatedfinishedsquarefeet"},
        median_of={"med_year": "yearbuilt", "med_lat": "latitude", "med_long": "longitude"},
        approx=approx, count_as="parcels").select(
        SNAPSHOT_YEAR, "regionidneighborhood", "parcels", "mean_area", "med_year", "med_lat", "med_long")


def neighbourhood_stats(spark: SparkSession, root: str) -> DataFrame:
    return _neighbourhood_stats(spark, root, approx=False)


def neighbourhood_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    return _neighbourhood_stats(spark, root, approx=True)


def sale_neighbourhood_stats(spark: SparkSession, root: str) -> DataFrame:
    """In-band sales with their neighbourhood's mean area and median build year, zero-filled first."""
    snaps = inputs.snapshots(spark, root)
    zeroed = snaps.select(KEY, SNAPSHOT_YEAR,
                          *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                            for c in ("regionidneighborhood", "calculatedfinishedsquarefeet", "yearbuilt")])
    stats = aggregates.group_stats(zeroed, [SNAPSHOT_YEAR, "regionidneighborhood"],
                                   mean_of={"mean_area": "calculatedfinishedsquarefeet"},
                                   median_of={"med_year": "yearbuilt"})
    per_parcel = zeroed.join(stats, [SNAPSHOT_YEAR, "regionidneighborhood"], "left") \
        .select(KEY, F.col(SNAPSHOT_YEAR).alias(SALE_YEAR), "regionidneighborhood", "mean_area", "med_year")
    sales = clean.filter_label_band(inputs.sales(spark, root))
    return sales.join(per_parcel, [KEY, SALE_YEAR], "left").select(
        KEY, SALE_DATE, SALE_YEAR, LABEL, "regionidneighborhood", "mean_area", "med_year")


def month_effect(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.month_effect(inputs.sales(spark, root))


def month_coverage(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.month_coverage(inputs.sales(spark, root))


def known_error_features(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the mean error on record at its date for its parcel, neighbourhood, city and overall."""
    sales = inputs.sales_attributes(spark, root).select(
        KEY, SALE_DATE, RECORDED_AT, LABEL, "regionidneighborhood", "regionidcity")
    return add_known_errors(sales, {"parcel": KEY, "neighbourhood": "regionidneighborhood",
                                    "city": "regionidcity", "all": None}) \
        .drop("regionidneighborhood", "regionidcity")


def nearest_neighbourhood_fill(spark: SparkSession, root: str) -> DataFrame:
    """Parcels without a neighbourhood take that of the nearest parcel of the same snapshot."""
    places = inputs.snapshots(spark, root).select(KEY, SNAPSHOT_YEAR, "regionidneighborhood", "latitude", "longitude")
    return fill_from_nearest(places, "regionidneighborhood", SNAPSHOT_YEAR, ("latitude", "longitude"),
                             DEGREE_LENGTHS).drop("latitude", "longitude")


def roster_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the attributes of recorded sales differ from those of the parcels to score."""
    to_score = inputs.roster_attributes(spark, root)
    return column_drift(inputs.sales_attributes(spark, root), to_score,
                        [c for c in to_score.columns if c != OUTPUT_KEY])


# ---------------------------------------------------------------- profiled recipe profiles


def _profiled(spark: SparkSession, root: str) -> DataFrame:
    return feat.profiled_table(inputs.sales_attributes(spark, root))


def sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.sparse_columns(_profiled(spark, root))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.constant_columns(_profiled(spark, root))


def profiled_feature_selection(spark: SparkSession, root: str) -> DataFrame:
    choice = feat.choose_profiled_features(_profiled(spark, root))
    rows = [(i, c, c in choice.categorical) for i, c in enumerate(choice.features)]
    return spark.createDataFrame(rows, "position int, column_name string, is_categorical boolean")


def detect_categoricals(spark: SparkSession, root: str) -> DataFrame:
    table = _profiled(spark, root)
    choice = feat.choose_profiled_features(table)
    return profile.detect_categoricals(table, choice.features)


def profiled_features(spark: SparkSession, root: str) -> DataFrame:
    table = _profiled(spark, root)
    return feat.profiled_training_rows(table, feat.choose_profiled_features(table))


def profiled_scoring_frame(spark: SparkSession, root: str) -> DataFrame:
    table = _profiled(spark, root)
    choice = feat.choose_profiled_features(table)
    return feat.profiled_scoring_rows(inputs.roster_attributes(spark, root), choice)


# ---------------------------------------------------------------- recipe feature tables


def region_stats_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.region_stats_features(inputs.sales(spark, root), inputs.snapshots(spark, root))


def region_stats_scoring_frame(spark: SparkSession, root: str) -> DataFrame:
    return feat.region_stats_scoring_frame(inputs.snapshots(spark, root))


def month_effect_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.month_effect_features(inputs.sales_attributes(spark, root),
                                      inputs.roster_attributes(spark, root), inputs.sales(spark, root))


def month_effect_scoring_frame(spark: SparkSession, root: str) -> DataFrame:
    return feat.month_effect_scoring_frame(inputs.sales_attributes(spark, root),
                                           inputs.roster_attributes(spark, root), inputs.sales(spark, root))
