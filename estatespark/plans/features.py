"""Feature tables of the three recipes.

Region statistics: each snapshot year is filled by type, coded with its own code book and
given zip/city counts, a garage-pool-AC flag and neighbourhood means and medians, all
computed after filling, so missing regions form group 0.  Sales join their own year.

Month effect: 2017 assessments hidden, coordinates rescaled, text coded with one book
over training sales and roster rows, the month effect appended.

Profiled: calendar parts replace the sale date, 2017 columns starting with ``tax`` are
hidden, and a data profile chooses the columns and the categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.columns import (KEY, LABEL, NAMED_TAX_COLUMNS, OUTPUT_KEY, REGION_RECIPE_DROPPED,
                                 RESCALE_DIVISORS, SALE_DATE, SALE_YEAR, SNAPSHOT_YEAR,
                                 attribute_columns, string_columns)
from estatespark.functions.dates import add_date_features, month_index
from estatespark.functions.scalars import rescale
from estatespark.operators.aggregates import group_stats, month_effect
from estatespark.operators.clean import (fill_by_type, fill_sentinel, filter_label_abs,
                                         filter_label_band, garage_pool_ac_flag, mask_by_prefix,
                                         mask_columns)
from estatespark.operators.encode import apply_code_book, code_book
from estatespark.operators.joins import expand_horizons, join_group_lookup, join_month_effect
from estatespark.operators.profile import (constant_columns, detect_categoricals,
                                           sparse_columns)
from estatespark.session import stored

# Columns derived per snapshot year by the region-statistics recipe, in output order.
REGION_DERIVED = ["N-zip_count", "N-city_count", "N-GarPoolAC", "mean_area", "med_year",
                  "med_lat", "med_long"]
NOT_FEATURES = [KEY, SALE_DATE, LABEL]


# ---------------------------------------------------------------- region statistics

def filled_snapshots(snapshots: DataFrame) -> DataFrame:
    return fill_by_type(snapshots, attribute_columns(snapshots))


def per_year_code_book(snapshots: DataFrame) -> DataFrame:
    """(snapshot_year, column_name, value, code) over the type-filled snapshots."""
    filled = filled_snapshots(snapshots)
    return code_book(filled, string_columns(filled, attribute_columns(filled)), group_by=[SNAPSHOT_YEAR])


def region_snapshot_features(snapshots: DataFrame, approx_medians: bool = False) -> DataFrame:
    """Per snapshot row: filled, per-year coded attributes plus the derived region features."""
    attrs = attribute_columns(snapshots)
    filled = stored(filled_snapshots(snapshots), "filled-snapshots")
    texts = string_columns(filled, attrs)
    book = code_book(filled, texts, group_by=[SNAPSHOT_YEAR])
    # The derived features below read the coded rows five times.
    coded = stored(apply_code_book(filled, book, texts, group_by=[SNAPSHOT_YEAR]), "coded-snapshots")
    zips = coded.groupBy(SNAPSHOT_YEAR, "regionidzip").agg(F.count(F.lit(1)).alias("N-zip_count"))
    cities = coded.groupBy(SNAPSHOT_YEAR, "regionidcity").agg(F.count(F.lit(1)).alias("N-city_count"))
    hoods = group_stats(coded, [SNAPSHOT_YEAR, "regionidneighborhood"],
                        mean_of={"mean_area": "calculatedfinishedsquarefeet"},
                        median_of={"med_year": "yearbuilt", "med_lat": "latitude", "med_long": "longitude"},
                        approx=approx_medians)
    out = join_group_lookup(coded, zips, [SNAPSHOT_YEAR, "regionidzip"])
    out = join_group_lookup(out, cities, [SNAPSHOT_YEAR, "regionidcity"])
    out = join_group_lookup(out, hoods, [SNAPSHOT_YEAR, "regionidneighborhood"])
    out = out.withColumn("N-GarPoolAC", garage_pool_ac_flag(F.col("garagecarcnt"), F.col("pooltypeid10"),
                                                            F.col("airconditioningtypeid")))
    return out.select(KEY, SNAPSHOT_YEAR, *attrs, *[F.col(f"`{c}`") for c in REGION_DERIVED])


def region_feature_columns(snapshots: DataFrame) -> list[str]:
    kept = [c for c in attribute_columns(snapshots) if c not in REGION_RECIPE_DROPPED]
    return kept + REGION_DERIVED + [SALE_YEAR]


def region_stats_features(sales: DataFrame, snapshots: DataFrame, band: bool = True,
                          drop: bool = True, derived: DataFrame | None = None) -> DataFrame:
    """Training rows of the region-statistics recipe.

    parcelid, transactiondate, logerror, then the features: kept attributes, derived
    region features and the snapshot year.  Unmatched sales keep null features.  With
    ``band`` the labels outside -0.4 .. 0.419 are dropped (null labels stay).  ``derived`` may
    bring the result of ``region_snapshot_features``, so that training and scoring share it.
    """
    feats = (derived or region_snapshot_features(snapshots)).withColumnRenamed(SNAPSHOT_YEAR, SALE_YEAR)
    joined = sales.select(KEY, SALE_DATE, LABEL, SALE_YEAR).join(feats, [KEY, SALE_YEAR], "left")
    if band:
        joined = filter_label_band(joined)
    cols = region_feature_columns(snapshots) if drop else attribute_columns(snapshots) + REGION_DERIVED + [SALE_YEAR]
    return joined.select(KEY, SALE_DATE, LABEL, *[F.col(f"`{c}`") for c in cols])


def region_stats_scoring_frame(snapshots: DataFrame, derived: DataFrame | None = None) -> DataFrame:
    """Every snapshot row as (parcelid, year, features) in the training table's feature order."""
    feats = (derived or region_snapshot_features(snapshots)).withColumnRenamed(SNAPSHOT_YEAR, SALE_YEAR)
    cols = region_feature_columns(snapshots)
    return feats.select(KEY, *[F.col(f"`{c}`") for c in cols])


# ---------------------------------------------------------------- month effect

def joint_code_book(sales_attrs: DataFrame, roster_attrs: DataFrame) -> DataFrame:
    """One code book per text column over training sales and roster rows; null reads 'nan'."""
    texts = string_columns(roster_attrs, attribute_columns_of_roster(roster_attrs))
    both = sales_attrs.select(*texts).unionByName(roster_attrs.select(*texts))
    return code_book(both, texts, null_text="nan")


def attribute_columns_of_roster(roster_attrs: DataFrame) -> list[str]:
    return [c for c in roster_attrs.columns if c != OUTPUT_KEY]


def month_effect_features(sales_attrs: DataFrame, roster_attrs: DataFrame, sales: DataFrame) -> DataFrame:
    """Training rows of the month-effect recipe.

    parcelid, transactiondate, month, logerror, the attributes (text coded), month_effect.
    The month effect uses every labelled clean sale, outliers included; only then are
    labels of size 0.4 or more dropped.
    """
    attrs = attribute_columns_of_roster(roster_attrs)
    texts = string_columns(roster_attrs, attrs)
    book = joint_code_book(sales_attrs, roster_attrs)
    effects = month_effect(sales)
    df = mask_columns(sales_attrs, NAMED_TAX_COLUMNS, F.col(SALE_YEAR) == F.lit(2017))
    df = rescale(df, RESCALE_DIVISORS).withColumn("month", month_index(F.col(SALE_DATE)))
    df = apply_code_book(df, book, texts, null_text="nan")
    df = join_month_effect(df, effects, "month")
    df = filter_label_abs(df)
    return df.select(KEY, SALE_DATE, "month", LABEL, *attrs, "month_effect")


def month_effect_scoring_frame(sales_attrs: DataFrame, roster_attrs: DataFrame, sales: DataFrame) -> DataFrame:
    """Each roster parcel once per target month, with that target's month effect."""
    attrs = attribute_columns_of_roster(roster_attrs)
    texts = string_columns(roster_attrs, attrs)
    book = joint_code_book(sales_attrs, roster_attrs)
    effects = month_effect(sales)
    df = rescale(roster_attrs, RESCALE_DIVISORS)
    df = apply_code_book(df, book, texts, null_text="nan")
    df = expand_horizons(df)
    df = join_month_effect(df, effects, "m")
    return df.select(OUTPUT_KEY, "target", *attrs, "month_effect")


def month_effect_feature_names(roster_attrs: DataFrame) -> list[str]:
    return attribute_columns_of_roster(roster_attrs) + ["month_effect"]


# ---------------------------------------------------------------- profiled

PROFILED_ALWAYS_EXCLUDED = [KEY, LABEL, "propertyzoningdesc", "recorded_at", SALE_YEAR]
DATE_PARTS = ["transaction_year", "transaction_month", "transaction_day", "transaction_quarter"]


def profiled_table(sales_attrs: DataFrame) -> DataFrame:
    """Sales with attributes, calendar parts in place of the date, 2017 ``tax*`` columns hidden."""
    dated = add_date_features(sales_attrs, SALE_DATE)
    return mask_by_prefix(dated, "tax", F.col(SALE_YEAR) == F.lit(2017))


@dataclass
class FeatureChoice:
    """The profile's verdict: training features in order and which are categories."""
    features: list[str]
    categorical: list[str]
    sparse: dict
    constant: dict
    distinct: dict


def choose_profiled_features(table: DataFrame, sparse_threshold: float = 0.98,
                             max_category_values: int = 1000) -> FeatureChoice:
    """Profile the training table and pick its features (fit step; the profile is small)."""
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    sparse = {r["column_name"]: r["null_fraction"] for r in sparse_columns(table, sparse_threshold).collect()}
    constant = {r["column_name"]: r["value"] for r in constant_columns(table).collect()}
    candidates = [KEY, LABEL, *DATE_PARTS] + [c for c in table.columns
                                              if c not in (KEY, LABEL, *DATE_PARTS, "recorded_at", SALE_YEAR)]
    features = [c for c in candidates
                if c not in sparse and c not in constant and c not in PROFILED_ALWAYS_EXCLUDED]
    verdict = {r["column_name"]: (r["distinct_values"], r["is_categorical"])
               for r in detect_categoricals(table, features, max_category_values).collect()}
    categorical = [c for c in features if verdict.get(c, (0, False))[1]]
    table.unpersist()
    return FeatureChoice(features, categorical, sparse, constant, {c: verdict[c][0] for c in verdict})


def profiled_training_rows(table: DataFrame, choice: FeatureChoice) -> DataFrame:
    """parcelid, logerror and the chosen features with nulls as -999 (labels untouched)."""
    return fill_sentinel(table.select(KEY, LABEL, *choice.features), choice.features)


def profiled_scoring_rows(roster_attrs: DataFrame, choice: FeatureChoice,
                          score_date: str = "2016-12-01") -> DataFrame:
    """Roster parcels with 2016 attributes, dated ``score_date``, chosen features, -999 for nulls."""
    dated = roster_attrs.withColumn(SALE_DATE, F.to_date(F.lit(score_date)))
    dated = add_date_features(dated, SALE_DATE)
    return fill_sentinel(dated.select(OUTPUT_KEY, *choice.features), choice.features)
