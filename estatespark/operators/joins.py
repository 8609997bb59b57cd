"""Joins of sales, snapshots, roster, group statistics and target horizons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.columns import KEY, OUTPUT_KEY, SALE_YEAR, SNAPSHOT_YEAR, TARGET_LABELS, \
    TARGET_MONTH_INDEX, attribute_columns


def join_attributes(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each sale with the attributes of its parcel's snapshot of the sale's own year.

    A left equi-join on (parcelid, year): unmatched sales stay with null attributes and the
    row count equals the sales count.  Both sides are large, so this is a sort-merge join
    shuffled on the keys; adaptive execution splits skewed keys.
    """
    attrs = attribute_columns(snapshots)
    right = snapshots.withColumnRenamed(SNAPSHOT_YEAR, SALE_YEAR)
    joined = sales.join(right, [KEY, SALE_YEAR], "left")
    return joined.select(*[F.col(c) for c in sales.columns], *[F.col(c) for c in attrs])


def join_roster(roster: DataFrame, snapshots: DataFrame, year: int = 2016) -> DataFrame:
    """Every roster parcel with one snapshot year's attributes, keyed as ParcelId.

    The template columns of the roster are not carried; parcels without a row that year
    keep null attributes.
    """
    attrs = attribute_columns(snapshots)
    one_year = snapshots.where(F.col(SNAPSHOT_YEAR) == F.lit(year)).select(KEY, *attrs)
    keys = roster.select(KEY)
    joined = keys.join(one_year, KEY, "left")
    return joined.select(F.col(KEY).alias(OUTPUT_KEY), *attrs)


def join_group_lookup(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Attach per-group values; a row whose group has no entry (or a null key) gets nulls.

    Group tables hold one row per group, so adaptive execution broadcasts them when their
    measured size is small and shuffles otherwise.
    """
    return df.join(stats, keys, "left")


def expand_horizons(df: DataFrame, labels: list[str] = TARGET_LABELS,
                    month_of: dict[str, int] = TARGET_MONTH_INDEX) -> DataFrame:
    """Repeat each row once per target month, adding ``target`` and its month index ``m``.

    A generator over a fixed six-element array: no join, no shuffle.
    """
    horizons = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(month_of[t]).alias("m"))
                         for t in labels])
    return df.withColumn("__h", F.explode(horizons)) \
        .withColumn("target", F.col("__h.target")).withColumn("m", F.col("__h.m")).drop("__h")


def join_month_effect(df: DataFrame, effects: DataFrame, month_col: str,
                      out_col: str = "month_effect") -> DataFrame:
    """Attach the month effect of each row's month; a month without sales gets 0."""
    lookup = effects.select(F.col("month").alias("__m"), F.col("month_effect").alias("__e"))
    return (df.join(lookup, df[month_col] == lookup["__m"], "left")
            .withColumn(out_col, F.coalesce(F.col("__e"), F.lit(0.0))).drop("__m", "__e"))


def pivot_targets(long: DataFrame, value_col: str, key: str = OUTPUT_KEY,
                  labels: list[str] = TARGET_LABELS) -> DataFrame:
    """(key, target, value) rows to one row per key with a column per target label."""
    return (long.groupBy(key)
            .agg(*[F.max(F.when(F.col("target") == F.lit(t), F.col(value_col))).alias(t) for t in labels]))


def route_by_vintage(roster: DataFrame, per_snapshot: DataFrame, value_col: str,
                     labels: list[str] = TARGET_LABELS) -> DataFrame:
    """Six-month output: 2016 targets take the 2016 snapshot value, 2017 targets the 2017 one.

    ``per_snapshot`` holds (parcelid, year, value).  Values are matched by key; a parcel
    absent from a snapshot has null in that year's columns.
    """
    by_parcel = (per_snapshot.groupBy(KEY)
                 .agg(F.max(F.when(F.col(SALE_YEAR) == 2016, F.col(value_col))).alias("__v16"),
                      F.max(F.when(F.col(SALE_YEAR) == 2017, F.col(value_col))).alias("__v17")))
    joined = roster.select(KEY).join(by_parcel, KEY, "left")
    return joined.select(F.col(KEY).alias(OUTPUT_KEY),
                         *[F.col("__v16" if t.startswith("2016") else "__v17").alias(t) for t in labels])


def replicate_horizons(per_parcel: DataFrame, value_col: str, key: str = OUTPUT_KEY,
                       labels: list[str] = TARGET_LABELS) -> DataFrame:
    """Copy one value per parcel into all target columns."""
    return per_parcel.select(F.col(key), *[F.col(value_col).alias(t) for t in labels])
