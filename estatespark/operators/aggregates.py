"""Group statistics: region counts, neighbourhood means and medians, month effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatespark.columns import LABEL, SALE_DATE, SNAPSHOT_YEAR
from estatespark.functions.dates import month_index


def region_counts(snapshots: DataFrame, levels: dict[str, str] | None = None,
                  year_col: str = SNAPSHOT_YEAR) -> DataFrame:
    """Rows per (year, level, region id); null regions are not counted.

    ``levels`` maps a level name to its column.  Counting aggregates map-side, so a city
    holding a tenth of all rows costs one partial count per partition.
    """
    levels = levels or {"zip": "regionidzip", "city": "regionidcity"}
    parts = []
    for level, col in levels.items():
        parts.append(snapshots.where(F.col(col).isNotNull())
                     .groupBy(year_col, F.col(col).alias("region_id")).count()
                     .select(year_col, F.lit(level).alias("level"), "region_id",
                             F.col("count").alias("parcels")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_stats(df: DataFrame, keys: list[str], mean_of: dict[str, str],
                median_of: dict[str, str], approx: bool = False, accuracy: int = 10000,
                count_as: str | None = None) -> DataFrame:
    """Means and medians of several columns per group.

    Exact medians interpolate the two middle values of an even count; ``approx`` takes them
    from a quantile sketch of bounded size instead (rank error about n / accuracy).
    """
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [F.avg(c).alias(name) for name, c in mean_of.items()]
    if approx:
        return df.groupBy(*keys).agg(*aggs, *[F.percentile_approx(c, 0.5, accuracy).cast("double").alias(name)
                                              for name, c in median_of.items()])
    around = [F.struct(F.count(c).alias("n"), F.percentile_approx(c, [0.499, 0.501], 10000).alias("range")).alias(name)
              for name, c in median_of.items()]
    groups = df.groupBy(*keys).agg(*aggs, *around)
    medians = _exact_medians(df, groups, keys, median_of)
    same = [groups[k].eqNullSafe(medians[f"__{k}"]) for k in keys]
    return groups.drop(*median_of).join(medians, same, "left").drop(*[f"__{k}" for k in keys])


def _exact_medians(df: DataFrame, groups: DataFrame, keys: list[str], median_of: dict[str, str]) -> DataFrame:
    """Exact medians per group, with the keys renamed to ``__<key>``.

    ``groups`` gives for each median the number of values and a narrow range, taken from a
    sketch, that surely holds the middle.  Values below the range are only counted, so a task
    orders about one value in 500 of its group, however large that is.
    """
    renamed = [f"__{k}" for k in keys]
    ranges = groups.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], *median_of)
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), ranges[name]["n"].alias("n"), df[c].cast("double").alias("value"),
                 ranges[name]["range"][0].alias("low"), ranges[name]["range"][1].alias("high"))
        for name, c in median_of.items()]))
    counted = df.join(ranges, [df[k].eqNullSafe(ranges[r]) for k, r in zip(keys, renamed)]) \
        .select(*renamed, values.alias("v")).select(*renamed, "v.*").where("value <= high") \
        .groupBy(*renamed, "name", "n", F.when(F.col("value") >= F.col("low"), F.col("value")).alias("value")).count()
    up_to = F.sum("count").over(Window.partitionBy(*renamed, "name").orderBy(F.asc_nulls_first("value")))
    ranked = counted.withColumn("up_to", up_to)

    def at(name: str, rank: str) -> Column:
        return F.min(F.when((F.col("name") == name) & (F.col("up_to") >= F.expr(rank)), F.col("value")))

    return ranked.groupBy(*renamed).agg(*[
        ((at(name, "(n + 1) div 2") + at(name, "n div 2 + 1")) / 2).alias(name) for name in median_of])


def month_effect(clean_sales: DataFrame, date_col: str = SALE_DATE, label: str = LABEL) -> DataFrame:
    """Per sale month: count and the month's mean label minus the mean over all labelled sales.

    Partial sums per month are aggregated first; the overall mean comes from those few
    totals (one row per month), never from a second pass over the sales.
    """
    labelled = clean_sales.where(F.col(label).isNotNull())
    per_month = (labelled.groupBy(month_index(F.col(date_col)).alias("month"))
                 .agg(F.count(label).alias("sales"), F.sum(label).alias("__sum")))
    everything = Window.partitionBy()
    return per_month.select(
        "month", "sales",
        (F.col("__sum") / F.col("sales")
         - F.sum("__sum").over(everything) / F.sum("sales").over(everything)).alias("month_effect"))


def month_coverage(clean_sales: DataFrame, first_month: int = 1, last_month: int = 21,
                   late_days: int = 30, base_year: int = 2016) -> DataFrame:
    """Sales, labelled sales and late arrivals for each month of a fixed calendar span.

    Late means recorded more than ``late_days`` after the sale date's midnight UTC.
    """
    spark = clean_sales.sparkSession
    m = month_index(F.col(SALE_DATE), base_year)
    late = F.unix_micros(F.col("recorded_at")) > (F.unix_date(F.col(SALE_DATE)) + late_days) * F.lit(86400 * 1000000)
    counts = (clean_sales.groupBy(m.alias("month"))
              .agg(F.count(F.lit(1)).alias("sales"), F.count(LABEL).alias("labelled"),
                   F.count(F.when(late, 1)).alias("late")))
    spine = spark.range(first_month, last_month + 1).select(F.col("id").cast("int").alias("month"))
    year = F.lit(base_year) + F.floor((F.col("month") - 1) / 12)
    mon = (F.col("month") - 1) % 12 + 1
    return (spine.join(counts, "month", "left")
            .select("month",
                    F.format_string("%04d-%02d", year.cast("int"), mon.cast("int")).alias("year_month"),
                    F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                    F.coalesce("labelled", F.lit(0)).cast("bigint").alias("labelled"),
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late")))


def label_percentiles(df: DataFrame, label: str = LABEL, approx: bool = False,
                      accuracy: int = 10000) -> DataFrame:
    """The label's percentiles 0 to 100: exact with linear interpolation, or from a sketch.

    The exact form's buffer holds one entry per distinct label value (labels carry four
    decimals, so the count is bounded); the sketch form has a fixed size.  Percent 0 and
    100 are always the exact minimum and maximum.
    """
    grid = [p / 100.0 for p in range(101)]
    y = F.col(label)
    labelled = df.where(y.isNotNull())
    pct = F.percentile_approx(y, grid, accuracy) if approx else F.percentile(y, F.array(*[F.lit(g) for g in grid]))
    row = labelled.agg(pct.alias("__p"), F.min(y).alias("__lo"), F.max(y).alias("__hi"))
    out = row.select(F.posexplode("__p").alias("percent", "value"), "__lo", "__hi")
    return out.select(F.col("percent").cast("int").alias("percent"),
                      F.when(F.col("percent") == 0, F.col("__lo"))
                      .when(F.col("percent") == 100, F.col("__hi"))
                      .otherwise(F.col("value")).cast("double").alias("value"))
