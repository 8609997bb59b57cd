"""Data profiles: null shares, sparse and constant columns, category detection, label bins.

Each profile is one aggregation over the table (one output value per column), then an
``unpivot`` to one row per column.  Profiles are small, so recipes collect them to choose
columns on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatespark.columns import KEY, SNAPSHOT_YEAR, attribute_columns
from estatespark.functions.scalars import plain_text

# Name parts that mark a count or area column as numeric rather than a category.
NON_CATEGORY_NAME_PARTS = ["sqft", "cnt", "nbr", "number"]


def null_counts(df: DataFrame, columns: list[str], group_by: list[str] | None = None) -> DataFrame:
    """(group..., column_name, nulls, rows) from a single aggregation pass."""
    group_by = group_by or []
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                                for i, c in enumerate(columns)]))
    return wide.select(*group_by, stack.alias("__s"), F.col("__rows").alias("rows")) \
        .select(*group_by, "__s.column_name", "__s.nulls", "rows")


def null_profile(df: DataFrame, columns: list[str], group_by: list[str]) -> DataFrame:
    """Share of nulls per group and column, ranked largest first (ties by column name)."""
    counts = null_counts(df, columns, group_by)
    pct = (F.lit(100.0) * F.col("nulls") / F.col("rows"))
    w = Window.partitionBy(*group_by).orderBy(F.desc("null_percent"), F.asc("column_name"))
    return (counts.withColumn("null_percent", pct)
            .withColumn("rank", F.row_number().over(w).cast("int")))


def sparse_columns(df: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Columns whose null fraction is strictly above ``threshold`` (all rows counted)."""
    counts = null_counts(df, df.columns)
    return (counts.where(F.col("nulls") > 0)
            .select("column_name", (F.col("nulls") / F.col("rows")).alias("null_fraction"))
            .where(F.col("null_fraction") > F.lit(threshold)))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding exactly one distinct non-null value, with that value as plain text.

    min == max over non-null values decides it in one pass; an all-null column has no
    minimum and does not qualify.  Text compares exactly.
    """
    fields = [f for f in df.schema.fields
              if isinstance(f.dataType, (T.NumericType, T.StringType, T.BooleanType, T.DateType, T.TimestampType))]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 (F.col(f"lo{i}") == F.col(f"hi{i}")).alias("single"),
                 plain_text(F.col(f"lo{i}"), f.dataType).alias("value"))
        for i, f in enumerate(fields)]))
    return wide.select(stack.alias("__s")).where(F.coalesce(F.col("__s.single"), F.lit(False))) \
        .select("__s.column_name", "__s.value")


def name_excluded(name: str, parts: list[str] = NON_CATEGORY_NAME_PARTS) -> bool:
    return any(p in name for p in parts)


def distinct_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct non-null values per column, plus 1 when the column has a null.

    The columns are unpivoted to (column, value text) pairs and de-duplicated with a
    map-side combine, then counted per column: one shuffle for all columns.
    """
    if not columns:
        spark = df.sparkSession
        return spark.createDataFrame([], "column_name string, distinct_values bigint")
    fields = {f.name: f.dataType for f in df.schema.fields}
    texts = [F.when(F.col(f"`{c}`").isNotNull(), plain_text(F.col(f"`{c}`"), fields[c])).alias(c)
             for c in columns]
    long = df.select(*texts).unpivot([], columns, "column_name", "value")
    pairs = long.distinct()
    return pairs.groupBy("column_name").agg(
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("distinct_values"))


def detect_categoricals(df: DataFrame, features: list[str], max_values: int = 1000) -> DataFrame:
    """Per feature: distinct values, whether its name marks it numeric, and the category verdict."""
    counts = distinct_value_counts(df, features)
    spark = df.sparkSession
    names = spark.createDataFrame([(c, name_excluded(c)) for c in features],
                                  "column_name string, name_excluded boolean")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    "name_excluded")
            .withColumn("is_categorical", (F.col("distinct_values") < F.lit(max_values)) & ~F.col("name_excluded")))


def feature_label_profile(df: DataFrame, columns: list[str], label: str, bins: int = 10) -> DataFrame:
    """Label count, mean, min and max per equal-width bin of each numeric column.

    Bin 0 holds nulls; a constant column is all bin 1; otherwise the top value falls in
    the last bin.  Bounds come from one min/max pass; the histogram is one unpivot and one
    aggregation with map-side combine.
    """
    labelled = df.where(F.col(label).isNotNull())
    bounds = labelled.agg(*[F.min(F.col(f"`{c}`").cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                          *[F.max(F.col(f"`{c}`").cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)])
    bounds_long = bounds.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
        for i, c in enumerate(columns)])).alias("__b")).select("__b.*")
    long = labelled.select(F.col(label).alias("__y"), *[F.col(f"`{c}`").cast("double").alias(c) for c in columns]) \
        .unpivot(["__y"], columns, "column_name", "x")
    joined = long.join(F.broadcast(bounds_long), "column_name")
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = (F.when(F.col("x").isNull(), F.lit(0))
         .when(F.col("lo") == F.col("hi"), F.lit(1))
         .otherwise(F.least(F.lit(bins), F.floor(F.lit(bins) * (F.col("x") - F.col("lo"))
                                                  / (F.col("hi") - F.col("lo"))).cast("int") + 1)))
    hist = (joined.withColumn("bin", b.cast("int"))
            .groupBy("column_name", "bin", "lo", "hi")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("__y").alias("mean_label"),
                 F.min("__y").alias("min_label"), F.max("__y").alias("max_label")))
    return hist.select(
        "column_name", "bin",
        F.when(F.col("bin") > 0, F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") > 0, F.col("lo") + F.col("bin") * width).alias("upper"),
        "rows", "mean_label", "min_label", "max_label")


def rank_report(df: DataFrame, value_col: str, name_col: str) -> DataFrame:
    """Largest value first, ties by name, with a 1-based rank."""
    w = Window.orderBy(F.desc(value_col), F.asc(name_col))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def check_shape(df: DataFrame, expected_rows: int | None = None,
                expected_columns: list[str] | None = None) -> dict:
    """Row and column counts, checked against expectations when given."""
    rows = df.count()
    report = {"rows": rows, "columns": len(df.columns)}
    if expected_rows is not None and rows != expected_rows:
        raise AssertionError(f"expected {expected_rows} rows, found {rows}")
    if expected_columns is not None and list(df.columns) != list(expected_columns):
        raise AssertionError(f"expected columns {expected_columns}, found {df.columns}")
    return report


def attribute_changes(snapshots: DataFrame, before: int, after: int) -> DataFrame:
    """How each attribute changed between two snapshot years, over the parcels that have both.

    Each parcel counts once for a column: ``filled`` (a value only later), ``emptied`` (a value
    only before), ``changed`` (two different values) or ``same`` (equal values, or none).
    """
    attrs = attribute_columns(snapshots)
    sides = [snapshots.where(F.col(SNAPSHOT_YEAR) == year).select(
        KEY, *[F.col(c).alias(f"{side} {c}") for c in attrs]) for side, year in (("old", before), ("new", after))]
    count = lambda condition: F.count(F.when(condition, 1))

    def changes(name: str) -> Column:
        old, new = F.col(f"old {name}"), F.col(f"new {name}")
        return F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("parcels"),
                        count(old.isNull() & new.isNotNull()).alias("filled"),
                        count(old.isNotNull() & new.isNull()).alias("emptied"),
                        count(old != new).alias("changed"), count(old.eqNullSafe(new)).alias("same"))

    return sides[0].join(sides[1], KEY).agg(F.array(*map(changes, attrs)).alias("all")).select(F.inline("all"))
