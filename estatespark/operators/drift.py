"""How far the columns of two tables differ in distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatespark.columns import numeric_columns
from estatespark.session import stored


def _value_counts(left: DataFrame, right: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """How often each value of each column, null included, stands on either side.

    A value is in ``number`` or ``text``, by its column's kind.  Each side is read once.
    """
    def values(side: DataFrame, a: int, b: int) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.when(F.lit(c in numbers), F.col(c).cast("double")).alias("number"),
                                   F.when(F.lit(c in texts), F.col(c).cast("string")).alias("text"))
                          for c in [*numbers, *texts]])
        return side.select(F.inline(cells)).groupBy("column_name", "number", "text") \
            .agg((F.count(F.lit(1)) * a).alias("a"), (F.count(F.lit(1)) * b).alias("b"))

    return values(left, 1, 0).union(values(right, 0, 1)).groupBy("column_name", "number", "text") \
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def _running_counts(counts: DataFrame) -> DataFrame:
    """Replace the counts of each value by those of all values up to it.

    Values are spread over blocks by range.  Each block is summed up by itself and then moved up by
    the totals of the blocks before it, so no task orders a whole column.
    """
    blocks = stored(counts.repartitionByRange("column_name", "number")
                    .withColumn("block", F.spark_partition_id()), "value-blocks")
    before = Window.partitionBy("column_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    moved = blocks.groupBy("column_name", "block").agg(F.sum("a").alias("a"), F.sum("b").alias("b")) \
        .select("column_name", "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c} before") for c in "ab"])
    within = Window.partitionBy("column_name", "block").orderBy("number")
    return blocks.select("column_name", "block", *[F.sum(c).over(within).alias(c) for c in "ab"]) \
        .join(moved, ["column_name", "block"]) \
        .select("column_name", *[(F.col(c) + F.col(f"{c} before")).alias(c) for c in "ab"])


def column_drift(left: DataFrame, right: DataFrame, columns: list[str],
                 names: tuple[str, str] = ("train", "score")) -> DataFrame:
    """Compare each column's non-null values on both sides; one row for each column.

    ``gap`` runs from 0 (equal shares) to 1 (nothing in common).  For numbers it is the largest
    difference between both sides' shares of values up to any value (Kolmogorov-Smirnov), for text
    half the sum of differences between the shares of each text (total variation).  It is null
    where a side has no value.  Beside it stand each side's number of values and share of nulls,
    which is null for an empty table.
    """
    numbers = numeric_columns(left, columns)
    counts = stored(_value_counts(left, right, numbers, [c for c in columns if c not in numbers]), "value-counts")
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("column_name").agg(*[f for c, name in zip("ab", names) for f in (
        F.sum(F.when(has_value, F.col(c)).otherwise(0)).alias(f"{name}_values"), F.sum(c).alias(f"{name} rows"))])
    profile = left.sparkSession.createDataFrame([(c,) for c in columns], "column_name string") \
        .join(totals, "column_name", "left").select("column_name", *[f for name in names for f in (
            F.coalesce(f"{name}_values", F.lit(0)).alias(f"{name}_values"),
            F.when(F.col(f"{name} rows") > 0, 1 - F.col(f"{name}_values") / F.col(f"{name} rows"))
            .alias(f"{name}_null_share"))])

    apart = F.abs(F.col("a") / F.col(f"{names[0]}_values") - F.col("b") / F.col(f"{names[1]}_values"))
    filled = profile.where(" and ".join(f"{n}_values > 0" for n in names))
    gaps = _running_counts(counts.where("number is not null")).join(filled, "column_name") \
        .groupBy("column_name").agg(F.max(apart).alias("gap")) \
        .union(counts.where("text is not null").join(filled, "column_name")
               .groupBy("column_name").agg((F.sum(apart) / 2).alias("gap")))
    return profile.join(gaps, "column_name", "left")
