"""Category encodings: code books of sorted distinct values and ordered target statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatespark.session import stored


def code_book(df: DataFrame, columns: list[str], group_by: list[str] | None = None,
              null_text: str | None = None) -> DataFrame:
    """One row per (group..., column, distinct value) with its 0-based rank as ``code``.

    Values are ranked by binary comparison of their UTF-8 text, which is Unicode code point
    order: upper case before lower case, a leading space first; nothing is trimmed or
    folded.  With ``null_text`` a null is read as that text; otherwise nulls get no code.

    Distinct values are cut into ranges, ranked inside their range and moved up by the number
    of values in earlier ranges, so a vocabulary of any size is spread over tasks.
    """
    group_by = group_by or []
    cols = [F.col(c) for c in group_by]
    values = [(F.coalesce(F.col(c), F.lit(null_text)) if null_text is not None else F.col(c)).alias(c)
              for c in columns]
    long = df.select(*cols, *values).unpivot(group_by, columns, "column_name", "value")
    book = [*group_by, "column_name"]
    ranges = stored(long.where(F.col("value").isNotNull()).distinct()
                    .repartitionByRange(*book, "value").withColumn("__range", F.spark_partition_id()), "code-ranges")
    earlier = Window.partitionBy(*book).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*book, "__range").count() \
        .withColumn("__start", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    inside = F.row_number().over(Window.partitionBy(*book, "__range").orderBy("value"))
    return ranges.join(starts, [*book, "__range"]) \
        .select(*book, "value", (F.col("__start") + inside - 1).cast("int").alias("code"))


def apply_code_book(df: DataFrame, book: DataFrame, columns: list[str],
                    group_by: list[str] | None = None, null_text: str | None = None) -> DataFrame:
    """Replace each text column by its code (int), matching on group keys and value.

    The book is stored once and joined per column; adaptive execution broadcasts a column's
    part when its measured size is small and shuffles it otherwise.
    """
    group_by = group_by or []
    book = stored(book, "code-book")
    out = df
    for c in columns:
        lookup = (book.where(F.col("column_name") == F.lit(c))
                  .select(*group_by, F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__code_{c}")))
        key = F.coalesce(F.col(c), F.lit(null_text)) if null_text is not None else F.col(c)
        out = out.withColumn(f"__v_{c}", key)
        out = out.join(lookup, [*group_by, f"__v_{c}"], "left")
        out = out.withColumn(c, F.col(f"__code_{c}")).drop(f"__v_{c}", f"__code_{c}")
    return out.select(*df.columns)


def ordered_target_encode(df: DataFrame, columns: list[str], label: str, seed: int, row_id: str,
                          prior_weight: float = 1.0, buckets: int = 256,
                          border: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Ordered target statistics for categorical columns.

    Rows are put in a random order given by a seeded hash of ``row_id``.  Each row's value
    of column c becomes ``(sum of targets of earlier rows with the same value + a * prior) /
    (count of those + a)``, with the mean target as prior, so a row never sees its own label.
    The target is the label itself, or with ``border`` the indicator label > border, whose
    statistic (a share in [0, 1]) is not moved by a few extreme labels.

    Returns ``(encoded, statistics)``: ``encoded`` holds ``row_id`` and one double column per
    categorical column; ``statistics`` holds (column_name, value, stat) over all rows, for
    scoring new rows with :func:`apply_target_statistics`.

    All columns are handled at once in long form (row, column, value text), so the plan has
    a fixed size.  Skew: one category may hold a large share of the rows.  The order is cut
    into hash buckets; per (column, value, bucket) totals come from a partially aggregated
    group-by, prefix sums run over those small totals, and the running sum inside a bucket
    uses a window partitioned by (column, value, bucket), so no task holds a whole hot
    category.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(row_id))
    target = F.col(label).cast("double")
    if border is not None:
        target = F.when(F.col(label).isNotNull(), (F.col(label) > F.lit(float(border))).cast("double"))
    base = df.select(F.col(row_id), target.alias("__y"),
                     F.shiftrightunsigned(h, 1).alias("__ord"),
                     *[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    base = base.withColumn("__bucket", (F.col("__ord") % F.lit(buckets)).cast("int"))
    # The prior is one number, fitted once and used as a literal.
    prior_value = base.agg(F.avg("__y")).first()[0]
    prior = F.lit(float(prior_value if prior_value is not None else 0.0))
    a = F.lit(float(prior_weight))
    long = base.unpivot([row_id, "__y", "__ord", "__bucket"], columns, "column_name", "value")
    totals = (long.groupBy("column_name", "value", "__bucket")
              .agg(F.sum("__y").alias("__bs"), F.count("__y").alias("__bc")))
    group = Window.partitionBy("column_name", "value")
    earlier = group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (totals.withColumn("__ps", F.coalesce(F.sum("__bs").over(earlier), F.lit(0.0)))
              .withColumn("__pc", F.coalesce(F.sum("__bc").over(earlier), F.lit(0))))
    lookup = totals.select(F.col("column_name").alias("__tc"), F.col("value").alias("__tv"),
                           F.col("__bucket").alias("__tb"), "__ps", "__pc")
    cond = ((long["column_name"] == lookup["__tc"]) & long["value"].eqNullSafe(lookup["__tv"])
            & (long["__bucket"] == lookup["__tb"]))
    # The random order is (bucket, key): earlier buckets first, then earlier keys.
    running = Window.partitionBy("column_name", "value", "__bucket").orderBy("__ord") \
        .rowsBetween(Window.unboundedPreceding, -1)
    stat = (long.join(lookup, cond, "left")
            .withColumn("__rs", F.coalesce(F.sum("__y").over(running), F.lit(0.0)))
            .withColumn("__rc", F.coalesce(F.count("__y").over(running), F.lit(0)))
            .withColumn("__stat", (F.col("__ps") + F.col("__rs") + a * prior)
                        / (F.col("__pc") + F.col("__rc") + a)))
    encoded = stat.groupBy(row_id).agg(*[
        F.max(F.when(F.col("column_name") == F.lit(c), F.col("__stat"))).alias(c) for c in columns])
    full = (totals.groupBy("column_name", "value")
            .agg(((F.sum("__bs") + a * prior) / (F.sum("__bc") + a)).alias("stat")))
    return encoded, full.withColumn("prior", prior)


def apply_target_statistics(df: DataFrame, statistics: DataFrame, columns: list[str],
                            out_names: dict[str, str] | None = None) -> DataFrame:
    """Replace categorical columns by their full-data statistic; unseen values get the prior.

    The statistics table has one row per (column, value), so adaptive execution
    broadcasts each slice when it is small.
    """
    out_names = out_names or {c: c for c in columns}
    prior_row = statistics.select("prior").limit(1).collect()
    prior = float(prior_row[0]["prior"]) if prior_row else 0.0
    out = df
    for c in columns:
        lookup = statistics.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias("__v"), F.col("stat").alias("__s"))
        out = (out.withColumn("__k", F.col(f"`{c}`").cast("string"))
               .join(lookup, F.col("__k").eqNullSafe(F.col("__v")), "left")
               .withColumn(out_names[c], F.coalesce(F.col("__s"), F.lit(prior)))
               .drop("__k", "__v", "__s"))
    return out

