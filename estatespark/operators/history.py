"""What was already on record at a row's date: counts and means free of later knowledge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatespark.columns import LABEL, RECORDED_AT, SALE_DATE
from estatespark.session import stored

SECONDS_A_DAY = 86_400


def add_known_errors(sales: DataFrame, groups: dict[str, str | None]) -> DataFrame:
    """Add, for each group, how many labelled sales were known at a sale's date and their mean label.

    ``groups`` maps a name to its column, or to None for all sales together; the new columns are
    ``<name>_sales`` and ``<name>_error``.  A sale is known from the day after its ``recorded_at``
    on, in UTC, and never to itself.  A null group has no sales.  An empty table stays empty.

    Sales are summed up by group and day before they are ordered, so the longest window holds one
    row for each day of the calendar, however many sales a group has.
    """
    names = sales.columns
    rows = stored(sales.withColumns({
        "asked": F.unix_date(SALE_DATE).cast("long"),
        "known": F.when(F.col(LABEL).isNotNull(), F.floor(F.unix_seconds(RECORDED_AT) / SECONDS_A_DAY))}), "sales")
    itself = F.coalesce(F.col("known") < F.col("asked"), F.lit(False))
    earlier = Window.partitionBy("group").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    for name, column in groups.items():
        group = F.col(column) if column else F.lit(0)
        recorded = rows.where(group.isNotNull() & F.col("known").isNotNull()) \
            .groupBy(group.alias("group"), F.col("known").alias("day")) \
            .agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("total"))
        asked = rows.where(group.isNotNull()).select(group.alias("group"), F.col("asked").alias("day")).distinct()
        known = recorded.withColumn("wanted", F.lit(False)) \
            .unionByName(asked.withColumn("wanted", F.lit(True)), allowMissingColumns=True) \
            .select("group", "day", "wanted", F.sum("n").over(earlier).alias("n"), F.sum("total").over(earlier).alias("total")) \
            .where("wanted").drop("wanted")
        others = F.coalesce("n", F.lit(0)) - F.when(itself & group.isNotNull(), 1).otherwise(0)
        total = F.col("total") - F.when(itself, F.col(LABEL)).otherwise(0.0)
        rows = rows.join(known, (group == F.col("group")) & (F.col("asked") == F.col("day")), "left") \
            .withColumns({f"{name}_sales": others.cast("long"), f"{name}_error": F.when(others > 0, total / others)}) \
            .drop("group", "day", "n", "total")
    return rows.select(*names, *[f"{name}_{what}" for name in groups for what in ("sales", "error")])
