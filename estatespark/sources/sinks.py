"""The six-month output file: a header, no index column, five-decimal values."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatespark.columns import KEY, OUTPUT_KEY, TARGET_LABELS


def format_output(wide: DataFrame, decimals: int = 5) -> DataFrame:
    """Values as text with a fixed number of decimals; nulls stay null and are written empty."""
    pattern = f"%.{decimals}f"
    cols = [F.col(OUTPUT_KEY).cast("bigint").cast("string").alias(OUTPUT_KEY)]
    cols += [F.when(F.col(f"`{c}`").isNotNull(), F.format_string(pattern, F.col(f"`{c}`"))).alias(c)
             for c in TARGET_LABELS]
    return wide.select(*cols)


def output_file_name(now: datetime | None = None) -> str:
    """``sub<yyyyMMdd_HHmmss>.csv``, stamped with the write time."""
    stamp = (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")
    return f"sub{stamp}.csv"


def write_output(wide: DataFrame, out_dir: str, single_file: bool = False) -> str:
    """Write the output as comma-separated text with a header line; return the folder written.

    Spark writes one part file per partition, each with its header.  ``single_file`` funnels
    the rows through one task and is meant only for outputs that fit one machine.
    """
    path = f"{out_dir.rstrip('/')}/{output_file_name()}"
    text = format_output(wide)
    if single_file:
        text = text.coalesce(1)
    text.write.mode("errorifexists").option("header", True).option("emptyValue", "").csv(path)
    return path


def read_output_lines(spark, path: str) -> DataFrame:
    """Read written output back as text: one row per data line, fields exactly as written."""
    header = ",".join([OUTPUT_KEY] + TARGET_LABELS)
    lines = spark.read.text(path).where(F.col("value") != F.lit(header))
    parts = F.split(F.col("value"), ",", -1)
    return lines.select(parts.getItem(0).cast("bigint").alias(OUTPUT_KEY),
                        *[parts.getItem(i + 1).alias(c) for i, c in enumerate(TARGET_LABELS)])


#: A decimal number as text.
NUMBER = r"^[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?$"


def check_output(spark: SparkSession, path: str, roster: DataFrame, roster_key: str = KEY) -> DataFrame:
    """Compare a written output, as read back, with the roster: one row for each of six checks.

    ``columns`` counts header names that stand in their place and ``rows`` the data lines.  The
    others count faults: roster parcels without a line, ids that aren't on the roster, ids on
    several lines, and values that are empty or no finite number.  The order of lines is free.
    """
    lines = spark.read.option("header", True).csv(path)
    header = [OUTPUT_KEY, *TARGET_LABELS]
    in_place = sum(a == b for a, b in zip(lines.columns, header)) if len(lines.columns) == len(header) else 0
    fields = lines.toDF(*[f"f{i}" for i in range(len(lines.columns))])
    bad = [F.when(F.col(f"f{i}").rlike(NUMBER) & (F.abs(F.col(f"f{i}").try_cast("double")) < float("inf")), 0).otherwise(1)
           if i < len(fields.columns) else F.lit(1) for i in range(1, len(header))]
    key = F.coalesce(F.col("f0").try_cast("bigint").cast("string"), "f0", F.lit(""))
    written = fields.groupBy(key.alias("id")).agg(F.count(F.lit(1)).alias("lines"), F.sum(sum(bad, F.lit(0))).alias("bad"))
    wanted = roster.groupBy(F.col(roster_key).cast("string").alias("id")).agg(F.count(F.lit(1)).alias("wanted"))
    counts = written.join(wanted, "id", "full").agg(
        F.sum("wanted").alias("roster"), F.sum("lines").alias("lines"),
        F.count(F.when(F.col("lines").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("wanted").isNull(), 1)).alias("unknown"),
        F.count(F.when(F.col("lines") > 1, 1)).alias("repeated"), F.sum("bad").alias("bad"))
    checks = [("columns", F.lit(len(header)), F.lit(in_place)), ("rows", F.col("roster"), F.col("lines")),
              *[(name, F.lit(0), F.col(column)) for name, column in (
                  ("missing_parcels", "missing"), ("unknown_parcels", "unknown"),
                  ("repeated_parcels", "repeated"), ("bad_values", "bad"))]]
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), whole(expected).alias("expected"), whole(found).alias("found"))
        for name, expected, found in checks]))).withColumn("passed", F.col("expected") == F.col("found"))


def require_shape(checks: DataFrame) -> None:
    """Raise an error if an output's columns or number of rows differ from the roster's."""
    wrong = checks.where("check in ('columns', 'rows') and not passed").collect()
    if wrong:
        raise ValueError("; ".join(f"{r['check']}: expected {r['expected']}, found {r['found']}" for r in wrong))
