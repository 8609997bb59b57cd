"""Loading and cleaning of the three input tables.

The sale feed arrives as text dates with stray white space, malformed values and exact
repeats.  ``clean_sales`` turns it into typed rows and sets malformed ones aside with a
reason; ``clean_snapshots`` collapses repeated snapshot rows to one per parcel and year.
Both are lazy DataFrames, so downstream filters and projections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatespark.columns import KEY, LABEL, RECORDED_AT, SALE_DATE, SALE_YEAR, SNAPSHOT_YEAR
from estatespark.operators.joins import join_attributes

# A valid sale date reads yyyy-MM-dd after trimming: four, two and two digits.
DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"

# Attributes that are text; all others are numbers.
TEXT_ATTRIBUTES = ["hashottuborspa", "propertycountylandusecode", "propertyzoningdesc", "fireplaceflag",
                   "taxdelinquencyflag"]

RAW_SALE_COLUMNS = [KEY, LABEL, SALE_DATE, RECORDED_AT]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             date_columns: list[str] | None = None) -> DataFrame:
    """Read a delimited file with a header.

    Give a schema where one is known: inference reads ``0100`` as 100 and turns a column
    with a single ``NA`` into text.  Named date columns are parsed as ``yyyy-MM-dd``.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    for name in date_columns or []:
        df = df.withColumn(name, F.try_to_date(stripped(F.col(name).cast("string")), DATE_FORMAT))
    return df


def read_text_table(spark: SparkSession, paths: list[str], line_breaks: bool = True) -> DataFrame:
    """Read sales or snapshots from comma-separated UTF-8 files with header lines.

    Types follow from the column names, never from the values.  Quotes inside a quoted value
    are doubled, and a quoted value may hold commas, backslashes and line breaks.  Nothing
    between two commas is null; ``""`` is the empty text.  A number or time that can't be read
    raises an error.  Where no value holds a line break, ``line_breaks=False`` lets Spark split
    large files over tasks.
    """
    # Spark reads both kinds of empty value as null unless null has a text of its own: a NUL character.
    text = spark.read.options(header=True, nullValue="\0", multiLine=line_breaks, lineSep="\n", escape='"',
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(paths)
    known = {KEY: "bigint", SNAPSHOT_YEAR: "int", RECORDED_AT: "timestamp", SALE_DATE: "string",
             **dict.fromkeys(TEXT_ATTRIBUTES, "string")}
    return text.select(*[F.col(c).cast(known.get(c, "double")).alias(c) for c in text.columns])


def stripped(text: Column) -> Column:
    """Text without white space at either end: spaces, tabs, line breaks and form feeds."""
    return F.btrim(text, F.lit(" \t\n\r\x0b\x0c"))


def parsed_sale_date(raw_date: Column) -> Column:
    """The sale date as a date, or null when missing, of another layout or not on the calendar."""
    text = stripped(raw_date)
    return F.when(text.rlike(DATE_LAYOUT), F.try_to_date(text, DATE_FORMAT))


def rejection_reason(raw_date: Column) -> Column:
    text = stripped(raw_date)
    return (F.when(raw_date.isNull(), F.lit("missing_date"))
            .when(~text.rlike(DATE_LAYOUT), F.lit("bad_layout"))
            .when(F.try_to_date(text, DATE_FORMAT).isNull(), F.lit("not_a_calendar_date")))


def tag_sales(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with the parsed date and, for bad rows, the reason they are set aside.

    Exact repeats (all four raw columns equal) count once.  The distinct is an aggregation
    with map-side combine, so a heavily repeated row costs one entry per partition.
    """
    distinct_raw = raw.select(*RAW_SALE_COLUMNS).distinct()
    return (distinct_raw
            .withColumn("_date", parsed_sale_date(F.col(SALE_DATE)))
            .withColumn("reason", rejection_reason(F.col(SALE_DATE))))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Clean sales: parcelid, logerror, transactiondate (date), recorded_at, year."""
    return (tagged.where(F.col("_date").isNotNull())
            .select(F.col(KEY), F.col(LABEL), F.col("_date").alias(SALE_DATE),
                    F.col(RECORDED_AT), F.year("_date").cast("int").alias(SALE_YEAR)))


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Raw rows whose sale date is missing or malformed, with the reason."""
    return tagged.where(F.col("_date").isNull()).select(*RAW_SALE_COLUMNS, "reason")


def clean_sales(raw: DataFrame) -> DataFrame:
    return clean_rows(tag_sales(raw))


def quarantined_sales(raw: DataFrame) -> DataFrame:
    return rejected_rows(tag_sales(raw))


def clean_snapshots(attributes: DataFrame) -> DataFrame:
    """One row per (parcelid, snapshot_year); values and types unchanged.

    Rows sharing both keys are exact copies, so any one of them stands for the group.
    """
    return attributes.dropDuplicates([KEY, SNAPSHOT_YEAR])


def ingest_sales(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write clean sales partitioned by year and the quarantine table; return both read back."""
    spark = raw.sparkSession
    tagged_path, clean_path, quarantine_path = (f"{out_dir}/{n}" for n in ("tagged_sales", "clean_sales", "quarantine"))
    # The feed is read and de-duplicated once; both tables are cut from the tagged rows.
    tag_sales(raw).write.mode("errorifexists").parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)
    clean_rows(tagged).write.mode("errorifexists").partitionBy(SALE_YEAR).parquet(clean_path)
    rejected_rows(tagged).write.mode("errorifexists").parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).select(KEY, LABEL, SALE_DATE, RECORDED_AT,
                                                  F.col(SALE_YEAR).cast("int").alias(SALE_YEAR))
    return clean, spark.read.parquet(quarantine_path)


def ingest_snapshots(attributes: DataFrame, out_dir: str) -> DataFrame:
    """Write clean snapshots partitioned by snapshot year and return the table read back."""
    spark = attributes.sparkSession
    path = f"{out_dir}/snapshots"
    clean_snapshots(attributes).write.mode("errorifexists").partitionBy(SNAPSHOT_YEAR).parquet(path)
    back = spark.read.parquet(path)
    return back.select(*[F.col(c).cast("int").alias(c) if c == SNAPSHOT_YEAR else F.col(c)
                         for c in attributes.columns])


def ingest_text_files(spark: SparkSession, sales_paths: list[str], snapshot_paths: list[str],
                      out_dir: str) -> DataFrame:
    """Clean sales with the attributes of their own year, from delimited text files alone.

    Writes clean sales, the quarantine of sales without a valid date, and clean snapshots
    under ``out_dir``.
    """
    sales, _quarantine = ingest_sales(read_text_table(spark, sales_paths), out_dir)
    return join_attributes(sales, ingest_snapshots(read_text_table(spark, snapshot_paths), out_dir))
