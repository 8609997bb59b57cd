"""Continuous jobs over the sale feed.

The feed arrives as Parquet files in a landing folder, in ``recorded_at`` order, with sales
up to 420 days after their date.  Each job keeps its progress in a checkpoint folder, so
a stop and restart resumes where it left off; sinks are written per micro-batch id (or
by Spark's file sink), so a replayed batch replaces its own output instead of adding to it.
A batch takes files up to a number of bytes, so many small files don't make many batches.

Cleaning is the batch cleaning (trim, ``yyyy-MM-dd`` layout, calendar check) applied per
row; exact repeats are dropped across the whole stream with state keyed by the four raw
columns.  No watermark is set, so a file may arrive however late and all its rows count; the
price is that the state keeps one key for every distinct row of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatespark.columns import KEY, LABEL, RECORDED_AT, SALE_DATE, SALE_YEAR, SNAPSHOT_YEAR, attribute_columns
from estatespark.functions.dates import month_index
from estatespark.sources.ingest import RAW_SALE_COLUMNS, parsed_sale_date, rejection_reason

#: Bytes of files that one batch takes, about; a larger file is a batch of its own.
BATCH_BYTES = 256 << 20


def read_feed(spark: SparkSession, landing: str, schema, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(landing))


def tag_stream(feed: DataFrame) -> DataFrame:
    """Distinct raw rows across the stream, with parsed date, year and rejection reason."""
    distinct = feed.select(*RAW_SALE_COLUMNS).dropDuplicates(RAW_SALE_COLUMNS)
    return (distinct.withColumn("_date", parsed_sale_date(F.col(SALE_DATE)))
            .withColumn("reason", rejection_reason(F.col(SALE_DATE))))


def clean_columns(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("_date").isNotNull()).select(
        F.col(KEY), F.col(LABEL), F.col("_date").alias(SALE_DATE), F.col(RECORDED_AT),
        F.year("_date").cast("int").alias(SALE_YEAR))


def run_sales_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, schema,
                     bytes_per_batch: int = BATCH_BYTES) -> None:
    """Ingest every file now in the landing folder; clean rows and rejects go to two tables."""
    tagged = tag_stream(read_feed(spark, landing, schema, bytes_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        clean_columns(batch).write.mode("overwrite").partitionBy(SALE_YEAR) \
            .parquet(f"{out_dir}/clean_sales/batch={batch_id}")
        batch.where(F.col("_date").isNull()).select(*RAW_SALE_COLUMNS, "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    query = (tagged.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean sales table written by the ingest stream, all batches together."""
    df = spark.read.option("basePath", f"{out_dir}/clean_sales").parquet(f"{out_dir}/clean_sales")
    return df.select(KEY, LABEL, SALE_DATE, RECORDED_AT, F.col(SALE_YEAR).cast("int").alias(SALE_YEAR))


def run_sales_enrich(spark: SparkSession, landing: str, snapshots: DataFrame, out_dir: str,
                     checkpoint: str, schema, bytes_per_batch: int = BATCH_BYTES) -> None:
    """Append each clean sale, joined to its own year's snapshot row, to a Parquet table.

    A stream-static left join: the snapshot table is read as a fixed table; Spark's file
    sink commits each batch once, so a restart neither loses nor repeats rows.  Every batch reads
    ``snapshots``, so give a written table, as ``ingest_snapshots`` returns, not one still to be cleaned.
    """
    sales = clean_columns(tag_stream(read_feed(spark, landing, schema, bytes_per_batch)))
    attrs = attribute_columns(snapshots)
    right = snapshots.withColumnRenamed(SNAPSHOT_YEAR, SALE_YEAR)
    enriched = sales.join(right, [KEY, SALE_YEAR], "left").select(
        KEY, LABEL, SALE_DATE, RECORDED_AT, SALE_YEAR, *attrs)
    query = (enriched.writeStream.format("parquet").option("path", f"{out_dir}/enriched")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/enriched")


def run_month_effect(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, schema,
                     bytes_per_batch: int = BATCH_BYTES) -> None:
    """Keep per-month label sums current; after each batch write the month-effect table.

    The aggregation state is one row per sale month (bounded by the calendar), kept without
    a watermark so that late sales still count for their month.
    """
    sales = clean_columns(tag_stream(read_feed(spark, landing, schema, bytes_per_batch)))
    labelled = sales.where(F.col(LABEL).isNotNull())
    sums = (labelled.groupBy(month_index(F.col(SALE_DATE)).alias("month"))
            .agg(F.count(LABEL).alias("sales"), F.sum(LABEL).alias("label_sum")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        everything = Window.partitionBy()
        table = batch.select("month", "sales", (
            F.col("label_sum") / F.col("sales")
            - F.sum("label_sum").over(everything) / F.sum("sales").over(everything)).alias("month_effect"))
        table.write.mode("overwrite").parquet(f"{out_dir}/month_effect/batch={batch_id:012d}")

    query = (sums.writeStream.outputMode("complete").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_month_effect(spark: SparkSession, out_dir: str) -> DataFrame:
    """The month-effect table after the latest batch."""
    folder = f"{out_dir}/month_effect"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch="))
    latest = names[-1]
    return spark.read.parquet(f"{folder}/{latest}").select(
        F.col("month").cast("int").alias("month"), F.col("sales").cast("bigint").alias("sales"), "month_effect")
