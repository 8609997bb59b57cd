"""Turn a raw document table into a training mix, stage by stage.

Each stage reads what the one before it kept.  ``run`` writes every stage's result as Parquet in
a new folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatespark.llm.compression_quality import compression_quality
from estatespark.llm.decontaminate import drop_benchmark_spans
from estatespark.llm.mixture import mix_sources
from estatespark.llm.near_duplicates import keep_first_of_class
from estatespark.llm.queries import MIX_WEIGHTS, held_out, read, with_domain
from estatespark.llm.repeated_spans import drop_repeated_spans
from estatespark.llm.samples import labelled_texts
from estatespark.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the compression classifier finds at least as likely good as bad."""
    examples = labelled_texts(docs, read(spark, sf_dir, "labels").where(~held_out(3, 1)), "quality")
    return compression_quality(docs, examples, keep=docs.columns, score_col="quality score") \
        .where("`quality score` >= 0.5").drop("quality score")


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    return keep_first_of_class(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    cut = drop_repeated_spans(docs, removed_col="removed bytes")
    return updated_length(cut.where("`removed bytes` = 0 or text rlike '[^\\\\s]'").drop("removed bytes"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut test items out of the documents; drop documents that consist mostly of them."""
    return updated_length(drop_benchmark_spans(docs, read(spark, sf_dir, "benchmark")))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix; ``epochs`` says how often each is read.

    It replaces a column of that name.  Documents without an id can't be told apart: if one of them
    is chosen, all are.
    """
    chosen = mix_sources(with_domain(docs), ["domain", "lang", "source"], MIX_WEIGHTS) \
        .groupBy(F.col("doc_id").alias("chosen id")).agg(F.countDistinct("epoch").alias("times chosen"))
    return docs.drop("epochs").join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen id"))).drop("chosen id") \
        .withColumnRenamed("times chosen", "epochs")


def updated_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_class),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the training mix."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
