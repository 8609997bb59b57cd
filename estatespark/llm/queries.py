"""Corpus jobs over a folder of tables: one function of (spark, folder) for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatespark.llm.compression_quality import compression_quality
from estatespark.llm.decontaminate import benchmark_hits
from estatespark.llm.fill_in_middle import fill_in_middle, restored
from estatespark.llm.language import identify_language
from estatespark.llm.language_model import language_model_scores
from estatespark.llm.licenses import license_scan
from estatespark.llm.mixture import mix_sources
from estatespark.llm.near_duplicates import near_duplicates
from estatespark.llm.personal_data import CARD, EMAIL, IP, KINDS, PHONE, personal_data
from estatespark.llm.repeated_spans import drop_repeated_spans
from estatespark.llm.rules import BASE, WEB_TEXT, passes, rule_ledger
from estatespark.llm.samples import labelled_texts
from estatespark.llm.texts import hash_bucket
from estatespark.llm.token_alignment import alignment_quality
from estatespark.llm.toxicity import toxicity_scores

#: Kind of publication of each source of the corpus; a source not listed is "other".
DOMAINS = {
    "web": ("src0", "src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "reference": ("src10", "src11", "src12", "src13", "src14"),
    "forum": ("src15", "src16", "src17", "src18", "src19"),
}

#: Relative weights in the training mix, by place in the tree of domain, language and source.
#: Every domain has one, also that of unlisted and missing sources.  Languages and sources without
#: one follow their size.
MIX_WEIGHTS = {
    ("web",): 0.4, ("reference",): 0.3, ("news",): 0.2, ("forum",): 0.1, ("other",): 0.1,
    ("web", "en"): 0.5, ("news", "en"): 0.5, ("reference", "en"): 0.5, ("forum", "en"): 0.5,
}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(buckets: int, bucket: int):
    """True for documents that no model may learn from."""
    return hash_bucket(F.col("doc_id"), buckets) == bucket


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the column ``domain`` from the source."""
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return docs.withColumn("domain", domain)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    examples = labelled_texts(docs, labels.where(~held_out(3, 1)), "toxic")
    return toxicity_scores(docs, examples).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "neighbours", "cosines")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences of passages that stand in an earlier place."""
    return drop_repeated_spans(read(spark, folder, "documents")).withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of the web-text policy for every document."""
    base_failed = ~passes(BASE)
    return rule_ledger(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes(WEB_TEXT)).alias("kept"), "failures")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and epochs of a training mix of half the corpus's tokens."""
    return mix_sources(with_domain(read(spark, folder, "documents")), ["domain", "lang", "source"], MIX_WEIGHTS)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicates(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in test items, and which items those are."""
    hits = benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    examples = labelled_texts(docs, labels.where(~held_out(3, 1)), "quality")
    return compression_quality(docs, examples).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that name one."""
    docs = read(spark, folder, "documents")
    return identify_language(docs, docs.where(~held_out(5, 0))).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    joined = lambda column: F.array_join(column, ",")
    return license_scan(read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        joined("phrase_labels").alias("base_labels"),
        joined(F.array_sort(F.array_union("phrase_labels", "notice_labels"))).alias("labels"),
        F.col("containment").alias("score"), "blocks")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    scores = language_model_scores(read(spark, folder, "documents"), ~held_out(7, 2))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("unigram_score").alias("base_score"), "score")


def documents_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at line ends for fill-in-the-middle training, with digests to check it by."""
    made = fill_in_middle(read(spark, folder, "documents"))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def written_places(places: Column) -> Column:
    """Places as ``kind:start:end``, by kind and then by start."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(places), lambda p: F.concat_ws(
        ":", names[p["kind"].cast("int")], p["start"].cast("string"), p["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document: in usual forms, and learned from their surroundings."""
    number = lambda kind: F.size(F.filter("usual", lambda p: p["kind"] == kind)).cast("long")
    return personal_data(read(spark, folder, "documents")).select(
        "doc_id", number(EMAIL).alias("n_email"), number(IP).alias("n_ip"), number(CARD).alias("n_card"),
        number(PHONE).alias("n_phone"), F.sha2(written_places(F.col("usual")), 256).alias("base_sha256"),
        written_places(F.concat("usual", "learned")).alias("spans"), F.size("learned").cast("long").alias("n_learned"))


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model align in every document.

    ``tokenizers`` is the folder of their files, by default the one that TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment_quality(read(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model") \
        .withColumnRenamed("groups", "groups_sha256")
