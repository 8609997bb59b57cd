"""Every corpus job and the pipeline on empty tables and on columns whose names clash.

The documents are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from estatespark.llm import queries
from estatespark.llm.language import has_letter
from estatespark.llm.mixture import leaf_budgets

JOBS = {
    queries.document_toxicity: "doc_id,held_out,score,predicted", queries.repeated_passages: "doc_id,text",
    queries.quality_rules: "doc_id,n_words,word_chars,n_symbols,n_dup_lines,n_repeat_words,base_failed,kept",
    queries.source_mix: "doc_id,n_tokens,epoch", queries.near_duplicate_classes: "doc_id,class_id,n_links",
    queries.benchmark_leaks: "doc_id,n_words,n_hit,n_items,items_sha256,contaminated",
    queries.document_quality: "doc_id,held_out,score,predicted", queries.document_language: "doc_id,held_out,lang_pred,score",
    queries.document_licenses: "doc_id,n_words,n_base,first_word,last_word,base_labels,labels,score",
    queries.document_likelihood: "doc_id,held_out,n_tokens,n_known,train_tokens,base_score,score",
    queries.documents_to_fill_in: "doc_id,n,form,prefix_chars,middle_chars,output_sha256,restored_sha256",
    queries.document_personal_data: "doc_id,n_email,n_ip,n_card,n_phone,base_sha256,spans",
    queries.document_token_alignment: "doc_id,n_a,n_b,n_groups,n_links,n_best,count_sum,groups_sha256",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(4)
    text = lambda: ". ".join(" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(9)) for _ in range(9))
    texts = [None, "", *(text() for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "en", f"src{i % 20}", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    clashing = {c: F.lit(1) for c in ("chosen", "epochs", "removed_bytes", "domain", "id", "row", "score", "links", "class")}
    labels = spark.range(62).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    bench = spark.createDataFrame([(1, texts[5][:90])], "item_id long, text string")
    for name, table in (("full", docs.withColumns(clashing)), ("empty", docs.limit(0))):
        for kind, rows in (("documents", table), ("labels", labels), ("benchmark", bench)):
            rows.write.parquet(f"{root}/{name}/{kind}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_take_empty_tables_and_clashing_names(spark, folder, job):
    full = job(spark, f"{folder}/full")
    assert set(JOBS[job].split(",")) <= set(full.columns) and len(set(full.columns)) == len(full.columns)
    ids = {r["doc_id"] for r in full.collect()}
    assert ids == set(range(62)) or job is queries.source_mix and ids
    assert job(spark, f"{folder}/empty").count() == 0


def test_the_pipeline_takes_them_too(spark, folder):
    mixed = corpus_pipeline.run(spark, f"{folder}/full")
    assert {"chosen", "removed_bytes", "epochs"} <= set(mixed.columns)
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0


def test_what_a_child_without_a_share_leaves_goes_to_other_parents():
    tokens = {("x", "1"): 10, ("x", "2"): 100, ("y", "1"): 1000}
    got = leaf_budgets(tokens, {("x",): 0.5, ("y",): 0.5, ("x", "1"): 1.0}, 200, 1)
    assert got == pytest.approx({("x", "1"): 10, ("x", "2"): 0, ("y", "1"): 190}) and leaf_budgets({}, {}, 0, 1) == {}


def test_number_signs_are_no_letters():
    assert [has_letter(t.encode()) for t in ("\u00b2 \u00bd \u2460 \u2167 7", "7b", "\u4e2d", "")] == [False, True, True, False]
