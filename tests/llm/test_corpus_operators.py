"""The corpus operators against brute force, on small texts made up for the tests."""

import random
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import weighted_mix
from estatespark.llm.compression_quality import compression_quality
from estatespark.llm.components import connected_components
from estatespark.llm.decontaminate import benchmark_hits, drop_benchmark_spans
from estatespark.llm.elias_fano import EliasFano, encode
from estatespark.llm.language import identify_language
from estatespark.llm.language_model import language_model_scores
from estatespark.llm.licenses import NOTICES, license_scan
from estatespark.llm.mixture import leaf_budgets, mix_sources, share_out
from estatespark.llm.near_duplicates import near_duplicates
from estatespark.llm.queries import MIX_WEIGHTS, with_domain
from estatespark.llm.repeated_spans import drop_repeated_spans, sentences
from estatespark.llm.rules import WEB_TEXT, ablations, passes, rule_ledger
from estatespark.llm.texts import alnum_words
from estatespark.llm.toxicity import BlockMaxIndex, toxicity_scores
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, score string, `a.b` int"


def prose(seed, words=80, letters="abcdefgh"):
    draw = random.Random(seed)
    text = ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words)]
    return " ".join(w + draw.choice(["", "", "", ".", ","]) for w in text)


def table(spark, texts):
    """Documents with null and empty texts, a null id, a repeated row and columns that clash."""
    odd = [None, "", " \n ", "A.", "é", "x" * 70_000]
    rows = [(i, t, "kept", None) for i, t in enumerate([*texts, *odd])]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, 1)], SCHEMA), len(rows) + 2


def by_id(result, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]]
            for r in result.collect() if r["doc_id"] is not None}


def jaccard(a, b):
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
             for w in (alnum_words(t.encode()) for t in (a, b))]
    return len(grams[0] & grams[1]) / (len(grams[0] | grams[1]) or 1)


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 200).split()
    near = [" ".join(w if i != 20 * k + 7 else "changed" for i, w in enumerate(base)) for k in range(9)]
    texts = [prose(9), *near, near[3].upper(), prose(9), *(prose(i) for i in range(20, 40))]
    docs, rows = table(spark, texts)
    result = near_duplicates(docs)
    assert result.count() == rows
    got = by_id(result.where("doc_id > 0"), "class_id", "n_links")
    links = Counter()
    for i, j in combinations(range(len(texts)), 2):
        if jaccard(texts[i], texts[j]) >= 0.8:
            links[i] += 1
            links[j] += 1
    assert all(got[i][1] == links[i] for i in range(1, len(texts)) if texts[i] != texts[0])
    assert {got[i][0] for i in range(1, 11)} == {1} and got[11][0] == 0 and got[12] == (12, 0)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage = prose(5, 90)
    texts = [f"{prose(1)}. {passage}. {prose(2)}", f"{prose(3)}.\n{passage}.\n{prose(4)}", passage, prose(6)]
    docs, rows = table(spark, texts)
    result = drop_repeated_spans(docs.where("doc_id is null or doc_id > 0 or score = 'kept'").dropDuplicates())
    got = by_id(result, "text", "removed_bytes")
    assert result.columns == [*docs.columns, "removed_bytes"] and result.count() == rows - 1
    assert got[0] == (texts[0], 0) and got[3] == (texts[3], 0)
    middle = " ".join(passage.split()[25:65])
    assert middle in texts[1] and middle not in got[1][0] and middle not in got[2][0]
    assert got[1][0].startswith(" ".join(prose(3).split()[:50]))
    assert b"".join(sentences(texts[1].encode())) == texts[1].encode()


def test_benchmark_hits_match_brute_force(spark):
    items = [prose(50, 30), prose(51, 10), "short item here", prose(50, 30), ""]
    texts = [prose(1) + " " + " ".join(items[0].split()[5:20]) + " end", "a Short, item HERE!", items[1],
             " ".join(items[1].split()[:9]), "item here short"]
    docs, rows = table(spark, texts)
    bench = spark.createDataFrame([*enumerate(items), (None, "x"), (9, None)], "item_id int, text string")
    for block in (20, 10_000):
        result = benchmark_hits(docs, bench, block_words=block)
        got = by_id(result, "n_hit", "items")
        assert result.count() == rows
        assert [got[i] for i in range(5)] == [(15, ["0", "3"]), (3, ["2"]), (10, ["1"]), (0, []), (0, [])]
    cut = by_id(drop_benchmark_spans(docs, bench), "text")
    assert 1 not in cut and 2 not in cut and cut[0].split() == [*prose(1).split(), "end"] and cut[4] == texts[4]


def test_ledger_and_ablations(spark):
    texts = [prose(1), "too few words", "# " * 80, " ".join(["same words again"] * 40)]
    docs, rows = table(spark, texts)
    ledger = rule_ledger(docs)
    got = by_id(ledger, "n_words", "n_symbols", "n_repeat_words")
    assert got[1] == (3, 0, 0) and got[2] == (80, 80, 80) and got[3] == (120, 0, 120) and ledger.count() == rows
    kept = ledger.where(passes(WEB_TEXT)).count()
    for r in ablations(ledger, WEB_TEXT).collect():
        assert r["kept_without_rule"] == kept + r["failing_alone"] and r["failing"] >= r["failing_alone"]


def test_license_places_and_notices(spark):
    texts = ["Under CC-BY. cc by all rights reserved", "x\nReleased under MIT License today\ny", "rights reserved"]
    docs, rows = table(spark, texts)
    result = license_scan(docs)
    got = by_id(result, "n_phrases", "first_word", "last_word", "phrase_labels", "notice_labels")
    assert result.count() == rows
    assert got[0] == (3, 1, 5, ["cc-by", "reserved"], []) and got[1] == (0, None, None, [], ["mit"])
    assert got[2] == (0, None, None, [], [])


def test_notices_wrapped_over_lines(spark):
    wrapped = {label: "/*\n * " + "\n * ".join(textwrap.wrap(notice, 30)) + "\n */\n" for label, notice in NOTICES.items()}
    scattered = "\n".join(f"{word} {prose(i, 30)}" for i, word in enumerate(NOTICES["bsd"].split()))
    docs, _ = table(spark, [*(f"{prose(1)}\n{text}{prose(2)}" for text in wrapped.values()), scattered])
    got = by_id(license_scan(docs), "notice_labels", "containment")
    assert all(label in got[i][0] for i, label in enumerate(wrapped)) and got[len(wrapped)] == ([], 0)


def test_block_max_search_is_exact():
    draw = np.random.default_rng(3)
    matrix = np.where(draw.random((300, 40)) < 0.1, draw.random((300, 40)), 0)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    index = BlockMaxIndex([(np.flatnonzero(row), row[row > 0]) for row in matrix], 40)
    for row in matrix[:50]:
        _, cosines = index.nearest(np.flatnonzero(row), row[row > 0], 7)
        expected = np.sort(matrix @ row)[::-1][:7]
        assert cosines == pytest.approx(expected[expected > 0])


def test_learned_scores_on_held_out_texts(spark):
    insult = lambda i: prose(i) + " zzidiot zzfool " + prose(i + 500)
    junk = lambda i: " | ".join(prose(i).split())
    held_out = [prose(900), insult(901), junk(902)]
    docs, rows = table(spark, held_out)
    for score, bad, good, which in ((toxicity_scores, prose, insult, 1), (compression_quality, junk, prose, 0)):
        examples = [(i, (good if i % 2 else bad)(i), float(i % 2)) for i in range(120)]
        result = score(docs, spark.createDataFrame(examples, "id long, text string, label double"))
        got = by_id(result, "score")
        assert result.count() == rows and all(0 <= s <= 1 for s in got.values())
        assert got[which] > 0.7 and got[0 if which else 2] < 0.5
        empty = spark.createDataFrame([], "id long, text string, label double")
        assert score(docs, empty).count() == rows


def test_languages(spark):
    letters = {"en": "abcdefg", "de": "hijklmn", "fr": "opqrstu"}
    rows = [(i, prose(i, letters=letters[lang]), lang) for i in range(60) for lang in letters]
    examples = spark.createDataFrame([*rows, (0, None, "en"), (1, "text", None)], "doc_id long, text string, lang string")
    docs, count = table(spark, [prose(999, letters=x) for x in letters.values()] + ["12 34 ..."])
    result = identify_language(docs, examples)
    got = by_id(result, "lang_pred", "score")
    assert [got[i][0] for i in range(5)] == ["en", "de", "fr", "und", "und"] and result.count() == count
    assert {r["lang_pred"] for r in identify_language(docs, examples.limit(0)).collect()} == {"und"}


def test_elias_fano_round_trip():
    draw = np.random.default_rng(0)
    for n, universe in ((0, 10), (1, 1), (900, 10**12), (500, 600)):
        values = np.unique(draw.integers(0, universe, n))
        coded = EliasFano(encode(values, universe))
        keys = np.r_[values, draw.integers(0, universe, 500)]
        place = np.searchsorted(values, keys)
        expected = np.where(np.append(values, -1)[place] == keys, place, -1)
        assert (coded.find(keys) == expected).all() and (coded[np.arange(len(values))] == values).all()


def test_model_sums_to_one_and_counts_are_exact(spark):
    learned = ["a b a b c", "a b", "c a"]
    vocabulary = ["a", "b", "c", "new"]
    rows = [(i, t) for i, t in enumerate(learned)] + [(10 + i, f"a {w}") for i, w in enumerate(vocabulary)] + [(20, "a"), (21, None)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    result = language_model_scores(docs, F.col("doc_id") < 10)
    got = {r["doc_id"]: r for r in result.collect()}
    assert result.count() == len(rows) + 1 and got[0]["train_tokens"] == 18 and got[13]["n_known"] == 2
    # 18 tokens: a 6, b 5, c 3, end 4; unseen words share one count.
    assert got[13]["unigram_score"] == pytest.approx(sum(np.log10((c + 1) / 23) for c in (6, 0, 4)))
    assert got[21]["score"] < 0 and all(np.isfinite(r["score"]) for r in got.values())


def test_scores_match_plain_counts(spark, monkeypatch):
    from estatespark.llm import language_model
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 600)
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abcdefg", k=draw.randint(0, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [["<end>", *t.split(), "<end>"] for t in texts]
    single, pairs, triples = Counter(), Counter(), Counter()
    for w in words[:40]:
        single.update(w[1:])
        pairs.update(zip(w, w[1:]))
        triples.update(zip(w, w[1:], w[2:]))
    total, weight = sum(single.values()), language_model.PRIOR

    def log_probability(w):
        score = 0.0
        for i in range(1, len(w)):
            p = (single[w[i]] + 1) / (total + len(single) + 1)
            p = (pairs[w[i - 1], w[i]] + weight * p) / (single[w[i - 1]] + weight)
            if i > 1:
                p = (triples[tuple(w[i - 2:i + 1])] + weight * p) / (pairs[w[i - 2], w[i - 1]] + weight)
            score += np.log10(p)
        return score

    got = by_id(language_model_scores(docs, F.col("doc_id") < 40), "score")
    assert [got[i] for i in range(60)] == pytest.approx(list(map(log_probability, words)))


def test_rare_triples_count_in_a_large_corpus(spark):
    filler = [(i, "the same words " * 50_000) for i in range(10)]
    rows = [*filler, (10, "one two three"), (11, "two four"), (20, "one two three"), (21, "three two one"), (22, "one two four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model_scores(docs, F.col("doc_id") < 20).collect()}
    assert got[20]["train_tokens"] == 1_500_017 and got[20]["unigram_score"] == pytest.approx(got[21]["unigram_score"])
    assert got[20]["score"] > got[22]["score"] + 0.3 and got[22]["score"] > got[21]["score"] + 3


def test_shares_and_budgets():
    assert share_out(100, {"a": 1, "b": 1, "c": 2}, {"a": 10, "b": 100, "c": 100}) == pytest.approx({"a": 10, "b": 30, "c": 60})
    tokens = {("x", "1"): 10, ("x", "2"): 100, ("y", "1"): 1000}
    got = leaf_budgets(tokens, {("x",): 0.5, ("y",): 0.5, ("x", "1"): 0.9, ("x", "2"): 0.1}, 200, 1)
    assert got == pytest.approx({("x", "1"): 10, ("x", "2"): 90, ("y", "1"): 100})


def test_mixture_fills_its_budgets(spark):
    rows = [(i, "w " * (i % 7 + 1), ["big", "small", None][0 if i < 900 else 1 if i < 990 else 2]) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, ["source"], {("big",): 0.5, ("small",): 0.5}, 0.6, max_epochs=2)
    total = sum(i % 7 + 1 for i in range(1000))
    small = sum(i % 7 + 1 for i in range(900, 990))
    tokens = Counter()
    for r in mixed.collect():
        tokens[r["source"]] += r["n_tokens"]
    assert tokens["small"] == 2 * small and 0 <= 0.6 * total - 2 * small - tokens["big"] < 8 and tokens[""] == 0
    assert mixed.select("doc_id", "epoch").distinct().count() == mixed.count()


def test_documents_of_unlisted_sources_are_mixed(spark):
    def tokens_by_source(listed):
        sources = ["src0"] * listed + [None] * 100 + ["src99"] * 100
        docs = spark.createDataFrame([(i, "w " * 10, "en", s) for i, s in enumerate(sources)],
                                     "doc_id long, text string, lang string, source string")
        found = Counter()
        for r in mix_sources(with_domain(docs), ["domain", "lang", "source"], MIX_WEIGHTS).collect():
            found[r["source"]] += r["n_tokens"]
        return found

    plenty = tokens_by_source(800)
    assert plenty[""] > 0 and plenty["src99"] > 0 and plenty["src0"] > plenty[""] + plenty["src99"]
    # Four epochs of the listed source hold 400 of the 1,050 tokens wanted.
    short = tokens_by_source(10)
    assert short["src0"] == 400 and 630 <= short[""] + short["src99"] <= 650


def test_mixed_documents_may_lack_an_id(spark):
    rows = [*((i, "w " * 10, "en", "src0") for i in range(200)), (None, "without an id", "en", "src15")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = [(r["text"], r["epochs"]) for r in weighted_mix(spark, docs, "").where("doc_id is null").collect()]
    assert found == [("without an id", 4)]
