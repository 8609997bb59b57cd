"""Label samples, measured prefixes and the notice filter, on small texts made up for the tests."""

import random

import numpy as np
import pytest

from estatespark.llm.compression_quality import CompressedSizes, build_dictionary
from estatespark.llm.licenses import NoticeIndex, license_scan
from estatespark.llm.near_duplicates import LEVELS, prefix_length, similar, sketches, tree_orders
from estatespark.llm.samples import LogisticCalibrator, MonotoneCalibrator, labelled_texts


def test_rare_labels_and_long_texts_are_sampled(spark):
    rows = [(i, "toxic" if i % 100 == 0 else "clean") for i in range(5000)]
    docs = spark.createDataFrame([*rows, (5000, "0123456789" * 30), (5001, None), (5002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 100 == 0)) for i in range(5003)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    found = labelled_texts(docs, labels, "toxic", max_rows=400, max_chars=50).collect()
    toxic = [r for r in found if r["label"] == 1]
    assert len(toxic) == 51 and {r["weight"] for r in toxic} == {1.0} and 130 < len(found) - len(toxic) < 270
    assert sum(r["weight"] for r in found) == pytest.approx(5003, rel=0.3)
    piece = next(r["text"] for r in toxic if r["id"] == 5000)
    assert len(piece) == 50 and piece in "0123456789" * 30


def test_weighted_calibration_equals_repeated_rows():
    raw, labels, weights = np.array([0.1, 0.2, 0.6, 0.9]), np.array([0.0, 1, 0, 1]), np.array([3.0, 1, 1, 3])
    again = np.repeat(np.arange(4), weights.astype(int))
    one = LogisticCalibrator(raw[:, None], labels, weights, penalty=0)
    two = LogisticCalibrator(raw[again, None], labels[again], penalty=0)
    assert one(raw[:, None]) == pytest.approx(two(raw[:, None]), abs=1e-6)
    high = MonotoneCalibrator(raw, labels, np.array([1.0, 1, 1, 9]))(raw)[-1]
    assert high > MonotoneCalibrator(raw, labels, np.array([9.0, 1, 1, 1]))(raw)[-1]


def test_prefixes_are_as_long_as_the_recall_allows(spark):
    draw = random.Random(1)
    texts = [" ".join(str(draw.random()) for _ in range(60)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (401, "")], "doc_id long, text string")
    length = lambda threshold, recall: prefix_length(docs, "doc_id", "text", 5, threshold, 32, recall)
    assert 5 <= length(0.8, 0.999) <= 8 < length(0.95, 0.999) and length(0.8, 0.999) <= length(0.8, 0.9)
    assert prefix_length(docs.limit(0), "doc_id", "text", 5, 0.8, 32, 0.999) == LEVELS


def test_one_text_among_thousands_shortens_the_prefixes(spark):
    draw = random.Random(1)
    long = " ".join(str(draw.random()) for _ in range(60))
    for place in (8000, 8001, 8002, 8003):
        docs = spark.range(8000).selectExpr("id doc_id", "concat('word', id) text") \
            .union(spark.createDataFrame([(place, long)], "doc_id long, text string"))
        assert prefix_length(docs, "doc_id", "text", 5, 0.5, 32, 1.0) < LEVELS


def test_prefixes_follow_from_the_sizes_of_all_texts(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(14))) for i in range(50)], "doc_id long, text string")
    # 8 of 10 runs of five words are shared: 1 - (1 - 0.8 ** 7) ** 32 = 0.99946, and 0.99718 with eight values.
    for part in (docs, docs.where("doc_id = 3"), docs.union(docs)):
        lengths = [prefix_length(part, "doc_id", "text", 5, 0.8, 32, recall) for recall in (0.9995, 0.9994, 0.9972, 0.9971)]
        assert lengths == [6, 7, 7, 8]


def test_pairs_at_the_threshold_share_a_prefix(spark):
    draw = random.Random(2)
    pairs = []
    for _ in range(300):
        words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(204)]
        pairs += [" ".join(words), " ".join(words[:164])]  # 160 of 200 runs of five words
    docs = spark.createDataFrame(list(enumerate(pairs)), "doc_id long, text string")
    nodes = {r["id"]: set(r["nodes"]) for r in sketches(docs, "doc_id", "text", 5, 0.8, 32, 0.999).collect()}
    assert sum(bool(nodes[i] & nodes[i + 1]) for i in range(0, 600, 2)) >= 297


def test_trees_use_different_values():
    orders = tree_orders(32)
    assert len(set(orders[:, :8].ravel())) == 256 and all(len(set(tree)) == LEVELS for tree in orders)
    assert similar([np.arange(8)], [np.arange(10)], 0.8).all()


def test_notice_filters_lose_nothing():
    draw = random.Random(3)
    letters = [bytes([c]) for c in b"abcdefghijklmnop"]
    notices = {str(i): b" ".join(draw.sample(letters, draw.randint(1, 9))).decode() for i in range(12)}
    index = NoticeIndex(notices, {w: draw.randint(0, 5) for w in letters}, 0.7)
    for _ in range(2000):
        block = set(draw.sample(letters, draw.randint(0, 10)))
        shares = {label: len(block & set(n.encode().split())) / len(n.split()) for label, n in notices.items()}
        assert index.matches(block) == {label: share for label, share in shares.items() if share >= 0.7}


def test_blocks_of_notices_are_named(spark):
    docs = spark.createDataFrame([(1, "one two\nReleased under the MIT License.\nend"), (2, "none"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["blocks"] for r in license_scan(docs).collect()}
    assert got == {1: ["mit:2:6"], 2: [], 3: []}


def test_quality_reads_only_what_the_dictionaries_save():
    good, bad = ([" ".join(random.Random(i).choices(words, k=60)).encode() for i in range(200)]
                 for words in (["stone", "river", "meadow", "harbour"], ["$$$", "###", "%%%", "&&&"]))
    saved = CompressedSizes(build_dictionary(good), build_dictionary(bad)).features([good[0], bad[0], b"", None])
    assert saved.shape == (4, 2) and saved[0, 0] > saved[0, 1] and saved[1, 1] > saved[1, 0] and np.isfinite(saved).all()
