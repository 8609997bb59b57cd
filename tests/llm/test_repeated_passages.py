"""Repeated passages in text without punctuation or spaces; all texts are made up for the tests."""

import random

from estatespark.llm.repeated_spans import WINDOW, drop_repeated_spans, sentences, span_hashes


def babble(draw, words):
    return ["".join(draw.choices("abcdefghijklmno", k=draw.randint(2, 8))) for _ in range(words)]


def test_long_passages_without_punctuation_share_a_span():
    draw, found, tries = random.Random(3), 0, 400
    for _ in range(tries):
        passage = babble(draw, 51)
        hashes = [set(span_hashes(sentences(" ".join([*babble(draw, draw.randint(20, 90)), *passage,
                                                      *babble(draw, draw.randint(20, 90))]).encode()), 3, 20)[0])
                  for _ in range(2)]
        found += bool(hashes[0] & hashes[1])
    assert found >= 0.99 * tries


def test_parts_are_bounded_and_give_the_text_back():
    draw = random.Random(4)
    text = " ".join(babble(draw, 500)) + " \n - – - x\n" + "".join(map(chr, draw.choices(range(0x4E00, 0x9000), k=300))) \
        + "。 Ende? ja！nein" + " same" * 60
    parts = sentences(text.encode())
    assert b"".join(parts) == text.encode()
    assert max(len(p.split()) for p in parts) <= 2 * WINDOW
    assert sentences(None) == sentences(b"") == []


def test_passages_without_spaces_are_removed(spark):
    draw = random.Random(5)
    line = lambda n: "".join(map(chr, draw.choices(range(0x4E00, 0x9000), k=n)))
    passage = line(200)
    first, second, other = line(60) + passage + line(60), line(60) + passage + line(60), line(300)
    docs = spark.createDataFrame([(1, first), (2, second), (3, other), (4, None), (5, "")], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in drop_repeated_spans(docs).collect()}
    assert left[1] == first and left[3] == other and left[4] is None and left[5] == ""
    assert len(second) - len(left[2]) > 150 and left[2] in second[:60] + left[2] + second[-60:]
    assert left[2].startswith(second[:60]) and left[2].endswith(second[-60:])
