"""Fill-in-the-middle against a plain version that splits texts with a regular expression."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatespark.llm.fill_in_middle import cut_texts, fill_in_middle, restored

TEXTS = st.lists(st.text("a\n\n\r\x0bé中\U0001f600\x8a ", max_size=40), min_size=1, max_size=9)


def lines(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1))
def test_cuts_match_plain_splitting(texts, first, second):
    drawn = [np.full(len(texts), d, np.int64) for d in (first, second)]
    for text, *found in zip(texts, *cut_texts([t.encode() for t in texts], *drawn)):
        units = lines(text)
        i, j = sorted(d % (len(units) + 1) for d in (first, second))
        prefix, middle = "".join(units[:i]), "".join(units[i:j])
        assert found == [len(units), len(prefix.encode()), len((prefix + middle).encode()), len(prefix), len(middle)]


def test_every_text_is_rebuilt(spark):
    texts = ["one\ntwo\nthree\n", "no line end", "\n\n\n", "", None, "holds <S> itself\nx", "ä\r\nö\n" * 30_000, "same\ntext"]
    rows = [(i, t, "extra", 1) for i, t in enumerate([*texts, *(f"{i}\n" * i for i in range(1, 61))])]
    docs = spark.createDataFrame([*rows, rows[0], (None, "without\nid", None, 1)], "doc_id long, text string, form string, output int")
    made = fill_in_middle(docs).withColumn("again", restored(F.col("output"), F.col("form")))
    found = [r for r in made.collect() if r["doc_id"] is not None]
    assert made.count() == len(rows) + 2 and len(found) == len(rows) + 1
    assert all(r["again"] == (rows[r["doc_id"]][1] or "") for r in found)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        digest = hashlib.sha256(f"7:{r['doc_id']}".encode()).hexdigest()
        draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        units = lines(rows[r["doc_id"]][1] or "")
        i, j = sorted(d % (len(units) + 1) for d in draws[:2])
        plain = r["doc_id"] in (3, 4, 5)
        assert r["form"] == ("plain" if plain else "spm" if draws[3] % 100 < 50 else "psm")
        assert plain or f"<M>{''.join(units[i:j])}" == r["output"][r["output"].index("<M>"):]
    assert fill_in_middle(docs, share=0).where("form <> 'plain'").count() == 0
    assert fill_in_middle(docs.limit(0)).count() == 0
