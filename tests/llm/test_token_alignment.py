"""Token alignment against a plain version that walks over the ends of tokens."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from estatespark.llm.token_alignment import aligned_tokens, alignment_quality, byte_level_side, overlaps, piece_side

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PLAIN = Tokenizer.from_file(FILES[0])
PLAIN.encode_special_tokens = True


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 30)), st.sets(st.integers(1, 30))), max_size=5))
def test_overlaps_match_all_pairs(cuts):
    ends, offset = ([], []), 0
    for text in cuts:
        for side, own in zip(ends, text):
            side.extend(sorted(offset + c for c in own | {31}))
        offset += 31
    left, right = (np.array(e, np.int64) for e in ends)
    spans = [list(zip([0, *e[:-1]], e)) for e in ends]
    expected = [(i, j) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1]) if a[0] < b[1] and b[0] < a[1]]
    assert list(overlaps(left, right).itertuples(index=False, name=None)) == expected


def plainly(text, sides):
    """Ids, groups and links of one text by walking over its bytes; None where they don't give it back."""
    ids = [side.encode([text])[0] for side in sides]
    if any(b"".join(s.pieces[i] for i in own) != b" " + text.encode() for s, own in zip(sides, ids)):
        return None
    ends = [dict(zip(np.cumsum([len(s.pieces[i]) for i in own]).tolist(), own)) for s, own in zip(sides, ids)]
    groups, links, start = [], [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for e, i in own.items() if start < e <= end) for own in ends))
        links.append((ends[0][end], ends[1][end]))
        start = end
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def test_alignment_matches_plain_walk(spark):
    texts = ["Hello world, hello again!", "naïve café 中文 😀\n\n  code_snippet(x)  ", "<|endoftext|> and </s> are text", "", None,
             "two  spaces", "▁ is a piece sign", " leading", "tab\tand\x00null", "hello hello hello", "\u0085﻿odd", "ab " * 20_000]
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[0], None, 1)], "doc_id long, text string, groups string, n_a int")
    sides = [make(open(path, "rb").read()) for make, path in zip((byte_level_side, piece_side), FILES)]
    expected = {i: t and plainly(t, sides) or (0, 0, "", []) for i, t in enumerate([*texts])}
    result = aligned_tokens(docs, *FILES).collect()
    assert len(result) == len(rows) + 2
    for r in result:
        n_a, n_b, groups, links = expected[r["doc_id"] or 0]
        assert (r["n_a"], r["n_b"], r["groups"]) == (n_a, n_b, groups)
        assert [(p >> 32, p & 0xFFFFFFFF) for p in r["links"]] == links
    assert expected[6][0] == 0 and expected[2][0] > 5

    often = Counter(link for r in result for link in expected[r["doc_id"] or 0][3])
    most = Counter()
    for (_, b), n in often.items():
        most[b] = max(most[b], n)
    for r in alignment_quality(docs, *FILES).collect():
        links = expected[r["doc_id"] or 0][3]
        assert (r["n_groups"], r["n_links"]) == (len(links), len(links))
        assert r["n_best"] == sum(often[k] == most[k[1]] for k in links) and r["count_sum"] == sum(often[k] for k in links)


@settings(max_examples=500, deadline=None)
@given(st.text(max_size=60))
def test_both_libraries_give_the_same_tokens(text):
    side = byte_level_side(open(FILES[0], "rb").read())
    for t in (text, "<|endoftext|>" + text):
        assert side.encode([t]) == [PLAIN.encode(" " + t, add_special_tokens=False).ids]


def test_very_long_gaps():
    side = byte_level_side(open(FILES[0], "rb").read())
    for t in (" " * 1_100_000, "x" * 300_000, "a\n" + "\n" * 1_100_000 + "b"):
        assert b"".join(side.pieces[i] for i in side.encode([t])[0]) == b" " + t.encode()


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment_quality(docs, *FILES).count() == 0
    with pytest.raises(FileNotFoundError):
        aligned_tokens(docs, "missing", "missing")
