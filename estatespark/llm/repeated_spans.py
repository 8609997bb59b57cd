"""Substring deduplication: remove sentences that repeat a run of sentences seen before.

Every sentence starts a span: the shortest run of several sentences that also has enough words.
Spans are hashed and compared over all documents.  The first place of a span, by document id
and then by position, stays; the sentences of every later place go.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.llm.texts import alnum_words, map_texts, quoted, without_places

_SYMBOLS = rb"[^\s0-9A-Za-z\x80-\xff]*"
_ENDING = rb"[.!?]" + _SYMBOLS + rb"(?=[ \t\r\n]|\Z)"
_MARKS = "|".join("。！？؟।").encode()
#: A sentence ends after . ! or ? and any symbols before white space, or at a line break.
_SENTENCE = re.compile(rb"[^\n]*?" + _ENDING + rb"[ \t\r]*\n?|[^\n]+\n?|\n")
#: The same for text that isn't ASCII, which has further marks that end a sentence anywhere.
_ANY_SENTENCE = re.compile(rb"[^\n]*?(?:" + _ENDING + b"|" + _MARKS + rb")[ \t\r]*\n?|[^\n]+\n?|\n")
_CLAUSE = re.compile(rb".*?[,;:]" + _SYMBOLS + rb"[ \t\r]+|.+\Z", re.S)
_WORD = re.compile(rb"\s*\S+\s*|\s+")
#: A character of Chinese or Japanese, which put no spaces between words.
_UNSPACED = rb"[\xe3-\xe9][\x80-\xbf]{2}"
_CHARACTER = re.compile(_UNSPACED)
_ANY_WORD = re.compile(rb"\s*(?:" + _UNSPACED + rb"|(?:(?!" + _UNSPACED + rb")\S)+)\s*|\s+")
#: Sentences of more bytes than this are cut behind , ; or : and, if that isn't enough, behind the
#: word with the smallest hash of each so many words in a row.  So equal passages are cut alike, and
#: no part has more words than that.
LONG_SENTENCE = 60
WINDOW = 14
#: An odd factor and its inverse modulo 2^64, for hashes of consecutive sentences.
FACTOR = 0x9E3779B97F4A7C17
INVERSE = pow(FACTOR, -1, 1 << 64)
_word_orders: dict[bytes, int] = {}


def word_order(word: bytes) -> int:
    """The hash by which a word is chosen; signs without a letter or digit come last."""
    plain = b" ".join(alnum_words(word))
    return zlib.crc32(plain) if plain else 1 << 32


def at_chosen_words(clause: bytes) -> list[bytes]:
    if len(_word_orders) > 500_000:
        _word_orders.clear()
    words = (_WORD if clause.isascii() else _ANY_WORD).findall(clause)
    orders = []
    for word in words:
        order = _word_orders.get(word)
        if order is None:
            order = _word_orders[word] = word_order(word)
        orders.append(order)
    parts, done, chosen = [], 0, -1
    for last in range(WINDOW - 1, len(words)):
        if chosen <= last - WINDOW:
            window = orders[last - WINDOW + 1:last + 1]
            chosen = last - window[::-1].index(min(window))
        elif orders[last] <= orders[chosen]:
            chosen = last
        if chosen >= done:
            parts.append(b"".join(words[done:chosen + 1]))
            done = chosen + 1
    return [*parts, b"".join(words[done:])] if done < len(words) else parts


def sentences(text: bytes | None) -> list[bytes]:
    """The text cut into sentences; joined, they give the text back."""
    parts = []
    text = text or b""
    for sentence in (_SENTENCE if text.isascii() else _ANY_SENTENCE).findall(text):
        for clause in [sentence] if len(sentence) <= LONG_SENTENCE else _CLAUSE.findall(sentence):
            parts += [clause] if len(clause) <= LONG_SENTENCE else at_chosen_words(clause)
    return parts


def count_words(part: bytes, words: list[bytes]) -> int:
    """The number of words; two characters of a script without spaces count as one more."""
    return len(words) if not words or part.isascii() else len(words) + len(_CHARACTER.findall(part)) // 2


def span_hashes(parts: list[bytes], run: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the span that each sentence starts.

    A place is packed as start byte * 2^32 + end byte.  Sentences without a word neither start nor
    count in a span.  Case and punctuation don't matter.  The hash of a span is a polynomial of
    its sentences' hashes, so running sums give it without reading the sentences again.
    """
    words = list(map(alnum_words, parts))
    counts = np.fromiter(map(count_words, parts, words), np.int64, len(words))
    worded = np.flatnonzero(counts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))[worded]
    totals = np.r_[0, np.cumsum(counts[worded])]
    first = np.arange(len(worded))
    after = np.maximum(first + run, np.searchsorted(totals, totals[:-1] + min_words))
    first, after = first[after <= len(worded)], after[after <= len(worded)]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(w)) for w in words if w), np.uint64, len(worded))
    powers, inverses = (np.cumprod(np.r_[np.uint64(1), np.full(len(worded), f, np.uint64)]) for f in (FACTOR, INVERSE))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers[:-1])]
    spans = (sums[after] - sums[first]) * inverses[first]
    starts = ends - np.fromiter((len(parts[i]) for i in worded), np.int64, len(worded))
    return spans.view(np.int64), starts[first] << 32 | ends[after - 1]


def repeated_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    run: int = 3, min_words: int = 20) -> DataFrame:
    """Places of spans that repeat an earlier span, one row for each document that has any.

    Returns ``id`` and ``places``, each a start and an end byte packed as start * 2^32 + end.
    Counting combines equal spans before the shuffle.  Only hashes that occur at least twice are
    joined back; where one passage stands in very many documents, adaptive execution splits its join.
    """

    def spans(part: list[bytes | None]) -> dict[str, np.ndarray]:
        hashes, found = zip(*[span_hashes(sentences(text), run, min_words) for text in part])
        return {"row": np.repeat(np.arange(len(part)), [len(h) for h in hashes]),
                "span": np.concatenate(hashes), "place": np.concatenate(found)}

    places = map_texts(docs.where(quoted(id_col).isNotNull()), {"id": quoted(id_col)}, quoted(text_col), spans,
                       "span long, place long")
    firsts = places.groupBy("span").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "place")).alias("kept")) \
        .where("n > 1").select("span", "kept")
    later = places.join(firsts, "span").where(F.struct("id", "place") != F.col("kept"))
    return later.groupBy("id").agg(F.collect_set("place").alias("places"))


def drop_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        run: int = 3, min_words: int = 20, removed_col: str = "removed_bytes") -> DataFrame:
    """Remove repeated sentences from every document.

    A span is the shortest run of at least ``run`` sentences and ``min_words`` words from a
    sentence on.  Sentences covered by any but the first place of a span are removed; the first
    place is that of the smallest id, then of the smallest position.

    Returns the columns of ``docs`` with the shortened text, followed by ``removed_col`` (long), which
    replaces a column of that name.  An empty table stays empty.
    Null and empty texts stay as they are, and so do rows with a null id, which are never
    compared.  Rows that repeat an id must repeat the text too; they count as one document and
    all stay.
    """
    docs = docs.drop(removed_col)
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    whole = docs.toDF(*names).join(
        repeated_places(docs, id_col, text_col, run, min_words).withColumnsRenamed({"id": "marked id"}),
        F.col(names[docs.columns.index(id_col)]) == F.col("marked id"), "left")

    def cut(part: list[bytes | None], places: list[list[int] | None]) -> dict[str, list]:
        cuts = [without_places(t, p or []) if t else (t, 0) for t, p in zip(part, places)]
        return {"shortened": [c[0] for c in cuts], "removed": [c[1] for c in cuts]}

    done = map_texts(whole, {n: F.col(n) for n in names if n != text}, F.col(text), cut,
                     "shortened binary, removed long", F.col("places"))
    return done.select(*[F.decode("shortened", "UTF-8") if n == text else F.col(n) for n in names], "removed") \
        .toDF(*docs.columns, removed_col)
