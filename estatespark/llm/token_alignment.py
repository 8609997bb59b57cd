"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges.  A merge_asof finds for each token of one side the
token of the other that covers its start; both directions together give all overlaps.  Where two
overlapping tokens end together, the text so far is cut alike, so a group of tokens ends.

Two tokens that end together are linked: the bytes of one are the last bytes of the other.  So there
are at most as many kinds of links as the two vocabularies hold bytes, however large the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.llm.texts import map_texts, quoted, stored

#: Texts that are tokenized and aligned together; bounds the memory of a task.
BATCH_TEXTS = 128
#: Texts whose links are looked up together.
RATED_TEXTS = 1024

#: How byte-level BPE vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Gaps that ``tiktoken`` can't split; it fails from about a million characters of white space.
_LONG_GAP = re.compile(r"(?<!\s)\s{100000}")


class Side:
    """One tokenizer: ``encode`` turns texts into lists of ids, ``pieces`` has the bytes of every id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.names = [str(i) for i in range(len(pieces))]


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character that byte-level vocabularies are written in.

    Printable characters of Latin-1 stand for themselves, the other bytes, in order, for U+0100 onwards.
    """
    printable = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(2)
def byte_level_side(model: bytes) -> Side:
    """A byte-level BPE in the JSON format of ``tokenizers``.  Texts are read after a space.

    ``tiktoken`` gives the same tokens from the same vocabulary in a third of the time, so it reads all
    texts but those with very long gaps.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer, alphabet = Tokenizer.from_str(model.decode()), byte_level_alphabet()
    tokenizer.encode_special_tokens = True
    special = {token["content"]: token["id"] for token in json.loads(model)["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, piece)): i for piece, i in tokenizer.get_vocab().items() if piece not in special}
    pieces = [b""] * tokenizer.get_vocab_size()
    for piece, i in [*ranks.items(), *((name.encode(), i) for name, i in special.items())]:
        pieces[i] = piece
    quick = Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(" " + t, add_special_tokens=False).ids if len(t) >= 100_000 and _LONG_GAP.search(t)
                else quick.encode_ordinary(" " + t) for t in texts]

    return Side(encode, pieces)


@functools.lru_cache(2)
def piece_side(model: bytes) -> Side:
    """A sentencepiece model, which adds the space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    pieces = [bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
              else processor.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return Side(lambda texts: processor.encode(texts, num_threads=1), pieces)


def overlaps(left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Pairs of tokens that share bytes: columns ``a`` and ``b`` (token numbers), in text order.

    ``left`` and ``right`` hold the end of each token.  Both sides cover the same bytes, text after
    text, so a place names its text as well and no token is matched with one of another text.
    """
    sides = []
    for name, ends in (("a", left), ("b", right)):
        sides.append(pd.DataFrame({"start": np.r_[0, ends][:-1], name: np.arange(len(ends))}))
    covering = [pd.merge_asof(*pair, on="start") for pair in (sides, sides[::-1])]
    both = pd.concat([c[["a", "b"]] for c in covering])
    order = np.argsort(both["a"].to_numpy() + both["b"].to_numpy(), kind="stable")
    both = both.take(order)
    # A pair found from both sides starts together; its two rows are neighbours.
    again = (both["a"].to_numpy()[1:] == both["a"].to_numpy()[:-1]) & (both["b"].to_numpy()[1:] == both["b"].to_numpy()[:-1])
    return both[np.r_[True, ~again]] if len(both) else both


def written_groups(sides: list[Side], ids: list[np.ndarray], links: list[np.ndarray]) -> list[str]:
    """Every token id with the sign behind it: ``,`` inside a group's side, ``|`` and ``;`` behind the sides."""
    groups = [np.searchsorted(last, np.arange(len(i))) for i, last in zip(ids, links)]
    sizes = [np.diff(np.r_[-1, last]) for last in links]
    before = [np.r_[0, np.cumsum(sizes[1])][groups[0]], np.cumsum(sizes[0])[groups[1]]]
    written = np.empty(sum(map(len, ids)), object)
    for side, own, last, earlier, sign in zip(sides, ids, links, before, "|;"):
        names = np.array(side.names, object)[own]
        signs = np.full(len(own), ",", object)
        signs[last] = sign
        written[np.arange(len(own)) + earlier] = names + signs
    return written.tolist()


def align(texts: list[bytes | None], sides: list[Side]) -> dict[str, list]:
    """Tokens, groups and links of each text.

    ``a`` and ``b`` are token ids, ``groups`` writes them as ``a1,a2|b1;a3|b2,b3``, and ``links`` has
    each linked pair as a-id * 2^32 + b-id.  A text has none if it is null or empty, or if the bytes
    of either side's tokens don't join to a space and the text.
    """
    out: dict[str, list] = {"n_a": [0] * len(texts), "n_b": [0] * len(texts), "groups": [""] * len(texts),
                            "links": [[] for _ in texts]}
    filled = [i for i, t in enumerate(texts) if t]
    encoded = [side.encode([texts[i].decode() for i in filled]) for side in sides]
    same = [all(b"".join(map(side.pieces.__getitem__, ids[k])) == b" " + texts[i] for side, ids in zip(sides, encoded))
            for k, i in enumerate(filled)]
    rows = [i for i, ok in zip(filled, same) if ok]
    if not rows:
        return out
    kept = [[x for x, ok in zip(ids, same) if ok] for ids in encoded]
    ids = [np.fromiter(chain.from_iterable(k), np.int64, sum(map(len, k))) for k in kept]
    ends = [np.cumsum(side.sizes[i]) for side, i in zip(sides, ids)]
    pairs = overlaps(*ends)
    together = ends[0][pairs["a"]] == ends[1][pairs["b"]]
    links = [pairs[c].to_numpy()[together] for c in "ab"]
    written = written_groups(sides, ids, links)
    linked = ids[0][links[0]] << 32 | ids[1][links[1]]
    a = b = group = 0
    for row, of_a, of_b in zip(rows, *kept):
        out["n_a"][row], out["n_b"][row] = len(of_a), len(of_b)
        out["groups"][row] = "".join(written[a + b:a + b + len(of_a) + len(of_b)])[:-1]
        a, b = a + len(of_a), b + len(of_b)
        last = np.searchsorted(links[0], a)
        out["links"][row] = linked[group:last]
        group = last
    return out


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                   text_col: str = "text", digest: bool = False) -> DataFrame:
    """Align a byte-level BPE (A) with a sentencepiece model (B) over every text.

    Returns the id, ``n_a`` and ``n_b`` (tokens), ``groups`` (ids by group, ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` the hex SHA-256 of that) and ``links`` (each linked pair as a-id * 2^32 + b-id).
    Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have no
    tokens and ``groups`` ``''``.  Strings of special tokens are plain text.  Every row gives one,
    repeated rows and null ids too; an empty table gives none.  Other columns are left out.

    The files are read where this is called and travel with the tasks.
    """
    models = [open(path, "rb").read() for path in (byte_level_file, piece_file)]

    def work(part: list[bytes | None]) -> dict[str, list]:
        out = align(part, [byte_level_side(models[0]), piece_side(models[1])])
        if digest:
            out["groups"] = [g and hashlib.sha256(g.encode()).hexdigest() for g in out["groups"]]
        return out

    return map_texts(docs, {"id": quoted(id_col)}, quoted(text_col), work,
                     "n_a long, n_b long, groups string, links array<long>", slice_rows=BATCH_TEXTS) \
        .withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each pair of token ids: ``pair``, ``count`` and ``best``.

    ``best`` says that no other partner is linked with the pair's B token more often.
    """
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count()
    token = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(token.alias("token")).agg(F.max("count").alias("most"))
    return counts.join(most, token == F.col("token")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_quality(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """How each text's tokens align, and how usual its links are in the whole table.

    Returns the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links no rarer than any
    other of their B token), ``count_sum`` (how often the table has each link, added up) and ``groups``
    (a digest).  Rows are treated as by :func:`aligned_tokens`; texts without tokens have zeros.

    Texts are tokenized once.  The counts are sent to every task: they are bounded by the two vocabularies.
    """
    aligned = stored(aligned_tokens(docs, byte_level_file, piece_file, id_col, text_col, digest=True), "aligned-tokens")
    counts = link_counts(aligned).orderBy("pair").toPandas()
    pairs, often, best = (counts[c].to_numpy() for c in ("pair", "count", "best"))

    def rate(batches):
        import pyarrow as pa

        for whole in batches:
            for first in range(0, whole.num_rows, RATED_TEXTS):
                batch = whole.slice(first, RATED_TEXTS)
                links = batch.column(batch.schema.get_field_index("links"))
                place = np.searchsorted(pairs, links.flatten().to_numpy(zero_copy_only=False))
                sizes = np.diff(links.offsets.to_numpy())
                row = np.repeat(np.arange(len(sizes)), sizes)
                total = lambda values: pa.array(np.bincount(row, values, len(sizes)).astype(np.int64))
                sums = np.r_[0, np.cumsum(often[place])]
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(sizes.astype(np.int64)), total(best[place]),
                     pa.array(sums[ends] - sums[ends - sizes])], names=[*batch.schema.names[:-1], "n_links", "n_best", "count_sum"])

    kind = aligned.schema[id_col].dataType.simpleString()
    rated = aligned.select(F.col(f"`{id_col}`").alias("id"), "n_a", "n_b", "groups", "links").mapInArrow(
        rate, f"id {kind}, n_a long, n_b long, groups string, n_links long, n_best long, count_sum long")
    # Each link ends one group.
    return rated.select(F.col("id").alias(id_col), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
                        "count_sum", "groups")
