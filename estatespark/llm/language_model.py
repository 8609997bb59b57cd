"""Language-model scores of texts from all words, pairs and triples of words of a corpus.

No n-gram is left out and no task holds the whole model.  Texts are dealt into chunks of bounded
size.  Each chunk lists its distinct n-grams with the times they occur in learned texts.  The lists
are split by n-gram into shards; a shard adds the counts up and answers every chunk with the totals
of what it listed.  A chunk then scores its texts from these totals alone.

N-grams are known by 54-bit hashes, beside their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatespark.llm.texts import LOWER_ASCII, map_texts, prepare, quoted, stored

#: The token that ends every text.  No word is empty.
END = b""
#: Bytes of text in one chunk, about; bounds the memory of a task.
CHUNK_BYTES = 8 << 20
#: Ranges of n-grams that a chunk sorts one after the other.
SORTED_PARTS = 16
#: Shards of a small corpus; a larger one has as many as chunks.
LEAST_SHARDS = 128
#: Occurrences of a context that weigh as much as the shorter context.
PRIOR = 200.0
_MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    return [*text.translate(LOWER_ASCII).split(), END] if text else [END]


def followed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their contexts and last words."""
    mixed = context >> np.uint64(31)
    mixed ^= context
    mixed *= _MIX
    mixed += word
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    return mixed


class Chunk:
    """The n-grams of some texts.

    ``keys`` are the distinct n-grams in rising order, with the length in the lowest two bits.
    ``places`` says for the word, pair and triple that end at each token which key they are.  The
    end also stands before each text, so the first token has a pair; in place of a triple, which it
    doesn't have, it repeats the pair.
    """

    def __init__(self, texts: list[bytes | None]):
        # One text after the other: its words take several times the space of their hashes.
        hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, tokens(t)), np.uint64) for t in texts]
        lengths = np.fromiter(map(len, hashes), np.int64, len(hashes))
        self.last = np.cumsum(lengths) - 1
        self.first = self.last + 1 - lengths
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        grams = np.empty((3, int(lengths.sum())), np.uint64)
        word, pair, triple = grams
        np.concatenate(hashes, out=word)
        del hashes
        before = np.roll(word, 1)
        before[self.first] = word[self.last]
        pair[:] = followed(before, word)
        triple[:] = followed(np.roll(pair, 1), word)
        del before
        for length, line in enumerate(grams, 1):
            line >>= np.uint64(8)
            line &= ~np.uint64(3)
            line |= np.uint64(length)
        triple[self.first] = pair[self.first]
        # One range of keys after the other: sorting all at once takes several times the space.
        keys, self.places = [], np.empty(grams.shape, np.int32)
        flat, places, known = grams.reshape(-1), self.places.reshape(-1), 0
        for part in range(SORTED_PARTS):
            low, high = (np.uint64((part + i) * (1 << 56) // SORTED_PARTS) for i in (0, 1))
            inside = np.flatnonzero((flat >= low) & (flat < high))
            found, ranks = np.unique(flat[inside], return_inverse=True)
            places[inside] = ranks + known
            keys.append(found)
            known += len(found)
        del grams, word, pair, triple, line, flat, inside, ranks
        self.keys = np.concatenate(keys)

    def counts(self, learned: np.ndarray) -> np.ndarray:
        """How often each key occurs in the learned texts."""
        counted, found = learned[self.owners], np.zeros(len(self.keys), np.int32)
        for length, line in enumerate(self.places, 1):
            if length == 3:
                counted[self.first] = False
            np.add(found, np.bincount(line[counted], minlength=len(found)), out=found, casting="same_kind")
        return found

    def cuts(self, shards: int) -> np.ndarray:
        """Where the keys of each shard start, and the end."""
        shard = (self.keys >> np.uint64(24)) * np.uint64(shards) >> np.uint64(32)
        return np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 with their first bytes together, then the second ones: small numbers compress well.

    Higher bytes that no number needs are left out; the first byte says how many each has.
    """
    size = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([size]) + numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    lines = np.frombuffer(data, np.uint8)
    size = int(lines[0])
    numbers = np.zeros(((len(lines) - 1) // size, 8), np.uint8)
    numbers[:, :size] = lines[1:].reshape(size, -1).T
    return numbers.view("<i8")[:, 0]


def packed_keys(keys: np.ndarray) -> bytes:
    """Rising keys as distances, which are small."""
    return packed(np.diff(keys, prepend=np.uint64(0)).view(np.int64))


def unpacked_keys(keys: bytes | pa.Buffer) -> np.ndarray:
    return np.cumsum(unpacked(keys).view(np.uint64), dtype=np.uint64)


def add_up(lists: pa.Table) -> pa.Table:
    """Answer each chunk's list of one shard with total counts.

    One more row, without a chunk, has the number of distinct learned words and their total count.
    """
    parts = [unpacked_keys(k.as_buffer()) for k in lists["keys"]]
    keys, places = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, places, np.concatenate([unpacked(c.as_buffer()) for c in lists["counts"]]))
    words = totals[keys & np.uint64(3) == 1]
    answers = np.split(totals[places], np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({
        "chunk": pa.array([*lists["chunk"].to_pylist(), None], pa.int64()),
        "shard": pa.array([*lists["shard"].to_pylist(), None], pa.int64()),
        "counts": pa.array([*map(packed, answers), None], pa.binary()),
        "words": pa.array([0] * len(parts) + [np.count_nonzero(words)], pa.int64()),
        "tokens": pa.array([0] * len(parts) + [words.sum()], pa.int64())})


def log_probabilities(chunk: Chunk, counts: np.ndarray, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each token by itself, and after the one or two before it.

    The first adds one to every word's count; all unseen words share one count.  Each longer context
    mixes its relative frequencies with the shorter one's probabilities, which weigh as much as
    ``PRIOR`` occurrences, so the probabilities after any context sum to one.
    """
    first, last = chunk.first, chunk.last
    word = counts[chunk.places[0]]
    alone = (word + 1) / (total + distinct + 1)
    before = np.roll(word, 1)
    before[first] = word[last]
    del word
    # Sums are made in place, and counts are dropped once used: a task holds few numbers a token.
    pair, mixed = counts[chunk.places[1]], PRIOR * alone
    mixed += pair
    mixed /= before + PRIOR
    before = np.roll(pair, 1)
    before[first] = 0
    del pair
    triple = counts[chunk.places[2]]
    triple[first] = 0
    mixed *= PRIOR
    mixed += triple
    del triple
    mixed /= before + PRIOR
    return np.log10(alone, out=alone), np.log10(mixed, out=mixed)


def language_model_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a trigram model learned from the rows where ``learn`` is true.

    Returns the id, ``learned``, ``n_tokens``, ``n_known`` (tokens that occur in learned texts),
    ``train_tokens``, ``unigram_score`` and ``score``.  Both scores are log10 probabilities of
    the whole text; the first adds one to every word's count and ignores context.  Null counts
    as the empty text, which has one token, its end.  A null ``learn`` is false.  Repeated rows
    and null ids keep a row each, and every learned row counts.  With nothing to learn from, every
    score is 0.  Other columns are left out.  ``docs`` is read more than once and must give the same
    rows each time.
    """
    prepare(docs.sparkSession)
    table = docs.select(quoted(id_col).alias("id"), quoted(text_col).cast("binary").alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learned"))
    size = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    shards = max(LEAST_SHARDS, chunks)
    # Texts travel to their chunk compressed, once to list n-grams and once to be scored.
    dealt = map_texts(table, {"id": F.col("id"), "learned": F.col("learned"),
                              "chunk": F.pmod(F.xxhash64("id", "text"), F.lit(chunks))}, F.col("text"),
                      lambda part: {"text": list(map(zstandard.ZstdCompressor(level=6).compress, (t or b"" for t in part)))},
                      "text binary").groupBy("chunk")

    def list_grams(rows: pa.Table) -> pa.Table:
        chunk = Chunk(list(map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist())))
        counts, cuts = chunk.counts(rows["learned"].to_numpy()), chunk.cuts(shards)
        used = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "chunk": pa.array([rows["chunk"][0].as_py()] * len(used), pa.int64()), "shard": pa.array(used, pa.int64()),
            "keys": pa.array([packed_keys(chunk.keys[cuts[s]:cuts[s + 1]]) for s in used], pa.binary()),
            "counts": pa.array([packed(counts[cuts[s]:cuts[s + 1]]) for s in used], pa.binary())})

    answers = stored(dealt.applyInArrow(list_grams, "chunk long, shard long, keys binary, counts binary")
                     .groupBy("shard").applyInArrow(add_up, "chunk long, shard long, counts binary, words long, tokens long"),
                     "ngram-counts")
    total, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        chunk = Chunk(list(map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist())))
        lists = found["counts"]
        counts, at = np.empty(len(chunk.keys), np.int64), 0
        del chunk.keys  # a task that scores needs only their counts
        for i in np.argsort(found["shard"].to_numpy()):
            part = unpacked(lists[int(i)].as_buffer())
            counts[at:at + len(part)] = part
            at += len(part)
        alone, in_context = log_probabilities(chunk, counts, total, distinct)
        add = lambda values: np.bincount(chunk.owners, values, rows.num_rows)
        return pa.table({
            "id": rows["id"], "learned": rows["learned"], "n_tokens": add(None),
            "n_known": add(counts[chunk.places[0]] > 0).astype(np.int64),
            "train_tokens": np.full(rows.num_rows, total), "unigram_score": add(alone), "score": add(in_context)})

    kind = table.schema["id"].dataType.simpleString()
    return dealt.cogroup(answers.where("chunk is not null").select("chunk", "shard", "counts").groupBy("chunk")).applyInArrow(
        score, f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, "
               "unigram_score double, score double").withColumnRenamed("id", id_col)
