"""Near duplicates: an exact Jaccard join of word n-grams behind a MinHash LSH forest.

Each text becomes the set of its word n-grams.  Texts with equal sets are one copy group, and one
document stands for it.  The forest keeps a MinHash signature's values in several orders; each
order is a trie.  Prefixes are shortened from their full length until enough texts are expected to share one, in
some trie, with a partner at the threshold: that recall is computed from the sizes of all texts.  Texts that share a
prefix, directly or through others, come together, and every pair of them is compared exactly: in one task where they
are few, else in pairs of blocks.  Only counts and classes leave a task, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.llm.components import connected_components
from estatespark.llm.texts import alnum_words, map_texts, quoted, stored

HASHES = 256
LEVELS = 12
#: Most documents, and word n-grams, of one block of exact comparisons.
BLOCK_DOCS, BLOCK_GRAMS = 2048, 4_000_000
#: Candidate documents (about 32 bytes each) up to which their ids go to every task; beyond,
#: their texts are shuffled instead.
SENT_IDS = 1_000_000

_RANDOM = np.random.default_rng(20_011)
_MULTIPLIERS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_word_hashes: dict[bytes, int] = {}


def gram_set(text: bytes | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams; fewer words make one n-gram."""
    words = alnum_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    if len(_word_hashes) > 500_000:
        _word_hashes.clear()
    for word in set(words).difference(_word_hashes):
        _word_hashes[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.array([_word_hashes[w] for w in words], np.uint64)
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = (grams ^ (grams >> np.uint64(31))) * _MIX + hashes[i:len(hashes) - n + 1 + i]
    grams = (grams ^ (grams >> np.uint64(29))) * _MIX
    return np.unique(grams ^ (grams >> np.uint64(32)))


def signature(grams: np.ndarray) -> np.ndarray:
    """MinHash values of a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 1024):
        np.minimum(least, (grams[start:start + 1024, None] * _MULTIPLIERS).min(0), out=least)
    return least


def tree_orders(trees: int) -> np.ndarray:
    """For each tree, the signature positions of its levels from the root down.

    Trees share positions only from the level on at which all are used up.
    """
    place = np.arange(LEVELS) * trees + np.arange(trees)[:, None]
    return (place + place // HASHES) % HASHES


def prefix_length(docs: DataFrame, id_col: str, text_col: str, n: int, threshold: float, trees: int,
                  recall: float) -> int:
    """Shorten the prefixes until the expected recall at the threshold reaches ``recall``.

    A value is equal in two sets with a probability of their similarity.  The least similarity at the
    threshold follows from the number of n-grams, and every text counts with its own; copies count once.
    Only the expected numbers of found texts, one for each length, reach the driver.
    """
    def measure(part: list[bytes | None]) -> dict[str, list]:
        sets = [gram_set(text, n) for text in part]
        return {"same": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "grams": list(map(len, sets))}

    texts = map_texts(docs, {}, quoted(text_col), measure, "same binary, grams long").where("grams > 0").distinct()
    shared = F.ceil(threshold * F.col("grams") - 1e-9) / F.col("grams")
    lengths = range(1, LEVELS + 1)
    # Only trees that share no values with each other count, so their misses are independent.
    apart = [max(1, trees // -(-length * trees // HASHES)) for length in lengths]
    count, *found = texts.agg(F.count(F.lit(1)), *[
        F.sum(1 - F.pow(1 - F.pow(shared, F.lit(length)), F.lit(number))) for length, number in zip(lengths, apart)]).first()
    return max([1, *[length for length, expected in zip(lengths, found) if (expected or 0) >= recall * count]])


def sketches(docs: DataFrame, id_col: str, text_col: str, n: int, threshold: float, trees: int,
             recall: float) -> DataFrame:
    """Id, ``grams`` (number), ``same`` (digest of the n-gram set) and ``nodes`` (its trie nodes)."""
    length = prefix_length(docs, id_col, text_col, n, threshold, trees, recall)
    levels = tree_orders(trees)[:, :length]

    def sketch(part: list[bytes | None]) -> dict[str, list]:
        out: dict[str, list] = {"grams": [], "same": [], "nodes": []}
        for text in part:
            grams = gram_set(text, n)
            nodes = np.arange(1, trees + 1, dtype=np.uint64) * _MIX
            values = signature(grams)[levels] if len(grams) else np.zeros((trees, 0), np.uint64)
            for level in values.T:
                nodes = (nodes ^ (nodes >> np.uint64(31)) ^ level) * _MIX
            out["grams"].append(len(grams))
            out["same"].append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
            out["nodes"].append(nodes.view(np.int64) if len(grams) else [])
        return out

    return map_texts(docs, {"id": quoted(id_col)}, quoted(text_col), sketch,
                     "grams long, same binary, nodes array<long>")


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set on the left shares with each set on the right."""
    values, inverse = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    split = sum(map(len, left))
    rows = [np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right)]
    columns = [inverse[:split], inverse[split:]]
    seen = [np.bincount(c, minlength=len(values)) > 0 for c in columns]
    shared = np.flatnonzero(seen[0] & seen[1])
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    columns = [place[c] for c in columns]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, len(shared), width):
        sides = []
        for row, column, sets in zip(rows, columns, (left, right)):
            inside = (column >= start) & (column < start + width)
            table = np.zeros((len(sets), min(width, len(shared) - start)), np.float32)
            table[row[inside], column[inside] - start] = 1
            sides.append(table)
        common += sides[0] @ sides[1].T
    return common


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs reach the Jaccard threshold."""
    common = common_counts(left, right)
    sizes = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :]
    return common >= threshold * (sizes - common) - 1e-6


def groups_of(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the first node that it is connected with."""
    first = np.full(len(linked), -1)
    for node in range(len(linked)):
        reached = np.array([node]) if first[node] < 0 else np.zeros(0, int)
        while len(reached):
            first[reached] = node
            reached = np.flatnonzero(linked[reached].any(0) & (first < 0))
    return first


def compare_block(ids: list, copies: np.ndarray, sides: np.ndarray, sets: list[np.ndarray],
                  threshold: float) -> tuple[list, list, np.ndarray]:
    """Links of each document within one block, or between two: ids, connected ids, numbers."""
    a, b = np.flatnonzero(sides == sides.min()), np.flatnonzero(sides == sides.max())
    if sides.min() == sides.max():
        linked = similar(sets, sets, threshold)
        np.fill_diagonal(linked, False)
    else:
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[np.ix_(a, b)] = similar([sets[i] for i in a], [sets[i] for i in b], threshold)
        linked |= linked.T
    first = groups_of(linked)
    return ids, [ids[i] for i in first], linked @ copies


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    threshold: float = 0.8, trees: int = 32, recall: float = 0.999) -> DataFrame:
    """The near-duplicate class of every document and its number of links.

    Two documents are linked when the Jaccard similarity of their sets of ``n`` consecutive words
    is at least ``threshold``.  Returns the id, ``class_id`` (the smallest id among all documents
    that links connect) and ``n_links`` (documents linked with this one, copies included).
    Case and punctuation don't matter; a text of fewer words is one n-gram.  A text without words
    has no links and is its own class.  Repeated rows count as copies.  A row with a null id gets
    the class of its text, or null.  Other columns are left out.
    """
    table = stored(sketches(docs, id_col, text_col, n, threshold, trees, recall), "sketches")
    kind = table.schema["id"].dataType.simpleString()
    copies = table.where("same is not null and id is not null").groupBy("same") \
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Copies have equal nodes, so the row of the smallest id speaks for all.
    firsts = table.join(copies.where("copies > 1").select("same", "first"), "same", "left") \
        .where("same is not null and id is not null and (first is null or id = first)") \
        .select("id", "nodes", "grams")
    nodes = firsts.select("id", F.explode("nodes").alias("node"))
    shared = nodes.groupBy("node").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last") \
        .select("node", "a")
    together = stored(connected_components(nodes.join(shared, "node").select("a", F.col("id").alias("b"))) \
        .join(firsts.select(F.col("id").alias("node"), "grams"), "node").distinct() \
        .withColumnRenamed("node", "id"), "candidates")

    sizes = together.groupBy("component").agg(F.count(F.lit(1)).alias("docs"), F.sum("grams").alias("total")) \
        .withColumn("blocks", F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("total") / BLOCK_GRAMS)).cast("int"))
    few = sizes.where("blocks = 1").agg(F.sum("total")).first()[0] or 0
    bins = 1 + int(few // (BLOCK_GRAMS // 4))
    placed = together.join(sizes.select("component", "blocks"), "component") \
        .withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    if together.count() <= SENT_IDS:
        placed = F.broadcast(placed)
    grams = map_texts(
        docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text")).join(placed, "id"),
        {c: F.col(c) for c in ("id", "component", "blocks", "side")}, F.col("text"),
        lambda part: {"set": [gram_set(t, n).view(np.int64) for t in part]}, "set array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = grams.join(copies.select(F.col("first").alias("id"), "copies"), "id") \
        .select("*", other.alias("other")).select(
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
            .otherwise(F.xxhash64("component", F.least("side", "other"), F.greatest("side", "other"))).alias("unit"),
            "component", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
            "side", "id", "copies", "set")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("component", "low", "high", "id")]).combine_chunks()
        names = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        parts = np.c_[names, rows["low"].to_numpy(), rows["high"].to_numpy()]
        cuts = np.flatnonzero(np.r_[True, (np.diff(parts, axis=0) != 0).any(1), True])
        found: tuple[list, list, list] = ([], [], [])
        for start, end in zip(cuts[:-1], cuts[1:]):
            part = rows.slice(start, end - start)
            ids = part["id"].to_pylist()
            once = [i for i, value in enumerate(ids) if not i or ids[i - 1] != value]  # a repeated row speaks once
            part = part.take(pa.array(once))
            sets = part["set"].combine_chunks()
            ends, values = sets.offsets.to_numpy(), sets.values.to_numpy()
            for column, made in zip(found, compare_block(
                    part["id"].to_pylist(), part["copies"].to_numpy(), part["side"].to_numpy(),
                    [values[a:b] for a, b in zip(ends[:-1], ends[1:])], threshold)):
                column.extend(made)
        kind = rows["id"].type
        return pa.table({"id": pa.array(found[0], kind), "with": pa.array(found[1], kind),
                         "links": pa.array(found[2], pa.int64())})

    links = stored(units.groupBy("unit").applyInArrow(compare, f"id {kind}, with {kind}, links long"), "links")
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("with").alias("b")))
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = copies.join(linked.withColumnRenamed("id", "first"), "first", "left") \
        .join(classes.withColumnRenamed("node", "first"), "first", "left") \
        .select("same", F.coalesce("component", "first").alias("class"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    return table.select("id", "same").join(known, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("class", "id").alias("class_id"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"))


def keep_first_of_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are no near duplicate of a document with a smaller id.

    Options are those of ``near_duplicates``.  Rows with a null id and texts without words stay.
    """
    later = near_duplicates(docs, id_col, text_col, **options).toDF("later id", "class", "links") \
        .where("`later id` > class").select("later id")
    return docs.join(later, quoted(id_col) == F.col("later id"), "left_anti")
