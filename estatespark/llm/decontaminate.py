"""Benchmark decontamination with a suffix automaton over the words of all test items.

The automaton follows a document word by word and always knows the longest run of words, ending
here, that also stands in some item.  A run of the window length marks the words it covers; an
item shorter than a window must occur whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.llm.texts import alnum_words, map_texts, quoted, without_places

#: Words of test items in one automaton.  A larger benchmark is matched block after block.
BLOCK_WORDS = 200_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the items each state stands for."""

    def __init__(self, items: Iterable[list[bytes]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[int]] = [set()]
        self.items = [words for words in items]
        last_of = []
        for number, words in enumerate(self.items):
            last = 0
            for word in words:
                last = self._extend(last, word, ends)
                ends[last].add(number)
            last_of.append(last)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in order:  # a suffix stands wherever the longer sequence stands
            if self.link[state] > 0 and self.length[self.link[state]] >= window:
                ends[self.link[state]] |= ends[state]
        #: For each state: its nearest suffix state that holds sequences of exactly the window length.
        self.full = [0] * len(self.next)
        #: For each state: items shorter than a window that end here whole, as (length, number).
        self.short: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        for number, words in enumerate(self.items):
            if 0 < len(words) < window:
                self.short[last_of[number]] += ((len(words), number),)
        for state in reversed(order):
            link = self.link[state]
            self.full[state] = (self.full[link] or state) if self.length[state] >= window else 0
            self.short[state] += self.short[link]
        self.holders = [frozenset(e) for e in ends]
        self._anchor()

    def _extend(self, last: int, word: bytes, ends: list[set[int]]) -> int:
        """Add one word after the state ``last``; return the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known, ends)
        new = self._add({}, 0, self.length[last] + 1, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            tight = self.length[old] == self.length[last] + 1
            self.link[new] = old if tight else self._split(last, word, old, ends)
        return new

    def _add(self, following: dict[bytes, int], link: int, length: int, ends: list[set[int]]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        ends.append(set())
        return len(self.next) - 1

    def _split(self, before: int, word: bytes, old: int, ends: list[set[int]]) -> int:
        """Give the shorter sequences of a state a state of their own."""
        copy = self._add(dict(self.next[old]), self.link[old], self.length[before] + 1, ends)
        self.link[old] = copy
        while before >= 0 and self.next[before].get(word) == old:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _anchor(self) -> None:
        """Short word runs of which any match must hold one at a multiple of ``self.step``."""
        shortest = min([self.window, *(len(w) for w in self.items if w)])
        self.run = min(4, shortest)
        self.step = shortest - self.run + 1
        self.anchors = {tuple(w[i:i + self.run]) for w in self.items for i in range(len(w) - self.run + 1)}

    def may_match(self, words: list[bytes]) -> bool:
        """False only if no item window can stand in the words; looks at few of them."""
        runs = zip(*(words[i::self.step] for i in range(self.run)))
        return not self.anchors.isdisjoint(runs)

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in an occurrence of an item's window, and the items concerned."""
        hit, found = np.zeros(len(words), bool), set()
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= self.window:
                hit[i - self.window + 1:i + 1] = True
                found |= self.holders[self.full[state]]
            for size, number in self.short[state]:
                if size <= matched:
                    hit[i - size + 1:i + 1] = True
                    found.add(number)
        return hit, found


def _blocks(rows: Iterable, block_words: int) -> Iterable[tuple[list[str], list[list[bytes]]]]:
    ids, items, size = [], [], 0
    for row in rows:
        words = alnum_words(bytes(row["text"]))
        ids.append(row["id"])
        items.append(words)
        size += len(words)
        if size >= block_words:
            yield ids, items
            ids, items, size = [], [], 0
    if ids:
        yield ids, items


Automata = list[tuple[list[str], ItemAutomaton]]


def item_automata(benchmark: DataFrame, item_col: str, item_text_col: str, window: int,
                  block_words: int) -> Automata:
    """Automata over the distinct items, each with the ids of its items."""
    rows = benchmark.where(quoted(item_col).isNotNull() & quoted(item_text_col).isNotNull()) \
        .select(quoted(item_col).cast("string").alias("id"), quoted(item_text_col).cast("binary").alias("text")) \
        .distinct().orderBy("id", "text").toLocalIterator()
    return [(ids, ItemAutomaton(items, window)) for ids, items in _blocks(rows, block_words)]


def match_items(words: list[bytes], automata: Automata) -> tuple[np.ndarray, set[str]]:
    """Which words are hit by any item, and the ids of those items."""
    hit, found = np.zeros(len(words), bool), set()
    for ids, automaton in automata:
        if automaton.may_match(words):
            more, numbers = automaton.match(words)
            hit |= more
            found |= {ids[n] for n in numbers}
    return hit, found


def span_ends(hit: np.ndarray) -> list[int]:
    """Start and end, end excluded, of each run of hit words in turn."""
    return np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8))).tolist()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                   block_words: int = BLOCK_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Find every word of every document that lies in a window of a benchmark item.

    A window is ``window`` consecutive words of an item; an item with fewer words, but not none,
    is one window.  Returns the id (or the columns in ``keep``), ``n_words``, ``n_hit``,
    ``items`` (sorted ids of the items found, as text) and ``spans`` (word positions: start and
    end, end excluded, of each run of hit words in turn).  Items are read in blocks of
    ``block_words`` words, so each automaton that reaches the tasks has a bounded size; each block
    passes over the documents in the same stage.  Null texts have no words, null item ids and
    empty items match nothing, repeated rows keep a row each, and other columns are left out.
    """
    names = keep or [id_col]
    automata = item_automata(benchmark, item_col, item_text_col, window, block_words)

    def find(part: list[bytes | None]) -> dict[str, list]:
        out: dict[str, list] = {"n_words": [], "n_hit": [], "items": [], "spans": []}
        for text in part:
            words = alnum_words(text)
            hit, found = match_items(words, automata)
            out["n_words"].append(len(words))
            out["n_hit"].append(int(hit.sum()))
            out["items"].append(sorted(found))
            out["spans"].append(span_ends(hit))
        return out

    return map_texts(docs, {n: quoted(n) for n in names}, quoted(text_col), find,
                     "n_words long, n_hit long, items array<string>, spans array<long>")


def drop_benchmark_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                         max_share: float = 0.5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut benchmark items out of the documents.

    Every run of words that ``benchmark_hits`` would report is removed from the text, with the
    punctuation inside it.  Documents of which more than ``max_share`` of the words are hit go
    altogether.  Returns the columns of ``docs``; all rows without hits stay as they are, null and
    empty texts, null ids and repeated rows included.
    """
    automata = item_automata(benchmark, item_col, item_text_col, window, block_words)
    names = [f"c{i}" for i in range(len(docs.columns))]
    text_name = names[docs.columns.index(text_col)]

    def cut(part: list[bytes | None]) -> dict[str, list]:
        texts, shares = [], []
        for text in part:
            words = alnum_words(text)
            hit, _ = match_items(words, automata)
            if hit.any():
                places = [m.span() for m in _WORD.finditer(text)]
                ends = span_ends(hit)
                text = without_places(text, [places[a][0] << 32 | places[b - 1][1]
                                             for a, b in zip(ends[::2], ends[1::2])])[0]
            texts.append(text)
            shares.append(float(hit.mean()) if len(hit) else 0.0)
        return {"left": texts, "share": shares}

    done = map_texts(docs.toDF(*names), {n: F.col(n) for n in names if n != text_name}, F.col(text_name), cut,
                     "left binary, share double").where(F.col("share") <= max_share)
    return done.select(*[F.decode("left", "UTF-8") if n == text_name else F.col(n) for n in names]).toDF(*docs.columns)
