"""License scans: phrases of licenses, and text blocks that contain most of a license notice.

A block is a line, or a run of words not much longer than the notice, so that notices wrapped over
several lines are found too.

Notices are found by an exact set-similarity join.  The words of the notices are ordered by
how many documents hold them, rarest first.  A block that contains at least the threshold's
share of a notice must hold one of the notice's first words in that order (the prefix), must be
long enough, and both must have enough words left after the first common one.  Only blocks that pass all three filters are compared in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Container

from pyspark.sql import DataFrame

from estatespark.llm.texts import alnum_words, map_texts, quoted, tally_words

#: Phrases whose presence names a license, as words without punctuation.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices in common use, by label.
NOTICES = {
    "mit": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                 "software and associated documentation files, to deal in the software without restriction",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def word_frequencies(docs: DataFrame, words: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each of the given words stands, counted over all documents."""
    rows = tally_words(docs, quoted(text_col), lambda text: words.intersection(alnum_words(text))).collect()
    return {word: 0 for word in words} | {bytes(r["word"]): r["n"] for r in rows}


class NoticeIndex:
    """Prefix index of the notices under one global word order."""

    def __init__(self, notices: dict[str, str], frequency: dict[bytes, int], threshold: float):
        self.notices: list[tuple[str, set[bytes], int]] = []
        #: Words in a run that is compared with the notice: room for as many others as may be missing.
        self.runs: dict[str, int] = {}
        self.prefixes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.order: dict[bytes, tuple[int, bytes]] = {}
        for label, notice in sorted(notices.items()):
            written = alnum_words(notice.encode())
            self.order |= {w: (frequency.get(w, 0), w) for w in written}
            words = sorted(set(written), key=self.order.__getitem__)
            if not words:
                continue
            needed = math.ceil(threshold * len(words) - 1e-9)
            for position, word in enumerate(words[:len(words) - needed + 1]):
                self.prefixes[word].append((len(self.notices), position))
            self.notices.append((label, set(words), needed))
            self.runs[label] = math.ceil(len(written) / threshold - 1e-9)

    def matches(self, block: set[bytes]) -> dict[str, float]:
        """Notices of which the block holds the threshold's share, with that share."""
        found: dict[str, float] = {}
        ordered = sorted(block & self.order.keys(), key=self.order.__getitem__)
        possible: dict[int, int] = {}  # by notice: most words in common, from the first common one on
        for place, word in enumerate(ordered):
            for notice, position in self.prefixes.get(word, ()):
                possible.setdefault(notice, min(len(self.notices[notice][1]) - position, len(ordered) - place))
        for notice, most in possible.items():
            label, words, needed = self.notices[notice]
            if most < needed:
                continue
            common = len(words & block)
            if common >= needed:
                found[label] = common / len(words)
        return found

    def matches_in_runs(self, text: list[bytes], labels: Container[str]) -> dict[str, tuple[float, int, int]]:
        """Of the labelled notices, those of which a run of the text's words holds enough.

        With each come its largest share and the first and last word of the first run that holds it.
        """
        found: dict[str, tuple[float, int, int]] = {}
        for label, words, needed in self.notices:
            if label not in labels:
                continue
            inside: Counter = Counter()
            run: deque[int] = deque()
            most, first_word, last_word = 0, 0, 0
            for place in [i for i, word in enumerate(text) if word in words]:
                run.append(place)
                inside[text[place]] += 1
                while run[0] <= place - self.runs[label]:
                    first = text[run.popleft()]
                    inside[first] -= 1
                    if not inside[first]:
                        del inside[first]
                if len(inside) > most:
                    most, first_word, last_word = len(inside), run[0], place
            if most >= needed:
                found[label] = most / len(words), first_word, last_word
        return found


def phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> tuple[list[int], set[str]]:
    """Word positions at which any of the phrases starts, and the labels of those found."""
    joined = b" " + b" ".join(words) + b" "
    places, labels = [], set()
    for phrase, label in phrases.items():
        at, seen, word = joined.find(phrase), 0, 0
        while at >= 0:
            word += joined.count(b" ", seen, at)
            places.append(word)
            labels.add(label)
            seen, at = at, joined.find(phrase, at + 1)
    return places, labels


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                 threshold: float = 0.8) -> DataFrame:
    """Find license phrases and notices in every document.

    A block is a line of the text or a run of words across lines.  Returns the id, ``n_words``, ``n_phrases`` (all places of
    phrases), ``first_word`` and ``last_word`` (smallest and largest start, null without any),
    ``phrase_labels`` and ``notice_labels`` (sorted arrays) and ``containment`` (the largest
    share of a notice found in one block, 1 where a phrase stands, else 0) and ``blocks`` (label, first and
    last word of each notice's best block, as ``label:first:last``).  A null or empty
    text has no words and no labels.  Rows are scanned one by one, so repeated rows and null ids keep a row
    each; other columns are left out.
    """
    sought = {b" " + b" ".join(alnum_words(p.encode())) + b" ": label
              for p, label in (PHRASES if phrases is None else phrases).items()}
    templates = NOTICES if notices is None else notices
    vocabulary = {w for notice in templates.values() for w in alnum_words(notice.encode())}
    index = NoticeIndex(templates, word_frequencies(docs, vocabulary, text_col), threshold)

    def scan(texts: list[bytes | None]) -> dict[str, list]:
        out: dict[str, list] = defaultdict(list)
        for text in texts:
            words = alnum_words(text)
            places, labels = phrase_places(words, sought)
            found: dict[str, tuple[float, int, int]] = {}
            # No block holds more of a notice than the whole text does.
            if possible := index.matches(set(words)):
                found = index.matches_in_runs(words, possible)
                start = 0
                for line in map(alnum_words, text.split(b"\n")):
                    for label, share in index.matches(set(line)).items():
                        if share > found.get(label, (0.0,))[0]:
                            found[label] = share, start, start + len(line) - 1
                    start += len(line)
            out["n_words"].append(len(words))
            out["n_phrases"].append(len(places))
            out["first_word"].append(min(places, default=None))
            out["last_word"].append(max(places, default=None))
            out["phrase_labels"].append(sorted(labels))
            out["notice_labels"].append(sorted(found))
            out["containment"].append(1.0 if places else max((share for share, _, _ in found.values()), default=0.0))
            out["blocks"].append([f"{label}:{a}:{b}" for label, (_, a, b) in sorted(found.items())])
        return out

    return map_texts(docs, {id_col: quoted(id_col)}, quoted(text_col), scan,
                     "n_words long, n_phrases long, first_word long, last_word long, "
                     "phrase_labels array<string>, notice_labels array<string>, containment double, blocks array<string>")
