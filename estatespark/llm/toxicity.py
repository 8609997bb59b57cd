"""Toxicity from the nearest labelled examples by TF-IDF cosine.

Terms are word stems of a few letters, so inflected insults meet.  Only terms whose share differs
clearly between toxic and clean examples enter the vectors.  The examples lie in an inverted
index whose postings are cut into blocks of examples, each with its largest weight.  A search
visits blocks in falling order of what they could score at most and stops when no block can
change the result, so the neighbours are exact.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.llm.samples import MonotoneCalibrator, with_weight
from estatespark.llm.texts import alnum_words, map_texts, quoted

STEM_CHARS = 4
REPEATS = (2, 4)
BLOCK = 64


def stems(text: bytes | None) -> Counter:
    """How often each word stem stands in the text.

    A stem that comes up at least two or four times adds a term for that, because innocent words
    may share a stem with an insult once but seldom often.
    """
    words = b" ".join(alnum_words(text)).decode("utf-8", "replace").split()
    counts = Counter([w[:STEM_CHARS] for w in words])
    often = {f"{stem} x{times}": 1 for times in REPEATS for stem, n in counts.items() if n >= times}
    counts.update(often)
    return counts


def telling_terms(examples: list[dict[str, int]], labels: np.ndarray, min_z: float = 6.0) -> dict[str, float]:
    """Terms in at least three examples whose share differs between the labels, with their IDF."""
    total, toxic = Counter(), Counter()
    for terms, label in zip(examples, labels):
        total.update(terms.keys())
        if label:
            toxic.update(terms.keys())
    n, n1 = len(labels), float(labels.sum())
    n0 = n - n1
    kept = {}
    for term, df in total.items():
        if df < 3 or df == n or not n0 or not n1:
            continue
        p = df / n
        z = (toxic[term] / n1 - (df - toxic[term]) / n0) / np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
        if abs(z) >= min_z:
            kept[term] = float(np.log((n + 1) / (df + 1)) + 1)
    return dict(sorted(kept.items()))


class BlockMaxIndex:
    """Inverted index over unit vectors with the largest weight of each term in each block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        self.size = len(vectors)
        blocks = max(1, -(-self.size // BLOCK))
        term = np.concatenate([v[0] for v in vectors] or [np.zeros(0, int)]).astype(int)
        owner = np.repeat(np.arange(self.size), [len(v[0]) for v in vectors])
        weight = np.concatenate([v[1] for v in vectors] or [np.zeros(0)])
        order = np.lexsort((owner, term))
        self.owners, self.weights = owner[order], weight[order]
        cell = term * blocks + owner // BLOCK
        self.starts = np.searchsorted(cell[order], np.arange(terms * blocks + 1))
        self.largest = np.zeros((terms, blocks))
        np.maximum.at(self.largest.reshape(-1), cell, weight)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int,
                skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest positive cosine, ties by position, and their cosines."""
        bounds = weights @ self.largest[terms]
        blocks = self.largest.shape[1]
        ids, cosines, least = np.zeros(0, int), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(ids) == k and bounds[block] < least - 1e-12):
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(terms, weights):
                a, b = self.starts[t * blocks + block], self.starts[t * blocks + block + 1]
                scores[self.owners[a:b] - block * BLOCK] += w * self.weights[a:b]
            found = np.flatnonzero(scores)
            found = found[found + block * BLOCK != skip]
            ids = np.concatenate([ids, found + block * BLOCK])
            cosines = np.concatenate([cosines, scores[found]])
            best = np.lexsort((ids, -np.round(cosines, 12)))[:k]
            ids, cosines = ids[best], cosines[best]
            least = cosines.min() if len(ids) else 0.0
        return ids, cosines


class NeighbourVote:
    """Votes of the nearest examples, weighted by closeness."""

    def __init__(self, ids: list, examples: list[dict[str, int]], labels: np.ndarray, k: int,
                 weights: np.ndarray | None = None):
        self.k, idf = k, telling_terms(examples, labels)
        self.term_ids, self.idf = {t: i for i, t in enumerate(idf)}, np.array(list(idf.values()))
        vectors = [self.vector(e) for e in examples]
        lead = [int(v[0][v[1].argmax()]) if len(v[0]) else -1 for v in vectors]
        kept = [i for i in np.argsort(lead, kind="stable") if lead[i] >= 0]  # alike examples share blocks
        self.ids, self.labels = [ids[i] for i in kept], labels[kept]
        self.index = BlockMaxIndex([vectors[i] for i in kept], len(idf))
        place = {i: p for p, i in enumerate(kept)}
        raw = np.array([self.vote(*v, skip=place.get(i, -1))[0] for i, v in enumerate(vectors)])
        self.calibrate = MonotoneCalibrator(raw, labels, weights)

    def vector(self, terms: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        found = sorted((self.term_ids[t], n) for t, n in terms.items() if t in self.term_ids)
        at = np.array([t for t, _ in found], int)
        weights = (1 + np.log([n for _, n in found])) * self.idf[at] if found else np.zeros(0)
        return at, weights / (np.linalg.norm(weights) or 1)

    def vote(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        if not len(terms):
            return 0.0, np.zeros(0, int), np.zeros(0)
        near, cosines = self.index.nearest(terms, weights, self.k, skip)
        closeness = 1 / (1.001 - np.minimum(cosines, 1))
        share = float(closeness @ self.labels[near] / closeness.sum()) if len(near) else 0.0
        return round(share, 6), near, cosines


def toxicity_scores(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", k: int = 15) -> DataFrame:
    """Score every text's toxicity from 0 to 1, with the examples that speak for the score.

    ``examples`` holds ``id``, ``text``, ``label`` (1 toxic, 0 clean) and perhaps ``weight`` of a bounded
    sample, as ``labelled_texts`` returns it; they are fitted on the driver and sent to every task.
    Returns the id, ``score``, ``neighbours`` (example ids as text, nearest first) and
    ``cosines``.  A null or empty text, or one without a telling term, has no neighbours and
    gets the share of toxic examples among such texts.  Without examples every score is 0.
    Repeated rows and null ids keep a row each; other columns are left out.
    """
    counted = map_texts(
        with_weight(examples), {"id": F.col("id").cast("string"), "label": F.col("label").cast("double"), "weight": F.col("weight")},
        F.col("text"),
        lambda part: {"terms": [sorted(c) for c in map(stems, part)],
                      "counts": [[c[t] for t in sorted(c)] for c in map(stems, part)]},
        "terms array<string>, counts array<long>")
    rows = sorted(counted.collect(), key=lambda r: (r["id"], r["label"]))
    voter = NeighbourVote([r["id"] for r in rows], [dict(zip(r["terms"], r["counts"])) for r in rows],
                          np.array([r["label"] for r in rows]), k, np.array([r["weight"] for r in rows])) if rows else None

    def score(part: list[bytes | None]) -> dict[str, list]:
        if voter is None:
            return {"score": [0.0] * len(part), "neighbours": [[] for _ in part], "cosines": [[] for _ in part]}
        votes = [voter.vote(*voter.vector(stems(text))) for text in part]
        return {"score": voter.calibrate(np.array([v[0] for v in votes])) if votes else [],
                "neighbours": [[voter.ids[i] for i in v[1]] for v in votes],
                "cosines": [v[2].tolist() for v in votes]}

    return map_texts(docs, {id_col: quoted(id_col)}, quoted(text_col), score,
                     "score double, neighbours array<string>, cosines array<double>")
