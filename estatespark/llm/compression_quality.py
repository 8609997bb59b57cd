"""Quality scores from compression: does a text shrink more with a good or a bad dictionary?

Two zstandard dictionaries are built, one from good and one from bad labelled texts.  A text
that resembles good ones compresses better with the first.  What each dictionary saves, as a share
of the size without one, is the text's closeness to that class.  The difference of both goes through
a logistic calibration, which also weighs them and is fitted on labelled texts the dictionaries
have not seen.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from estatespark.llm.samples import LogisticCalibrator, with_weight
from estatespark.llm.texts import map_texts, quoted

DICTIONARY_BYTES = 112_640
LEVEL = 3


def build_dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(min(size, max(1024, sum(map(len, texts)) // 4)), texts,
                                          level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(texts)[-size:]


class CompressedSizes:
    """Compresses texts with the good, the bad and no dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.coders = []
        for content in (good, bad, b""):
            options = {"level": LEVEL, "write_content_size": False}
            if content:
                options["dict_data"] = zstandard.ZstdCompressionDict(content)
                options["dict_data"].precompute_compress(level=LEVEL)
            self.coders.append(zstandard.ZstdCompressor(**options))

    def features(self, texts: list[bytes | None]) -> np.ndarray:
        """The share of the plain compressed size that the good and the bad dictionary save."""
        sizes = np.array([[len(c.compress(text or b"")) for c in self.coders] for text in texts], float).reshape(-1, 3)
        return 1 - sizes[:, :2] / sizes[:, 2:]


def compression_quality(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", keep: list[str] | None = None,
                        score_col: str = "score") -> DataFrame:
    """Score every text's quality from 0 to 1 by compression with class dictionaries.

    ``examples`` holds ``id``, ``text``, ``label`` (1 good, 0 bad) and perhaps ``weight`` of a bounded
    sample, as ``labelled_texts`` returns it.  Half of it builds the dictionaries, the other half fits the
    calibration.  Returns the id, or the columns in ``keep``, and ``score_col``.  Null counts as the empty text, which has a
    score like any other; repeated rows and null ids keep a row each.  With labels of one class only, or none, every score is that class's share (0.5).
    """
    kept = {f"c{i}": quoted(name) for i, name in enumerate(keep or [id_col])}
    named = lambda scored: scored.toDF(*(keep or [id_col]), score_col)
    rows = with_weight(examples).orderBy("id", "text").collect()
    texts = [r["text"].encode() for r in rows]
    labels, weights = np.array([r["label"] for r in rows]), np.array([r["weight"] for r in rows])
    fits = np.zeros(len(rows), bool)  # every second text of each class
    for label in set(labels):
        fits[np.flatnonzero(labels == label)[1::2]] = True
    if len(set(labels[~fits])) < 2 or len(set(labels[fits])) < 2:
        constant = float(np.average(labels, weights=weights)) if len(labels) else 0.5
        return named(map_texts(docs, kept, quoted(text_col), lambda part: {"score": [constant] * len(part)},
                               "score double"))
    good, bad = (build_dictionary([t for t, y, f in zip(texts, labels, fits) if y == c and not f])
                 for c in (1, 0))
    held_back = [t for t, f in zip(texts, fits) if f]
    calibrate = LogisticCalibrator(CompressedSizes(good, bad).features(held_back), labels[fits], weights[fits])
    coders: list[CompressedSizes] = []  # made once in each worker: coders cannot be pickled

    def score(part: list[bytes | None]) -> dict[str, np.ndarray]:
        if not coders:
            coders.append(CompressedSizes(good, bad))
        return {"score": calibrate(coders[0].features(part))}

    return named(map_texts(docs, kept, quoted(text_col), score, "score double"))
