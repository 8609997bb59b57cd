"""Language identification in two steps: the language family, then the language within it.

Texts become counts of hashed three-byte sequences of their words.  Each step decides by the
votes of linear support vector machines, one for each pair of families, or of languages that
share a family.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from estatespark.llm.samples import bounded_sample, sigmoid
from estatespark.llm.texts import alnum_words, map_texts, quoted

FEATURES = 2048
UNDETERMINED = "und"

#: Language family of common ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "uralic": ("fi", "et", "hu"), "turkic": ("tr", "az", "kk", "uz"), "semitic": ("ar", "he"),
    "indo-aryan": ("hi", "bn", "ur", "mr", "ne", "pa", "gu"),
}


def has_letter(text: bytes | None) -> bool:
    """Whether any character is a letter; signs such as superscript or Roman numbers are none."""
    return any(map(str.isalpha, (text or b"").decode("utf-8", "replace")))


def sequence_counts(text: bytes | None) -> np.ndarray:
    """Unit vector of the square roots of hashed three-byte sequence counts."""
    data = np.frombuffer(b" " + b" ".join(alnum_words(text)) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(FEATURES, np.float32)
    hashed = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(21)
    counts = np.sqrt(np.bincount(hashed, minlength=FEATURES))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights, and last the offset, of a linear support vector machine for labels -1 and 1.

    Minimises the mean squared hinge loss by accelerated gradient descent; rows have length one.
    """
    x = np.c_[x, np.ones(len(x), x.dtype)]
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())  # both classes count alike
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - (penalty * ahead - 2 * x.T @ (share * y * slack)) / (4 + penalty)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


class PairVotes:
    """Linear machines for each pair of classes; the class that wins most pairs is chosen."""

    def __init__(self, features: np.ndarray, names: np.ndarray):
        self.classes = sorted(set(names.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            mine = (names == self.classes[a]) | (names == self.classes[b])
            machines.append(linear_svm(features[mine], np.where(names[mine] == self.classes[a], 1, -1)))
        machines = np.array(machines).reshape(-1, FEATURES + 1)
        self.weights, self.offsets = machines[:, :-1], machines[:, -1]

    def choose(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class of each row, and how sure its closest pair is (0 to 1)."""
        wins = np.zeros((len(features), len(self.classes)))
        if not self.pairs:
            return np.zeros(len(features), int), np.ones(len(features))
        margins = features @ self.weights.T + self.offsets
        for (a, b), margin in zip(self.pairs, margins.T):
            sure = sigmoid(4 * margin)
            wins[:, a] += (margin > 0) + sure / 1000
            wins[:, b] += (margin <= 0) + (1 - sure) / 1000
        best = wins.argmax(1)
        surest = np.ones(len(features))
        for (a, b), margin in zip(self.pairs, margins.T):
            surest = np.where(best == a, np.minimum(surest, sigmoid(4 * margin)), surest)
            surest = np.where(best == b, np.minimum(surest, sigmoid(-4 * margin)), surest)
        return best, surest


def identify_language(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang", max_rows_per_language: int = 500) -> DataFrame:
    """Predict the language of every text from texts of known language.

    ``examples`` has the id, text and language columns; a sample of at most about
    ``max_rows_per_language`` of each language (8 KB a row) trains the machines on the driver.  Returns the id,
    ``lang_pred`` and ``score`` (0 to 1).  A null text, or one without a letter, is ``und`` with
    score 0, and so is every text when no language can be learned.  Repeated rows and null ids
    keep a row each; other columns are left out.
    """
    known = examples.where(quoted(lang_col).isNotNull() & quoted(text_col).rlike("\\p{L}"))
    sample = bounded_sample(known, id_col, max_rows_per_language, by=lang_col)
    rows = map_texts(sample, {"key": quoted(id_col).cast("string"), "lang": quoted(lang_col).cast("string")},
                     quoted(text_col), lambda part: {"f": [sequence_counts(t).tobytes() for t in part]}, "f binary")
    learned = sorted((r["key"] or "", r["lang"], bytes(r["f"])) for r in rows.collect())
    features = np.frombuffer(b"".join(f for _, _, f in learned), np.float32).reshape(-1, FEATURES)
    langs = np.array([lang for _, lang, _ in learned], object)
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    family = np.array([family_of.get(lang, lang) for lang in langs], object)
    families = PairVotes(features, family)
    within = {f: PairVotes(features[family == f], langs[family == f]) for f in families.classes}

    def predict(part: list[bytes | None]) -> dict[str, list]:
        langs: list[str] = [UNDETERMINED] * len(part)
        scores = np.zeros(len(part))
        rows = np.array([i for i, t in enumerate(part) if has_letter(t)], int)
        if not len(rows) or not within:
            return {"lang_pred": langs, "score": scores}
        features = np.array([sequence_counts(part[i]) for i in rows])
        chosen, sure = families.choose(features)
        for f, name in enumerate(families.classes):
            mine = np.flatnonzero(chosen == f)
            best, surest = within[name].choose(features[mine])
            for i, lang, a in zip(rows[mine], best, np.minimum(sure[mine], surest)):
                langs[i], scores[i] = within[name].classes[lang], a
        return {"lang_pred": langs, "score": scores}

    return map_texts(docs, {id_col: quoted(id_col)}, quoted(text_col), predict, "lang_pred string, score double")
