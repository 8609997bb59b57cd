"""Quality rules: every rule is evaluated once into a bitmask that any policy can read.

A ledger row holds a document's measurements and one failure bit for each rule.  Policies are
versioned sets of rules: applying one, or asking what it would do without a rule, reads the
masks only and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatespark.llm.texts import map_texts, quoted, spaced_words

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, "
            "n_repeat_words long, n_upper_words long, n_distinct_words long")
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in b"#*$%&|<>")

#: Rule name to the condition under which a document fails it.  The order fixes the bits, so
#: new rules go at the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "n_symbols > 0.3 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and n_dup_lines > 0.3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "n_upper_words > 0.7 * n_words",
    "poor_vocabulary": "n_words >= 200 and n_distinct_words < 0.05 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document when any one of them fails."""

    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self, catalogue: dict[str, str] | None = None) -> int:
        bits = {rule: 1 << i for i, rule in enumerate(catalogue or RULES)}
        return sum(bits[rule] for rule in set(self.rules))


BASE = Policy("base", 1, ("too_few_words", "repeated_phrases"))
WEB_TEXT = Policy("web_text", 1, tuple(RULES))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    hit = np.zeros(len(words), bool)
    for i, window in enumerate(windows):
        before = first.setdefault(window, i)
        if before != i:
            hit[before:before + 3] = True
            hit[i:i + 3] = True
    return int(hit.sum())


def measure(texts: list[bytes | None]) -> dict[str, list]:
    """The measurements that the rules read, for each text."""
    rows = []
    for text in texts:
        words = spaced_words(text)
        lines = [line for line in (text or b"").split(b"\n") if line.strip()]
        rows.append((
            len(words),
            len(b"".join(words).decode("utf-8", "replace")),
            len((text or b"").translate(None, _NOT_SYMBOLS)),
            len(lines) - len(set(lines)),
            len(lines),
            repeated_words(words),
            sum(map(bytes.isupper, words)),
            len(set(words)),
        ))
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return dict(zip(names, map(list, zip(*rows)), strict=True)) if rows else {n: [] for n in names}


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: dict[str, str] | None = None) -> DataFrame:
    """Measure every document once and record which rules it fails.

    Returns the id, the measurements and ``failures`` (long, bit i for the i-th rule).  A null
    or empty text measures 0 everywhere; null ids and repeated rows keep a row each.  Other
    columns of ``docs``, whatever their names, are left out.
    """
    measured = map_texts(docs, {id_col: quoted(id_col)}, quoted(text_col), measure, MEASURES)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate((rules or RULES).values())]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: Policy, failures: Column | None = None,
           rules: dict[str, str] | None = None) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    column = F.col("failures") if failures is None else failures
    return column.bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: Policy, rules: dict[str, str] | None = None) -> DataFrame:
    """What each rule of a policy does: documents failing it, failing it alone, kept without it.

    The ledger is first counted by failure mask, so only as many rows as there are different
    masks reach the second step.
    """
    catalogue = rules or RULES
    full = policy.mask(catalogue)
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(full).cast("long")).alias("mask")) \
        .agg(F.count(F.lit(1)).alias("n"))
    bits = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                     for i, rule in enumerate(catalogue) if rule in policy.rules])
    tested = masks.select("mask", "n", F.explode(bits).alias("tested")).select("mask", "n", "tested.*")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    return tested.groupBy("rule").agg(
        count(F.col("mask").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        count(F.col("mask") == F.col("bit")).alias("failing_alone"),
        count(F.col("mask").bitwiseAND(F.lit(full).cast("long").bitwiseXOR(F.col("bit"))) == 0)
        .alias("kept_without_rule"))
