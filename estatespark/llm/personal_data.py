"""Find personal data: fixed forms first, then identifiers that stand where known ones stand.

E-mail and IP addresses, card and phone numbers of the usual forms are the seeds.  The words around
them are patterns, such as ``call me at _``.  Patterns and the identifiers they surround form a graph:
a pattern is trusted by how many different known identifiers of one kind it surrounds and how few
others, and a trusted pattern makes its unknown identifiers known.  This repeats for some rounds, so
numbers and addresses in unusual forms are found from the company they keep.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.llm.texts import map_texts, quoted, stored

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Digits can't follow a match of these, so each match starts where a row of digits starts.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Anything that may be an identifier: a word with a digit or an @, with further groups of digits
#: behind it, or an address with a written "at".
_IDENTIFIER = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)*+"
    r"""|(?<![^\s:=,;<>"'|()\[\]{}])[^\s:=,;<>"'|()\[\]{}0-9@]*+[0-9@][^\s=,;<>"'|\[\]{}]*+(?: [(0-9][0-9().-]*+(?!\S))*+""")
_DIGIT_GROUPS = re.compile(r"[+(]*[0-9][0-9 ().+/-]*")
_WITH_AT = re.compile(r".@.|[\[(]at[\])]")
_HEX_GROUPS = re.compile(r"[0-9a-f]*(?::[0-9a-f]*){3,}|[0-9]+(?:[.][0-9]+){3}", re.I)
_NUMBER = re.compile(r"[0-9]+")
#: How far the words around an identifier are looked for, in characters.
CONTEXT = 80
#: The longest e-mail address; nothing longer is an unknown identifier.
LONGEST = 254


def is_address_part(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def usual_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of everything in a usual form, by kind and then by start."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text, start - 1):
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            spans.append((EMAIL, start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    spans += [(IP, *m.span()) for m in _IP.finditer(text) if all(map(is_address_part, m[0].split(".")))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _NOT_DIGITS.sub("", match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((CARD, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            spans.append((PHONE, *match.span()))
    return spans


def resembles(identifier: str) -> int:
    """The kinds whose form an identifier comes near, as bits."""
    kinds = 0
    if _WITH_AT.search(identifier):
        kinds |= 1 << EMAIL
    if _HEX_GROUPS.fullmatch(identifier):
        kinds |= 1 << IP
    if _DIGIT_GROUPS.fullmatch(identifier):
        digits = len(_NOT_DIGITS.sub("", identifier))
        kinds |= (12 <= digits <= 19) << CARD | (6 <= digits <= 15) << PHONE
    return kinds


def unknown_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of everything else that may be an identifier."""
    taken: list[list[int]] = []
    for _, start, end in sorted(known, key=lambda span: span[1]):
        if taken and start <= taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])
    spans = []
    for match in _IDENTIFIER.finditer(text):
        start, end = match.span()
        if end - start > LONGEST:
            continue
        while end > start and not text[end - 1].isalnum() and text[end - 1] not in ")]":
            end -= 1
        if text[end - 1:end] == ")" and "(" not in text[start:end]:
            end -= 1
        if text[start - 1:start] == "(" and ")" in text[start:end]:
            start -= 1
        before = bisect_right(taken, [end]) - 1
        if start < end and (before < 0 or taken[before][1] <= start or taken[before][0] >= end):
            spans.append((start, end))
    return spans


def surroundings(text: str, start: int, end: int) -> list[str]:
    """Patterns of the words around a place, which ``_`` stands for; digits become 0."""
    left = text[max(0, start - CONTEXT):start].rpartition("\n")[2].split()[-2:]
    right = text[end:end + CONTEXT].partition("\n")[0].split()[:1]
    if not left:
        return []
    patterns = [f"{' '.join(left)} _", f"{left[-1]} _ {' '.join(right)}"]
    if left[-1][-1] in ":=#":
        patterns.append(f"{left[-1]} _")
    return list({_NUMBER.sub("0", p.lower()): None for p in patterns})


def mentions(part: list[bytes | None]) -> dict[str, list]:
    """Known (``kind`` 0 to 3) and unknown (-1) identifiers of each text, with their patterns."""
    names = ("kind", "start", "end", "like", "identifier", "patterns")
    out: dict[str, list] = {n: [] for n in names}
    for text in part:
        text = (text or b"").decode()
        known = usual_spans(text)
        rows = []
        for kind, start, end in [*known, *((-1, *span) for span in unknown_spans(text, known))]:
            value = text[start:end].lower()
            like = 1 << kind if kind >= 0 else resembles(value)
            rows.append((kind, start, end, like, _NOT_DIGITS.sub("", value) if like >> CARD else value,
                         surroundings(text, start, end)))
        for name, column in zip(names, zip(*rows) if rows else [()] * len(names)):
            out[name].append(list(column))
    return out


def trusted_patterns(edges: DataFrame, confidence: float) -> DataFrame:
    """Patterns that mostly surround identifiers of one kind: ``pattern``, ``kind``, its bit ``form`` and ``trust``.

    ``edges`` has one row for each pattern and identifier, with the kind it is known as, how sure that
    is (``score``) and the kinds it resembles.  Trust is the sum of scores over that sum, the number
    of identifiers unlike the kind, and one.
    """
    sums = []
    for kind in range(len(KINDS)):
        sums += [F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(f"known {kind}"),
                 F.sum(F.when(F.col("like").bitwiseAND(1 << kind) == 0, 1).otherwise(0)).alias(f"unlike {kind}")]
    trust = [F.struct(F.lit(kind).cast("long").alias("kind"), F.lit(1 << kind).cast("long").alias("form"),
                      (F.col(f"known {kind}") / (F.col(f"known {kind}") + F.col(f"unlike {kind}") + 1)).alias("trust"))
             for kind in range(len(KINDS))]
    return edges.groupBy("pattern").agg(*sums).select("pattern", F.inline(F.array(*trust))) \
        .where(F.col("trust") >= confidence)


def discovered(edges: DataFrame, confidence: float, rounds: int) -> DataFrame:
    """Unknown identifiers that trusted patterns surround: ``identifier``, ``kind`` and ``score``."""
    known = edges.withColumn("score", F.when(F.col("kind") >= 0, 1.0).otherwise(0.0))
    for _ in range(rounds):
        found = edges.where("kind < 0").drop("kind").join(trusted_patterns(known, confidence), "pattern") \
            .where(F.col("like").bitwiseAND(F.col("form")) != 0) \
            .groupBy("identifier").agg(F.max(F.struct("trust", (-F.col("kind")).alias("kind"))).alias("best")) \
            .select("identifier", (-F.col("best.kind")).alias("found"), F.col("best.trust").alias("trust"))
        found = stored(found, "personal-data-found")
        known = edges.join(found, "identifier", "left").select(
            "pattern", "identifier", "like",
            F.when(F.col("kind") >= 0, F.col("kind")).otherwise(F.coalesce("found", F.lit(-1))).alias("kind"),
            F.when(F.col("kind") >= 0, 1.0).otherwise(F.coalesce("trust", F.lit(0.0))).alias("score"))
    return found.toDF("identifier", "kind", "score")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", confidence: float = 0.8,
                  rounds: int = 3) -> DataFrame:
    """Find personal data in every text.

    Returns the id and two lists of places, ``usual`` and ``learned``, each a struct of ``kind``
    (index in ``KINDS``), ``start`` and ``end`` (characters, end exclusive), in that order.  Learned
    places never overlap usual ones.  With the default ``confidence`` a pattern needs at least four
    different known identifiers of one kind, and the more the more others it surrounds.

    Null and empty texts have no places.  Every row gives one, repeated rows and null ids too, and
    copies of an identifier count once.  An empty table gives no rows.  Other columns are left out.

    Only places, identifiers and patterns are shuffled, never texts.
    """
    found = map_texts(docs, {"id": quoted(id_col)}, quoted(text_col), mentions,
                      "kind array<long>, start array<long>, end array<long>, like array<long>, "
                      "identifier array<string>, patterns array<array<string>>")
    table = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    each = table.select("row", F.inline(F.arrays_zip("kind", "start", "end", "like", "identifier", "patterns")))
    edges = stored(each.select("identifier", "kind", "like", F.explode("patterns").alias("pattern")).distinct(),
                   "personal-data-patterns")
    new = discovered(edges, confidence, rounds).select("identifier", F.col("kind").alias("found"))
    learned = each.where("kind < 0").join(new, "identifier").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(F.col("found").alias("kind"), "start", "end"))).alias("learned"))
    usual = F.filter(F.arrays_zip("kind", "start", "end"), lambda place: place["kind"] >= 0)
    return table.select("row", "id", usual.alias("usual")).join(learned, "row", "left").select(
        F.col("id").alias(id_col), "usual", F.coalesce("learned", F.array().cast(learned.schema["learned"].dataType)).alias("learned"))
