"""Personal data against plain regular expressions, and identifiers learned from their surroundings.

All names, numbers and addresses are made up for the tests.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from estatespark.llm.personal_data import CARD, EMAIL, KINDS, PHONE, personal_data, usual_spans

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
PARTS = st.sampled_from(["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "_", "0", "1", "7", "255", "256", "10.0.0.1", "+1 (555) 010",
                         "4111 1111 1111 1111", "378282246310005", "6011000990139424", "é", "\n", "٣"])


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])]
    return sum(doubled) % 10 == 0


def counts(kind, found):
    digits = re.sub(r"[^0-9]", "", found)
    return (True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else True,
            16 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15)[kind]


@settings(max_examples=1500, deadline=None)
@given(st.lists(PARTS, max_size=25).map("".join))
def test_usual_forms_match_plain_patterns(text):
    expected = [(kind, *m.span()) for kind, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text) if counts(kind, m[0])]
    assert usual_spans(text) == expected


def test_long_rows_of_one_character_take_no_time():
    for text in ("x" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" + "(" * 300_000):
        usual_spans(text)


def test_identifiers_are_learned_from_their_surroundings(spark):
    calls = [f"You can call me at +1 (555) 010-{1000 + i} in the morning" for i in range(8)]
    mails = [f"Write to mail: user{i}@mail{i}.example.com today" for i in range(8)]
    mixed = [f"in the year {x} and" for x in (1999, 2001, "+1 (555) 010-7777", "+1 (555) 010-8888", "+1 (555) 010-9999", "+1 (555) 010-6666")]
    texts = [*calls, *mails, *mixed, "You can call me at 555-0199 or so", "mail: jane (at) example (dot) org",
             "in the year 555-0142 and", "call me at 10:30 sharp", "Later, 555 0199 answered", None, "", "7"]
    rows = [(i, t, "kept", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[0], "", 1)], "doc_id long, text string, kind string, row int")
    result = personal_data(docs)
    found = {r["doc_id"]: r for r in result.collect()}
    assert result.count() == len(rows) + 2
    text_of = lambda r, spans: [(KINDS[p["kind"]], texts[r["doc_id"] or 0][p["start"]:p["end"]]) for p in spans]
    learned = {i: text_of(r, r["learned"]) for i, r in found.items() if r["learned"]}
    first = len(calls) + len(mails) + len(mixed)
    assert learned == {first: [("phone", "555-0199")], first + 1: [("email", "jane (at) example (dot) org")],
                       first + 4: [("phone", "555 0199")]}
    assert text_of(found[0], found[0]["usual"]) == [("phone", "+1 (555) 010-1000")] and len(found[None]["usual"]) == 1
    assert [p["kind"] for p in found[8]["usual"]] == [EMAIL] and CARD not in {p["kind"] for r in found.values() for p in r["usual"]}
    assert PHONE in {p["kind"] for p in found[18]["usual"]} and personal_data(docs.limit(0)).count() == 0
