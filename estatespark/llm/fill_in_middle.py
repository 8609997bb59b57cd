"""Fill-in-the-middle: texts are cut at line ends and their parts put in another order for training.

Lines are counted and found eight bytes at a time.  The UTF-8 of many texts is seen as one array of
64-bit words, arithmetic marks the bytes that end a line, and running counts of marks lead to the
word that holds a wanted line end, whose place in the word is then resolved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatespark.llm.texts import map_texts, quoted

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_ONES = np.uint64(0x0101010101010101)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)


def equal_bytes(words: np.ndarray, byte: int) -> np.ndarray:
    """The highest bit of each byte of the words that equals ``byte``; no carry reaches a neighbour."""
    other = words ^ (_ONES * np.uint64(byte))
    return ~(((other & _LOW) + _LOW) | other) & _HIGH


def first_bytes(words: np.ndarray) -> np.ndarray:
    """The highest bit of each byte that starts a UTF-8 character, so is not of the form 10xxxxxx."""
    return (~words | (words << np.uint64(1))) & _HIGH


class Marks:
    """Marked bytes of an array of words, with their number before a byte and the place of the n-th."""

    def __init__(self, marks: np.ndarray):
        self.marks = np.append(marks, np.uint64(0))
        self.before = np.r_[0, np.cumsum(np.bitwise_count(marks), dtype=np.int64)]

    def count(self, end: np.ndarray) -> np.ndarray:
        """How many of the bytes before each place are marked."""
        word = end >> 3
        inside = (np.uint64(1) << (8 * (end & 7)).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & inside)

    def place(self, n: np.ndarray) -> np.ndarray:
        """The place of each n-th marked byte, from 0."""
        word = np.searchsorted(self.before, n, "right") - 1
        left, marks = n - self.before[word], self.marks[word]
        for passed in range(7):
            marks = np.where(left > passed, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        return word * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def cut_texts(texts: list[bytes], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of lines of each text, and where its prefix and middle end, in bytes and in characters.

    The parts end after ``first % (lines + 1)`` and ``second % (lines + 1)`` lines, the smaller first.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = b"".join([*texts, bytes(-int(sizes.sum()) % 8)])
    words = np.frombuffer(data, "<u8")
    lines, characters = Marks(equal_bytes(words, 0x0A)), Marks(first_bytes(words))
    earlier = lines.count(starts)
    whole = lines.count(ends) - earlier
    open_ = np.fromiter((bool(t) and not t.endswith(b"\n") for t in texts), bool, len(texts))
    total = whole + open_
    cuts = np.sort(np.stack([first % (total + 1), second % (total + 1)]), axis=0)
    places = []
    for cut in cuts:
        at = np.where(cut == 0, starts, ends)
        inner = np.flatnonzero((cut > 0) & (cut <= whole))
        at[inner] = lines.place(earlier[inner] + cut[inner] - 1) + 1
        places.append(at)
    origin = characters.count(starts)
    prefix, middle = places
    return (total, prefix - starts, middle - starts,
            characters.count(prefix) - origin, characters.count(middle) - characters.count(prefix))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
                   share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Put prefix, suffix and middle of every text in the order that a model learns to fill in.

    A text's cuts, whether it is changed (``share`` of 100) and whether its suffix comes first
    (``suffix_first`` of 100) follow from the SHA-256 of ``seed:id``, so they don't depend on other
    rows.  Returns the id, ``n_lines``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    The form is ``psm`` (``<P>``prefix``<S>``suffix``<M>``middle), ``spm``
    (``<S>``suffix``<P>``prefix``<M>``middle) or ``plain``: empty texts, texts that hold one of the
    three marks, and those left out by ``share`` stay as they are, with null lengths.  Parts may be
    empty.  A null text counts as empty, a null id as the text ``null``.  Repeated rows are cut
    alike, and an empty table gives no rows.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(quoted(id_col).cast("string"), F.lit("null"))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    def transform(part: list[bytes | None], *drawn: list[int]) -> dict[str, object]:
        texts = [t or b"" for t in part]
        first, second, change, order = (np.array(d, np.int64) for d in drawn)
        lines, prefix, middle, prefix_chars, middle_chars = cut_texts(texts, first, second)
        forms, outputs = [], []
        for text, i, j, changed, turned in zip(texts, prefix.tolist(), middle.tolist(),
                                               change % 100 < share, order % 100 < suffix_first):
            if not text or not changed or PREFIX in text or SUFFIX in text or MIDDLE in text:
                forms.append("plain")
                outputs.append(text)
            elif turned:
                forms.append("spm")
                outputs.append(b"".join([SUFFIX, text[j:], PREFIX, text[:i], MIDDLE, text[i:j]]))
            else:
                forms.append("psm")
                outputs.append(b"".join([PREFIX, text[:i], SUFFIX, text[j:], MIDDLE, text[i:j]]))
        known = [f != "plain" for f in forms]
        lengths = lambda values: [v if k else None for v, k in zip(values.tolist(), known)]
        return {"n_lines": lines, "form": forms, "output": outputs,
                "prefix_chars": lengths(prefix_chars), "middle_chars": lengths(middle_chars)}

    made = map_texts(docs, {"id": quoted(id_col)}, quoted(text_col), transform,
                     "n_lines long, form string, output binary, prefix_chars long, middle_chars long", *draws)
    return made.withColumn("output", F.decode("output", "UTF-8")).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from an output and its form."""
    parts = F.split(output, "<[PSM]>")
    return F.when(form == "plain", output) \
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
