"""Shared pieces of the text operators: word rules, hashed splits and an Arrow map over texts.

Texts travel to Python as UTF-8 bytes, because ``bytes.translate`` and ``bytes.split`` find
words many times faster than regular expressions and treat only ASCII as white space.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatespark.session import checkpoint_root, new_run_dir, ship_package

#: Rows of one Arrow batch that are worked on together; bounds the memory of a task.
SLICE_ROWS = 512

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
LOWER_ASCII = bytes.maketrans(_UPPER, _LOWER)
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_ALNUM_WORDS = bytes.maketrans(_UPPER + _SEPARATORS, _LOWER + b" " * len(_SEPARATORS))

ARROW_TYPES = {
    T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.DoubleType(): pa.float64(),
    T.StringType(): pa.string(), T.BinaryType(): pa.binary(), T.BooleanType(): pa.bool_(),
}


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any non-ASCII characters; null has none."""
    return text.translate(_ALNUM_WORDS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, as written; null has none."""
    return text.split() if text else []


def without_places(text: bytes, places: list[int]) -> tuple[bytes, int]:
    """The text without some places, and how many bytes went.

    A place is packed as start byte * 2^32 + end byte.
    """
    kept, at = [], 0
    for place in sorted(places):
        start, end = place >> 32, place & 0xFFFFFFFF
        if start > at:
            kept.append(text[at:start])
        at = max(at, end)
    kept.append(text[at:])
    shorter = b"".join(kept)
    return shorter, len(text) - len(shorter)


def quoted(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def hash_bucket(key: Column, buckets: int) -> Column:
    """A stable bucket of a key from the CRC32 of its text form; a null key has bucket null."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(buckets)


def prepare(spark: SparkSession) -> None:
    """Make this package importable in Python workers and name the shared checkpoint folder."""
    ship_package(spark)
    checkpoint_root(spark)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps start from the files, whichever executors are lost, and from a fresh short plan.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    return ARROW_TYPES[kind]


def map_texts(docs: DataFrame, keep: dict[str, Column], text: Column,
              work: Callable[..., dict], schema: str, *beside: Column,
              slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Run ``work`` on slices of texts; return the kept columns beside what it made.

    ``work`` gets a list of UTF-8 texts (or None) and returns one list or array for each field
    of ``schema``.  With an extra entry ``row`` (index of the source text, for each output row)
    it may return any number of rows for a text.  Values of the columns in ``beside`` reach
    ``work`` as further lists.
    """
    prepare(docs.sparkSession)
    picked = docs.select(*[c.alias(n) for n, c in keep.items()], text.cast("binary").alias("text of row"),
                         *[c.alias(f"value {i} of row") for i, c in enumerate(beside)])
    made = T.StructType.fromDDL(schema)
    types = {f.name: arrow_type(f.dataType) for f in made}
    kept, names = len(keep), [*keep, *made.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                part = batch.slice(start, slice_rows)
                out = work(*[c.to_pylist() for c in part.columns[kept:]])
                columns = [part.column(i) for i in range(kept)]
                if "row" in out:
                    rows = pa.array(out["row"], pa.int64())
                    columns = [c.take(rows) for c in columns]
                columns += [pa.array(out[name], kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return picked.mapInArrow(run, T.StructType([*picked.schema.fields[:kept], *made.fields]))


def tally_words(docs: DataFrame, text: Column,
                words: Callable[[bytes | None], Iterable[bytes]]) -> DataFrame:
    """How often each word comes out of ``words`` over all texts: ``word`` (binary) and ``n``.

    Tasks add up what they meet and pass on at most about half a million words at a time.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                for text in batch.column(0).slice(start, SLICE_ROWS).to_pylist():
                    counts.update(words(text))
                if len(counts) > 500_000:
                    yield made()
                    counts.clear()
        yield made()

    return docs.select(text.cast("binary").alias("text")).mapInArrow(run, "word binary, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))
