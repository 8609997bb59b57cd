"""Scalar column helpers: rescaling, 32-bit narrowing, plain text and row hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rescale(df: DataFrame, divisors: dict[str, float]) -> DataFrame:
    """Divide named columns by fixed constants (coordinates in degrees x 1e6 and the like)."""
    return df.withColumns({c: F.col(c) / F.lit(k) for c, k in divisors.items() if c in df.columns})


def narrow_types(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Doubles become 32-bit floats (nearest float) and longs 32-bit ints; ``keep`` columns stay."""
    keep_set = set(keep or [])
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in keep_set:
            cols.append(c)
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(c.cast("float").alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            cols.append(c.cast("int").alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def plain_text(c: Column, data_type: T.DataType) -> Column:
    """A value as text without exponent notation: whole doubles print as ``7.0``."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        d = c.cast("double")
        whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
        return F.when(whole, F.concat(F.floor(d).cast("bigint").cast("string"), F.lit(".0"))) \
            .otherwise(d.cast("string"))
    return c.cast("string")


def seeded_unit_hash(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) from a seeded 64-bit hash of the given columns.

    It depends only on the seed and the values, never on partitioning or row order, so
    equal rows always land on the same side of a split.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    # Keep 52 bits so the quotient is exact in a double.
    return (F.shiftrightunsigned(h, 12).cast("double") / F.lit(float(1 << 52)))
