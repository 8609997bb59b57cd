"""Row filters, column masks, null fills and table stacking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatespark.columns import FLAG_COLUMNS, LABEL

# Outlier rules of the region-statistics recipe, switched off there by default:
# drop a row when the attribute exceeds the first value and the label is below the second.
OUTLIER_RULES = [
    ("finishedsquarefeet15", 20000, 1),
    ("garagecarcnt", 20, 0),
    ("garagetotalsqft", 6000, 0),
    ("lotsizesquarefeet", 6000000, 2),
    ("poolsizesum", 1500, 2),
    ("unitcnt", 60, 2),
    ("taxdelinquencyyear", 80, 2),
]


def filter_label_band(df: DataFrame, low: float = -0.4, high: float = 0.419,
                      label: str = LABEL) -> DataFrame:
    """Keep rows whose label lies in [low, high], both bounds included, or is null.

    Each row is judged by its own value, so dropping one row never removes another.
    """
    y = F.col(label)
    return df.where(y.isNull() | y.between(F.lit(low), F.lit(high)))


def filter_label_abs(df: DataFrame, limit: float = 0.4, label: str = LABEL) -> DataFrame:
    """Keep rows whose label is present and strictly inside (-limit, limit)."""
    y = F.col(label)
    return df.where(y.isNotNull() & (F.abs(y) < F.lit(limit)))


def outlier_condition(rules=OUTLIER_RULES, label: str = LABEL) -> Column:
    """True when any rule holds; a rule with a null operand does not hold."""
    parts = [(F.col(c) > F.lit(a)) & (F.col(label) < F.lit(b)) for c, a, b in rules]
    return F.coalesce(reduce(lambda x, y: x | y, parts), F.lit(False))


def filter_outlier_rules(df: DataFrame, rules=OUTLIER_RULES, label: str = LABEL) -> DataFrame:
    """Drop rows matched by any attribute-and-label outlier rule."""
    present = [r for r in rules if r[0] in df.columns]
    if not present:
        return df
    return df.where(~outlier_condition(present, label))


def garage_pool_ac_flag(garage: Column, pool: Column, aircon: Column) -> Column:
    """1 when garage > 0, pool type > 0 and air conditioning is not type 5, else 0.

    Null garage or pool fail their test; a null air-conditioning type passes.
    """
    ok = F.coalesce((garage > 0) & (pool > 0), F.lit(False)) & ~aircon.eqNullSafe(F.lit(5))
    return ok.cast("int")


def mask_columns(df: DataFrame, columns: list[str], condition: Column) -> DataFrame:
    """Set the named columns to null where ``condition`` holds, keeping their types."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(~F.coalesce(condition, F.lit(False)), F.col(c))
                                .cast(df.schema[c].dataType) for c in present})


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Columns whose name starts with ``prefix`` (case as written)."""
    return [c for c in df.columns if c.startswith(prefix)]


def mask_by_prefix(df: DataFrame, prefix: str, condition: Column) -> DataFrame:
    return mask_columns(df, columns_with_prefix(df, prefix), condition)


def fill_by_type(df: DataFrame, columns: list[str], flags: list[str] = FLAG_COLUMNS,
                 flag_value: str = "FALSE", text_value: str = "None", number_value=0) -> DataFrame:
    """Fill nulls: the flags with FALSE, other text with None, numbers with 0; types kept."""
    fills = {}
    for f in df.schema.fields:
        if f.name not in columns:
            continue
        c = F.col(f.name)
        if f.name in flags:
            fills[f.name] = F.coalesce(c.cast("string"), F.lit(flag_value))
        elif isinstance(f.dataType, T.StringType):
            fills[f.name] = F.coalesce(c, F.lit(text_value))
        elif isinstance(f.dataType, T.NumericType):
            fills[f.name] = F.coalesce(c, F.lit(number_value).cast(f.dataType))
        elif isinstance(f.dataType, T.BooleanType):
            fills[f.name] = F.coalesce(c.cast("string"), F.lit(text_value))
    return df.withColumns(fills)


def fill_sentinel(df: DataFrame, columns: list[str], sentinel: int = -999) -> DataFrame:
    """Replace nulls in the named columns by a sentinel: -999.0 in numbers, '-999' in text."""
    fills = {}
    for f in df.schema.fields:
        if f.name not in columns:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.NumericType):
            fills[f.name] = F.coalesce(c, F.lit(sentinel).cast(f.dataType))
        else:
            fills[f.name] = F.coalesce(c.cast("string"), F.lit(str(sentinel)))
    return df.withColumns(fills)


def union_vintages(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop named columns; a name the table lacks is an error rather than silently ignored."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not in table: {missing}")
    return df.drop(*columns)


def align_columns(df: DataFrame, like: list[str]) -> DataFrame:
    """Give a table the given columns in the given order."""
    return df.select(*[F.col(f"`{c}`") for c in like])
