"""Column names and fixed values the recipes depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

KEY = "parcelid"
SNAPSHOT_YEAR = "snapshot_year"
LABEL = "logerror"
SALE_DATE = "transactiondate"
RECORDED_AT = "recorded_at"
SALE_YEAR = "year"
OUTPUT_KEY = "ParcelId"

# Base year of the running month and quarter indexes: 2016-01 is month 1.
BASE_YEAR = 2016

# The six target months of the output, as yyyyMM labels.
TARGET_LABELS = ["201610", "201611", "201612", "201710", "201711", "201712"]

# Month index each target is scored with in the month-effect recipe: the 2016 targets use
# their own month, all 2017 targets use September 2017 (index 21), the last month with sales.
TARGET_MONTH_INDEX = {"201610": 10, "201611": 11, "201612": 12,
                      "201710": 21, "201711": 21, "201712": 21}

# Roster template columns, one per target month.
ROSTER_TEMPLATE = [f"target_{label}" for label in TARGET_LABELS]

# The two true-or-missing flags that are filled with the text FALSE.
FLAG_COLUMNS = ["hashottuborspa", "fireplaceflag"]

# Assessment columns hidden in 2017 sales by the month-effect recipe.
NAMED_TAX_COLUMNS = ["structuretaxvaluedollarcnt", "landtaxvaluedollarcnt",
                     "taxvaluedollarcnt", "taxamount"]

# Columns the region-statistics recipe drops before training (with the key and date).
REGION_RECIPE_DROPPED = ["typeconstructiontypeid", "storytypeid", "finishedsquarefeet13",
                         "yardbuildingsqft26", "fips", "poolsizesum"]

# Columns rescaled by the month-effect recipe, with their divisors.
RESCALE_DIVISORS = {"latitude": 1e6, "longitude": 1e6, "censustractandblock": 1e12}

# Relative lengths of a degree of latitude and of longitude where the parcels lie.
DEGREE_LENGTHS = (6.0, 5.0)


def attribute_columns(snapshots: DataFrame) -> list[str]:
    """Attribute columns of a snapshot table, in table order, without the two keys."""
    return [c for c in snapshots.columns if c not in (KEY, SNAPSHOT_YEAR)]


def string_columns(df: DataFrame, among: list[str] | None = None) -> list[str]:
    names = set(among) if among is not None else None
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and (names is None or f.name in names)]


def numeric_columns(df: DataFrame, among: list[str] | None = None) -> list[str]:
    names = set(among) if among is not None else None
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and (names is None or f.name in names)]


def double_columns(df: DataFrame, among: list[str] | None = None) -> list[str]:
    names = set(among) if among is not None else None
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.DoubleType) and (names is None or f.name in names)]
