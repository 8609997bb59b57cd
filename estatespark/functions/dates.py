"""Calendar features of sale dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatespark.columns import BASE_YEAR


def month_index(date: Column, base_year: int = BASE_YEAR) -> Column:
    """Running month: (year - base) * 12 + month, so January of the base year is 1."""
    return ((F.year(date) - F.lit(base_year)) * 12 + F.month(date)).cast("int")


def quarter_index(date: Column, base_year: int = BASE_YEAR) -> Column:
    """Running quarter: (year - base) * 4 + quarter."""
    return ((F.year(date) - F.lit(base_year)) * 4 + F.quarter(date)).cast("int")


def date_part_columns(date: Column, base_year: int = BASE_YEAR) -> list[Column]:
    return [F.year(date).cast("int").alias("transaction_year"),
            month_index(date, base_year).alias("transaction_month"),
            F.dayofmonth(date).cast("int").alias("transaction_day"),
            quarter_index(date, base_year).alias("transaction_quarter")]


def add_date_features(df: DataFrame, date_col: str = "transactiondate",
                      base_year: int = BASE_YEAR) -> DataFrame:
    """Replace a date column by year, running month, day and running quarter, in its place."""
    out = []
    for name in df.columns:
        if name == date_col:
            out.extend(date_part_columns(F.col(date_col), base_year))
        else:
            out.append(F.col(name))
    return df.select(*out)
