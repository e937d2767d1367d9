"""CSV files of sales, returns and stock counts, read with Spark's CSV reader.

Columns are bound by header name, never by position (an explicit schema would bind by
position and silently swap reordered columns), so every column is read as text, the
missing-value tokens become NULL, and then each required column is cast by name.
Extra columns pass through as text. Dates use ``date_format`` (ISO by default).

With ``strict`` (the default) a value that is neither missing nor valid fails the job,
lazily, when the rows are computed; otherwise it becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import NULL_TOKENS
from shelfwise.sources.tables import RETURNS_COLUMNS, SALES_COLUMNS, STOCK_COLUMNS

DEFAULT_DATE_FORMAT = "yyyy-MM-dd"


def _typed(text: Column, name: str, kind: str, date_format: str, strict: bool) -> Column:
    if kind == "date":
        value = F.try_to_date(text, date_format)
    elif kind == "string":
        return text
    else:
        value = text.try_cast(kind)
    if not strict:
        return value
    bad = text.isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"invalid {name}: "), text))).otherwise(value)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    date_format: str = DEFAULT_DATE_FORMAT,
    strict: bool = True,
) -> DataFrame:
    """Read CSV files with a header line, binding ``columns`` (name to type) by name."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    renamed = raw.toDF(*[c.lstrip("﻿").strip() for c in raw.columns])
    missing = [c for c in columns if c not in renamed.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    out = []
    for c in renamed.columns:
        text = F.when(~F.col(c).isin(NULL_TOKENS), F.col(c))
        out.append(_typed(text, c, columns[c], date_format, strict).alias(c) if c in columns else text.alias(c))
    return renamed.select(*out)


def load_sales(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_csv(spark, path, SALES_COLUMNS, **options)


def load_returns(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_csv(spark, path, RETURNS_COLUMNS, **options)


def load_inventory(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_csv(spark, path, STOCK_COLUMNS, **options)


def load_batch(spark: SparkSession, folder: str, batch: str, **options) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three files of one upload, ``<folder>/<batch>sales.csv`` and so on."""
    base = folder.rstrip("/")
    return (
        load_sales(spark, f"{base}/{batch}sales.csv", **options),
        load_returns(spark, f"{base}/{batch}returns.csv", **options),
        load_inventory(spark, f"{base}/{batch}inventory.csv", **options),
    )
