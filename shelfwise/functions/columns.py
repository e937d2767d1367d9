"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that upload files use for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "null", "NULL", "NaN", "nan"]


def measure(name: str) -> Column:
    """A double measure with NaN turned into NULL, so that NaN counts as missing.

    Spark orders NaN above every number, so ``NaN > 0`` would be true; missing values
    must fail every comparison instead.
    """
    c = F.col(name).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(name: str) -> Column:
    """True where a double column is NULL or NaN."""
    c = F.col(name)
    return c.isNull() | F.isnan(c)


def percent_rounded(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded to two places, halves to even (15.625 -> 15.62).

    Scaling by 100 before rounding to an integer keeps the double arithmetic a pandas
    ``round(2)`` would do; ``rint`` rounds halves to even.
    """
    return F.rint(F.try_divide(part, whole) * 100 * 100) / 100


def percent_text(rate: Column) -> Column:
    """A rounded rate as its shortest decimal text plus '%': 150.0%, 112.5%, 15.62%.

    Large rates are written out too, not in scientific notation.
    """
    plain = F.regexp_replace(F.format_string("%.2f", rate), "0$", "")
    return F.concat(F.when(F.abs(rate) >= 1e7, plain).otherwise(rate.cast("string")), F.lit("%"))


def two_decimals_text(value: Column) -> Column:
    """A number as text with exactly two decimals, no grouping, NULL kept."""
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.format_string("%.2f", value))


def format_measures(df, decimals: int = 2):
    """Every floating-point or decimal column rendered as text with ``decimals`` places
    (NULL stays NULL); other columns unchanged. For text exports of report tables."""
    from pyspark.sql.types import DecimalType, DoubleType, FloatType

    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType, DecimalType)):
            c = F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.format_string(f"%.{decimals}f", c.cast("double")))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def month_start(date_col: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date_col, "month")


def not_null_keys(*names: str) -> Column:
    """Predicate keeping rows whose grouping keys are all present."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def in_chunks(count: Column, size: int) -> Column:
    """A count as an array of parts of at most ``size``, so that rows that stand for many copies can be spread."""
    last = F.greatest(F.ceil(count / size).cast("long") - 1, F.lit(0).cast("long"))
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.least(F.lit(size).cast("long"), count - i * size))


def times(count: Column) -> Column:
    """An array to explode a row into ``count`` copies."""
    return F.array_repeat(F.lit(0), count.cast("int"))
