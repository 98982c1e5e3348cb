"""Exact rounding of ratios, and decimal-to-double conversion for presentation."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when
from pyspark.sql.types import DecimalType


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the truncated quotient of integers or decimals, or null if the denominator is 0."""
    return call_function("div", numerator, when(denominator != 0, denominator))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide integers or decimals, rounding half away from zero. Return null if the denominator is 0.

    Spark's `avg` and `/` round to a fixed scale first, so over enough rows 4.00499999 becomes 4.005
    and then 4.01. Integer division into half-units of the last decimal place avoids this double rounding,
    regardless of row count.
    """
    half_units = integer_divide(numerator * lit(Decimal(2 * 10**places)), denominator)
    return F.round(half_units * lit(Decimal(5).scaleb(-places - 1)), places)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total to two decimal places, or null if the total is 0."""
    return rounded_ratio(part * lit(Decimal(100)), total)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type that charts and notebooks expect."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
