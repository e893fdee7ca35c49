"""Exact arithmetic on monetary amounts, which stay decimal until the final report output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Sum amounts exactly, using a fixed decimal type that does not widen on re-aggregation."""
    return F.sum(amount).cast(MONEY_TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    """Sum amounts like `total`, but return 0 for a group with no non-null amounts."""
    return F.coalesce(total(amount), F.lit(0))


def per_unit(amount: Column | str, units: Column | str) -> Column:
    """Return `amount / units` rounded to cents, half away from zero; null if `units` is 0 or null.

    Averages often fall on exactly half a cent, where floating-point means round inconsistently. The
    cast gives the quotient a scale of 12, whereas Spark's decimal `avg` would use a scale of 6.
    """
    return F.round(F.try_divide(_to_column(amount).cast(MONEY_TOTAL), units), 2).cast(
        MONEY_TOTAL
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide at full double precision. Return null if either input is null or `denominator` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, for consumers that expect floating-point values."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
