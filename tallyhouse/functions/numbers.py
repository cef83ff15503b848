"""Exact money arithmetic, safe ratios and lossless number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, NumericType

from tallyhouse.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
FLOAT_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

# Leaves room to multiply by 100 and to double a remainder within Spark's 38-digit precision limit.
_OPERAND_TYPE = "decimal(30,3)"


def total(values: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `values`, optionally filtered by `where`. Return 0 if there are no non-null values."""
    filtered = values if where is None else F.when(where, as_column(values))
    return F.coalesce(F.sum(filtered), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator` as a double, or null if the denominator is 0."""
    return ratio(as_column(numerator) * 100, denominator)


def round_money(amount: ColumnOrName) -> Column:
    """Round to two decimal places using HALF_UP (ties away from zero)."""
    return F.round(amount, 2)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, *, half_even: bool = False
) -> Column:
    """Round the exact quotient to two decimal places (HALF_UP or HALF_EVEN). Return null if the denominator is 0.

    Decimal division already rounds to six places, which can turn 1.0049999 into a tie. Rounding based on the
    remainder avoids this double rounding.
    """
    cents = as_column(numerator).cast(_OPERAND_TYPE) * 100
    divisor = as_column(denominator).cast(_OPERAND_TYPE)
    remainder = F.try_mod(cents, divisor)
    truncated = F.try_divide(cents - remainder, divisor).cast("decimal(31,0)")
    midpoint_diff = F.abs(remainder) * 2 - F.abs(divisor)
    round_away = (
        (midpoint_diff > 0) | ((midpoint_diff == 0) & (truncated % 2 != 0))
        if half_even
        else midpoint_diff >= 0
    )
    adjustment = F.when(
        round_away, (F.signum(cents) * F.signum(divisor)).cast("int")
    ).otherwise(0)
    return ((truncated + adjustment) / 100).cast("decimal(31,2)")


def parse_number(text: ColumnOrName, data_type: NumericType) -> Column:
    """Parse a string as `data_type`, returning null if it is not numeric or the conversion would be lossy.

    For integer types, `17.0` parses as 17, while `17.5`, ` 17` and `1e2` are rejected.
    """
    text = as_column(text)
    if isinstance(data_type, (DoubleType, FloatType)):
        number = text.try_cast(data_type)
        return F.when(
            text.rlike(FLOAT_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if isinstance(data_type, DecimalType):
        scale_pattern = rf"\A[+-]?\d+(?:\.(?=\d)\d{{0,{data_type.scale}}}0*)?\z"
        return F.when(text.rlike(scale_pattern), text.try_cast(data_type))
    return F.when(
        text.rlike(r"\A[+-]?\d+(?:\.0+)?\z"),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )
