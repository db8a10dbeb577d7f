"""Value classes of text: integral, fractional, boolean or other.

The classes decide the detected type of a text column and which values are
read as numbers.  The patterns use \\A and \\z so that a trailing newline
never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-value patterns of the integral and fractional classes.
INTEGRAL_PATTERN = r"\A[+-]?[0-9]+\z"
FRACTIONAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Text of the boolean class, compared exactly.
BOOLEAN_VALUES = ("true", "false")

NUMERIC_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType,
    T.FloatType, T.DoubleType, T.DecimalType,
)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NESTED_TYPES = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_integral(c: Column) -> Column:
    return c.rlike(INTEGRAL_PATTERN)


def is_fractional(c: Column) -> Column:
    """True for text that reads as a number (integral text included)."""
    return c.rlike(FRACTIONAL_PATTERN)


def is_boolean(c: Column) -> Column:
    return c.isin(*BOOLEAN_VALUES)


def value_class(c: Column) -> Column:
    """First matching class of a text value: null, integral, fractional, boolean, string."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(is_integral(c), F.lit("integral"))
        .when(is_fractional(c), F.lit("fractional"))
        .when(is_boolean(c), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def numeric_reading(c: Column, dtype: T.DataType) -> Column:
    """The value as a double: numeric columns as they are, text only when it is numeric."""
    if is_numeric_type(dtype):
        return c.cast("double")
    if isinstance(dtype, T.StringType):
        return F.when(is_fractional(c), c.try_cast("double"))
    return F.lit(None).cast("double")


def detected_type(n_null: Column, n_integral: Column, n_fractional: Column,
                  n_boolean: Column, n_string: Column) -> Column:
    """Detected type of a text column from its class counts."""
    numbers = n_integral + n_fractional
    return (
        F.when(numbers + n_boolean + n_string == 0, F.lit("Unknown"))
        .when(n_string > 0, F.lit("String"))
        .when((n_boolean > 0) & (numbers > 0), F.lit("String"))
        .when(n_boolean > 0, F.lit("Boolean"))
        .when(n_fractional > 0, F.lit("Fractional"))
        .otherwise(F.lit("Integral"))
    )


def declared_type_name(dtype: T.DataType) -> str | None:
    """Detected type of a non-text column, decided by its declared type."""
    if isinstance(dtype, INTEGRAL_TYPES):
        return "Integral"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "Fractional"
    if isinstance(dtype, T.BooleanType):
        return "Boolean"
    return None


def conforms(c: Column, type_name: str, dtype: T.DataType) -> Column:
    """Whether a non-null value belongs to ``type_name`` (integral text also counts as fractional)."""
    if not isinstance(dtype, T.StringType):
        declared = declared_type_name(dtype)
        numeric = declared in ("Integral", "Fractional")
        ok = declared == type_name or (declared == "Integral" and type_name == "Fractional") or (numeric and type_name == "Numeric")
        return F.lit(ok)
    if type_name == "Integral":
        return is_integral(c)
    if type_name in ("Fractional", "Numeric"):
        return is_fractional(c)
    if type_name == "Boolean":
        return is_boolean(c)
    return F.lit(type_name == "String")
