"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def typed_lit(df: DataFrame, column: str, value: Any) -> Column:
    """A literal of ``column``'s own type.

    ANSI mode turns a text/number comparison into a runtime cast error, so the
    argument is checked against the schema up front.
    """
    kind = df.schema[column].dataType
    if isinstance(kind, T.StringType):
        if not isinstance(value, str):
            raise TypeError(f"{column} holds text; got {value!r}")
    elif isinstance(kind, _NUMERIC):
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            raise TypeError(f"{column} holds numbers; got {value!r}")
        if isinstance(value, float) and isinstance(kind, T.IntegralType):
            # A whole number equals its integer; any other equals no value of the column.
            return F.lit(int(value) if value.is_integer() else None).cast(kind)
    return F.lit(value).cast(kind)


def normalized_country(c: Column) -> Column:
    """Country text without surrounding spaces, lower-cased (accents stay)."""
    return F.lower(F.trim(c))


def aircraft_codes(equipment: Column) -> Column:
    """Aircraft type codes of a space-separated equipment list.

    Runs of spaces separate codes; leading, trailing and doubled spaces give no
    empty code.  A null list gives null.
    """
    return F.filter(F.split(equipment, " +"), lambda code: code != F.lit(""))


def usable_pair(src: Column, dst: Column) -> Column:
    """A route row that forms a connection: both codes present and different."""
    return src.isNotNull() & dst.isNotNull() & (src != dst)
