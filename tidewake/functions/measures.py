"""Column expressions for report measures and efficiency indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number: optional sign, digits with an optional point, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Added to the EEOI denominator so a zero payload or distance gives co2 * 1e9.
EEOI_EPSILON = 1e-9


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def decimal_ok(text: Column) -> Column:
    """True when ``text`` is null or a plain decimal number after trimming."""
    return text.isNull() | strip_ws(text).rlike(PLAIN_DECIMAL)


def parse_decimal(text: Column) -> Column:
    """Parse text as a double; NULL when it is null or not a plain decimal."""
    t = strip_ws(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def nan_to_null(c: Column) -> Column:
    """Treat NaN as a missing value."""
    return F.when(~F.isnan(c), c)


def eeoi(co2_kg: Column, payload_tonnes: Column, distance_nm: Column) -> Column:
    """Energy Efficiency Operational Indicator in kg CO2 per tonne-mile.

    ``co2 / (payload * distance + 1e-9)``: a zero product gives ``co2 * 1e9``
    and a null input gives null.
    """
    return F.try_divide(co2_kg, payload_tonnes * distance_nm + F.lit(EEOI_EPSILON))
