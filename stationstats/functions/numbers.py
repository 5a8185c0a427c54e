"""Exact rounding and number text for station statistics.

The mean of a station is its exact total divided by its count, rounded to
one decimal with exact halves going to the even digit (0.25 gives 0.2,
0.35 gives 0.4, -0.05 gives 0).  It is computed in integer arithmetic on the
total scaled to tenths, so no division ever rounds early and the result
does not depend on how the rows were partitioned or summed.

Report numbers are printed with the fewest digits: ``25`` not ``25.0``,
``-7.5``, and ``0`` never ``-0``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lines import col

def integral_div(a: Column, b: Column) -> Column:
    """SQL ``a div b``: division truncated toward zero, as BIGINT."""
    return F.call_function("div", a, b)


def half_even_tenths(scaled_total: Column | str, n: Column | str) -> Column:
    """round_half_even(scaled_total / n) as BIGINT, where scaled_total is the total times 10.

    ``scaled_total`` may be a BIGINT sum of tenths or an exact DECIMAL total
    times 10.  Null when ``n`` is 0 or null.
    """
    x, n = col(scaled_total), col(n)
    magnitude = F.abs(x)
    q = integral_div(magnitude, n)
    twice_rest = (magnitude % n) * 2
    rounded = q + F.when(twice_rest > n, 1).when(twice_rest == n, q % 2).otherwise(0)
    return F.when(n > 0, F.when(x < 0, -rounded).otherwise(rounded))


def tenths_to_double(tenths: Column | str) -> Column:
    """Nearest double of tenths / 10 (0 stays +0)."""
    return col(tenths).cast("double") / 10.0


def tenths_to_decimal(tenths: Column | str, precision: int = 18) -> Column:
    """tenths / 10 as an exact DECIMAL(precision, 1)."""
    return (col(tenths).cast(f"decimal({precision},0)") * F.lit(Decimal("0.1"))).cast(f"decimal({precision},1)")


def decimal_to_tenths(value: Column | str) -> Column:
    """Tenths (BIGINT) of an exact one-decimal DECIMAL value."""
    return (col(value) * 10).cast("bigint")


def tenths_text(tenths: Column | str) -> Column:
    """Shortest text of tenths / 10: 250 gives '25', -75 gives '-7.5', 0 gives '0'."""
    t = col(tenths)
    magnitude = F.abs(t)
    whole = integral_div(magnitude, F.lit(10)).cast("string")
    digit = magnitude % 10
    body = F.when(digit == 0, whole).otherwise(F.concat(whole, F.lit("."), digit.cast("string")))
    return F.when(t < 0, F.concat(F.lit("-"), body)).otherwise(body)


def with_double_texts(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add the shortest plain text of doubles of any size: 12.34, 25 (not 25.0), 0 (not -0), no exponent.

    Each step has a projection of its own: every part is used several times,
    and as one expression per number the text grows beyond what Spark can compile.
    """
    def step(df: DataFrame, made) -> DataFrame:
        return df.withColumns({f"{name}{suffix}": part for name in values for suffix, part in made(name).items()})

    df = df.withColumns({f"{name}_value": value for name, value in values.items()})
    df = step(df, lambda name: {"_text": F.abs(f"{name}_value").cast("string")})
    df = step(df, lambda name: {
        "_mantissa": F.regexp_replace(F.substring_index(f"{name}_text", "E", 1), r"\.0\z", ""),
        "_exponent": F.when(F.contains(f"{name}_text", F.lit("E")), F.substring_index(f"{name}_text", "E", -1).cast("int")).otherwise(0)})
    df = step(df, lambda name: {
        "_digits": F.replace(f"{name}_mantissa", F.lit("."), F.lit("")),
        "_point": F.length(F.substring_index(f"{name}_mantissa", ".", 1)) + F.col(f"{name}_exponent")})

    def body(name: str) -> dict[str, Column]:
        mantissa, exponent, digits, point = (F.col(f"{name}_{part}") for part in ("mantissa", "exponent", "digits", "point"))
        return {"_text": F.when(exponent == 0, mantissa)
                .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
                .when(point >= F.length(digits), F.rpad(digits, point, "0"))
                .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, F.length(digits))))}

    df = step(df, body)
    df = df.withColumns({name: F.when(F.col(f"{name}_value") < 0, F.concat(F.lit("-"), f"{name}_text")).otherwise(F.col(f"{name}_text")) for name in values})
    return df.drop(*(f"{name}_{part}" for name in values for part in ("value", "text", "mantissa", "exponent", "digits", "point")))
