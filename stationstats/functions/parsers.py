"""The three ways a value field is read as a number.

``tenths``   The default.  The field must start with an optional ``+`` or
             ``-``, ASCII digits (maybe none), ``.`` and one digit; that
             prefix is the value and the rest of the field is ignored, so
             ``-12.39`` reads as -12.3 and ``5.0abc`` as 5.0.  The result is
             the value in tenths as a BIGINT, which keeps sums exact and
             cheap.  A value too large for DECIMAL(18,1) is rejected.
``strict``   The whole field must be a plain decimal number: optional sign,
             digits with an optional point and at least one digit, and an
             optional exponent (``e`` or ``E``, optional sign, digits).  No
             spaces, commas or words (``NaN`` and ``Infinity`` are invalid).
``lenient``  The longest leading plain number (optional sign, digits with an
             optional point and more digits, or a point and digits).  When
             nothing matches, or the match is followed by ``e`` or ``E``,
             the value is 0; the line still counts.

Each parser is one anchored, compiled-once regular expression plus a cast,
evaluated by the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .lines import col, value_field_of
from .numbers import integral_div

# Leading one-decimal prefix accepted by the default parser.  At most 17 integer digits after leading zeros, so the value
# always fits DECIMAL(18,1) and BIGINT tenths.
TENTHS_PREFIX = r"^([+-]?0*[0-9]{0,17}\.[0-9])"
# A whole plain decimal number, optionally with an exponent (\z: no line terminator allowed).
STRICT_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Longest leading plain number that is not followed by an exponent marker.
LENIENT_PREFIX = r"^([+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++))(?![eE])"

# Decimal type of one exactly kept value below a billion that need not be whole tenths.
EXACT_DECIMAL = "decimal(30,18)"
# Larger values, of up to 20 integer digits, are kept as billions and the rest.
WIDE_DECIMAL = "decimal(38,18)"
BILLION = Decimal(10**9)


def tenths_of_line(line: Column | str) -> Column:
    """Tenths (BIGINT) of the one-decimal value of a whole ``station;value...`` line, or null.

    ``-12.39`` gives -123, ``.5`` gives 5, ``+1.5`` gives 15.  The value
    field is cut out first, by bytes: the regular expression then has a few
    characters to read instead of the whole line.
    """
    text = F.regexp_extract(value_field_of(line), TENTHS_PREFIX, 1)
    return F.replace(text, F.lit("."), F.lit("")).try_cast("bigint")


def is_strict_number(value_field: Column | str) -> Column:
    return col(value_field).rlike(STRICT_NUMBER)


def exact_parts(text: Column | str, value: Column | str) -> dict[str, Column]:
    """The exact value of a plain number's text in two parts that can be summed without overflow.

    ``billions`` is null for the usual small values, which cost nothing more
    then; ``exact10`` is ten times the rest.  Both are null from 1e20 on.
    ``value`` is the nearest double of the same text.
    """
    text, large = col(text), F.abs(col(value)) >= 1e9
    wide = text.try_cast(WIDE_DECIMAL)
    rest = F.when(large, (wide % BILLION).cast(EXACT_DECIMAL)).otherwise(text.try_cast(EXACT_DECIMAL))
    return {"exact10": rest * F.lit(Decimal(10)), "billions": F.when(large, integral_div(wide, F.lit(BILLION))).cast("decimal(12,0)")}


def lenient_text(value_field: Column | str) -> Column:
    """The leading number the lenient parser reads, or '' when it reads none."""
    return F.regexp_extract(col(value_field), LENIENT_PREFIX, 1)


def lenient_value_of(text: Column | str) -> Column:
    """Nearest double of a leading number found by ``lenient_text``; 0.0 when it is ''."""
    return F.coalesce(F.nullif(col(text), F.lit("")).try_cast("double"), F.lit(0.0))
