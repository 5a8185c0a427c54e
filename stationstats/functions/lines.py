"""Column expressions that take a landed text line apart.

A landed line is ``<station>;<value>``.  Before it is split, a line is
cleaned the way a text reader delivers it: a byte-order mark (U+FEFF) at
the start of a file's first line is dropped, and one trailing carriage
return (left over from a Windows line end) is removed.

The station is the text before the first ``;`` with its exact bytes (no
trimming, case folding or normalisation; it may be empty).  The value field
is the text after that ``;`` up to the next ``;`` or the end of the line;
any later fields are ignored.  A line without ``;`` has no fields.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; ``substring_index`` works on the UTF-8 bytes
and never replaces invalid sequences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+FEFF, the byte-order mark some uploaders put at the start of a file.
BYTE_ORDER_MARK = "﻿"
DELIMITER = ";"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_byte_order_mark(line: Column | str, line_no: Column | str | None = "line_no") -> Column:
    """Drop a leading U+FEFF, but only on line 1 (every line when ``line_no`` is None)."""
    line = col(line)
    has_mark = line.startswith(BYTE_ORDER_MARK)
    if line_no is not None:
        has_mark = (col(line_no) == 1) & has_mark
    return F.when(has_mark, line.substr(F.lit(2), F.length(line))).otherwise(line)


def strip_carriage_return(line: Column | str) -> Column:
    """Remove exactly one trailing ``\\r``."""
    line = col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def clean_line(line: Column | str = "line", line_no: Column | str | None = "line_no") -> Column:
    """The line as a text reader yields it: no first-line U+FEFF, no trailing ``\\r``."""
    return strip_carriage_return(strip_byte_order_mark(line, line_no))


def has_delimiter(line: Column | str) -> Column:
    """True when the line has at least two fields."""
    return col(line).contains(DELIMITER)


def station_of(line: Column | str) -> Column:
    """Text before the first ``;``; null for a line without one."""
    line = col(line)
    return F.when(has_delimiter(line), F.substring_index(line, DELIMITER, 1))


def value_field_of(line: Column | str) -> Column:
    """Second field: after the first ``;`` up to the next ``;`` or the end; null without ``;``."""
    line = col(line)
    second = F.substring_index(F.substring_index(line, DELIMITER, 2), DELIMITER, -1)
    return F.when(has_delimiter(line), second)
