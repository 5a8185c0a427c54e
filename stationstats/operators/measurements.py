"""Turn landed lines into measurements.

Input is any DataFrame with a ``line`` column and, when known, ``line_no``
(the 1-based line number in its file, used to drop a first-line byte-order
mark).  Other columns such as ``file_id`` are carried through untouched.

Every line is classified once:

* ``no_delimiter`` - the cleaned line has no ``;`` (blank and junk lines too);
* ``bad_value``    - it has a ``;`` but the value field does not parse;
* valid            - ``reason`` is null and the value column is set.

The parse is a single projection of built-in expressions, so the scan,
parse and the partial aggregation that usually follows fuse into one
code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lines as L
from ..functions import parsers as P

NO_DELIMITER = "no_delimiter"
BAD_VALUE = "bad_value"

PARSERS = ("tenths", "strict", "lenient")


def cleaned(lines: DataFrame, line: str = "line", line_no: str | None = "line_no") -> DataFrame:
    """Replace ``line`` by its cleaned text (no first-line U+FEFF, no trailing ``\\r``)."""
    has_no = line_no is not None and line_no in lines.columns
    return lines.withColumn(line, L.clean_line(line, line_no if has_no else None))


def split_fields(lines: DataFrame, line: str = "line", line_no: str | None = "line_no") -> DataFrame:
    """Add ``station`` and ``value_text`` (both null for a line without ``;``)."""
    df = cleaned(lines, line, line_no)
    return df.select("*", L.station_of(line).alias("station"), L.value_field_of(line).alias("value_text"))


def _reason(value_col: str) -> F.Column:
    return (F.when(F.col("station").isNull(), F.lit(NO_DELIMITER))
            .when(F.col(value_col).isNull(), F.lit(BAD_VALUE)))


def parse_lines(lines: DataFrame, parser: str = "tenths", line: str = "line",
                line_no: str | None = "line_no", keep_text: bool = False) -> DataFrame:
    """Classify and parse every line.

    Adds ``station``, ``reason`` and the parser's value columns:

    * tenths:  ``tenths`` BIGINT (value times 10);
    * strict:  ``value`` DOUBLE, and ``exact10`` and ``billions``, which hold it exactly (``parsers.exact_parts``);
    * lenient: the same as strict; a line with ``;`` is never rejected.

    ``keep_text`` keeps the cleaned line and the raw value field.
    """
    if parser not in PARSERS:
        raise ValueError(f"parser must be one of {PARSERS}, not {parser!r}")
    if parser == "tenths":
        return _parse_tenths_lines(lines, line, line_no, keep_text)
    df = split_fields(lines, line, line_no)
    v = F.col("value_text")
    # The regular expression is evaluated once, in its own projection: both value
    # columns use its result inside conditional branches, where Spark would not
    # share it, and Spark keeps a projection whose costly result is used twice.
    if parser == "strict":
        df = df.withColumn("_ok", P.is_strict_number(v))
        ok = F.col("_ok")
        df = df.withColumn("value", F.when(ok, v.try_cast("double")))
        df = df.withColumns(P.exact_parts(F.when(ok, v), "value"))
    else:
        df = df.withColumn("_lead", P.lenient_text(v))
        lead = F.col("_lead")
        df = df.withColumn("value", F.when(v.isNotNull(), P.lenient_value_of(lead)))
        df = df.withColumns(P.exact_parts(F.when(lead == "", "0").otherwise(lead), "value"))
    df = df.withColumn("reason", _reason("value")).drop("_ok", "_lead")
    if not keep_text:
        df = df.drop("value_text", line)
    return df


def _parse_tenths_lines(lines: DataFrame, line: str, line_no: str | None, keep_text: bool,
                        with_reason: bool = True) -> DataFrame:
    """The default parser, reading station and value straight from the raw line.

    The station is the text before the first ``;`` (a first-line byte-order
    mark removed) and the value one regular expression over the whole line,
    so a filter on ``reason`` that the optimizer moves next to the scan stays
    as cheap as the parse itself.  Cleaning the line text is only done when
    the text is kept.  Everything is one projection.
    """
    raw = F.col(line)
    has_no = line_no is not None and line_no in lines.columns
    has = L.has_delimiter(raw)
    station = F.when(has, L.strip_byte_order_mark(F.substring_index(raw, L.DELIMITER, 1),
                                                   line_no if has_no else None))
    if with_reason:
        # The value and the reason both need the parse: it gets its own projection
        # (null already for a line without ';'), so it runs once per line.
        lines = lines.withColumn("_tenths", P.tenths_of_line(raw))
        tenths = F.col("_tenths")
    else:
        tenths = P.tenths_of_line(raw)
    columns = [F.col(c) for c in lines.columns if c not in (line, "_tenths")]
    columns += [station.alias("station"), tenths.alias("tenths")]
    if with_reason:
        reason = F.when(~has, F.lit(NO_DELIMITER)).when(tenths.isNull(), F.lit(BAD_VALUE))
        columns.append(reason.alias("reason"))
    if keep_text:
        clean = L.clean_line(raw, line_no if has_no else None)
        columns += [clean.alias(line), L.value_field_of(clean).alias("value_text")]
    return lines.select(*columns)


def measurements(lines: DataFrame, parser: str = "tenths", line_no: str | None = "line_no") -> DataFrame:
    """Every line with its station and value; the value is null when the line is invalid.

    Aggregations use this form: ``min``, ``max``, ``sum`` and ``count`` skip
    nulls, so invalid lines need no filter (a filter would be pushed below
    the parse and evaluate it twice) and groups without a valid value are
    dropped after aggregating, where they are few.
    """
    if parser == "tenths":
        return _parse_tenths_lines(lines, "line", line_no, keep_text=False, with_reason=False)
    return parse_lines(lines, parser, line_no=line_no).drop("reason")


def valid_measurements(lines: DataFrame, parser: str = "tenths", line_no: str | None = "line_no") -> DataFrame:
    """Only the valid lines, for row-level outputs such as the typed table."""
    value_col = "tenths" if parser == "tenths" else "value"
    parsed = parse_lines(lines, parser, line_no=line_no)
    return parsed.where(F.col(value_col).isNotNull() & F.col("station").isNotNull()).drop("reason")


def rejected_lines(lines: DataFrame, parser: str = "tenths", line_no: str | None = "line_no") -> DataFrame:
    """Invalid lines with their ``reason`` and cleaned ``line``."""
    df = parse_lines(lines, parser, line_no=line_no, keep_text=True).where(F.col("reason").isNotNull())
    carried = [c for c in lines.columns if c != "line"]
    return df.select(*carried, "reason", "line")
