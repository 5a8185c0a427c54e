"""Column functions on literal inputs: line cleaning, splitting, the three parsers, rounding and number text."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stationstats.functions import lines as L
from stationstats.functions import numbers as N
from stationstats.operators import measurements as M


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_line_drops_first_line_mark_and_one_carriage_return(spark):
    df = spark.createDataFrame(
        [(1, "\ufeffA;1.0\r"), (2, "\ufeffB;2.0"), (3, "C;3.0\r\r"), (1, "plain")], "line_no long, line string")
    got = [r[0] for r in df.select(L.clean_line("line", "line_no")).collect()]
    assert got == ["A;1.0", "\ufeffB;2.0", "C;3.0\r", "plain"]


def test_station_and_value_field(spark):
    lines = ["A;5.0", "A;5.0;x", ";1.5", "no delimiter", "", "Zürich;-3.2", "a;b;c;d"]
    assert one_column(spark, lines, L.station_of) == ["A", "A", "", None, None, "Zürich", "a"]
    assert one_column(spark, lines, L.value_field_of) == ["5.0", "5.0", "1.5", None, None, "-3.2", "b"]


def parsed(spark, text, parser):
    lines = spark.createDataFrame([(f"A;{text}",)], "line string")
    return M.parse_lines(lines, parser).first()["tenths" if parser == "tenths" else "value"]


@pytest.mark.parametrize("text,tenths", [
    ("12.3", 123), ("-12.39", -123), (".5", 5), ("+1.5", 15), ("-0.0", 0), ("5.0abc", 50), ("99.9", 999),
    ("12", None), ("1,5", None), ("NaN", None), ("Infinity", None), (" 1.5", None), ("", None), ("1e5", None),
    ("-.7", -7), ("1.", None), ("00000000000000000012.5", 125),
])
def test_tenths_parser(spark, text, tenths):
    assert parsed(spark, text, "tenths") == tenths


@pytest.mark.parametrize("text,value", [
    ("12.3", 12.3), ("-12.39", -12.39), ("1e2", 100.0), ("+.5", 0.5), ("7", 7.0), ("5.", 5.0),
    ("NaN", None), ("1.5d", None), ("1,5", None), (" 1.5", None), ("", None), ("0x1p3", None),
])
def test_strict_parser(spark, text, value):
    assert parsed(spark, text, "strict") == value


@pytest.mark.parametrize("text,value", [
    ("12.3", 12.3), ("5.0abc", 5.0), ("n/a", 0.0), ("", 0.0), ("1e5", 0.0), ("-.5x", -0.5), ("1,5", 1.0),
])
def test_lenient_parser(spark, text, value):
    assert parsed(spark, text, "lenient") == value


@pytest.mark.parametrize("total,n,mean", [
    (25, 10, 2), (35, 10, 4), (-5, 10, 0), (-15, 10, -2), (-25, 10, -2), (7, 3, 2), (-7, 3, -2),
    (1, 1, 1), (0, 4, 0), (15, 10, 2),
])
def test_half_even_mean_in_tenths(spark, total, n, mean):
    df = spark.createDataFrame([(total, n)], "t long, n long")
    assert df.select(N.half_even_tenths("t", "n")).first()[0] == mean


def test_mean_of_empty_group_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "t long, n long")
    assert df.select(N.half_even_tenths("t", "n")).first()[0] is None


def test_negative_zero_mean_is_positive_zero(spark):
    df = spark.createDataFrame([(-4, 10)], "t long, n long")
    mean = df.select(N.tenths_to_double(N.half_even_tenths("t", "n"))).first()[0]
    assert mean == 0.0 and str(mean) == "0.0"


@pytest.mark.parametrize("tenths,text", [(250, "25"), (-75, "-7.5"), (0, "0"), (-5, "-0.5"), (999, "99.9"), (10, "1")])
def test_tenths_text(spark, tenths, text):
    assert one_column(spark, [tenths], N.tenths_text, "long") == [text]


@pytest.mark.parametrize("value,text", [(25.0, "25"), (-7.5, "-7.5"), (-0.0, "0"), (12.34, "12.34"),
                                        (0.1 + 0.2, "0.30000000000000004"), (1e7, "10000000"), (1e20, "1" + "0" * 20),
                                        (-1.25e300, "-125" + "0" * 298), (1e-19, "0." + "0" * 18 + "1"), (12345678.5, "12345678.5")])
def test_double_text(spark, value, text):
    df = N.with_double_texts(spark.createDataFrame([(value,)], "v double"), {"t": F.col("v")})
    assert df.columns == ["v", "t"] and df.first().t == text


def test_tenths_decimal_round_trip(spark):
    df = spark.createDataFrame([(-123,), (0,), (999,)], "t long")
    out = df.select(N.tenths_to_decimal("t").alias("d")).select("d", N.decimal_to_tenths("d").alias("t")).collect()
    assert [(r.d, r.t) for r in out] == [(Decimal("-12.3"), -123), (Decimal("0.0"), 0), (Decimal("99.9"), 999)]
