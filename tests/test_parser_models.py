"""The three value parsers, and the rounded mean with its text, against plain Python models.

Each example is a batch of random fields over the characters that matter to
the parsers (digits, point, signs, exponent letters, comma, space, letters
and the field delimiter), parsed by Spark as whole ``S;<field>`` lines and
compared with a character-by-character model.  Random totals and counts,
with many exact ties, check the half-to-even mean and its shortest text
against Python's decimal arithmetic, and random slicings of random lines
check that merged slice summaries equal the summary of everything.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationstats.operators import measurements as M

DIGITS = "0123456789"
ANY_TEXT = st.text(alphabet="0123456789.+-eE, a;n", max_size=24)
NUMBER_LIKE = st.from_regex(r"[+-]?[0-9]{0,19}(\.[0-9]{0,3})?([eE][+-]?[0-9]{0,3})?[ a;,.]?[0-9]?", fullmatch=True)
FIELDS = st.lists(st.one_of(ANY_TEXT, NUMBER_LIKE), min_size=1, max_size=300)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def value_field(text: str) -> str:
    return text.split(";", 1)[0]


def digits_from(s: str, i: int) -> int:
    while i < len(s) and s[i] in DIGITS:
        i += 1
    return i


def tenths_model(field: str):
    """Optional sign, digits (17 at most after zeros), '.', one digit at the start; the rest ignored."""
    i = 1 if field[:1] in ("+", "-") else 0
    j = digits_from(field, i)
    if len(field[i:j].lstrip("0")) > 17 or field[j:j + 1] != "." or field[j + 1:j + 2] == "" or field[j + 1] not in DIGITS:
        return None
    magnitude = int((field[i:j] or "0") + field[j + 1])
    return -magnitude if field[:1] == "-" else magnitude


def lenient_model(field: str) -> float:
    """Longest leading plain number; 0 when there is none or an exponent letter follows it."""
    i = 1 if field[:1] in ("+", "-") else 0
    j = digits_from(field, i)
    if j > i:
        if field[j:j + 1] == ".":
            j = digits_from(field, j + 1)
    elif field[j:j + 1] == "." and field[j + 1:j + 2] != "" and field[j + 1] in DIGITS:
        j = digits_from(field, j + 1)
    else:
        return 0.0
    if field[j:j + 1] in ("e", "E"):
        return 0.0
    return float(field[:j])


def strict_model(field: str):
    """The whole field is a plain number with an optional exponent, else invalid."""
    i = 1 if field[:1] in ("+", "-") else 0
    j = digits_from(field, i)
    if j > i:
        if field[j:j + 1] == ".":
            j = digits_from(field, j + 1)
    elif field[j:j + 1] == "." and field[j + 1:j + 2] != "" and field[j + 1] in DIGITS:
        j = digits_from(field, j + 1)
    else:
        return None
    if field[j:j + 1] in ("e", "E"):
        k = j + 1 + (1 if field[j + 1:j + 2] in ("+", "-") else 0)
        end = digits_from(field, k)
        if end == k:
            return None
        j = end
    return float(field) if j == len(field) else None


def parsed(spark, fields: list[str], parser: str) -> list:
    rows = [(1, n + 2, f"S;{text}") for n, text in enumerate(fields)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    column = "tenths" if parser == "tenths" else "value"
    got = M.measurements(df, parser).select("line_no", column).collect()
    return [r[1] for r in sorted(got)]


def same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    return a == b or (math.isnan(a) and math.isnan(b))


@SETTINGS
@given(FIELDS)
def test_tenths_parser_matches_model(spark, fields):
    assert parsed(spark, fields, "tenths") == [tenths_model(value_field(t)) for t in fields]


@SETTINGS
@given(FIELDS)
def test_lenient_parser_matches_model(spark, fields):
    got = parsed(spark, fields, "lenient")
    assert all(same(g, lenient_model(value_field(t))) for g, t in zip(got, fields))


@SETTINGS
@given(FIELDS)
def test_strict_parser_matches_model(spark, fields):
    got = parsed(spark, fields, "strict")
    assert all(same(g, strict_model(value_field(t))) for g, t in zip(got, fields))


PAIRS = st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)), min_size=1, max_size=300)


def half_even_model(total_tenths: int, n: int) -> int:
    """Mean in tenths, rounded half to even, from the exact total in tenths."""
    from decimal import ROUND_HALF_EVEN, Decimal
    return int((Decimal(total_tenths) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def text_model(tenths: int) -> str:
    whole, digit = divmod(abs(tenths), 10)
    body = str(whole) if digit == 0 else f"{whole}.{digit}"
    return "-" + body if tenths < 0 else body


@SETTINGS
@given(PAIRS)
def test_half_even_mean_and_text_match_model(spark, pairs):
    from pyspark.sql import functions as F

    from stationstats.functions import numbers as N

    # Ties are common: totals are made exact multiples of half the count in some rows.
    rows = [(i, t if i % 3 else (t // n) * n + (n // 2 if n % 2 == 0 else 0), n) for i, (t, n) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i long, total long, n long")
    mean = N.half_even_tenths("total", "n")
    got = df.select("i", mean.alias("mean"), N.tenths_text(mean).alias("text")).orderBy("i").collect()
    for (i, total, n), r in zip(rows, got):
        expected = half_even_model(total, n)
        assert (r.mean, r.text) == (expected, text_model(expected)), (total, n)


ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "", "Hot", "hot "]),
                          st.integers(-999, 999), st.integers(0, 5)), min_size=1, max_size=300)


@SETTINGS
@given(ROWS)
def test_merging_slice_summaries_equals_summarising_everything(spark, rows):
    from stationstats.operators import summary as S
    from stationstats.plans import lines as PL

    # Made-up lines "station;value" in random slices (files); one station holds most rows.
    data = [(slice_, n + 1, f"{station};{'-' if t < 0 else ''}{abs(t) // 10}.{abs(t) % 10}")
            for n, (station, t, slice_) in enumerate(rows)]
    df = spark.createDataFrame(data, "file_id long, line_no long, line string")
    per_slice = PL.per_file_summary_of(df)
    merged = sorted(tuple(r) for r in PL.merge_stored_of(per_slice.drop("file_id")).collect())
    whole = sorted(tuple(r) for r in PL.key_summary_of(df).collect())
    assert merged == whole
    expected = {}
    for station, t, _ in rows:
        lo, hi, total, n = expected.get(station, (t, t, 0, 0))
        expected[station] = (min(lo, t), max(hi, t), total + t, n + 1)
    got = {r.station: (r.min_t, r.max_t, r.sum_t, r.n) for r in S.merge_tenths(
        S.tenths_from_stored(per_slice.drop("file_id"))).collect()}
    assert got == expected
