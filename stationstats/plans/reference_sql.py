"""Reference SQL for DuckDB that states what each job returns.

Each constant is a complete query over views named like the stored tables
(``reading_lines``, ``line_files``, ``readings``, ``batch_summaries``).  The
test suite runs the Spark job and the SQL over the same tables and compares
the rows.  The SQL is written for clarity, not speed, and repeats the
parsing rules independently of the Spark expressions.
"""

from __future__ import annotations

# Cleaned lines with their station, raw value field and one-decimal value.
_LINES = r"""
WITH cleaned AS (
  SELECT file_id, line_no,
         CASE WHEN suffix(l1, chr(13)) THEN substr(l1, 1, length(l1) - 1) ELSE l1 END AS line
  FROM (SELECT file_id, line_no,
               CASE WHEN line_no = 1 AND prefix(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l1
        FROM reading_lines)
),
fields AS (
  SELECT file_id, line_no, line,
         CASE WHEN contains(line, ';') THEN split_part(line, ';', 1) END AS station,
         CASE WHEN contains(line, ';') THEN split_part(line, ';', 2) END AS value_text
  FROM cleaned
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(value_text, '^[+-]?[0-9]*\.[0-9]')
              THEN CAST(regexp_extract(value_text, '^[+-]?[0-9]*\.[0-9]') AS DECIMAL(18,1)) END AS value
  FROM fields
),
valid AS (
  SELECT file_id, line_no, station, value, CAST(value * 10 AS BIGINT) AS tenths
  FROM parsed WHERE value IS NOT NULL
)
"""

# Strict and lenient values of the lines that have a ';'.
_OTHER_PARSERS = r""",
strict AS (
  SELECT file_id, line_no, station, CAST(value_text AS DOUBLE) AS value,
         CAST(value_text AS DECIMAL(38,18)) AS exact
  FROM fields
  WHERE regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
lenient_match AS (
  SELECT file_id, line_no, station, value_text,
         regexp_extract(value_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS m
  FROM fields WHERE station IS NOT NULL
),
lenient AS (
  SELECT file_id, line_no, station,
         CASE WHEN m = '' OR substr(value_text, length(m) + 1, 1) IN ('e', 'E') THEN 0.0
              ELSE CAST(m AS DOUBLE) END AS value,
         CASE WHEN m = '' OR substr(value_text, length(m) + 1, 1) IN ('e', 'E') THEN CAST(0 AS DECIMAL(38,18))
              ELSE CAST(m AS DECIMAL(38,18)) END AS exact
  FROM lenient_match
)
"""


def _half_even(scaled: str, n: str) -> str:
    """SQL for round_half_even(scaled / n) on integers."""
    a = f"abs({scaled})"
    q = f"({a} // {n})"
    r = f"({a} - {q} * {n})"
    rounded = f"({q} + CASE WHEN 2 * {r} > {n} THEN 1 WHEN 2 * {r} = {n} THEN {q} % 2 ELSE 0 END)"
    return f"(CASE WHEN {scaled} < 0 THEN -{rounded} ELSE {rounded} END)"


def _tenths_text(t: str) -> str:
    return (f"(CASE WHEN {t} < 0 THEN '-' ELSE '' END || CAST(abs({t}) // 10 AS VARCHAR) || "
            f"CASE WHEN abs({t}) % 10 = 0 THEN '' ELSE '.' || CAST(abs({t}) % 10 AS VARCHAR) END)")


def _double_text(x: str) -> str:
    s = f"regexp_replace(CAST({x} AS VARCHAR), '\\.0$', '')"
    return f"(CASE WHEN {s} = '-0' THEN '0' ELSE {s} END)"


_MEAN = f"CAST({_half_even('sum(tenths)', 'count(*)')} AS DOUBLE) / 10"
_STATS = f"""
SELECT station, CAST(min(value) AS DOUBLE) AS min_value, {_MEAN} AS mean_value,
       CAST(max(value) AS DOUBLE) AS max_value
FROM valid GROUP BY station
"""
_SUMMARY = """
SELECT station, min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DECIMAL(28,1)) AS total, count(*) AS n
FROM valid GROUP BY station
"""
_REPORT = f"""
SELECT station || ';' || {_tenths_text('min(tenths)')} || ';' || {_tenths_text(_half_even('sum(tenths)', 'count(*)'))}
       || ';' || {_tenths_text('max(tenths)')} AS report
FROM valid GROUP BY station
"""

STATION_STATS_SQL = _LINES + _STATS

KEY_SUMMARY_LINES_SQL = _LINES + _SUMMARY

STATS_ZERO_SEEDED_SQL = _LINES + f"""
SELECT station, least(CAST(min(value) AS DOUBLE), 0.0) AS min_value, {_MEAN} AS mean_value,
       greatest(CAST(max(value) AS DOUBLE), 0.0) AS max_value
FROM valid GROUP BY station
"""


def _values_stats(source: str) -> str:
    mean = f"CAST({_half_even('CAST(sum(exact) * 10 AS HUGEINT)', 'count(*)')} AS DOUBLE) / 10"
    return f"""
SELECT station, min(value) AS min_value, {mean} AS mean_value, max(value) AS max_value
FROM {source} GROUP BY station
"""


def _values_report(source: str) -> str:
    mean = _tenths_text(_half_even('CAST(sum(exact) * 10 AS HUGEINT)', 'count(*)'))
    return f"""
SELECT station || ';' || {_double_text('min(value)')} || ';' || {mean} || ';' || {_double_text('max(value)')} AS report
FROM {source} GROUP BY station
"""


STATION_STATS_STRICT_SQL = _LINES + _OTHER_PARSERS + _values_stats("strict")

STATION_STATS_LENIENT_SQL = _LINES + _OTHER_PARSERS + _values_stats("lenient")

SUMMARY_BINARY_KEY_SQL = _LINES + """
SELECT lower(hex(encode(station))) AS station_hex, station, min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DECIMAL(28,1)) AS total, count(*) AS n
FROM valid GROUP BY station
"""

FIRST_SEEN_ORDER_SQL = _LINES + """
SELECT station, row_number() OVER (ORDER BY min((file_id, line_no))) AS position
FROM valid GROUP BY station
"""

PER_FILE_SUMMARY_SQL = _LINES + """
SELECT file_id, station, min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DECIMAL(28,1)) AS total, count(*) AS n
FROM valid GROUP BY file_id, station
"""

MERGE_FILE_SUMMARIES_SQL = KEY_SUMMARY_LINES_SQL

SPLIT_FIELDS_SQL = _LINES + """
SELECT file_id, line_no, station, value_text FROM fields WHERE station IS NOT NULL
"""

FILTER_UNDELIMITED_SQL = _LINES + """
SELECT file_id, line_no, line FROM fields WHERE station IS NOT NULL
"""

VALIDATE_LINES_SQL = _LINES + """
SELECT file_id, line_no, CASE WHEN station IS NULL THEN 'no_delimiter' ELSE 'bad_value' END AS reason, line
FROM parsed WHERE value IS NULL
"""

FILE_INGEST_AUDIT_SQL = _LINES + """
SELECT f.file_id,
       count(p.line_no) AS n_lines,
       count(p.value) AS n_valid,
       count(CASE WHEN p.line_no IS NOT NULL AND p.station IS NULL THEN 1 END) AS n_no_delimiter,
       count(CASE WHEN p.station IS NOT NULL AND p.value IS NULL THEN 1 END) AS n_bad_value
FROM line_files f LEFT JOIN parsed p ON p.file_id = f.file_id
GROUP BY f.file_id
"""

FILE_TO_REPORT_SQL = _LINES + _REPORT

FILE_TO_REPORT_WITH_COUNT_SQL = _LINES + f"""
SELECT station || ';' || {_tenths_text('min(tenths)')} || ';' || {_tenths_text(_half_even('sum(tenths)', 'count(*)'))}
       || ';' || {_tenths_text('max(tenths)')} || ' - ' || CAST(count(*) AS VARCHAR) AS report
FROM valid GROUP BY station
"""

FILE_TO_REPORT_COMPAT_SQL = _LINES + f"""
SELECT row_number() OVER (ORDER BY min((file_id, line_no))) AS position,
       station || ';' || {_tenths_text('least(min(tenths), 0)')} || ';'
       || {_tenths_text(_half_even('sum(tenths)', 'count(*)'))} || ';' || {_tenths_text('greatest(max(tenths), 0)')} AS report
FROM valid GROUP BY station
"""

FILE_TO_REPORT_STRICT_SQL = _LINES + _OTHER_PARSERS + _values_report("strict")

FILE_TO_REPORT_LENIENT_SQL = _LINES + _OTHER_PARSERS + _values_report("lenient")

_EXACT_MEAN = _half_even("CAST(sum(exact) * 10 AS HUGEINT)", "count(*)")
TEXT_FILE_REPORTS_SQL = _LINES + _OTHER_PARSERS + f"""
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY min(line_no)) AS position,
       station || ';' || {_double_text('least(min(value), 0.0)')} || ';' || {_tenths_text(_EXACT_MEAN)} || ';'
       || {_double_text('greatest(max(value), 0.0)')} || ' - ' || count(*) AS report
FROM lenient GROUP BY file_id, station
"""

TEXT_STATS_SQL = _LINES + _OTHER_PARSERS + f"""
SELECT station, least(min(value), 0.0) AS min_value, CAST({_EXACT_MEAN} AS DOUBLE) / 10 AS mean_value,
       greatest(max(value), 0.0) AS max_value, count(*) AS n
FROM strict GROUP BY station
"""

FILE_VALIDITY_SQL = _LINES + """
SELECT f.file_id, count(p.value) AS n_valid, count(p.line_no) - count(p.value) AS n_rejected
FROM line_files f LEFT JOIN parsed p USING (file_id) GROUP BY f.file_id
"""

GATEWAY_MONTHS_SQL = _LINES + f"""
SELECT CASE GROUPING(month, source) WHEN 0 THEN 'gateway' WHEN 1 THEN 'month' ELSE 'all' END AS level, month, source, station,
       CAST(min(value) AS DOUBLE) AS min_value, {_MEAN} AS mean_value, CAST(max(value) AS DOUBLE) AS max_value, count(*) AS n
FROM valid JOIN (SELECT file_id, strftime(arrived_at, '%Y-%m') AS month, source FROM line_files) USING (file_id)
GROUP BY GROUPING SETS ((month, source, station), (month, station), (station))
"""

PER_FILE_REPORT_SQL = _LINES + f"""
SELECT file_id, station || ';' || {_tenths_text('min(tenths)')} || ';'
       || {_tenths_text(_half_even('sum(tenths)', 'count(*)'))} || ';' || {_tenths_text('max(tenths)')} AS report
FROM valid GROUP BY file_id, station
"""

INGEST_TENTHS_SQL = _LINES + "SELECT file_id, line_no, station, value FROM valid"

INGEST_STRICT_SQL = _LINES + _OTHER_PARSERS + "SELECT file_id, line_no, station, value FROM strict"

INGEST_LENIENT_SQL = _LINES + _OTHER_PARSERS + "SELECT file_id, line_no, station, value FROM lenient"

# Readings: one row per reading_id, tenths of non-null values.
_READINGS = """
WITH distinct_readings AS (
  SELECT reading_id, any_value(batch_id) AS batch_id, any_value(station) AS station, any_value(value) AS value
  FROM readings GROUP BY reading_id
),
rt AS (SELECT batch_id, station, value, CAST(round(value * 10) AS BIGINT) AS tenths FROM distinct_readings)
"""

KEY_SUMMARY_READINGS_SQL = _READINGS + """
SELECT station, min(value) AS min_value, max(value) AS max_value,
       CAST(CAST(sum(tenths) AS DECIMAL(38,0)) / 10 AS DECIMAL(28,1)) AS total, count(value) AS n
FROM rt GROUP BY station
"""

STATION_STATS_READINGS_SQL = _READINGS + f"""
SELECT station, min(value) AS min_value, CAST({_half_even('sum(tenths)', 'count(tenths)')} AS DOUBLE) / 10 AS mean_value,
       max(value) AS max_value
FROM rt GROUP BY station HAVING count(value) > 0
"""

READINGS_REPORT_SQL = _READINGS + f"""
SELECT station || ';' || {_tenths_text('min(tenths)')} || ';' || {_tenths_text(_half_even('sum(tenths)', 'count(tenths)'))}
       || ';' || {_tenths_text('max(tenths)')} AS report
FROM rt GROUP BY station HAVING count(value) > 0
"""

PER_BATCH_SUMMARY_READINGS_SQL = _READINGS + """
SELECT batch_id, station,
       CAST(CAST(min(tenths) AS DECIMAL(38,0)) / 10 AS DECIMAL(18,1)) AS min_value,
       CAST(CAST(max(tenths) AS DECIMAL(38,0)) / 10 AS DECIMAL(18,1)) AS max_value,
       CAST(CAST(sum(tenths) AS DECIMAL(38,0)) / 10 AS DECIMAL(28,1)) AS total,
       count(tenths) AS n
FROM rt GROUP BY batch_id, station
"""

# Stored summaries: one row per (batch_id, station).
_SUMMARIES = """
WITH bs AS (
  SELECT batch_id, station, any_value(min_value) AS min_value, any_value(max_value) AS max_value,
         any_value(total) AS total, any_value(n) AS n
  FROM batch_summaries GROUP BY batch_id, station
),
merged AS (
  SELECT station, min(min_value) AS min_value, max(max_value) AS max_value,
         CAST(sum(CASE WHEN n > 0 THEN total END) AS DECIMAL(28,1)) AS total, CAST(sum(n) AS BIGINT) AS n
  FROM bs GROUP BY station
)
"""

MERGE_SUMMARIES_SQL = _SUMMARIES + """
SELECT station, CASE WHEN n > 0 THEN min_value END AS min_value, CASE WHEN n > 0 THEN max_value END AS max_value,
       CASE WHEN n > 0 THEN total END AS total, n
FROM merged
"""

MERGED_STATION_STATS_SQL = _SUMMARIES + f"""
SELECT station, CAST(min_value AS DOUBLE) AS min_value,
       CAST({_half_even('CAST(total * 10 AS HUGEINT)', 'n')} AS DOUBLE) / 10 AS mean_value,
       CAST(max_value AS DOUBLE) AS max_value
FROM merged WHERE n > 0
"""

MEAN_HALF_EVEN_SQL = _SUMMARIES + f"""
SELECT batch_id, station,
       CASE WHEN n > 0 THEN CAST({_half_even('CAST(total * 10 AS HUGEINT)', 'n')} AS DOUBLE) / 10 END AS mean_value
FROM bs
"""

SUMMARY_REPORT_SQL = _SUMMARIES + f"""
SELECT station || ';' || {_tenths_text('CAST(min_value * 10 AS BIGINT)')} || ';'
       || {_tenths_text(_half_even('CAST(total * 10 AS HUGEINT)', 'n'))} || ';'
       || {_tenths_text('CAST(max_value * 10 AS BIGINT)')} AS report
FROM merged WHERE n > 0
"""

COMBINED_STATION_STATS_SQL = _LINES + """,
distinct_readings AS (
  SELECT reading_id, any_value(station) AS station, any_value(value) AS value FROM readings GROUP BY reading_id
),
bs AS (
  SELECT batch_id, station, any_value(min_value) AS min_value, any_value(max_value) AS max_value,
         any_value(total) AS total, any_value(n) AS n
  FROM batch_summaries GROUP BY batch_id, station
),
parts AS (
  SELECT station, tenths AS lo, tenths AS hi, tenths AS total, 1 AS n FROM valid
  UNION ALL
  SELECT station, CAST(round(value * 10) AS BIGINT), CAST(round(value * 10) AS BIGINT),
         CAST(round(value * 10) AS BIGINT), 1
  FROM distinct_readings WHERE value IS NOT NULL
  UNION ALL
  SELECT station, CAST(min_value * 10 AS BIGINT), CAST(max_value * 10 AS BIGINT), CAST(total * 10 AS BIGINT), n
  FROM bs WHERE n > 0
)
""" + f"""
SELECT station, CAST(min(lo) AS DOUBLE) / 10 AS min_value,
       CAST({_half_even('sum(total)', 'sum(n)')} AS DOUBLE) / 10 AS mean_value,
       CAST(max(hi) AS DOUBLE) / 10 AS max_value
FROM parts GROUP BY station
"""

# Landed text files read back equal the cleaned lines.
SCAN_TEXT_LINES_SQL = _LINES + "SELECT file_id, line_no, line FROM cleaned"

# The typed CSV reader keeps lines with exactly two fields and a strict value; blank lines are skipped.
SCAN_CSV_TYPED_SQL = _LINES + r"""
SELECT split_part(line, ';', 1) AS station, CAST(split_part(line, ';', 2) AS DOUBLE) AS value
FROM cleaned
WHERE length(line) - length(replace(line, ';', '')) = 1
  AND regexp_full_match(split_part(line, ';', 2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

# Each version's report line per station, and the runs in which it stays the same.
REPORT_HISTORY_SQL = _LINES + f""",
versions AS (SELECT file_id, row_number() OVER (ORDER BY arrived_at, file_id) AS version FROM line_files),
slices AS (
  SELECT station, version, min(tenths) AS low, max(tenths) AS high, sum(tenths) AS total, count(*) AS n
  FROM valid JOIN versions USING (file_id) GROUP BY station, version
),
running AS (
  SELECT station, version, min(low) OVER w AS low, max(high) OVER w AS high, sum(total) OVER w AS total, sum(n) OVER w AS n
  FROM slices WINDOW w AS (PARTITION BY station ORDER BY version)
),
lines_of AS (
  SELECT station, version, station || ';' || {_tenths_text('low')} || ';' || {_tenths_text(_half_even('total', 'n'))} || ';' || {_tenths_text('high')} AS report
  FROM running
),
starts AS (
  SELECT * FROM (SELECT *, lag(report) OVER (PARTITION BY station ORDER BY version) AS last_report FROM lines_of)
  WHERE last_report IS DISTINCT FROM report
)
SELECT station, version AS from_version, lead(version) OVER (PARTITION BY station ORDER BY version) - 1 AS to_version, report FROM starts
"""

SUSPECT_READINGS_SQL = _LINES + """,
fences AS (
  SELECT station, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
  FROM (SELECT station, quantile_cont(CAST(tenths AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(tenths AS DOUBLE), 0.75) AS q3 FROM valid GROUP BY station)
)
SELECT file_id, line_no, station, tenths / 10.0 AS value, low / 10.0 AS low_fence, high / 10.0 AS high_fence
FROM valid JOIN fences USING (station) WHERE tenths < low OR tenths > high
"""

# Percentile p of n ascending values lies at position 1 + (n - 1) p / 100, linear between neighbours.
STATION_PERCENTILES_SQL = _LINES + """,
sorted AS (SELECT station, count(*) AS n, list(tenths ORDER BY tenths) AS v FROM valid GROUP BY station)
SELECT station, n, """ + ", ".join(
    f"(v[1 + (n - 1) * {p} // 100] * (100 - (n - 1) * {p} % 100) + v[least(n, 2 + (n - 1) * {p} // 100)] * ((n - 1) * {p} % 100)) / 1000.0::DOUBLE AS {name}"
    for name, p in (("p10", 10), ("median", 50), ("p90", 90))) + " FROM sorted"

# Files with a valid line, numbered by arrival; each pair of neighbours in a station's files that leaves some out.
STATION_SILENCES_SQL = _LINES + """,
numbered AS (
  SELECT file_id, arrived_at, row_number() OVER (ORDER BY arrived_at, file_id) AS number
  FROM line_files WHERE file_id IN (SELECT file_id FROM valid)
),
sent AS (SELECT DISTINCT station, number FROM valid JOIN numbered USING (file_id)),
gaps AS (SELECT station, number, lead(number) OVER (PARTITION BY station ORDER BY number) AS next_number FROM sent)
SELECT station, a.file_id AS last_file_id, b.file_id AS next_file_id,
       coalesce(next_number, (SELECT max(number) + 1 FROM numbered)) - gaps.number - 1 AS n_files,
       (epoch_us(coalesce(b.arrived_at, (SELECT max(arrived_at) FROM numbered))) - epoch_us(a.arrived_at)) / 1000000.0::DOUBLE / 3600 AS hours
FROM gaps JOIN numbered a ON a.number = gaps.number LEFT JOIN numbered b ON b.number = next_number
WHERE n_files > 0
"""

# The test statistic of every cut from the means on both sides, to nine digits.
SENSOR_SHIFTS_SQL = _LINES + """,
series AS (
  SELECT station, file_id, arrived_at, sum(tenths)::DOUBLE / (10 * count(*)) AS x
  FROM valid JOIN line_files USING (file_id) GROUP BY station, file_id, arrived_at
),
scaled AS (
  SELECT *, (x - avg(x) OVER s) / stddev_samp(x) OVER s AS z, count(*) OVER s AS m
  FROM series WHERE station IN (SELECT station FROM series GROUP BY station HAVING min(x) < max(x)) WINDOW s AS (PARTITION BY station)
),
cuts AS (
  SELECT station, m, row_number() OVER upto AS k, lead(file_id) OVER (PARTITION BY station ORDER BY arrived_at, file_id) AS shift_file_id,
         avg(z) OVER upto AS a, avg(z) OVER beyond AS b, avg(x) OVER beyond - avg(x) OVER upto AS shift
  FROM scaled
  WINDOW upto AS (PARTITION BY station ORDER BY arrived_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         beyond AS (PARTITION BY station ORDER BY arrived_at, file_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
tests AS (SELECT *, k * a * a + (m - k) * b * b AS t, max(k * a * a + (m - k) * b * b) OVER (PARTITION BY station) AS largest FROM cuts WHERE k < m)
SELECT station, m AS n_files, shift_file_id, shift, largest AS statistic
FROM tests WHERE t >= largest * (1 - 5e-10) QUALIFY row_number() OVER (PARTITION BY station ORDER BY k) = 1
"""

# Each value above or below everything its station sent before.
RECORD_ALERTS_SQL = _LINES + """,
earlier AS (
  SELECT file_id, line_no, station, tenths, max(tenths) OVER before AS high, min(tenths) OVER before AS low
  FROM valid JOIN line_files USING (file_id)
  WINDOW before AS (PARTITION BY station ORDER BY arrived_at, file_id, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT file_id, line_no, station, CASE WHEN tenths > high THEN 'high' ELSE 'low' END AS kind, tenths / 10.0::DOUBLE AS value,
       CASE WHEN tenths > high THEN high ELSE low END / 10.0::DOUBLE AS previous
FROM earlier WHERE tenths > high OR tenths < low
"""
