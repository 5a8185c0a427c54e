"""Every batch job against DuckDB SQL that states its result, on the sf0.01 tables and on the odd tables.

The odd tables are a small copy with nulls, repeated rows and repeated keys.
Jobs that write (reports, ingestion, stored summaries) run in a scratch
folder and are compared on what they wrote, read back.
"""

from __future__ import annotations

import pytest

from conftest import duck, normalized
from stationstats.plans import history, ingest, lines, percentiles, readings, reports, rollups, sensors, summaries, upserts
from stationstats.plans import reference_sql as sql
from stationstats.sources import tables

WRITERS = {"per_file_summary", "merge_file_summaries", "file_to_report", "file_to_report_with_count",
           "file_to_report_compat", "file_to_report_strict", "file_to_report_lenient", "per_file_report",
           "readings_report", "summary_report", "ingest_tenths", "ingest_strict", "ingest_lenient",
           "per_batch_summary_readings", "incremental_file_ingest", "text_file_reports", "report_history",
           "station_percentiles"}


def text_file_reports(spark, base_dir, out_dir):
    return reports.text_file_reports(spark, tables.reading_lines(spark, base_dir), out_dir)


CASES = [
    ("station_stats", lines.station_stats, sql.STATION_STATS_SQL),
    ("key_summary_lines", lines.key_summary_lines, sql.KEY_SUMMARY_LINES_SQL),
    ("stats_zero_seeded", lines.stats_zero_seeded, sql.STATS_ZERO_SEEDED_SQL),
    ("station_stats_strict", lines.station_stats_strict, sql.STATION_STATS_STRICT_SQL),
    ("station_stats_lenient", lines.station_stats_lenient, sql.STATION_STATS_LENIENT_SQL),
    ("summary_binary_key", lines.summary_binary_key, sql.SUMMARY_BINARY_KEY_SQL),
    ("first_seen_order", lines.first_seen_order, sql.FIRST_SEEN_ORDER_SQL),
    ("per_file_summary", lines.per_file_summary, sql.PER_FILE_SUMMARY_SQL),
    ("merge_file_summaries", lines.merge_file_summaries, sql.MERGE_FILE_SUMMARIES_SQL),
    ("split_fields", lines.split_fields, sql.SPLIT_FIELDS_SQL),
    ("filter_undelimited", lines.filter_undelimited, sql.FILTER_UNDELIMITED_SQL),
    ("validate_lines", lines.validate_lines, sql.VALIDATE_LINES_SQL),
    ("file_ingest_audit", lines.file_ingest_audit, sql.FILE_INGEST_AUDIT_SQL),
    ("file_to_report", reports.file_to_report, sql.FILE_TO_REPORT_SQL),
    ("file_to_report_with_count", reports.file_to_report_with_count, sql.FILE_TO_REPORT_WITH_COUNT_SQL),
    ("file_to_report_compat", reports.file_to_report_compat, sql.FILE_TO_REPORT_COMPAT_SQL),
    ("file_to_report_strict", reports.file_to_report_strict, sql.FILE_TO_REPORT_STRICT_SQL),
    ("file_to_report_lenient", reports.file_to_report_lenient, sql.FILE_TO_REPORT_LENIENT_SQL),
    ("per_file_report", reports.per_file_report, sql.PER_FILE_REPORT_SQL),
    ("readings_report", reports.readings_report, sql.READINGS_REPORT_SQL),
    ("summary_report", reports.summary_report, sql.SUMMARY_REPORT_SQL),
    ("ingest_tenths", ingest.ingest_tenths, sql.INGEST_TENTHS_SQL),
    ("ingest_strict", ingest.ingest_strict, sql.INGEST_STRICT_SQL),
    ("ingest_lenient", ingest.ingest_lenient, sql.INGEST_LENIENT_SQL),
    ("key_summary_readings", readings.key_summary_readings, sql.KEY_SUMMARY_READINGS_SQL),
    ("station_stats_readings", readings.station_stats_readings, sql.STATION_STATS_READINGS_SQL),
    ("per_batch_summary_readings", readings.per_batch_summary_readings, sql.PER_BATCH_SUMMARY_READINGS_SQL),
    ("merge_summaries", summaries.merge_summaries, sql.MERGE_SUMMARIES_SQL),
    ("merged_station_stats", summaries.merged_station_stats, sql.MERGED_STATION_STATS_SQL),
    ("mean_half_even", summaries.mean_half_even, sql.MEAN_HALF_EVEN_SQL),
    ("combined_station_stats", summaries.combined_station_stats, sql.COMBINED_STATION_STATS_SQL),
    ("gateway_month_rollup", rollups.gateway_month_rollup, sql.GATEWAY_MONTHS_SQL),
    ("report_history", history.report_history, sql.REPORT_HISTORY_SQL),
    ("suspect_readings", history.suspect_readings, sql.SUSPECT_READINGS_SQL),
    ("station_percentiles", percentiles.station_percentiles, sql.STATION_PERCENTILES_SQL),
    ("station_silences", sensors.station_silences, sql.STATION_SILENCES_SQL),
    ("text_file_reports", text_file_reports, sql.TEXT_FILE_REPORTS_SQL),
    ("incremental_file_ingest", upserts.incremental_file_ingest, sql.KEY_SUMMARY_LINES_SQL),
]


def run(spark, name, job, base_dir, scratch):
    if name in WRITERS:
        return job(spark, base_dir, f"{scratch}/{name}")
    return job(spark, base_dir)


def check(spark, name, job, query, base_dir, scratch):
    got = run(spark, name, job, base_dir, scratch)
    result = duck(base_dir).execute(query)
    want_columns = [d[0] for d in result.description]
    want = result.fetchall()
    assert got.columns == want_columns
    assert normalized(got.collect()) == normalized(want)


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf_dir, scratch, name, job, query):
    check(spark, name, job, query, sf_dir, scratch)


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_on_odd_tables(spark, data_root, scratch, name, job, query):
    check(spark, name, job, query, f"{data_root}/odd", scratch)
