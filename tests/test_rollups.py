"""Merging of look-alike station names."""

from __future__ import annotations

from conftest import normalized
from stationstats.plans import rollups


def test_spellings_of_one_station_are_merged(spark, scratch):
    # Made-up names: case, white space, composed and decomposed accents, sharp s; the last is another station.
    names = ["Stra\u00dfe", "STRASSE ", "Stra\u00dfe", "Caf\u00e9", "cafe\u0301", "\u3000CAF\u00c9", "Cafe"]
    rows = [(1, k + 1, f"{name};{k}.5") for k, name in enumerate(names)] + [(1, 20, "Cafe;x"), (1, 21, "CAFE")]
    spark.createDataFrame(rows, "file_id long, line_no long, line string").write.parquet(f"{scratch}/reading_lines.parquet")
    found = rollups.unify_station_names(spark, scratch, f"{scratch}/out").collect()
    assert normalized(found) == normalized([("Stra\u00dfe", 2, 0.5, 1.5, 2.5, 3), ("Caf\u00e9", 3, 3.5, 4.5, 5.5, 3), ("Cafe", 1, 6.5, 6.5, 6.5, 1)])
    mapping = dict(spark.read.parquet(f"{scratch}/out/names").select("spelling", "station").collect())
    assert mapping["cafe\u0301"] == mapping["\u3000CAF\u00c9"] == "Caf\u00e9" and len(mapping) == 6


def test_no_lines(spark, scratch):
    spark.createDataFrame([], "file_id long, line_no long, line string").write.parquet(f"{scratch}/reading_lines.parquet")
    assert rollups.unify_station_names(spark, scratch, f"{scratch}/out").count() == 0
