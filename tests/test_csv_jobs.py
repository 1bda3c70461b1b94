"""The filter, dedup and merge jobs on files with equal names, damaged files and large files; all files are made up."""

import csv
import io
import os
import zipfile

import pytest
import zstandard
from pyspark.sql import functions as F
from aistrail.sinks import csv_parts

HEADER = "MMSI,LAT,LON,VesselName"


@pytest.fixture
def small_parts(monkeypatch):
    """Parts of three lines, as a large file would have many."""
    monkeypatch.setattr(csv_parts.write_headed_lines, "__defaults__", (3,))
    monkeypatch.setattr(csv_parts.write_headed_months, "__defaults__", (3,))


def lines_table(spark, files):
    rows = [(path, number, line) for path, lines in files.items() for number, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def written(spark, folder):
    """Rows and headers of every file folder, read back as CSV and as text."""
    table = spark.read.option("header", True).csv(folder)
    by_file = {}
    for row in table.orderBy("part").collect():
        by_file.setdefault(row["file"], []).append(row["MMSI"])
    return by_file


def test_long_paths_get_distinct_short_names(spark):
    paths = ["/a/" + "x" * 300 + "/1.csv", "/b/" + "x" * 300 + "/1.csv", "/a/1.csv"]
    names = [row[0] for row in spark.createDataFrame([(p,) for p in paths], "p string").select(csv_parts.output_name(F.col("p"))).collect()]
    assert len(set(names)) == 3 and names[2] == "/a/1.csv" and max(map(len, names)) <= 120


def zip_of(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
