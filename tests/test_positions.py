"""Typing raw reports: times, numbers, vessel ids, box filter and dedup."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aistrail.functions.parse import parse_double, parse_mmsi, parse_report_time
from aistrail.operators import positions as pos
from aistrail.operators.dedupe import dedupe_rows, first_of_repeats
from aistrail.schema import RAW_REPORT_FIELDS

UTC = dt.timezone.utc


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


TIME_CASES = [
    ("2023-11-01T00:06:22", dt.datetime(2023, 11, 1, 0, 6, 22)),
    ("2023-1-2 3:4:5", dt.datetime(2023, 1, 2, 3, 4, 5)),
    ("2024-02-29T12:00:00", dt.datetime(2024, 2, 29, 12, 0, 0)),
    ("2023-02-29T00:00:00", None),
    ("2023-01-01T24:00:00", None),
    ("2023-01-01T00:00:60", None),
    ("2023-01-01T00:00:00Z", None),
    ("2023-01-01T00:00:00.5", None),
    ("2023-01-01", None),
    (" 2023-01-01T00:00:00", None),
    ("2023/01/01 00:00:00", None),
    ("0000-01-01T00:00:00", None),
    ("", None),
    (None, None),
]


def test_report_time_rules(spark):
    df = one_col(spark, [v for v, _ in TIME_CASES]).select("v", parse_report_time(F.col("v")).alias("ts"))
    got = {r.v: r.ts for r in df.collect()}
    for text, want in TIME_CASES:
        value = got[text]
        if want is None:
            assert value is None, text
        else:
            assert value.replace(tzinfo=None) == want, text


def test_report_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = one_col(spark, ["2023-11-01T00:00:00"]).select(
            F.unix_seconds(parse_report_time(F.col("v"))).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.s == int(dt.datetime(2023, 11, 1, tzinfo=UTC).timestamp())


NUMBER_CASES = [
    (" 1.5 ", 1.5), ("1e5", 1e5), ("-2.5E-3", -2.5e-3), (".5", 0.5), ("5.", 5.0), ("+3", 3.0),
    ("\t7\r", 7.0), ("inf", float("inf")), ("-Infinity", float("-inf")),
    ("nan", None), ("NaN", None), ("1d", None), ("2f", None), ("0x10", None), ("1_0", None),
    ("abc", None), ("", None), (None, None), ("91", 91.0),
]


def test_number_rules(spark):
    df = one_col(spark, [v for v, _ in NUMBER_CASES]).select("v", parse_double(F.col("v")).alias("d"))
    got = {r.v: r.d for r in df.collect()}
    for text, want in NUMBER_CASES:
        assert got[text] == want, text


MMSI_CASES = [
    ("366000001", 366000001), (" 0366 ", 366), ("-1", -1), ("+7", 7), ("3.67e8", None),
    ("36691O234", None), ("", None), (None, None), ("12.0", None),
]


def test_vessel_id_rules(spark):
    df = one_col(spark, [v for v, _ in MMSI_CASES]).select("v", parse_mmsi(F.col("v")).alias("m"))
    got = {r.v: r.m for r in df.collect()}
    for text, want in MMSI_CASES:
        assert got[text] == want, text


def raw_rows(spark, rows):
    cols = ["source_file", "line_no", *RAW_REPORT_FIELDS]
    full = [dict(zip(cols, r)) for r in rows]
    schema = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in RAW_REPORT_FIELDS)
    return spark.createDataFrame([tuple(d.get(c) for c in cols) for d in full], schema)


def report(file, line, mmsi, ts, lat, lon, name="X", vtype="70"):
    """A made-up raw position report row for the tests."""
    return (file, line, mmsi, ts, lat, lon, "1", "2", "3", name, None, None, vtype,
            None, "70", "", None, None, "A")


def test_normalize_drops_unusable_rows_and_keeps_text(spark):
    raw = raw_rows(spark, [
        report("f", 2, "366000001", "2023-11-01T00:00:00", "40.5", "-70.25"),
        report("f", 3, "abc", "2023-11-01T00:00:00", "40.5", "-70.25"),
        report("f", 4, "366000001", "2023-11-01", "40.5", "-70.25"),
        report("f", 5, "366000001", "2023-11-01T00:00:01", "nan", " -70.25 "),
    ])
    out = {r.line_no: r for r in pos.normalize_positions(raw).collect()}
    assert sorted(out) == [2, 5]
    assert out[5].lat is None and out[5].lon == -70.25
    assert out[2].length == "70" and out[2].width == "" and out[2].draft is None


def test_dedupe_within_file_and_across_files(spark):
    a = report("f1", 2, "1", "2023-11-01T00:00:00", "1", "1")
    raw = raw_rows(spark, [
        a, a[:1] + (3,) + a[2:], a[:1] + (4,) + a[2:9] + ("X ",) + a[10:],
        ("f0",) + a[1:], a[:1] + (5,) + a[2:15] + (None,) + a[16:],  # null width differs from ""
    ])
    firsts = dedupe_rows(raw, ["source_file"], RAW_REPORT_FIELDS).select("source_file", "line_no")
    assert sorted(map(tuple, firsts.collect())) == [("f0", 2), ("f1", 2), ("f1", 4), ("f1", 5)]
    glob = first_of_repeats(raw, RAW_REPORT_FIELDS, ["source_file", "line_no"])
    assert sorted(map(tuple, glob.collect())) == [("f0", 2, 3), ("f1", 4, 1), ("f1", 5, 1)]


def test_odd_tables_type_without_error(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "position_reports.parquet"))
    typed = pos.normalize_positions(raw)
    assert typed.count() <= raw.count()
    assert pos.invalid_mmsi_rows(raw).count() + pos.bad_timestamp_rows(raw).count() > 0
