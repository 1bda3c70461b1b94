"""Writers and incremental ingestion: reruns replace, restarts never repeat."""

import datetime as dt
import os

import zstandard
from pyspark.sql import functions as F
from aistrail.schema import RAW_REPORT_FIELDS
from aistrail.streaming import ingest


def months_frame(spark, rows):
    return spark.createDataFrame(rows, "year_month string, v long")


def typed_rows(spark):
    rows = [("/m/202401/a.csv", 2, 1, "202401"), ("/m/202401/a.csv", 3, 2, "202401"),
            ("/m/202402/b.csv", 2, 1, "202402")]
    return spark.createDataFrame(rows, "source_file string, line_no long, mmsi long, year_month string")


def test_write_by_month_empties_a_month_without_usable_rows(spark, tmp_path):
    from aistrail.plans.positions import write_by_month

    rows = raw_schema_rows(spark, "/data/merged/202401/a.csv", 3)
    rows.write.parquet(str(tmp_path / "good/position_reports.parquet"))
    rows.withColumn("mmsi", F.lit("none")).write.parquet(str(tmp_path / "bad/position_reports.parquet"))
    assert write_by_month(spark, str(tmp_path / "good"), str(tmp_path / "out")).count() == 3
    assert write_by_month(spark, str(tmp_path / "bad"), str(tmp_path / "out")).count() == 0


def raw_schema_rows(spark, file, lines):
    rows = [(file, i + 2, "366000001", f"2024-01-01T00:00:{i:02d}", "40.5", "-70.5", *[None] * 13)
            for i in range(lines)]
    schema = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in RAW_REPORT_FIELDS)
    return spark.createDataFrame(rows, schema)


def test_archive_ingest_takes_each_archive_once(spark, tmp_path):
    import io
    import zipfile

    def zipped(text):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("a.csv", text)
        return buf.getvalue()

    when = dt.datetime(2024, 1, 1)
    schema = "path string, modification_time timestamp, length long, content binary"
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [("/o/202401/a.zip", when, 1, zipped("h\n1\n2\n")), ("/o/202401/bad.zip", when, 3, b"PK\x03")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{landing}/1")

    def run():
        ingest.ingest_archives(ingest.archive_stream(spark, landing), out, ckpt).awaitTermination()
        return spark.read.parquet(f"{out}/lines"), spark.read.parquet(f"{out}/report")

    lines, report = run()
    assert lines.count() == 3
    assert report.where("status = 'failed'").count() == 1
    lines, report = run()
    assert lines.count() == 3 and report.count() == 2
    second = [("/o/202402/c.zip", when, 1, zipped("h\n9\n")), ("/o/misc/d.zip", when, 1, zipped("h\n"))]
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{landing}/2")
    lines, report = run()
    assert lines.count() == 5
    assert sorted(r.path for r in report.collect()) == ["/o/202401/a.zip", "/o/202401/bad.zip", "/o/202402/c.zip"]


def test_archive_files_can_be_streamed(spark, tmp_path):
    folder = tmp_path / "archives" / "202401"
    folder.mkdir(parents=True)
    (folder / "a.csv.zst").write_bytes(zstandard.ZstdCompressor().compress(b"h\n1\n2\n"))
    files = ingest.archive_stream(spark, str(tmp_path / "archives"), glob="*.zst", binary_files=True)
    ingest.ingest_archives(files, str(tmp_path / "out"), str(tmp_path / "log")).awaitTermination()
    lines = ingest.ingested_lines(spark, str(tmp_path / "out")).orderBy("line_no").collect()
    assert [row.line for row in lines] == ["h", "1", "2"]


def test_newer_version_of_an_archive_replaces_its_lines(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for day, text in [(1, b"h\n1\n2\n"), (2, b"h\n3\n")]:
        content = zstandard.ZstdCompressor().compress(text)
        row = ("/o/202401/a.csv.zst", dt.datetime(2024, 1, day), len(content), content)
        spark.createDataFrame([row], ingest.BLOB_SCHEMA).write.parquet(f"{landing}/{day}")
        ingest.ingest_archives(ingest.archive_stream(spark, landing), out, str(tmp_path / "log")).awaitTermination()
    lines = ingest.ingested_lines(spark, out).orderBy("line_no").collect()
    assert [row.line for row in lines] == ["h", "3"]


def test_archive_ingest_report_lists_outcomes(spark, tmp_path):
    from aistrail.plans.incremental import archive_ingest_report

    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # a truncated archive, made up for the test
    rows = [("/o/202401/t.zip", dt.datetime(2024, 1, 1), 3, b"PK\x03")]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary") \
        .write.parquet(f"{landing}/1")
    ingest.ingest_archives(ingest.archive_stream(spark, landing), out, ckpt).awaitTermination()
    report = archive_ingest_report(spark, out).collect()
    assert [(r.path, r.status) for r in report] == [("/o/202401/t.zip", "failed")]
    assert report[0].error


def test_incremental_job_equals_batch_box_filter(spark, data_root):
    from aistrail.plans import incremental, positions

    tables = os.path.join(data_root, "sf0.001")
    streamed = incremental.ingest_incremental(spark, tables)
    batch = positions.filter_bbox_reports(spark, tables)
    assert streamed.columns == batch.columns
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_incremental_archives_take_in_a_table_of_several_files(spark, tmp_path):
    from aistrail.plans import incremental

    content = zstandard.ZstdCompressor().compress(b"h\n1\n")
    rows = [(f"/o/202401/{n}.csv.zst", dt.datetime(2024, 1, 1), len(content), content) for n in range(4)]
    spark.createDataFrame(rows, ingest.BLOB_SCHEMA).repartition(2).write.parquet(str(tmp_path / "archive_blobs.parquet"))
    assert incremental.ingest_archives_incremental(spark, str(tmp_path)).count() == 8


def test_incremental_ingest_takes_in_a_table_of_several_files(spark, tmp_path):
    from aistrail.plans import incremental

    table = str(tmp_path / "position_reports.parquet")
    raw_schema_rows(spark, "/m/202401/a.csv", 6).repartition(2).write.parquet(table)
    assert incremental.ingest_incremental(spark, str(tmp_path)).count() == 6
