"""The trace of months on small tables made up for the test."""

from aistrail.plans.tracing import trace_months


def test_months_show_where_their_data_got_lost(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    links = "".join(f'<a href="{name}">x</a>' for name in (
        "AIS_2024_01_01.zip", "AIS_2024_01_01.zip", "AIS_2024_01_02.zip", "AIS_2024_02_01.zip", "readme.zip"))
    table("index_pages", [("http://host/2024/index.html", 2024, links)], "url string, year int, html string")
    files = [("2024_AIS_2024_01_01.zip", 5), ("2024_AIS_2024_02_01.zip", 0), ("2023_AIS_2023_12_01.zip", 7), ("notes.zip", 9)]
    table("archive_files", [(f"/d/{name}", name, size) for name, size in files] * 2, "path string, name string, size long")
    blobs = [("/o/202401/a.zip", b"damaged"), ("/o/202401/b.gdb.zip", b"any"), ("/o/202401/c.txt", b""), ("/o/old/d.zip", b"")]
    table("archive_blobs", blobs, "path string, content binary")
    table("csv_lines", [("/e/202401/a.csv", 1), ("/e/202401/a.csv", 2), ("/e/202403/b.csv", 1)], "file_path string, line_no long")
    table("position_reports", [("/m/202403/x.csv",), ("/m/x/202403.csv",), (None,)], "source_file string")

    found = {row["year_month"]: tuple(row)[1:] for row in trace_months(spark, str(tmp_path)).collect()}
    assert found == {  # published, missing, held, organized, damaged, extracted, merged
        "202312": (0, 0, 1, 0, 0, 0, 0, "published"),
        "202401": (2, 1, 1, 2, 1, 1, 0, "merged"),
        "202402": (1, 1, 0, 0, 0, 0, 0, "held"),
        "202403": (0, 0, 0, 0, 0, 1, 1, "published"),
    }
