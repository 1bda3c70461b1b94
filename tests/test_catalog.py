"""Archive names, month selection, download plans and index page links."""

import os
from html.parser import HTMLParser


from aistrail.operators import catalog as cat

NAMES = {
    "2025_ais_2025-01-02.csv.zst": ("zst", "2025", "01"),
    "2024_AIS_2024_01_05.zip": ("daily", "2024", "01"),
    "2013_Zone10_2013_02.gdb.zip": ("gdb", "2013", "02"),
    "2014_Zone5_2013_12.zip": ("zone", "2013", "12"),
    "2024_AIS_2024_13_05.zip": ("daily", "2024", "13"),
    "２０２４_AIS_2024_01_05.zip": ("daily", "2024", "01"),
    "2024_AIS_2024_1_5.zip": None,
    "2024_AIS_2024_01_05.ZIP": None,
    "2024_AIS_2024_01_05.zip ": None,
    "AIS_2024_01_05.zip": None,
    "2024_AIS_2024_01_05.zip.part": None,
    "readme.txt": None,
}


def test_classify_names(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = {r.name: r for r in cat.classify_archives(df).collect()}
    for name, want in NAMES.items():
        r = got[name]
        if want is None:
            assert (r.scheme, r.year, r.month, r.year_month) == (None, None, None, None), name
        else:
            assert (r.scheme, r.year, r.month) == want, name
            assert r.year_month == want[1] + want[2]


def test_month_grid_and_range(spark):
    assert cat.month_grid(2021, 2022, 3, 4) == ["202103", "202104", "202203", "202204"]
    assert cat.month_grid(2022, 2023, 11, 2) == []
    months = [f"{y}{m:02d}" for y in range(2020, 2024) for m in range(1, 13)] + ["misc", "2021"]
    df = spark.createDataFrame([(m,) for m in months], "year_month string")
    assert cat.select_month_range(df, "202103", "202204").count() == 14
    assert cat.select_month_range(df, "202310", None).count() == 3


def test_pending_downloads_skip_held(spark):
    links = spark.createDataFrame(
        [("https://h/ais/2020/index.html", 2020, 0, "a.zip"), ("https://h/ais/2020/index.html", 2020, 1, "sub/b.zip"),
         ("https://h/ais/2020/index.html", 2020, 2, "a.zip"), ("https://h/ais/2021/index.html", 2021, 0, "c.zip")],
        "url string, year int, position int, link string")
    files = spark.createDataFrame([("/d/2020_a.zip", "2020_a.zip", 10), ("/d/2020_b.zip", "2020_b.zip", 0)],
                                  "path string, name string, size long")
    got = sorted(map(tuple, cat.pending_downloads(links, files, 2020, 2020).collect()))
    assert got == [(2020, "2020_b.zip", "sub/b.zip", "https://h/ais/2020/sub/b.zip")]


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.links = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = dict(attrs).get("href")
            if href is not None and href.endswith((".zip", ".csv.zst")):
                self.links.append(href)
