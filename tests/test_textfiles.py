"""Numbered lines from text files on disk, split or compressed."""

import os

import zstandard
from aistrail.sources.textfiles import read_lines


def python_lines(data: bytes):
    text = data.decode("utf-8")
    out, cur, i = [], "", 0
    while i < len(text):
        ch = text[i]
        if ch == "\r":
            out.append(cur)
            cur = ""
            if i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        elif ch == "\n":
            out.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    if cur:
        out.append(cur)
    return out


def test_line_numbers_survive_splits_and_compression(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    body = "MMSI,LAT,LON\n" + "".join(f"{i},{i % 90}.5,-{i % 180}.25\n" for i in range(400))
    body += "\n  \r\nlast,1,2\r"
    plain = body.encode()
    (folder / "a.csv").write_bytes(plain)
    (folder / "b.csv.zst").write_bytes(zstandard.ZstdCompressor().compress(plain))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = python_lines(plain)
    for name in ("a.csv", "b.csv.zst"):
        rows = sorted((r.line_no, r.line) for r in got if os.path.basename(r.file_path) == name)
        assert rows == list(enumerate(want, start=1)), name
