"""CSV text lines: field splitting, binding by header, filter counters and line dedup."""

import csv
import io
from hypothesis import strategies as st
from aistrail.operators.dedupe import dedupe_lines, dedupe_report


def lines_frame(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


field = st.text(alphabet='ab ,"x\t', max_size=6)


def render(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


def test_dedupe_lines_case(spark):
    # header id, then p, p with a trailing space, a blank, id, q: 5 read, 3 written
    files = {"f": ["id", "p", "p ", "", "id", "q"], "g": ["id"]}
    lines = lines_frame(spark, files)
    kept = sorted((r.file_path, r.line_no, r.line) for r in dedupe_lines(lines).collect())
    assert kept == [("f", 1, "id"), ("f", 2, "p"), ("f", 5, "id"), ("f", 6, "q"), ("g", 1, "id")]
    rep = {r.file_path: (r.rows_read, r.rows_written, r.duplicates_removed) for r in dedupe_report(lines).collect()}
    assert rep["f"] == (5, 3, 2)
    assert rep["g"] == (0, 0, 0)
    assert rep[None] == (5, 3, 2)


def test_dedupe_is_idempotent(spark):
    files = {"f": ["h", "a", "\ta\r", "b", "a", "c "]}
    once = dedupe_lines(lines_frame(spark, files))
    twice = dedupe_lines(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
