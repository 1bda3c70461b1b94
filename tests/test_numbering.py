"""Gapless numbers over several tasks."""

from aistrail.operators.numbering import number_rows, unused_name


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    rows = [(n % 3 == 0, (n * 7919) % 1000, "x") for n in range(1000)]
    table = spark.createDataFrame(rows, "hot boolean, value long, Part string").repartition(7)
    numbered = number_rows(table, ["value"], "number", ["hot"], total="size", first=2)
    assert numbered.columns == ["hot", "value", "Part", "number", "size"]
    for hot in (True, False):
        own = sorted((row for row in numbered.collect() if row["hot"] == hot), key=lambda row: row["number"])
        assert [row["number"] for row in own] == list(range(2, len(own) + 2))
        assert [row["value"] for row in own] == sorted(value for key, value, _ in rows if key == hot)
        assert {row["size"] for row in own} == {len(own)}
    assert number_rows(table.limit(0), ["value"], "number").isEmpty()


def test_unused_names_ignore_case(spark):
    assert unused_name(spark.createDataFrame([], "Block int, BLOCK_ int"), "block") == "block__"
