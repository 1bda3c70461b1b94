from aistrail.operators import components


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)]
    found = components.components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {row.node: row.root for row in found} == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 120)}
