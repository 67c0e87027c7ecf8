"""Positions in groups of very different size, over many ranges."""

from logloom.operators.numbering import number_in_groups


def test_positions_follow_the_order_in_each_group(spark):
    rows = [("large", f"name{i * 7919 % 5000:04}", i) for i in range(5000)]
    rows += [("small", "b", 1), ("small", None, 2), (None, "x", 3), ("single", "x", 4)]
    df = spark.createDataFrame(rows, "host string, name string, kept int").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_in_groups(df, "host", ["name"])
        found = {(row.host, row.name): (row.position, row.kept) for row in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered.columns == ["host", "name", "kept", "position"]
    expected = {("small", None): (0, 2), ("small", "b"): (1, 1), (None, "x"): (0, 3), ("single", "x"): (0, 4)}
    for place, (host, name, kept) in enumerate(sorted(rows[:5000])):
        expected[host, name] = (place, kept)
    assert found == expected


def test_no_rows(spark):
    assert number_in_groups(spark.createDataFrame([], "a int, b int"), "a", ["b"]).count() == 0
