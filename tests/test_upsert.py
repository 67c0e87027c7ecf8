"""A merge into the latest-rating table can be repeated after a failure."""

from logloom.operators.upsert import merge_latest, read_latest


def test_merging_a_version_again_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "latest")
    schema = "user_id int, item_id int, rating int, line_id long"
    merge_latest(spark, path, spark.createDataFrame([(1, 1, 3, 10), (2, 1, 4, 11)], schema), 1)
    batch = spark.createDataFrame([(1, 1, 5, 12), (3, 1, 2, 13)], schema)
    for _ in range(2):
        merge_latest(spark, path, batch, 2)
        assert sorted(map(tuple, read_latest(spark, path).collect())) == [
            (1, 1, 5, 12), (2, 1, 4, 11), (3, 1, 2, 13)]
