from tests.support import LARGE_TABLE_CONF, rows, settings, values
from voltmart.operators.numbering import RowIds


def test_duplicate_rows_get_contiguous_ids_across_uneven_and_empty_partitions(spark):
    duplicates_df = (
        spark.range(1000, numPartitions=7)
        .where("id < 130 OR id > 600")
        .selectExpr("'same' AS value")
    )
    assert RowIds("n", first=11).write(
        duplicates_df, lambda numbered_df: values(numbered_df, "n")
    ) == list(range(11, 540))
    with RowIds("n").stored(duplicates_df) as numbered_df:
        assert values(numbered_df, "n") == list(range(1, 530))


def test_ids_are_contiguous_when_partitioning_changes_between_passes(
    spark, tmp_path, caplog
):
    spark.range(400, numPartitions=8).write.parquet(str(tmp_path / "input"))

    def write_with_fewer_partitions(numbered_df):
        with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
            return rows(numbered_df)

    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        actual = RowIds("n").write(
            spark.read.parquet(str(tmp_path / "input")), write_with_fewer_partitions
        )
    assert "numbering a stored copy instead" in caplog.text
    assert [n for n, _ in actual] == list(range(1, 401))
    assert sorted(value for _, value in actual) == list(range(400))


def test_ordered_ids_do_not_depend_on_partitioning(spark):
    descending_df = spark.range(100).selectExpr("-id AS value")
    expected = [(n + 1, n - 99) for n in range(100)]
    assert rows(RowIds("n").in_order(descending_df, ["value"])) == expected
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            rows(RowIds("n").in_order(descending_df.repartition(5), ["value"]))
            == expected
        )
