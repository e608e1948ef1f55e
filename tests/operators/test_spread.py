import pytest

from tests.support import values
from voltmart.operators.numbering import RowIds
from voltmart.operators.spread import repartition_small_scan


@pytest.mark.parametrize(("size", "is_shared"), [(10, False), (30_000, True)])
def test_single_file_scan_is_repartitioned_unless_tiny(
    spark, tmp_path, size, is_shared
):
    path = str(tmp_path / "a folder")
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(size, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS text"
    ).write.parquet(path)
    scan_df = repartition_small_scan(spark.read.parquet(path))
    assert scan_df.rdd.getNumPartitions() == (
        parallelism if is_shared and parallelism > 2 else 1
    )
    assert RowIds("n").write(
        scan_df, lambda numbered_df: values(numbered_df, "n")
    ) == list(range(1, size + 1))
