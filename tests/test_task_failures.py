"""Task failures and retries, such as after an executor loss, must not affect results."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.support import make_csv_line, rows, settings, staged, values, write_lines
from voltmart.operators.lookup import lookup
from voltmart.operators.numbering import RowIds
from voltmart.plans.ingest import RAW_QUARANTINE, collect_raw_files, load_staging
from voltmart.plans.rebuild import write_clean, write_dimensions_and_fact
from voltmart.schema import CLEAN, FACT, QUARANTINE, VEHICLE_ID


def test_ids_and_counts_are_correct_after_task_retries(spark, store):
    @udf("boolean", useArrow=False)
    def fail_on_first_attempt(vehicle_id):
        if vehicle_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")
        return True

    vehicle_ids = list(range(4000))
    staging_df = (
        staged(spark, *({VEHICLE_ID: n} for n in vehicle_ids))
        .checkpoint()
        .where(fail_on_first_attempt(VEHICLE_ID))
    )
    with store.update() as draft:
        write_dimensions_and_fact(draft, write_clean(draft, staging_df))

    for table, key in ((CLEAN, "clean_id"), (FACT, "ev_fact_key")):
        assert store.current().row_count(table) == len(vehicle_ids)
        assert values(store.read(table), key) == [n + 1 for n in vehicle_ids]
        assert values(store.read(table), VEHICLE_ID) == vehicle_ids


@contextmanager
def shrinking_after_lookup(spark, module):
    """Simulate a cluster scale-down: file scans use one partition instead of four after the module's first lookup."""

    def lookup_then_reduce_partitions(*args):
        joined_df = lookup(*args)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        return joined_df

    with settings(spark, {"spark.sql.files.minPartitionNum": "4"}), patch(
        f"{module}.lookup", lookup_then_reduce_partitions
    ):
        yield


def test_row_ids_are_correct_when_cluster_scales_down_between_count_and_write(
    spark, tmp_path, caplog
):
    spark.range(40, numPartitions=4).write.parquet(str(tmp_path / "numbers"))
    with shrinking_after_lookup(spark, "voltmart.operators.numbering"):
        ids = RowIds("n").write(
            spark.read.parquet(str(tmp_path / "numbers")),
            lambda numbered_df: values(numbered_df, "n"),
        )
    assert "numbering a stored copy instead" in caplog.text
    assert ids == list(range(1, 41))


@pytest.mark.parametrize(
    ("job", "table"), [(load_staging, QUARANTINE), (collect_raw_files, RAW_QUARANTINE)]
)
def test_line_numbers_are_correct_when_cluster_scales_down_during_load(
    spark, store, tmp_path, job, table
):
    for name in "abcd":
        write_lines(
            tmp_path / "landing" / f"{name}.csv",
            make_csv_line(),
            *[make_csv_line()] * 9,
            '"damaged by the test',
        )
    with shrinking_after_lookup(spark, "voltmart.sources.lines"):
        counts = job(str(tmp_path / "landing"), store)
    assert sum(counts.values()) == 40
    assert rows(store.read(table), "file_name", "line_no") == [
        (f"{name}.csv", 11) for name in "abcd"
    ]
