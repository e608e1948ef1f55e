import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import LARGE_TABLE_CONF, rows, settings, values
from voltmart.operators.lookup import LookupTable, lookup
from voltmart.operators.sizing import BROADCAST_LIMIT_SETTING
from voltmart.operators.skew_join import skew_join

# Lower the AQE thresholds so that partitions of a few thousand rows count as skewed.
SKEW_JOIN_CONF = LARGE_TABLE_CONF | {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a third are null and the rest are unique."""
    return spark.range(6000, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 3000, 2).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_lookup_matches_regular_join(spark, skewed, table, how):
    with settings(spark, LARGE_TABLE_CONF):
        assert rows(lookup(skewed, table, ["key"], how)) == rows(
            skewed.join(table, "key", how)
        )


def get_max_partition_share(joined_df):
    partition_counts = values(
        joined_df.groupBy(spark_partition_id()).agg(count("payload").alias("rows")),
        "rows",
    )
    return max(partition_counts) / sum(partition_counts)


def with_payload(df):
    return df.withColumn(
        "payload", nullif(xxhash64(monotonically_increasing_id()), lit(0))
    )


def test_hot_and_null_keys_are_split_across_partitions(spark, skewed, table):
    with settings(spark, SKEW_JOIN_CONF):
        assert (
            get_max_partition_share(
                lookup(with_payload(skewed), table, ["key"], "left")
            )
            < 0.15
        )
        assert (
            get_max_partition_share(
                skew_join(with_payload(skewed), skewed.groupBy("key").count(), ["key"])
            )
            < 0.15
        )


def test_partition_with_many_colliding_hot_keys_is_split(spark):
    keys_df = spark.range(24_000, numPartitions=8).toDF("key")
    rows_per_key = when(pmod(F.hash("key", F.hash("key")), 12) == 0, 50).otherwise(1)
    skewed_df = with_payload(
        keys_df.withColumn("copy", explode(sequence(lit(1), rows_per_key)))
    )
    with settings(spark, SKEW_JOIN_CONF):
        assert get_max_partition_share(lookup(skewed_df, keys_df, ["key"])) < 0.15


def test_broadcast_limit_accounts_for_string_size(spark):
    narrow_df, wide_df = (
        spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
        for width in (1, 1000)
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert LookupTable.of(narrow_df, ["id"]).fits_broadcast
        assert not LookupTable.of(wide_df, ["id"]).fits_broadcast
