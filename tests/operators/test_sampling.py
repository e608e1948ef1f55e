from collections import Counter

import pytest

from tests.support import rows, values
from voltmart.operators.sampling import systematic_sample


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(3000).selectExpr("id % 2 AS stratum", "id")
    sampled_rows = rows(systematic_sample(df, ["stratum"], 20))
    assert len(set(sampled_rows)) == 40
    assert rows(systematic_sample(df.repartition(5), ["stratum"], 20)) == sampled_rows
    assert rows(systematic_sample(df, ["stratum"], 20, seed=1)) != sampled_rows


def test_duplicates_count_as_separate_rows(spark):
    df = spark.range(900).selectExpr("0 AS stratum", "if(id < 300, NULL, id) AS value")
    sampled_values = values(systematic_sample(df, ["stratum"], 30), "value")
    assert (len(sampled_values), sampled_values.count(None)) == (30, 10)


def test_rows_have_equal_inclusion_probability(spark):
    num_strata, stratum_size, sample_size = 3000, 7, 2
    df = spark.range(num_strata * stratum_size).selectExpr(
        f"id div {stratum_size} AS stratum", f"id % {stratum_size} AS place"
    )
    sample_df = systematic_sample(
        df.selectExpr("*", "place = 0 AS rare"),
        ["stratum"],
        sample_size,
        balance=["rare"],
    )
    counts = Counter(values(sample_df, "place"))
    assert [counts[i] for i in range(stratum_size)] == pytest.approx(
        [num_strata * sample_size / stratum_size] * stratum_size, rel=0.1
    )
