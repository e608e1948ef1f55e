"""Tests for the physical plan properties that determine whether a job scales to very large datasets."""

import re

import pytest

from voltmart.catalog import QUERIES
from voltmart.ingest.preprocess import preprocess
from voltmart.ingest.staging import validate_lines
from voltmart.operators.numbering import RowIds
from voltmart.sources.tables import (
    LOAD_FILE_LINES,
    RAW_REGISTRATIONS,
    read_staged,
    read_table,
)
from voltmart.warehouse.cleaning import clean_rows
from voltmart.warehouse.star import Star

# The JVM doesn't JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_fact_pipeline_has_no_shuffles_or_python_udfs(spark, data_dir, plan):
    staging_df = read_staged(spark, data_dir)
    plan_texts = [
        plan(preprocess(read_table(spark, data_dir, RAW_REGISTRATIONS))),
        plan(validate_lines(read_table(spark, data_dir, LOAD_FILE_LINES)).staged),
        RowIds("clean_id").write(clean_rows(staging_df), plan),
        plan(Star.from_staging(staging_df).fact),
    ]
    assert [count_shuffles(plan_text) for plan_text in plan_texts] == [0, 0, 0, 0]
    assert not any("Python" in plan_text for plan_text in plan_texts)


def test_analysis_uses_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, data_dir, plan
):
    plan_text = plan(QUERIES["price_range_by_make"](spark, data_dir))
    (read_schema,), (pushed_filters,) = (
        re.findall(rf"{field}: (.*)", plan_text)
        for field in ("ReadSchema", "PushedFilters")
    )
    assert not any(
        column in read_schema
        for column in ("vin", "dol_vehicle_id", "cafv_eligibility", "electric_utility")
    )
    assert (
        "GreaterThanOrEqual(model_year,2000)" in pushed_filters
        and "GreaterThan(base_msrp,0)" in pushed_filters
    )


def test_lines_are_split_and_validated_once_and_codegen_stays_under_jit_limit(
    spark, data_dir, plan
):
    validation_result = validate_lines(read_table(spark, data_dir, LOAD_FILE_LINES))
    for df in (validation_result.staged, validation_result.quarantine):
        assert (plan(df).count("split("), plan(df).count("broken_quoting")) == (1, 1)
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    "name",
    ["all_providers_coverage", "registration_density_grid", "census_tract_adoption"],
)
def test_repeated_strings_are_aggregated_before_regex_parsing(
    spark, data_dir, plan, name
):
    pre_shuffle_plan, post_shuffle_plan = (
        plan(QUERIES[name](spark, data_dir)).lower().split(") exchange", 1)
    )
    assert not re.search("regexp|rlike", pre_shuffle_plan) and re.search(
        "regexp|rlike", post_shuffle_plan
    )
