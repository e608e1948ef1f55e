"""End-to-end tests for the refresh workflow, including resuming after an interruption."""

import logging

from tests.support import (
    RAW_HEADER,
    make_raw_line,
    rows,
    stopped_at_update,
    write_lines,
)
from voltmart.plans.refresh import Refresh
from voltmart.schema import QUARANTINE
from voltmart.sources.store import TableStore


def get_executed_stages(caplog) -> list[str]:
    return [
        message.removeprefix("Refresh: ")
        for message in caplog.messages
        if message.startswith("Refresh: ")
    ]


def test_interrupted_refresh_resumes_at_first_incomplete_stage(spark, tmp_path, caplog):
    lines = [
        make_raw_line(),
        make_raw_line(state=" ", electric_range="101"),
        make_raw_line(state=""),
        make_raw_line(model="N/A"),
    ]
    extract_path = write_lines(
        tmp_path / "extract.csv",
        RAW_HEADER,
        *lines,
        make_raw_line(electric_range="215 mi")
    )
    refresh = Refresh(spark, extract_path, str(tmp_path / "out"))
    with stopped_at_update(3):
        refresh.run()
    assert not (tmp_path / "out" / "results").exists()

    with caplog.at_level(logging.INFO, "voltmart"):
        caplog.clear()
        row_counts = refresh.run()

    assert get_executed_stages(caplog) == ["build", "export", "chart"]
    layers = (
        "raw",
        "preprocessed",
        "staging",
        "quarantine",
        "clean",
        "fact",
        "chart_era_types",
    )
    assert [row_counts[layer] for layer in layers] == [5, 5, 4, 1, 2, 2, 2]
    assert (
        tmp_path / "out" / "results" / "registrations_by_make.csv"
    ).read_text() == "ARC,2,150,200\n"
    quarantine_df = TableStore(spark, refresh.warehouse_dir).read(QUARANTINE)
    assert rows(quarantine_df, "reason", "column_name") == [
        ("bad_number", "electric_range")
    ]


def test_refresh_restarts_from_first_stage_when_extract_changes(
    spark, tmp_path, caplog
):
    extract_path = write_lines(tmp_path / "extract.csv", RAW_HEADER, make_raw_line())
    refresh = Refresh(spark, extract_path, str(tmp_path / "out"))
    with stopped_at_update(2):
        refresh.run()
    write_lines(tmp_path / "extract.csv", RAW_HEADER, make_raw_line(), make_raw_line())
    with caplog.at_level(logging.INFO, "voltmart"), stopped_at_update(1):
        caplog.clear()
        refresh.run()
    assert get_executed_stages(caplog) == ["preprocess"]
