from tests.support import rows, settings
from voltmart.sources.lines import LineIndex, restore_files, scan_text, with_line_tags
from voltmart.sources.scratch import temporary_copy
from voltmart.sources.tables import LINES_SCHEMA, create_literal_table


def read_lines(spark, folder):
    with temporary_copy(with_line_tags(scan_text(spark, folder))) as tagged_df:
        return rows(
            LineIndex.of(tagged_df).number(tagged_df),
            "file_name",
            "line_no",
            "line_text",
        )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "large.csv": [f"line {n}" * (n % 3) for n in range(400)],
        "a+b 100%.csv": ["header\r", "", "x\ry"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert scan_text(spark, tmp_path).rdd.getNumPartitions() > 8
        actual = read_lines(spark, tmp_path)
    assert actual == sorted(
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    )


def test_large_file_round_trips_through_multiple_part_files(spark, tmp_path):
    archived_lines = [
        ("", 1, "header"),
        *(("big=é.csv", n, f"text {n % 7}") for n in range(1, 500)),
        ("s/m %41.csv", 1, "h"),
    ]
    restore_files(
        create_literal_table(spark, reversed(archived_lines), LINES_SCHEMA),
        str(tmp_path / "landing"),
        lines_per_piece=90,
    )
    assert len(list(tmp_path.glob("landing/*big*/*/part-*"))) > 4
    assert read_lines(spark, tmp_path / "landing") == archived_lines
