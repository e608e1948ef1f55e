import pytest

from tests.support import rows
from voltmart.sources.csv_files import (
    read_extract,
    read_result,
    read_result_lines,
    restore_extract,
    write_result,
)
from voltmart.sources.tables import create_literal_table

# Synthetic field values covering CSV edge cases.
EDGE_CASE_FIELDS = [
    "#a",
    " a ",
    'a"b',
    '"a',
    "a\\",
    'a\\"b',
    "a,b",
    " ",
    "\t",
    "é😀",
    "N/A",
]


@pytest.mark.parametrize("line_breaks", [[], ["a\nb", "a\r\nb", "a\r"]])
def test_extract_round_trip(spark, tmp_path, line_breaks):
    df = create_literal_table(
        spark,
        [(field, None, field) for field in EDGE_CASE_FIELDS + line_breaks],
        "a string, b string, c string",
    )
    multiline = restore_extract(df, tmp_path / "extract")
    assert multiline == bool(line_breaks)
    assert rows(read_extract(spark, tmp_path / "extract", multiline)) == rows(df)


@pytest.mark.parametrize("multiline", [False, True])
def test_read_extract_pads_missing_fields_and_fails_on_extra_fields(
    spark, tmp_path, multiline
):
    (tmp_path / "short.csv").write_bytes(
        "\ufeffVIN (1-10),No. `2`\r\n1\r\n\r\n2,3\r\n".encode()
    )
    padded_df = read_extract(spark, tmp_path / "short.csv", multiline)
    assert (padded_df.columns, rows(padded_df)) == (
        ["VIN (1-10)", "No. `2`"],
        [("1", None), ("2", "3")],
    )
    (tmp_path / "long.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="doesn't fit the header"):
        read_extract(spark, tmp_path / "long.csv", multiline).select("a").collect()


def test_read_extract_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_extract(spark, tmp_path).collect()


def test_write_result_overwrites_single_file_with_minimal_quoting(spark, tmp_path):
    path = tmp_path / "results" / "r.csv"
    schema = "name string, n bigint"
    result_df = create_literal_table(
        spark, [("#z ", -1), ('a"\nb', None), ("", 3), ("c,d", 4)], schema
    ).coalesce(1)
    write_result(result_df.where("false"), path)
    assert path.read_bytes() == b""
    write_result(result_df, path)
    assert [file.name for file in path.parent.iterdir()] == ["r.csv"]
    assert path.read_bytes() == b'#z ,-1\n"a""\nb",\n,3\n"c,d",4\n'
    assert rows(read_result(spark, path, schema)) == rows(result_df)
    lines = rows(read_result_lines(spark, [str(path)]), "line_no", "line_text")
    assert lines == [(1, "#z ,-1"), (2, '"a""\nb",'), (3, ",3"), (4, '"c,d",4')]


def test_read_result_accepts_desktop_tool_exports(spark, tmp_path):
    (tmp_path / "r.csv").write_bytes(
        "\ufeff2000,BEV,58\r\n2002.0,PHEV,NULL\r\n".encode()
    )
    result_df = read_result(
        spark, tmp_path / "r.csv", "year int, kind string, miles bigint"
    )
    assert rows(result_df) == [(2000, "BEV", 58), (2002, "PHEV", None)]
