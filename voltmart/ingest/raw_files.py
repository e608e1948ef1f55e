"""Read and validate raw extracts delivered as multiple files with different column layouts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    size,
    transform,
    when,
)

from voltmart.functions.csv_text import (
    split_fields,
    strip_byte_order_mark,
    strip_carriage_return,
)
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_if
from voltmart.functions.text import empty_to_null, missing_to_null
from voltmart.ingest.data_lines import (
    BROKEN_QUOTING,
    FIELD_COUNT,
    LINE_COLUMNS,
    is_data_line,
    parse_line_fields,
    with_fields,
)
from voltmart.operators.lookup import lookup
from voltmart.operators.sizing import materialize_and_coalesce
from voltmart.schema import STAGING_COLUMNS, UNLOADED_COLUMNS
from voltmart.sources.lines import HEADER_LINE, LineIndex


class RawFiles(NamedTuple):
    """Data lines parsed into 15 columns, and the rejected files. Malformed lines carry their text and a `reason`."""

    records: DataFrame
    refused_files: DataFrame


def read_by_header(stored_lines: DataFrame) -> RawFiles:
    """Parse the stored lines of files with different layouts into one table of 15 string columns.

    An entire file is rejected unless its header has exactly 15 columns to load. In accepted files, short
    lines are padded with nulls, and lines with malformed quoting or extra fields are quarantined.
    """
    index = LineIndex.of(stored_lines)
    headers = lookup(stored_lines, index.header_tags(), ["tag"])
    layouts = materialize_and_coalesce(
        _with_layout(index.splits.select("file_name").distinct(), headers)
    )
    accepted_layouts = layouts.where("accepted").select(
        "file_name", "header_columns", "positions"
    )
    parsed = with_fields(
        index.attach(stored_lines, accepted_layouts).where(is_data_line())
    ).withColumn(
        "reason",
        when(isnull("fields"), BROKEN_QUOTING).when(
            expr("size(fields) > header_columns"), FIELD_COUNT
        ),
    )
    column_exprs = {
        name: missing_to_null(expr(f"get(fields, positions[{i}])"))
        for i, name in enumerate(STAGING_COLUMNS)
    }
    records = parsed.withColumn(
        "line_text", when(isnotnull("reason"), col("line_text"))
    )
    return RawFiles(
        records=records.select(*LINE_COLUMNS, "reason", *alias_columns(**column_exprs)),
        refused_files=layouts.where("NOT accepted").select(
            "file_name", "header_columns", "dropped_columns"
        ),
    )


def check_layouts(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its lines with malformed quoting, too few fields or too many."""
    line_counts = lines.groupBy(
        "file_name", array_size(parse_line_fields()).alias("width")
    ).agg(count_if(is_data_line()).alias("lines"))
    headers = lines.where(col("line_no") == HEADER_LINE)
    by_file = _with_layout(line_counts, headers).groupBy(
        "file_name", "header_columns", "dropped_columns", "accepted"
    )
    return by_file.agg(
        *alias_columns(
            data_lines=F.sum("lines"),
            broken_lines=sum_if(expr("width IS NULL"), "lines"),
            short_lines=sum_if(expr("width < header_columns"), "lines"),
            long_lines=sum_if(expr("width > header_columns"), "lines"),
        )
    )


def _with_layout(files: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Add layout metadata from each file's header; `positions` holds the indices of the columns to load."""
    header_text = empty_to_null(
        strip_byte_order_mark(strip_carriage_return("line_text"))
    )
    headers = header_lines.select("file_name", split_fields(header_text).alias("names"))
    names = coalesce("names", array().cast("array<string>"))
    positions = transform(
        names, lambda name, index: when(~name.isin(*UNLOADED_COLUMNS.values()), index)
    )
    return (
        files.join(headers, "file_name", "left")
        .withColumns(
            {"header_columns": size(names), "positions": array_compact(positions)}
        )
        .withColumn("dropped_columns", col("header_columns") - size("positions"))
        .withColumn("accepted", size("positions") == len(STAGING_COLUMNS))
    )
