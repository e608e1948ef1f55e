"""Identify data lines in delivered CSV files and parse them into fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from voltmart.functions.csv_text import split_fields, strip_carriage_return
from voltmart.functions.expressions import evaluate_once
from voltmart.sources.lines import HEADER_LINE

BROKEN_QUOTING = "broken_quoting"
FIELD_COUNT = "field_count"
LINE_COLUMNS = ("file_name", "line_no", "line_text")


def is_data_line() -> Column:
    """Return whether the line is neither the header nor empty. A header repeated later in the file counts as data."""
    return (col("line_no") != HEADER_LINE) & ~col("line_text").isin("", "\r")


def parse_line_fields() -> Column:
    """Split the line into fields, returning null if its quoting is malformed."""
    return split_fields(strip_carriage_return("line_text"))


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(parse_line_fields()))
