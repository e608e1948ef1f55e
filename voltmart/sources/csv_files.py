"""Readers and writers for well-formed CSV: large extracts with a header and small headerless result files."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    posexplode,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from voltmart.functions.csv_text import join_fields, split_fields, split_records
from voltmart.functions.numbers import parse_integer_lenient
from voltmart.functions.text import null_to_empty
from voltmart.schema import UNLOADED_COLUMNS
from voltmart.sources.files import Location
from voltmart.sources.scratch import temporary_folder

_CORRUPT_RECORD_COLUMN = "_damaged_record"


def read_extract(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file with a header, or a folder of files with the same header, as string columns.

    Short records are padded with nulls. A record with too many fields fails the job, because its values
    may be misaligned. `multiline` allows line breaks inside quotes, but limits Spark to one task per file.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "enforceSchema": False,
    }
    header_schema = spark.read.options(**options).csv(str(path)).schema
    read_schema = StructType(
        [*header_schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    records = spark.read.options(**options).csv(
        str(path), read_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    quoted_columns = [
        "`" + name.replace("`", "``") + "`" for name in header_schema.names
    ]
    field_count = size(split_fields(btrim(_CORRUPT_RECORD_COLUMN, lit("\r\n"))))
    # Referencing every column also prevents column pruning, which would make Spark miss extra fields.
    error_message = concat(
        lit("Record doesn't fit the header: "), concat_ws(",", *quoted_columns)
    )
    is_valid = isnull(_CORRUPT_RECORD_COLUMN) | field_count.between(
        0, len(header_schema)
    )
    return records.where(
        when(is_valid, True).otherwise(raise_error(error_message))
    ).drop(_CORRUPT_RECORD_COLUMN)


def write_extract(df: DataFrame, folder: str) -> None:
    """Write a new folder of CSV files with headers, minimal quoting and empty fields for missing values."""
    df.write.csv(
        str(folder),
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def restore_extract(archived: DataFrame, folder: str) -> bool:
    """Restore an archived extract to CSV and return whether reading it requires `multiline`."""
    observation = Observation()
    row_text = concat_ws("", *archived.columns)
    flagged = archived.withColumn(
        "spans_lines", row_text.contains("\n") | row_text.contains("\r")
    )
    observed = flagged.observe(
        observation, F.max("spans_lines").alias("multiline")
    ).drop("spans_lines")
    write_extract(observed.withColumnsRenamed(UNLOADED_COLUMNS), folder)
    return bool(observation.get["multiline"])


def write_result(sorted_df: DataFrame, path: str) -> None:
    """Write a single-partition result as one headerless UTF-8 file, overwriting any existing file."""
    spark = sorted_df.sparkSession
    with temporary_folder(spark) as folder:
        output_dir = Location(spark, f"{folder}/result")
        sorted_df.select(join_fields(sorted_df.columns)).write.text(output_dir.path)
        (part_file,) = (name for name in output_dir.names() if name.startswith("part-"))
        (output_dir / part_file).copy_over(Location(spark, path))


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headerless result file with the given schema. Accepts a BOM and CRLF line endings."""
    fields = StructType.fromDDL(schema)
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in fields]
    )
    # One task reads the file anyway; an explicit coalesce(1) avoids shuffles in the chart queries.
    raw_df = spark.read.csv(
        str(path), string_schema, escape='"', multiLine=True
    ).coalesce(1)
    return raw_df.select(*(_cast_field(field).alias(field.name) for field in fields))


def read_result_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the unparsed records of result files as file_name, line_no and line_text."""
    files = spark.read.text(paths, wholetext=True)
    records = files.select("_metadata.file_name", posexplode(split_records("value")))
    return records.select(
        "file_name", (col("pos") + 1).alias("line_no"), col("col").alias("line_text")
    )


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return null_to_empty(field.name)
    return parse_integer_lenient(field.name, field.dataType.simpleString())
