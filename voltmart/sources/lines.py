"""Read landing folders of text files as tables of lines in one pass, and assign line numbers afterwards.

A folder contains either plain files, or one `file_name=<name>` partition per file with the file's lines in several
chunks, which lets many tasks write one large file. Chunks in `first_line=<number>` subpartitions have an explicit
position and may arrive in any order. Other chunks are ordered by arrival, and by name when they arrive
together.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from voltmart.functions.expressions import alias_columns
from voltmart.operators.lookup import lookup
from voltmart.operators.sizing import materialize_and_coalesce
from voltmart.sources.files import Location
from voltmart.sources.versions import get_current_version

HEADER_LINE = 1


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines in the current version of `folder` as line_text, path and split_start."""
    current_version = get_current_version(Location(spark, folder))
    is_chunked = current_version.last_name("file_name=*") is not None
    return _scan(
        spark.read.option("recursiveFileLookup", is_chunked), current_version.path
    )


def stream_text(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines with the schema of `scan_text`, reading at most `files_per_batch` files or chunks per batch."""
    return _scan(
        spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        ),
        str(folder),
    )


def with_line_tags(lines: DataFrame) -> DataFrame:
    """Add a `tag` id that is consecutive within each partition. It is nondeterministic, so materialize the result."""
    return lines.withColumn("tag", monotonically_increasing_id())


@dataclass(frozen=True)
class LineIndex:
    """An index of stored lines with one row per input split: file_name, split, lines, first_tag and first_line."""

    splits: DataFrame

    @classmethod
    def of(
        cls, stored_lines: DataFrame, line_offsets: DataFrame | None = None
    ) -> "LineIndex":
        """Build the index. `line_offsets` gives the number of lines already read (`earlier_lines`) per file_name."""
        stats = stored_lines.groupBy("path", "split_start").agg(
            *alias_columns(lines=count("*"), first_tag=F.min("tag"))
        )
        splits = stats.withColumns(
            {
                "file_name": _extract_file_name(),
                "stated": _extract_partition_value("first_line").cast("long"),
            }
        )
        offset = lit(0)
        if line_offsets is not None:
            splits = splits.join(line_offsets, "file_name", "left")
            offset = zeroifnull("earlier_lines")
        # Chunk names contain a sequence number, so sort by path length first to keep numeric order.
        split_window = Window.partitionBy("file_name", "stated").orderBy(
            octet_length("path"), "path", "split_start"
        )
        first_line = (
            coalesce("stated", offset + 1)
            + F.sum("lines").over(split_window)
            - col("lines")
        )
        index_df = splits.select(
            "file_name", _split(), "lines", "first_tag", first_line.alias("first_line")
        )
        return cls(materialize_and_coalesce(index_df))

    def number(self, lines: DataFrame) -> DataFrame:
        """Add file_name and line_no to a subset of the stored lines."""
        joined = lookup(
            lines.select("*", _split()), self.splits.drop("lines"), ["split"]
        )
        return joined.withColumn("line_no", expr("first_line + tag - first_tag"))

    def header_tags(self) -> DataFrame:
        """Return the file_name and `tag` of every header among the stored lines."""
        header_splits = self.splits.where(col("first_line") == HEADER_LINE)
        return header_splits.select("file_name", col("first_tag").alias("tag"))

    def attach(self, lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
        """Like `number`, but keep only the files in `file_metadata` and add its columns."""
        return LineIndex(self.splits.join(file_metadata, "file_name")).number(lines)


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int = 500_000
) -> None:
    """Restore an archive of numbered lines to a landing folder, which must not exist yet."""
    chunk_window = Window.partitionBy(
        "file_name", expr(f"(line_no - {HEADER_LINE}) div {lines_per_piece:d}")
    )
    chunked_df = lines.withColumn("first_line", F.min("line_no").over(chunk_window))
    sorted_df = chunked_df.sortWithinPartitions("file_name", "first_line", "line_no")
    sorted_df.select("file_name", "first_line", "line_text").write.partitionBy(
        "file_name", "first_line"
    ).text(folder)


def _scan(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    lines = reader.text(folder, lineSep="\n")
    return lines.select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    ).toDF("line_text", "path", "split_start")


def _split() -> Column:
    return xxhash64("path", "split_start").alias("split")


def _extract_file_name() -> Column:
    """Extract the file name from the `file_name` partition value, falling back to the last path segment.

    Partition values are decoded twice, because Spark escapes them on write and the path is a URI.
    Hive's default partition name represents an empty file name.
    """
    partition_name = replace(
        _percent_decode(_percent_decode(_extract_partition_value("file_name"))),
        lit("__HIVE_DEFAULT_PARTITION__"),
    )
    return coalesce(partition_name, _percent_decode(substring_index("path", "/", -1)))


def _extract_partition_value(name: str) -> Column:
    return nullif(regexp_extract("path", f".*/{name}=([^/]+)/", 1), lit(""))


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text without treating a plus sign as a space."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
