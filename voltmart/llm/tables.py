"""Corpus tables, stored as Parquet files or directories named `<name>.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.sources.tables import table_path

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
CONVERSATIONS = "conversations"

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
