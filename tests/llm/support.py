"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voltmart.sources.tables import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_SYLLABLES = "ka lo mi ter on an se ru vel dor is um pha né ö".split()
# Names that collide with the operators' temporary and output columns, plus one that requires quoting.
_CONFLICTING_COLUMN_NAMES = (
    "carried key draw block offset budget weight epoch Position blob findings host path rule verdict score node rank "
    "class class_id KEPT leader section part id digest size shard slot place group scope point n_words payload sha1 "
    "hits contaminated document lines tokens _route _tag _words a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllable_range: tuple[int, int] = (1, 4)
) -> str:
    """Generate sentences of random words, averaging about 40 words per line."""
    rng = random.Random(seed)
    text, starts_sentence = "", True
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(*syllable_range)))
        separator = (
            "" if i == 0 else "\n" if starts_sentence and rng.random() < 0.25 else " "
        )
        text += separator + (word.capitalize() if starts_sentence else word)
        starts_sentence = rng.random() < 0.1
        text += "." * starts_sentence
    return text


def make_numbered_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def table(spark: SparkSession, data: Iterable[Sequence], schema: str) -> DataFrame:
    return create_literal_table(spark, data, schema).coalesce(3)


def create_documents_df(spark: SparkSession, data: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) records."""
    return table(
        spark, [(*record, "en", "web")[:4] for record in data], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
