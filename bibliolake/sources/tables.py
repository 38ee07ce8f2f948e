"""The three tables of a data folder, each one Parquet dataset named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibliolake.schema import ARTICLE_SCHEMA, CARD_RESPONSE_SCHEMA, DUMP_LINE_SCHEMA, PREPRINT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_articles(spark: SparkSession, data_dir: str, schema=ARTICLE_SCHEMA) -> DataFrame:
    """The typed article store; ``schema`` may declare fewer (also nested) fields."""
    return spark.read.schema(schema).parquet(table_path(data_dir, "articles"))


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dump lines as delivered: ``line_id, file_name, line_no, value``."""
    return spark.read.schema(DUMP_LINE_SCHEMA).parquet(table_path(data_dir, "dump_lines"))


def read_card_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored author cards: ``author_id, response``."""
    return spark.read.schema(CARD_RESPONSE_SCHEMA).parquet(table_path(data_dir, "card_responses"))


def read_preprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprints: ``id, title, year, references, authors``, with the types of the article store."""
    return spark.read.schema(PREPRINT_SCHEMA).parquet(table_path(data_dir, "preprints"))


def read_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and preprints together, in the columns of the latter."""
    return read_articles(spark, data_dir, PREPRINT_SCHEMA).unionByName(read_preprints(spark, data_dir))
