"""Schemas and a reader for the Parquet tables of a training corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import ensure_parallelism, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it has too few row groups to use all cores."""
    path = table_path(data_dir, name)
    return ensure_parallelism(spark.read.schema(SCHEMAS[name]).parquet(path), path)
