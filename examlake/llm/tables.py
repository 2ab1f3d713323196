"""Schemas and reader for the corpus tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, casting those in ``TABLE_SCHEMAS`` since all-null columns may lose their type."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    column_types = (
        (column, dtype)
        for column, dtype in TABLE_SCHEMAS[name].items()
        if column in df.columns
    )
    return df.withColumns(
        {column: col(column).cast(dtype) for column, dtype in column_types}
    )
