"""Builders and helpers for small test corpora. All texts are synthetic."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from examlake.llm.tables import TABLE_SCHEMAS
from tests.building import make_df

DOCUMENTS = TABLE_SCHEMAS["documents"]


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame from texts, with ids 0, 1, ... and all other columns null."""
    return make_df(
        spark,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )


def words(rng: Random, count: int, vocab_size: int = 10**6) -> list[str]:
    """Generate ``count`` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def with_conflicting_columns(rows: DataFrame, names: str) -> DataFrame:
    """Add dummy columns with the given space-separated names, plus one whose name needs quoting."""
    return rows.withColumns(dict.fromkeys([*names.split(), "odd.name"], lit("clash")))


def by_id(rows: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by ``key`` with nulls first."""
    return sorted(
        rows.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key])
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def plan_uses_operator(rows: DataFrame, *operators: str) -> bool:
    """Return whether the name of any physical operator contains one of the given substrings."""
    return bool(
        re.search(
            rf"^[\s:+*()\d-]*\w*({'|'.join(operators)})",
            get_physical_plan(rows),
            re.MULTILINE,
        )
    )


def run_corpus_sql(corpus_dir: Path | str, sql: str, table: str) -> pa.Table:
    """Run a DuckDB query against one corpus table and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
