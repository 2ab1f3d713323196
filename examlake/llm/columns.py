"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    transform,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as a valid UTF-8 string, replacing nulls with the empty string."""
    return coalesce(sanitize_utf8(col_name), lit(""))


def sanitize_utf8(col_name: str = "text") -> Column:
    """Cast to string and replace invalid UTF-8, which Spark allows but Python cannot decode, with U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string")).alias(col_name)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A plain column expression is re-evaluated at every reference, and for every element inside an array function.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_literal(value: list, data_type: str) -> Column:
    """Convert a nested Python list to a single literal, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and append its fields as columns, replacing any with the same names."""
    fields = inline(array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to ``count`` - 1. ``count`` must be at least 1."""
    return explode(sequence(lit(0).cast("long"), lit(count).cast("long") - 1))
